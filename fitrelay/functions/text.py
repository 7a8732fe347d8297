"""Text column expressions: collation folding, blanks and name building.

The clinic database compares labels and surnames case-, accent- and
trailing-space-insensitively.  ``fold`` reproduces that comparison key in the
JVM: canonical decomposition (NFD) is applied through a ``translate`` table,
combining marks are removed with one regular expression, then the text is
lower-cased and right-trimmed.  Both tables are generated from the Unicode
database by rule when the module loads; nothing is hand-listed.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Canonical decompositions and non-zero combining classes all lie below this
# code point (planes 0-2); higher planes hold no such characters.
_LAST_PLANE_END = 0x30000


@functools.lru_cache(maxsize=1)
def _decomposition_tables() -> tuple[str, str, str]:
    """(from, to, combining-class regex) derived from ``unicodedata``.

    Every code point whose NFD form, stripped of combining marks, is a single
    other character maps to it; code points that strip to nothing are listed
    after the mapped ones so ``translate`` deletes them.  Characters made of
    several letters are left to ``_spell_out``.
    """
    mapped_from, mapped_to, deleted = [], [], []
    for cp in range(_LAST_PLANE_END):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(x for x in nfd if not unicodedata.combining(x))
        if len(base) == 1:
            mapped_from.append(ch)
            mapped_to.append(base)
        elif not base:
            deleted.append(ch)
    ranges = []
    start = prev = None
    for cp in range(_LAST_PLANE_END):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    cls = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return "".join(mapped_from + deleted), "".join(mapped_to), f"[{cls}]+"


# Hangul syllables are numbered by their leading consonant, vowel and trailing consonant.
_LEADS, _VOWELS, _TAILS = ("".join(map(chr, range(first, first + count)))
                           for first, count in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))
_FIRST_SYLLABLE, _LAST_SYLLABLE = 0xAC00, 0xD7A3


@functools.lru_cache(maxsize=1)
def _several_letters() -> dict[str, str]:
    """Letters of each other character that stands for more than one."""
    found = {}
    for cp in range(_LAST_PLANE_END):
        if not (0xD800 <= cp <= 0xDFFF or _FIRST_SYLLABLE <= cp <= _LAST_SYLLABLE):
            letters = "".join(x for x in unicodedata.normalize("NFD", chr(cp))
                              if not unicodedata.combining(x))
            if len(letters) > 1:
                found[chr(cp)] = letters
    return found


def _spell_out(c: Column) -> Column:
    """Replace characters that stand for several letters by those letters.

    Texts without such characters pass unchanged after one look.
    """
    several = _several_letters()
    others = "".join(several)

    def letters(x: Column) -> Column:
        number = F.ascii(x) - _FIRST_SYLLABLE
        pick = lambda text, at: F.substring(F.lit(text), at.cast("int") + 1, F.lit(1))
        syllable = F.concat(
            pick(_LEADS, F.floor(number / 588)), pick(_VOWELS, F.floor(number % 588 / 28)),
            F.when(number % 28 > 0, pick(_TAILS, number % 28 - 1)).otherwise(""))
        parts = []
        for at in range(max(map(len, several.values()))):
            # Characters without a letter at this place come last: translate deletes them.
            order = sorted(several, key=lambda ch: len(several[ch]) <= at)
            parts.append(F.translate(x, "".join(order), "".join(several[ch][at:at + 1] for ch in order)))
        return (F.when(x.between(chr(_FIRST_SYLLABLE), chr(_LAST_SYLLABLE)), syllable)
                .when(x.rlike(f"[{others}]"), F.concat(*parts)).otherwise(x))

    return F.when(c.rlike(f"[{chr(_FIRST_SYLLABLE)}-{chr(_LAST_SYLLABLE)}{others}]"),
                  F.array_join(F.transform(F.split(c, ""), letters), "")).otherwise(c)


def strip_accents(c: Column | str) -> Column:
    """NFD decomposition followed by removal of combining marks.

    Pure ASCII text (the common case) skips both table lookups.
    """
    src, dst, marks = _decomposition_tables()
    c = _col(c)
    return F.when(c.rlike("^[\\x00-\\x7F]*\\z"), c).otherwise(
        F.regexp_replace(F.translate(_spell_out(c), src, dst), marks, ""))


def fold(c: Column | str) -> Column:
    """Comparison key ignoring case, accents and trailing spaces.

    Sorting by this key in Spark's binary string order is code-point order of
    the folded text.  Leading and inner white space still count.
    """
    return F.rtrim(F.lower(strip_accents(c)))


# White space and line terminators that make a text blank: space, tab, LF,
# vertical tab, form feed, CR, no-break space, Ogham space, the U+2000-U+200A
# spaces, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space and the byte-order mark.
BLANK_CHARS = (
    r" \t\n\x{000B}\f\r\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
    r"\x{205F}\x{3000}\x{FEFF}"
)
_BLANK_RE = f"^[{BLANK_CHARS}]*\\z"


def is_blank(c: Column | str) -> Column:
    """True for NULL, the empty string, or text made only of blank characters."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK_RE)


def blank_default(c: Column | str, default: str = "-") -> Column:
    """``default`` for missing or blank text; any other text exactly as stored."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def concat_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` exactly as stored; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def coalesce_override(override: Column | str, fallback: Column | str) -> Column:
    """The override whenever it is not NULL (the empty string still wins)."""
    return F.coalesce(_col(override), _col(fallback))
