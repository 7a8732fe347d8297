"""Compact JSON serialisation and row fingerprints.

``json_object`` writes a JSON object with every field present (NULL as
``null``), no white space, raw UTF-8 for non-ASCII text, ``\\n``, ``\\r``,
``\\t``, ``\\"`` and ``\\\\`` escapes, and ``\\u00xx`` (lower-case hex) for the
remaining control characters.  It is Spark's ``to_json`` plus a guarded
rewrite of the few escapes where Jackson's style differs (``\\b``, ``\\f`` and
upper-case hex); the rewrite only runs on rows that contain such an escape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitrelay.functions.dates import iso_millis

# Jackson escape -> wanted escape, for control characters whose JSON escape
# differs between Jackson and the canonical form used for fingerprints.
_ESCAPE_FIXES = [("b", "u0008"), ("f", "u000c")] + [
    (f"u00{code:02X}", f"u00{code:02x}") for code in range(0x20)
    if any(ch in "ABCDEF" for ch in f"{code:02X}") and code not in (0x0A, 0x0D, 0x09, 0x08, 0x0C)
]
_NEEDS_FIX = r"\\[bf]|\\u00[01][A-F]"


def _fix_escapes(json_text: Column) -> Column:
    fixed = json_text
    for jackson, wanted in _ESCAPE_FIXES:
        # Only an escape preceded by an even run of backslashes is a real
        # escape; "\\\\b" is an escaped backslash followed by the letter b.
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\" + jackson, r"$1\\" + wanted)
    return F.when(json_text.rlike(_NEEDS_FIX), fixed).otherwise(json_text)


def canonical_json(value: Column) -> Column:
    """Compact JSON of a struct or array column, NULL fields kept."""
    return _fix_escapes(F.to_json(value, {"ignoreNullFields": "false"}))


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """Compact JSON object of named columns, in the given order."""
    return canonical_json(F.struct(*[c.alias(name) for name, c in fields]))


def json_ready(c: Column, data_type: T.DataType) -> Column:
    """Column value as it appears in a fingerprint: dates and times as text."""
    if isinstance(data_type, T.DateType):
        return c.cast("string")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return iso_millis(c)
    return c


def row_fingerprint(columns: list[tuple[str, T.DataType]]) -> Column:
    """Lower-case hex SHA-1 of the compact JSON object of ``columns``.

    Only the listed columns enter the hash, so helper columns such as ids or
    positions never change it; the value depends only on the row's content.
    """
    obj = json_object([(name, json_ready(F.col(name), dt)) for name, dt in columns])
    return F.sha1(obj.cast("binary"))
