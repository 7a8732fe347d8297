"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import random
import unicodedata

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitrelay.functions.dates import (
    date_only, date_text_kind, iso_millis, shifted_iso_timestamp, text_to_date, utc_to_zone,
    zero_date_to_null)
from fitrelay.functions.fingerprint import json_object, row_fingerprint
from fitrelay.functions.text import blank_default, coalesce_override, concat_name, fold


def py_fold(s: str) -> str:
    nfd = unicodedata.normalize("NFD", s)
    return "".join(c for c in nfd if not unicodedata.combining(c)).lower().rstrip(" ")


def test_fold_matches_unicode_rule(spark):
    rng = random.Random(7)
    # Latin, Greek and Cyrillic letters with and without accents, combining
    # marks, spaces and punctuation; scripts whose decomposition yields
    # several letters (Hangul, some Indic signs) are outside this alphabet.
    alphabet = (
        [chr(c) for c in range(0x20, 0x7F)]
        + [chr(c) for c in range(0xC0, 0x250)]
        + [chr(c) for c in range(0x300, 0x370)]
        + [chr(c) for c in range(0x386, 0x3CF)]
        + [chr(c) for c in range(0x400, 0x460)]
        + [chr(c) for c in range(0x1E00, 0x1F00)]
        + ["\u00a0", " ", " ", "'", "’"]
    )
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    words += ["Rossi ", "ROSSI", "Rossì", "Rossì", "D'Amico", "  lead", "ÀÉÎÕÜ", "Ωμέγα"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.f for r in df.select("w", fold("w").alias("f")).collect()}
    bad = [(w, got[w], py_fold(w)) for w in words if got[w] != py_fold(w)]
    assert not bad, bad[:5]


def test_fold_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "w string")
    assert df.select(fold("w")).first()[0] is None


def test_blank_default(spark):
    # Texts that are blank: empty, spaces, tabs and line breaks, and the
    # Unicode spaces a text editor can leave behind.
    blanks = ["", "   ", "\t\r\n", "\u000b\u000c", "\u00a0", "\u3000", "\ufeff", "\u2028 \u2029",
              "\u2000\u200a", "\u202f\u205f\u1680"]
    kept = ["text", " text ", "a\nb", "-", "\u200b"]
    rows = [(b,) for b in blanks] + [(k,) for k in kept] + [(None,)]
    df = spark.createDataFrame(rows, "p string")
    out = [r[0] for r in df.select(blank_default("p")).collect()]
    assert out == ["-"] * len(blanks) + kept + ["-"]


def test_concat_and_override(spark):
    df = spark.createDataFrame(
        [("Anna ", "Bo", "", "Duty"), (None, "Bo", None, "Duty"), ("Anna", None, None, None)],
        "n string, s string, alias string, label string")
    out = df.select(concat_name("n", "s"), coalesce_override("alias", "label")).collect()
    assert [tuple(r) for r in out] == [("Anna  Bo", ""), (None, "Duty"), (None, None)]


def test_date_text_rules(spark):
    cases = [
        (None, "null", None, None),
        ("0000-00-00", "zero", None, None),
        ("0000-00-00 00:00:00", "zero", None, None),
        ("", "empty", None, None),
        ("2024-02-29", "date", "2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", "invalid", None, None),
        ("2024-03-01 10:20:30", "datetime", "2024-03-01", dt.date(2024, 3, 1)),
        ("2024-03-01 25:00:00", "invalid", None, None),
        ("2024-03-01 00:00:00.000000", "datetime", "2024-03-01", dt.date(2024, 3, 1)),
        ("01/03/2024", "invalid", None, None),
        ("n.d.", "invalid", None, None),
        ("2024-3-1", "invalid", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    out = df.select(date_text_kind("v"), date_only("v"), text_to_date("v"),
                    zero_date_to_null("v")).collect()
    for (v, kind, only, as_date), r in zip(cases, out):
        assert (r[0], r[1], r[2]) == (kind, only, as_date), v
        assert r[3] == (None if kind in ("null", "zero") else v)


def test_rome_time_and_receiver_timestamp(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 10, 0),), (dt.datetime(2024, 7, 15, 10, 0, 0, 123456),),
         (dt.datetime(2024, 3, 31, 1, 30),), (None,)], "t timestamp_ntz")
    rome = utc_to_zone("t")
    out = df.select(rome, shifted_iso_timestamp(rome), iso_millis("t")).collect()
    assert out[0][0] == dt.datetime(2024, 1, 15, 11, 0)
    assert out[0][1] == "2024-01-15T09:00:00.000Z"
    assert out[1][1] == "2024-07-15T10:00:00.123Z"
    assert out[2][0] == dt.datetime(2024, 3, 31, 3, 30)
    assert out[3][1] is None and out[3][2] is None


def test_iso_millis_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30),)], "t timestamp_ntz")
        assert df.select(iso_millis("t")).first()[0] == "2024-03-31T02:30:00.000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _expected_json(obj: dict) -> str:
    text = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
    # The canonical form writes backspace and form feed as \u escapes.
    return text.replace("\\b", "\\u0008").replace("\\f", "\\u000c") if "\\\\" not in text else text


def test_json_and_fingerprint_match_python(spark):
    rows = [
        ("plain", 1, dt.date(2024, 1, 2), dt.datetime(2024, 5, 6, 7, 8, 9, 123000)),
        ('quote " and back\\slash', None, None, None),
        ("line\nbreak\r\ttab \u0001\u001f\u007f", 0, dt.date(1999, 12, 31), dt.datetime(2020, 1, 1)),
        ("accents àèìòù ß 漢字 \u2028 emoji 😀", -5, None, dt.datetime(2021, 6, 1, 0, 0, 0, 999999)),
        ("bell\u0008 feed\u000c", 7, None, None),
        (None, None, None, None),
    ]
    schema = "s string, i int, d date, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    cols = [("s", T.StringType()), ("i", T.IntegerType()), ("d", T.DateType()),
            ("t", T.TimestampNTZType())]
    got = df.select(json_object([("s", F.col("s")), ("i", F.col("i"))]).alias("j"),
                    row_fingerprint(cols).alias("h")).collect()
    for (s, i, d, t), r in zip(rows, got):
        assert r.j == _expected_json({"s": s, "i": i})
        ts = None if t is None else t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
        doc = _expected_json({"s": s, "i": i, "d": None if d is None else d.isoformat(), "t": ts})
        assert r.h == hashlib.sha1(doc.encode("utf-8")).hexdigest()


def test_fingerprint_ignores_partitioning(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("s"))
    cols = [("s", T.StringType())]
    a = {r.s: r.h for r in df.repartition(7).select("s", row_fingerprint(cols).alias("h")).collect()}
    b = {r.s: r.h for r in df.coalesce(1).select("s", row_fingerprint(cols).alias("h")).collect()}
    assert a == b


def test_characters_of_several_letters_fold_like_their_parts(spark):
    every = [chr(cp) for cp in [*range(0xAC00, 0xD7A4), *range(0x0900, 0x0E00), *range(0x11000, 0x11A00)]]
    rows = [(ch, unicodedata.normalize("NFD", ch)) for ch in [*every, "한국 é ABC", "가"]]
    texts = spark.createDataFrame(rows, "whole string, parts string")
    found = texts.select("whole", fold("whole").alias("a"), fold("parts").alias("b")).collect()
    assert [row.whole for row in found if not row.a == row.b == py_fold(row.whole)] == []
