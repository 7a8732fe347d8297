"""Receiver answers, request bodies, change detection and CSV records."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fitrelay.operators import changes as ch
from fitrelay.operators import delivery as dl
from fitrelay.schemas import REPORT_COLUMNS, SNAPSHOT_SCHEMA
from fitrelay.sources.exports import csv_records, write_csv_export
from fitrelay.sources.snapshots import SnapshotExistsError, SnapshotStore

RESP = "execution_id string, received_at timestamp, status_code int, body string"
T0 = dt.datetime(2026, 1, 1, 4, 0)


def _answers(spark, rows):
    return spark.createDataFrame(rows, RESP)


def test_parse_acks_success_values(spark):
    # Made-up receiver answers covering every success form.
    body = json.dumps({"saveResultList": [
        {"taxIdCode": "K1", "success": True}, {"taxIdCode": "K2", "success": "true"},
        {"taxIdCode": "K3", "success": False}, {"taxIdCode": "K4", "success": "false"},
        {"taxIdCode": "K5"}, {"taxIdCode": "K6", "success": "TRUE"},
        {"taxIdCode": "K7", "success": 1}, {"taxIdCode": "", "success": True},
        {"taxIdCode": None, "success": True}, {"success": True},
        {"taxIdCode": "k1 ", "success": True}]})
    df = _answers(spark, [("e1", T0, 200, body), ("e1", T0, 200, body)])
    out = sorted((r.entry_index, r.tax_id_code, r.succeeded)
                 for r in dl.parse_acks(df).collect())
    assert out == [(0, "K1", True), (1, "K2", True), (2, "K3", False), (3, "K4", False),
                   (4, "K5", False), (5, "K6", False), (6, "K7", False), (10, "k1 ", True)]


def test_malformed_answers_give_nothing_and_their_verdicts(spark):
    ok = json.dumps({"saveResultList": []})
    rows = [("a", T0, 200, "{}"), ("b", T0, 204, ""), ("c", T0, 200, '{"saveResultList":null}'),
            ("d", T0, 200, '{"saveResultList":{"taxIdCode":"x"}}'),
            ("e", T0, 200, '{"saveResultList":[{"taxIdCode":"K1"'),
            ("f", T0, 500, '{"saveResultList":[{"taxIdCode":"K1","success":true}]}'),
            ("g", T0, 401, "<html>down</html>"), ("h", T0, 200, ok)]
    df = _answers(spark, rows)
    assert dl.parse_acks(df).count() == 0
    verdicts = {r.execution_id: r.verdict for r in dl.response_verdicts(df).collect()}
    assert verdicts == {"a": "missing_list", "b": "missing_list", "c": "missing_list",
                        "d": "missing_list", "e": "invalid_json", "f": "http_error",
                        "g": "http_error", "h": "ok"}


def test_request_body_keeps_nulls_and_order(spark):
    items = spark.createDataFrame([("b1", 2, "K2", None), ("b1", 1, "K1", 12)],
                                  "batch string, pos int, key string, freq int")
    item = F.struct(F.col("key").alias("taxIdCode"), F.col("freq").alias("visitFrequency"))
    out = dl.request_bodies(items, "batch", "pos", item, F.lit("run-1")).first()
    assert out.employee_count == 2
    assert out.body == ('{"executionId":"run-1","employeeDataList":[{"taxIdCode":"K1",'
                        '"visitFrequency":12},{"taxIdCode":"K2","visitFrequency":null}]}')


def test_batches_are_bounded_and_ordered(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("patient_id"),
                                     F.col("id").cast("int").alias("position"),
                                     F.sha1(F.col("id").cast("string")).alias("_hash"))
    batched = dl.assign_batches(df, 20, "position", ["patient_id", "_hash"], "x",
                                rows_per_bucket=300)
    sizes = batched.groupBy("batch_id").count().collect()
    assert sum(r["count"] for r in sizes) == 1000
    assert max(r["count"] for r in sizes) <= 20
    bodies = dl.request_bodies(batched, "batch_id", "position",
                               F.struct(F.col("position").alias("p")), F.lit("x")).collect()
    for b in bodies:
        ps = [e["p"] for e in json.loads(b.body)["employeeDataList"]]
        assert ps == sorted(ps) and len(ps) == b.employee_count


def _snapshot_rows(spark, rows):
    cols = [f.name for f in SNAPSHOT_SCHEMA.fields]
    base = {c: None for c in cols}
    data = []
    for key, h, office in rows:
        r = dict(base, fiscal_code=key, _hash=h, office_location=office)
        data.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def test_snapshot_merge_keeps_old_and_acknowledged(spark):
    previous = _snapshot_rows(spark, [("K0", "h0", "old")])
    sent = _snapshot_rows(spark, [("K1", "h1", "a"), ("K2", "h2", "b")])
    current = sent.withColumn("position", F.monotonically_increasing_id()).unionByName(
        previous.withColumn("position", F.lit(99)))
    acked = ch.acknowledged_rows(sent, spark.createDataFrame([("K1",)], "tax_id_code string"))
    merged = ch.snapshot_merge(ch.snapshot_carryover(previous, current, sent), acked)
    assert sorted((r.fiscal_code, r._hash) for r in merged.collect()) == [("K0", "h0"), ("K1", "h1")]


def test_key_matching_is_exact_and_nulls_never_match(spark):
    sent = spark.createDataFrame([(1, "K1"), (2, "k1"), (3, None), (4, ""), (5, "K1")],
                                 "patient_id long, fiscal_code string")
    ok = spark.createDataFrame([("K1",), ("",), (None,)], "tax_id_code string")
    assert sorted(r.patient_id for r in ch.acknowledged_rows(sent, ok).collect()) == [1, 5]
    assert sorted(r.patient_id for r in ch.unacknowledged_rows(sent, ok).collect()) == [2, 3, 4]
    acks = spark.createDataFrame([("K1", True), ("K1", False), ("X", False)],
                                 "tax_id_code string, succeeded boolean")
    failed = sorted("<null>" if r.tax_id_code is None else r.tax_id_code
                    for r in ch.failed_keys(sent, acks).collect())
    assert failed == ["", "<null>", "K1", "X", "k1"]


def test_changeset_with_empty_snapshot_is_everything(spark):
    cur = spark.createDataFrame([("a",), ("a",), ("b",)], "_hash string")
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    assert ch.changeset(cur, empty).count() == 3
    prior = _snapshot_rows(spark, [("K", "a", None), ("K", "", None), ("K", None, None)])
    assert [r._hash for r in ch.changeset(cur, prior).collect()] == ["b"]


def test_csv_records_and_file(spark, scratch):
    # Made-up report rows with values that need quoting.
    cols = [("name", REPORT_COLUMNS[0][1]), ("note", REPORT_COLUMNS[0][1])]
    df = spark.createDataFrame([(1, "Ann", 'a, "b"\nc'), (2, "Bob", None), (3, " pad ", "")],
                               "position int, name string, note string")
    recs = sorted((r.record_no, r.record) for r in csv_records(df, cols, "position").collect())
    assert recs == [(0, "name,note"), (1, 'Ann,"a, ""b""\nc"'), (2, "Bob,"), (3, " pad ,")]
    path = write_csv_export(csv_records(df, cols, "position"), f"{scratch}/export.csv")
    files = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    text = "".join(open(f"{path}/{p}", encoding="utf-8").read() for p in files)
    assert text == 'name,note\nAnn,"a, ""b""\nc"\nBob,\n pad ,\n'


def test_snapshot_versions_are_immutable(spark, scratch):
    store = SnapshotStore(spark, scratch)
    rows = _snapshot_rows(spark, [("K1", "h1", "x")])
    store.write(rows, "v1")
    try:
        store.write(rows, "v1")
        raise AssertionError("overwrote an existing version")
    except SnapshotExistsError:
        pass
    assert store.read("v1").count() == 1
    assert store.read("missing").count() == 0
    assert store.read(None).count() == 0


def test_import_snapshot_document(spark, scratch):
    # A made-up snapshot document in the {version, rows} form, with text dates.
    doc = {"version": "2026-01-01T04:00:00.000Z", "rows": [
        {"last_name": "Doe", "first_name": "Jo", "fiscal_code": "K1", "base_periodicity": 12,
         "last_visit_date": "2024-07-01T10:00:00.000Z", "expiration_date": "2025-07-01",
         "office_location": "Main", "_hash": "not-ours"},
        {"last_name": "Roe", "fiscal_code": None, "expiration_date": "0000-00-00"}]}
    with open(f"{scratch}/doc.json", "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    store = SnapshotStore(spark, f"{scratch}/store")
    store.import_document(f"{scratch}/doc.json", "imported")
    rows = sorted(store.read("imported").collect(), key=lambda r: r.last_name)
    assert [r.fiscal_code for r in rows] == ["K1", None]
    assert rows[0].base_periodicity == 12 and rows[0].expiration_date == dt.date(2025, 7, 1)
    assert rows[0].last_visit_date == dt.datetime(2024, 7, 1, 10, 0)
    assert rows[1].expiration_date is None
    assert all(len(r._hash) == 40 and r._hash != "not-ours" for r in rows)
