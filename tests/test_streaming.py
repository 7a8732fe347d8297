"""Streaming jobs restart from their checkpoints without double counting."""

from __future__ import annotations

import datetime as dt
import json

from fitrelay.plans.sync import SyncConfig
from fitrelay.schemas import REPORT_COLUMNS
from fitrelay.sources.history import RunHistory
from fitrelay.streaming.acks import key_status, latest_status, start_ack_stream
from fitrelay.streaming.extracts import publish_extract, start_extract_sync
from tests.test_sync import receiver, report

RESP = "execution_id string, received_at timestamp, status_code int, body string"


def _answer(exec_id, minute, entries, status=200):
    # Made-up receiver answers.
    body = json.dumps({"saveResultList": [{"taxIdCode": k, "success": s} for k, s in entries]})
    return (exec_id, dt.datetime(2026, 1, 1, 4, minute), status, body)


def test_ack_stream_restart_counts_each_answer_once(spark, scratch):
    first = [_answer("e1", 1, [("K1", True), ("K2", False)]),
             _answer("e1", 1, [("K1", True), ("K2", False)])]
    second = [_answer("e2", 2, [("K2", "true"), ("K3", None)]),
              _answer("e1", 1, [("K1", True), ("K2", False)]),
              _answer("e3", 3, [("K4", True)], status=500)]
    spark.createDataFrame(first, RESP).write.parquet(f"{scratch}/in/a")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    start_ack_stream(spark, f"{scratch}/in/*", out, ckpt).awaitTermination()
    spark.createDataFrame(second, RESP).write.parquet(f"{scratch}/in/b")
    start_ack_stream(spark, f"{scratch}/in/*", out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in latest_status(spark, out).collect())
    batch = spark.createDataFrame(first + second, RESP)
    expected = sorted(tuple(r) for r in key_status(batch).collect())
    assert got == expected
    assert [g[:4] for g in got] == [("K1", True, False, 1), ("K2", True, True, 2),
                                    ("K3", False, True, 1)]


def test_ack_stream_takes_waiting_files_together(spark, scratch):
    for n in range(4):
        (spark.createDataFrame([_answer(f"e{n}", n, [("K1", n == 2), (f"K{n + 2}", True)])], RESP)
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    start_ack_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out/_epochs").count() == 1
    assert sorted(tuple(r)[:4] for r in latest_status(spark, f"{scratch}/out").collect()) == [
        ("K1", True, True, 4), *[(f"K{n + 2}", True, False, 1) for n in range(4)]]


def test_extract_stream_runs_once_per_extract(spark, scratch):
    cfg = SyncConfig(store_root=f"{scratch}/store", sync_key="company:1",
                     endpoint="https://example.invalid", transport=receiver(), max_rows=2)
    rep = report(spark, ["K1", "K2", "K3", "K4", "K5"])
    assert [n for n, _ in REPORT_COLUMNS][0] in rep.columns
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    publish_extract(rep, landing, "x0")
    start_extract_sync(spark, landing, cfg, ckpt, "s").awaitTermination()
    publish_extract(rep, landing, "x1")
    publish_extract(rep, landing, "x2")
    start_extract_sync(spark, landing, cfg, ckpt, "s").awaitTermination()
    start_extract_sync(spark, landing, cfg, ckpt, "s").awaitTermination()
    runs = sorted((r.execution_id, r.last_returned_rows, r.last_changed_rows)
                  for r in RunHistory(spark, cfg.store_root).rows().collect())
    assert runs == [("s-0-0", 2, 5), ("s-1-0", 2, 3), ("s-2-0", 1, 1)]
