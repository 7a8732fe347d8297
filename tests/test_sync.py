"""Sync cycles end to end with in-process receivers (no server, no port)."""

from __future__ import annotations

import datetime as dt
import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from fitrelay.plans import sync
from fitrelay.plans.sync import DeliveryError, SyncConfig, incremental_sync, results_frame, run_sync
from fitrelay.schemas import REPORT_COLUMNS
from fitrelay.sources.export_log import ExportError, ExportLog
from fitrelay.sources.history import HISTORY_SCHEMA, RunHistory, row_with_keys
from fitrelay.sources.snapshots import SnapshotStore


def report(spark, keys, office="Site A", surnames=None):
    """Made-up report rows: one per key, in key order."""
    rows = []
    for i, key in enumerate(keys):
        r = {n: None for n, _ in REPORT_COLUMNS}
        r.update(last_name=(surnames or {}).get(i, f"Name{i:03d}"), first_name="Test",
                 fiscal_code=key, mansione="Role", tipologia="Visit", base_periodicity=12,
                 result="Idoneo", prescriptions="  ", last_visit_date=dt.datetime(2024, 7, 1, 10),
                 expiration_date=dt.date(2025, 7, 1), judgement_date="2024-07-01",
                 company_name="Co", office_location=office)
        rows.append((i + 1, i + 1) + tuple(r[n] for n, _ in REPORT_COLUMNS))
    schema = "patient_id long, position int, " + ", ".join(
        f"{n} {t.simpleString()}" for n, t in REPORT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def receiver(outcome=None, status=200, body=None):
    """A fake receiver: answers per key with outcome(key) (default success)."""
    def send(url, headers, payload):
        if body is not None:
            return status, body
        items = json.loads(payload)["employeeDataList"]
        answers = []
        for it in items:
            key = it["taxIdCode"]
            ok = True if outcome is None else outcome(key)
            if ok is not None and key:
                answers.append({"taxIdCode": key, "success": ok})
        return status, json.dumps({"saveResultList": answers})
    return send


def config(root, **kw):
    kw.setdefault("transport", receiver())
    return SyncConfig(store_root=root, sync_key="company:1", endpoint="https://example.invalid",
                      **kw)


def state(spark, root):
    return RunHistory(spark, root).current_state("company:1")


def snapshot_keys(spark, root, version):
    return sorted(r.fiscal_code for r in SnapshotStore(spark, root).read(version).collect())


def exports(root):
    return os.listdir(f"{root}/exports") if os.path.isdir(f"{root}/exports") else []


def test_independent_steps_of_a_run_overlap(spark, scratch, monkeypatch):
    def meeting(step, meet):
        def run(*args, **kw):
            meet.wait()
            return step(*args, **kw)
        return run
    chosen, kept = threading.Barrier(2, timeout=60), threading.Barrier(2, timeout=60)
    monkeypatch.setattr(sync, "write_csv_export", meeting(sync.write_csv_export, chosen))
    monkeypatch.setattr(sync.ch, "capped_batch", meeting(sync.ch.capped_batch, chosen))
    monkeypatch.setattr(SnapshotStore, "write_next", meeting(SnapshotStore.write_next, kept))
    monkeypatch.setattr(sync, "append_table", meeting(sync.append_table, kept))
    res = run_sync(spark, report(spark, ["K1", "K2", "K3"]), config(scratch, max_rows=2), "a")
    assert (res.total_changed_rows, res.count, res.acknowledged, res.status) == (3, 2, 2, "success")
    assert snapshot_keys(spark, scratch, res.current_version) == ["K1", "K2"]


def test_cap_of_zero_counts_pending_rows(spark, scratch):
    res = run_sync(spark, report(spark, ["K1", "K2"]), config(scratch, max_rows=0), "a")
    assert (res.total_changed_rows, res.count, res.status) == (2, 0, "no_changes")


def test_run_row_is_part_of_the_plan(spark):
    at = dt.datetime(2026, 1, 1, 4, 5, 6, 789, tzinfo=dt.timezone.utc)
    values = dict.fromkeys(HISTORY_SCHEMA.names) | {"sync_key": "company:1", "last_run_at": at, "append_seq": 1 << 60}
    row = row_with_keys(spark, values, None, HISTORY_SCHEMA)
    assert row.rdd.getNumPartitions() == 1  # one task, not one for each core
    assert [(f.name, f.dataType) for f in row.schema] == [(f.name, f.dataType) for f in HISTORY_SCHEMA]
    found = row.withColumn("last_run_at", F.unix_micros("last_run_at")).first().asDict()
    assert found == values | {"last_run_at": int(at.timestamp()) * 1_000_000 + 789, "last_failed_keys": []}


def test_dry_run_writes_csv_only(spark, scratch):
    res = run_sync(spark, report(spark, ["K1", "K2"]), config(scratch, dry_run=True), "dry")
    assert (res.status, res.count, res.success, res.failed_keys) == ("dry_run", 2, True, [])
    assert len(exports(scratch)) == 1
    assert state(spark, scratch) is None
    preview = res.preview.first()
    assert preview.authorization == "Basic <redacted>" and preview.employee_count == 2
    items = json.loads(preview.body)["employeeDataList"]
    assert [i["taxIdCode"] for i in items] == ["K1", "K2"]
    assert items[0]["prescriptionsLimitations"] == "-"
    assert items[0]["lastVisitDateTime"] == "2024-07-01T08:00:00.000Z"


def test_full_success_commits(spark, scratch):
    res = run_sync(spark, report(spark, ["K1", "K2"]), config(scratch), "e1")
    assert (res.status, res.count, res.acknowledged, res.failed_keys) == ("success", 2, 2, [])
    st = state(spark, scratch)
    assert st["current_version"] == res.current_version and st["last_status"] == "success"
    assert snapshot_keys(spark, scratch, res.current_version) == ["K1", "K2"]
    audit = spark.read.parquet(f"{scratch}/delivery_audit").collect()
    assert sorted(r.outcome for r in audit) == ["acked", "acked"]


def test_partial_success(spark, scratch):
    cfg = config(scratch, transport=receiver(lambda k: k != "K2"))
    res = run_sync(spark, report(spark, ["K1", "K2"]), cfg, "e1")
    assert (res.status, res.failed_keys, res.success) == ("partial_failure", ["K2"], False)
    assert snapshot_keys(spark, scratch, res.current_version) == ["K1"]
    res2 = run_sync(spark, report(spark, ["K1", "K2"]), cfg, "e2")
    assert (res2.total_changed_rows, res2.count) == (1, 1)


@pytest.mark.parametrize("status,body", [(500, "oops"), (200, "{}")])
def test_failed_delivery_raises_and_commits_nothing(spark, scratch, status, body):
    cfg = config(scratch, transport=receiver(status=status, body=body))
    with pytest.raises(DeliveryError):
        run_sync(spark, report(spark, ["K1", "K2"]), cfg, "e1")
    assert len(exports(scratch)) == 1
    assert state(spark, scratch) is None
    assert not os.path.isdir(f"{scratch}/snapshots")


def test_no_changes_still_records_state(spark, scratch):
    rep = report(spark, ["K1", "K2"])
    first = run_sync(spark, rep, config(scratch), "e1")
    res = run_sync(spark, rep, config(scratch), "e2")
    assert (res.status, res.count, res.current_version) == ("no_changes", 0, first.current_version)
    assert state(spark, scratch)["last_status"] == "no_changes"
    dry = run_sync(spark, rep, config(scratch, dry_run=True), "e3")
    assert dry.status == "no_changes"


def test_office_rename_resends_and_old_version_is_not_resent(spark, scratch):
    keys = ["K1"]
    a = run_sync(spark, report(spark, keys, office="A"), config(scratch), "r1")
    b = run_sync(spark, report(spark, keys, office="B"), config(scratch), "r2")
    c = run_sync(spark, report(spark, keys, office="A"), config(scratch), "r3")
    assert (a.count, b.count, c.status) == (1, 1, "no_changes")


def test_null_key_stays_pending_and_shared_key_covers_both(spark, scratch):
    res = run_sync(spark, report(spark, [None, "K1", "K1", ""]), config(scratch), "e1")
    assert res.failed_keys == [None, ""]
    assert snapshot_keys(spark, scratch, res.current_version) == ["K1", "K1"]


def test_key_both_accepted_and_rejected(spark, scratch):
    body = json.dumps({"saveResultList": [{"taxIdCode": "K1", "success": True},
                                          {"taxIdCode": "K1", "success": False}]})
    res = run_sync(spark, report(spark, ["K1"]), config(scratch, transport=receiver(body=body)), "e")
    assert (res.status, res.failed_keys) == ("partial_failure", ["K1"])
    assert snapshot_keys(spark, scratch, res.current_version) == ["K1"]


def test_backlog_drains_in_capped_runs(spark, scratch):
    keys = [f"K{i:02d}" for i in range(45)]
    runs = incremental_sync(spark, report(spark, keys), config(scratch, max_rows=20), "drain")
    assert [r[2] for r in runs] == [20, 20, 5, 0]
    assert [r[4] for r in runs] == ["success", "success", "success", "no_changes"]


def test_failing_head_blocks_later_rows(spark, scratch):
    keys = [None] * 20 + ["K1"]
    runs = incremental_sync(spark, report(spark, keys), config(scratch, max_rows=20), "block")
    assert [(r[2], r[3]) for r in runs] == [(20, 0)]


def test_missing_snapshot_makes_everything_pending(spark, scratch):
    rep = report(spark, ["K1", "K2"])
    run_sync(spark, rep, config(scratch), "e1")
    res = run_sync(spark, rep, config(scratch, compare_version="gone", dry_run=True), "e2")
    assert (res.total_changed_rows, res.compared_to) == (2, "gone")


def test_stop_before_commit_resends(spark, scratch):
    rep = report(spark, ["K1", "K2", "K3"])

    def stop():
        raise KeyboardInterrupt
    with pytest.raises(KeyboardInterrupt):
        run_sync(spark, rep, config(scratch, max_rows=2), "a", before_commit=stop)
    res = run_sync(spark, rep, config(scratch, max_rows=2), "b")
    assert (res.compared_to, res.total_changed_rows, res.count) == (None, 3, 2)


def test_replay_against_chosen_version_keeps_it(spark, scratch):
    rep = report(spark, ["K1", "K2"])
    first = run_sync(spark, rep, config(scratch, max_rows=1), "e1")
    before = snapshot_keys(spark, scratch, first.current_version)
    res = run_sync(spark, rep, config(scratch, max_rows=None,
                                      compare_version=first.current_version), "e2")
    assert (res.compared_to, res.count) == (first.current_version, 1)
    assert snapshot_keys(spark, scratch, first.current_version) == before
    assert state(spark, scratch)["current_version"] == res.current_version


def test_unlimited_run_uses_bounded_batches(spark, scratch):
    keys = [f"K{i:03d}" for i in range(55)]
    res = run_sync(spark, report(spark, keys), config(scratch, max_rows=None, batch_size=20), "b")
    assert (res.count, res.acknowledged) == (55, 55)
    requests = spark.read.parquet(
        [f"{scratch}/runs/{d}/requests" for d in os.listdir(f"{scratch}/runs")][0])
    assert sorted(r.employee_count for r in requests.collect()) == [15, 20, 20]
    assert requests.select(F.max("employee_count")).first()[0] <= 20


def test_snapshot_versions_are_deltas_and_chains_are_cut(spark, scratch):
    keys = [f"K{i:02d}" for i in range(7)]
    cfg = config(scratch, max_rows=2)
    runs = incremental_sync(spark, report(spark, keys), cfg, "chain")
    assert [r[2] for r in runs] == [2, 2, 2, 1, 0]
    versions = []
    for name in sorted(os.listdir(f"{scratch}/snapshots")):
        versions.append(name)
    store = SnapshotStore(spark, scratch, max_chain=32)
    stored = {v: spark.read.parquet(f"{scratch}/snapshots/{v}/rows").count() for v in versions}
    assert sorted(stored.values()) == [1, 2, 2, 2]
    latest = state(spark, scratch)["current_version"]
    assert snapshot_keys(spark, scratch, latest) == keys
    short = SnapshotStore(spark, scratch, max_chain=2)
    full = short.read(latest)
    short.write_next(latest, full.limit(0), "compacted")
    assert spark.read.parquet(f"{scratch}/snapshots/compacted/rows").count() == 7
    assert sorted(r.fiscal_code for r in short.read("compacted").collect()) == keys
    assert store.read(latest).count() == 7


def test_every_run_logs_its_export(spark, scratch):
    rep = report(spark, ["K1", 'K"2', None], surnames={1: 'two\nlines, "quoted"'})
    run_sync(spark, rep, config(scratch, dry_run=True), "dry")
    with pytest.raises(DeliveryError):
        run_sync(spark, rep, config(scratch, transport=receiver(status=500)), "down")
    run_sync(spark, rep, config(scratch), "good")
    log = ExportLog(spark, scratch)
    found = {row.execution_id: (row.dry_run, row.record_count, row.committed) for row in log.rows().collect()}
    assert found == {"dry": (True, 3, False), "down": (False, 3, False), "good": (False, 3, True)}
    assert len({row.export_path for row in log.rows().collect()}) == 3
    log.check()
    log.append("company:1", "odd", False, log.rows().first().export_path, 9, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    with pytest.raises(ExportError):
        log.check(dt.datetime(2029, 1, 1, tzinfo=dt.timezone.utc))


def test_failed_keys_reach_results_and_history_as_rows(spark, scratch):
    res = run_sync(spark, report(spark, ["K2", None, "K1", "K3"]), config(scratch, transport=receiver(lambda key: key == "K3")), "e1")
    assert results_frame(spark, [res, res]).select("failed_keys", "count").collect() == [([None, "K1", "K2"], 4)] * 2
    assert state(spark, scratch)["last_failed_keys"] == [None, "K1", "K2"]
