"""Deliveries that fail in part, invalid answers, and keys that keep failing; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest

from fitrelay import jobs
from fitrelay.functions.dates import date_only, date_text_kind
from fitrelay.operators.delivery import parse_acks, response_verdicts
from fitrelay.plans.failures import sync_failures
from fitrelay.plans.report import checked_company_id
from fitrelay.plans.sync import run_sync
from fitrelay.sources.snapshots import SnapshotStore
from fitrelay.streaming.acks import key_status
from tests.test_sync import config, receiver, report, snapshot_keys

RESPONSES = "execution_id string, received_at timestamp, status_code int, body string"
T0 = dt.datetime(2026, 1, 1, 4, 0)


def test_capped_run_is_one_request(spark, scratch):
    keys = [f"K{at:02d}" for at in range(60)]
    res = run_sync(spark, report(spark, keys), config(scratch, max_rows=50, dry_run=True), "dry")
    assert [row.employee_count for row in res.preview.collect()] == [50]


def test_timeout_of_one_request_leaves_the_others(spark, scratch):
    def send(url, headers, payload):
        if "K3" in payload:
            raise TimeoutError("timed out")
        return receiver()(url, headers, payload)

    rows = report(spark, ["K1", "K2", "K3", "K1", "K5", "K2"])
    res = run_sync(spark, rows, config(scratch, transport=send, batch_size=2), "e1")
    # The second request (K3, K1) got no answer, so its K1 waits although the first K1 was taken.
    assert (res.status, res.acknowledged) == ("partial_failure", 4)
    assert snapshot_keys(spark, scratch, res.current_version) == ["K1", "K2", "K2", "K5"]
    assert run_sync(spark, rows, config(scratch), "e2").count == 2


def test_success_covers_the_key_in_every_accepted_request(spark, scratch):
    def send(url, headers, payload):  # answers only the first row of a request
        key = json.loads(payload)["employeeDataList"][0]["taxIdCode"]
        return 200, json.dumps({"saveResultList": [{"taxIdCode": key, "success": True}]})

    res = run_sync(spark, report(spark, ["K1", "K2", "K3", "K1"]), config(scratch, transport=send, batch_size=2), "e1")
    assert (res.acknowledged, res.failed_keys) == (3, ["K2"])


@pytest.mark.parametrize("body, verdict", [
    ('{"saveResultList":[{"taxIdCode":"K","success":true}]}', "ok"),
    ('{"saveResultList":[{"taxIdCode":"J","taxIdCode":"K","success":true}]}', "ok"),
    ('{"saveResultList":[{"taxIdCode":"K","success":true}]} x', "invalid_json"),
    ('{"saveResultList":[{"taxIdCode":"K","success":true}]}{}', "invalid_json"),
    ('{"saveResultList":[]},{}', "invalid_json"), (" \n", "invalid_json"), ("", "missing_list"), (None, "missing_list"),
])
def test_only_one_valid_json_value_is_an_answer(spark, body, verdict):
    answers = spark.createDataFrame([("e", T0, 200, body)], RESPONSES)
    assert response_verdicts(answers).first().verdict == verdict
    assert [row.tax_id_code for row in parse_acks(answers).collect()] == (["K"] if verdict == "ok" else [])


@pytest.mark.parametrize("files", [0, 1, 3])
def test_answer_stream_reads_a_folder_of_parts(spark, scratch, files):
    body = '{"saveResultList":[{"taxIdCode":"K","success":true}]}'
    rows = [("e", T0 + dt.timedelta(microseconds=at % 3), 200, body) for at in range(6)]
    answers = spark.createDataFrame(rows if files else [], RESPONSES)
    answers.repartition(max(1, files)).write.parquet(f"{scratch}/receiver_responses.parquet")
    found = jobs.ack_stream_reconcile_job(spark, scratch, f"{scratch}/out").collect()
    assert found == key_status(answers).collect()
    assert [row.entries for row in found] == ([3] if files else [])


def test_snapshot_without_its_pointer_is_an_error(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.empty().coalesce(1).write.parquet(f"{store.path('v1')}/rows")
    with pytest.raises(RuntimeError, match="pointer"):
        store.read("v1")


def test_company_ids(spark):
    assert [checked_company_id(x) for x in (189, Decimal(189), 189.5)] == [189, 189, 189.5]
    for bad in (None, "189", math.nan, math.inf, True):
        with pytest.raises(ValueError):
            checked_company_id(bad)


@pytest.mark.parametrize("text, kind, day", [
    ("2024-01-02", "date", "2024-01-02"), ("2024-01-02\n", "invalid", None), ("2024-01-02 03:04:05\n", "invalid", None),
    ("2024-01-02 23:59:59.999999", "datetime", "2024-01-02"), ("2024-01-02 03:04:05.", "invalid", None),
    ("2024-01-02 25:00:00.5", "invalid", None)])
def test_date_text_forms(spark, text, kind, day):
    rows = spark.createDataFrame([(text,)], "d string").select(date_text_kind("d"), date_only("d"))
    assert tuple(rows.first()) == (kind, day)


def test_keys_that_keep_failing(spark):
    answer = lambda **keys: json.dumps({"saveResultList": [{"taxIdCode": k, "success": v} for k, v in keys.items()]})
    day = lambda n: T0 + dt.timedelta(days=n)
    deliveries = [(1, "a", 7, day(0), 200, answer(A=False, B=True)), (2, "b", 7, day(1), 200, answer(A=True, B=False)),
                  (3, "c", 7, day(2), 500, answer(B=True)), (4, "d", 7, day(3), None, None), (5, "e", 8, day(4), 200, answer(B=True))]
    rows = [(1, "A"), (1, "B"), (1, None), (2, "A"), (2, "B"), (2, None), (2, ""), (3, "B"), (3, "B"), (5, "B"), (5, "C"), (9, "Z")]
    found = sync_failures(
        spark.createDataFrame(deliveries, "id long, execution_id string, company_id long, sent_at timestamp, status_code int, body string"),
        spark.createDataFrame(rows, "delivery_id long, fiscal_code string")).collect()
    assert {tuple(row) for row in found} == {
        (7, "B", 2, day(1), day(2), 1, 2), (7, None, 2, day(0), day(1), 0, 1), (7, "", 1, day(1), day(1), 0, 1),
        (8, "C", 1, day(4), day(4), 0, 1)}
