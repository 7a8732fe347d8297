"""Surveillance, recovery and link checks on small tables; all people, codes and answers are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from fitrelay import jobs
from fitrelay.operators.changes import changeset
from fitrelay.operators.periods import uncovered_periods
from fitrelay.plans.recovery import acknowledged_hashes, departed_employees, save_recovered
from fitrelay.schemas import SOURCE_SCHEMAS
from fitrelay.sources.snapshots import SnapshotStore
from fitrelay.sources.tables import SourceTables

DAY = dt.date
T0 = dt.datetime(2026, 1, 1, 4)
DELIVERIES = "id long, execution_id string, company_id long, sent_at timestamp, received_at timestamp, status_code int, body string"
ROWS = "id long, delivery_id long, position int, patient_id long, fiscal_code string, row_hash string"


def extract(spark, root: str, **tables: list[dict]) -> str:
    """A source folder with the given rows; columns left out are NULL, other tables empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [tuple(row.get(column) for column in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def exam(number: int, contract: int, month: int = 1, **changes) -> dict:
    return dict(id=number, assumption_id=contract, user_id=1, no_show=0, start_date=dt.datetime(2024, month, 1, 9), result="Idoneo",
                release_date=DAY(2024, month, 2), expiration_date="2024-12-31", status=1) | changes


def test_uncovered_periods_equal_a_count_of_days(spark):
    pick, start = random.Random(3), DAY(2024, 2, 20)

    def periods(count: int) -> list[tuple]:
        return [(key, start + dt.timedelta(first), start + dt.timedelta(first + pick.randrange(-2, 9)))
                for key in ("a", "b", None) for first in (pick.randrange(60) for _ in range(count))]

    needed, covering = periods(9), periods(5) + [("c", start, start)]
    expected = set()
    for key in ("a", "b", None):
        days = [{first + dt.timedelta(at) for who, first, last in rows if who == key for at in range((last - first).days + 1)}
                for rows in (needed, covering)]
        left = sorted(days[0] - days[1])
        firsts = [day for day in left if day - dt.timedelta(1) not in left]
        lasts = [day for day in left if day + dt.timedelta(1) not in left]
        expected |= {(key, *pair) for pair in zip(firsts, lasts)}
    schema = "who string, first date, last date"
    odd = [("a", None, start), ("a", start, None)]
    found = uncovered_periods(spark.createDataFrame(needed + odd, schema), spark.createDataFrame(covering + odd, schema), ["who"])
    assert {tuple(row) for row in found.collect()} == expected and len(expected) > 6
    empty = spark.createDataFrame([], schema)
    assert uncovered_periods(empty, empty, ["who"]).count() == 0


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory):
    """One company with an employee for every reason to be missing, and one without offices."""
    reasons = ["reported", "no_exam", "deleted", "no_show", "no_result", "unreleased", "ended_contract", "mixed"]
    contracts = [dict(id=at, office_id=1, patient_id=at, duty_id=1, start_date=DAY(2020, 1, at + 1)) for at in range(len(reasons))]
    contracts.append(dict(id=20, office_id=1, patient_id=6, duty_id=1, start_date=DAY(2019, 1, 1), end_date=DAY(2024, 6, 1)))
    return extract(
        spark, str(tmp_path_factory.mktemp("clinic") / "t"), companies=[dict(id=7, business_name="Acme"), dict(id=8, business_name="Idle")],
        offices=[dict(id=1, company_id=7, name="Main"), dict(id=2, company_id=99, name="Unknown")], duties=[dict(id=1, description="Welder")],
        patients=[dict(id=at, name=reason, surname="Doe", gender="FM"[at % 2], fiscal_code=f" k{at // 2}") for at, reason in enumerate(reasons)],
        risks=[dict(id=1, description="Noise"), dict(id=2, description="noïse ")],
        duty_has_risk=[dict(id=1, duty_id=1, risk_id=1), dict(id=2, duty_id=1, risk_id=2), dict(id=3, duty_id=5, risk_id=1)],
        assumptions=contracts + [dict(id=30, office_id=2, patient_id=0, start_date=DAY(2020, 1, 1))],
        examinations=[
            exam(1, 0), exam(2, 2, deleted_at=T0), exam(3, 3, no_show=1), exam(4, 4, result=""), exam(5, 5, release_date=None),
            exam(6, 6), exam(7, 20, 3, result="Non idoneo"), exam(8, 7, deleted_at=T0), exam(9, 7, no_show=1), exam(10, 7, result=None),
            exam(11, 0, 4, no_show=1), exam(12, 500, 5)])


def test_each_reason_to_be_missing(spark, clinic):
    found = {row.patient_id: (row.reason, row.exams, row.active_since) for row in jobs.missing_from_report_job(spark, clinic).collect()}
    reasons = {1: ("no_exam", 0), 2: ("deleted", 1), 3: ("no_show", 1), 4: ("no_result", 1), 5: ("unreleased", 1), 6: ("ended_contract", 2),
               7: ("no_result", 3)}
    assert found == {at: (*reason, DAY(2020, 1, at + 1)) for at, reason in reasons.items()}


def test_yearly_figures_count_everyone_once(spark, clinic):
    found = {row.risk: tuple(row)[3:] for row in jobs.yearly_health_summary_job(spark, clinic).collect()}
    # Patients 0 and 6 (the later visit of 6 counts); both spellings are one risk.
    assert found == {None: (2, 2, 0, 1, 0, 1), "noise": (2, 2, 0, 1, 0, 1)}


def test_duplicate_people(spark, clinic):
    found = {row.patient_id: tuple(row)[1:] for row in jobs.duplicate_people_job(spark, clinic).collect()}
    assert found[1] == (0, 2, False, True) and found[0] == (0, 2, False, False) and found[2] == (2, 2, False, False)


def test_orphans_are_counted_and_set_aside(spark, clinic, scratch):
    found = {(row.child_table, row.child_column): tuple(row)[3:] for row in jobs.source_integrity_job(spark, clinic, scratch).collect()}
    assert len(found) == 13
    assert found["examinations", "assumption_id"] == (12, 0, 1) and found["examinations", "user_id"] == (12, 0, 12)
    assert found["offices", "company_id"] == (2, 0, 1) and found["patients", "company_id"] == (8, 8, 0)
    assert found["duty_has_risk", "duty_id"] == (3, 0, 1) and found["examination_details", "test_id"] == (0, 0, 0)
    aside = spark.read.parquet(f"{scratch}/*/quarantine_orphans").where("child_column <> 'user_id'").collect()
    assert {tuple(row) for row in aside} == {("examinations", "assumption_id", 12), ("offices", "company_id", 2), ("duty_has_risk", "duty_id", 3)}


def answer(**outcomes) -> str:
    return json.dumps({"saveResultList": [{"taxIdCode": key, "success": value} for key, value in outcomes.items()]})


def test_recovered_rows_are_not_sent_again(spark, scratch):
    def run(number: int, company: int, status: int | None, body: str | None) -> tuple:
        return number, f"e{number}", company, T0 + dt.timedelta(days=number // 2), T0, status, body

    deliveries = spark.createDataFrame([
        run(1, 1, 500, answer(A=True)), run(2, 1, 200, answer(A=False, B="true")), run(3, 1, 200, answer(A=True)),
        run(4, 1, 200, answer(A=True)), run(5, 2, None, None)], DELIVERIES)
    sent = [(1, "A", "h1"), (2, "A", "h1"), (2, "B", "h2"), (3, "A", "h1"), (4, "A", "h1"), (4, "a", "h3"), (5, "A", "h1"), (9, "A", "h9"), (3, None, "h4")]
    rows = spark.createDataFrame([(at, delivery, 1, at, code, found) for at, (delivery, code, found) in enumerate(sent)], ROWS)
    found = acknowledged_hashes(deliveries, rows)
    assert {(row.company_id, row.row_hash): (row.first_sent_at, row.acknowledged_at, row.attempts) for row in found.collect()} == {
        (1, "h1"): (T0, T0 + dt.timedelta(days=1), 3), (1, "h2"): (T0 + dt.timedelta(days=1),) * 2 + (1,)}
    store = SnapshotStore(spark, scratch)
    save_recovered(store, found, "recovered")
    report = spark.createDataFrame([("h1",), ("h2",), ("h3",)], "_hash string")
    assert [row[0] for row in changeset(report, store.read("recovered")).collect()] == ["h3"]


def test_a_code_that_someone_else_carries_has_not_departed(spark, clinic):
    codes = {" k0": True, "k0": True, "gone": True, " k1": True, "never": False}
    deliveries = spark.createDataFrame([(1, "e1", 7, T0, T0, 200, answer(**codes)), (2, "e2", 99, T0, T0, 200, answer(**codes))], DELIVERIES)
    rows = spark.createDataFrame([(at, delivery, 1, 1, code, "h") for delivery in (1, 2) for at, code in enumerate([*codes, "", None])], ROWS)
    found = {(row.company_id, row.fiscal_code) for row in departed_employees(SourceTables(spark, clinic), deliveries, rows).collect()}
    # Patient 0 is in the report of company 7 with code " k0"; company 99 is unknown.
    assert found == {(7, "k0"), (7, "gone"), (7, " k1"), (99, " k0"), (99, "k0"), (99, "gone"), (99, " k1")}


def test_source_scan_fails_on_values_without_their_declared_type(spark, tmp_path):
    root = extract(spark, str(tmp_path / "good"), users=[dict(id=1), dict(id=2)])
    counts = {row.table_name: row.rows for row in jobs.source_scan_job(spark, root).collect()}
    assert counts["users"] == 2 and len(counts) == 11
    text = spark.read.parquet(f"{root}/users.parquet").selectExpr("CAST(id AS string) id", "* EXCEPT (id)")
    for name, users in {"numbers": text, "words": text.selectExpr("concat('u', id) id", "* EXCEPT (id)")}.items():
        other = str(tmp_path / name)
        for table in SOURCE_SCHEMAS:
            (users if table == "users" else spark.read.parquet(f"{root}/{table}.parquet")).write.parquet(f"{other}/{table}.parquet")
    assert jobs.source_scan_job(spark, str(tmp_path / "numbers")).where("table_name = 'users'").first().rows == 2
    with pytest.raises(Exception, match="2 values of table users"):
        jobs.source_scan_job(spark, str(tmp_path / "words")).collect()
