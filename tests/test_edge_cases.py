"""Report semantics on small hand-built tables (all names and keys are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from fitrelay import jobs
from fitrelay.schemas import SOURCE_SCHEMAS

D = dt.datetime
COMPANY = 189


def _rows(table: str, rows: list[dict]):
    names = [f.name for f in SOURCE_SCHEMAS[table].fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def _exam(i, contract, start, **kw):
    base = dict(id=i, assumption_id=contract, user_id=1, description="Visit", status=1, no_show=0,
                start_date=start, result="Idoneo", release_date=dt.date(2024, 1, 1),
                expiration_date="2026-01-01", transmission_date="2024-02-01",
                result_file_date="2024-02-02", prescription_to_company=None)
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    data = {
        "companies": [dict(id=COMPANY, business_name="Acme"), dict(id=7, business_name="Other")],
        "offices": [dict(id=1, company_id=COMPANY, name="Main"), dict(id=2, company_id=7, name="Far")],
        "users": [dict(id=1, name="Ada", surname="Doc ")],
        "patients": [
            dict(id=10, name="A", surname="Zeta", fiscal_code="K10"),
            dict(id=11, name="B", surname="àlfa", fiscal_code="K11", deleted_at=D(2020, 1, 1)),
            dict(id=12, name="C", surname="Alfa", fiscal_code=None),
            dict(id=13, name="D", surname="Beta", fiscal_code="K13"),
            dict(id=14, name="E", surname="Gamma", fiscal_code="K14"),
        ],
        "duties": [dict(id=100, description="Welder", base_periodicity=12),
                   dict(id=101, description="Clerk", base_periodicity=None)],
        "risks": [dict(id=1, description="b"), dict(id=2, description="A"),
                  dict(id=3, description="a"), dict(id=4, description="à", deleted_at=D(2020, 1, 1)),
                  dict(id=5, description="Z")],
        "duty_has_risk": [dict(id=i, duty_id=100, risk_id=r)
                          for i, r in enumerate([1, 2, 3, 4, 5, 5, 99])],
        "tests": [dict(id=i, description=f"T{i}") for i in (100, 101, 109, 110, 113)],
        "assumptions": [
            # patient 10: latest exam on an ended contract, older one on an active one
            dict(id=1, office_id=1, patient_id=10, duty_id=100, end_date=dt.date(2024, 6, 1)),
            dict(id=2, office_id=1, patient_id=10, duty_id=100),
            # patient 11: active, duty with risks, alias empty string wins
            dict(id=3, office_id=1, patient_id=11, duty_id=100, duty_alias=""),
            # patient 12: active, no duty; earlier history at another company
            dict(id=4, office_id=1, patient_id=12),
            dict(id=5, office_id=2, patient_id=12, end_date=dt.date(2020, 1, 1)),
            # patient 13: two eligible exams at the same instant
            dict(id=6, office_id=1, patient_id=13, duty_id=101),
            # patient 14: only other exam at the same time, and a no-show earlier
            dict(id=7, office_id=1, patient_id=14),
        ],
        "examinations": [
            _exam(1, 2, D(2024, 1, 1, 9)),
            _exam(2, 1, D(2024, 3, 1, 9)),
            _exam(3, 3, D(2024, 1, 1, 9), expiration_date="0000-00-00",
                  result_file_date="", prescription_to_company="  "),
            _exam(4, 3, D(2023, 1, 1, 9), expiration_date="2025-05-05", deleted_at=D(2023, 2, 1)),
            _exam(5, 4, D(2024, 1, 1, 9), expiration_date=None, transmission_date="0000-00-00 00:00:00",
                  result_file_date="junk"),
            _exam(6, 5, D(2019, 6, 1, 9), expiration_date="2020-06-01", result=None,
                  transmission_date="2019-07-01"),
            _exam(7, 6, D(2024, 5, 5, 10), result="Non idoneo"),
            _exam(8, 6, D(2024, 5, 5, 10), result="Idoneo"),
            _exam(9, 7, D(2024, 7, 15, 10), expiration_date=None),
            _exam(10, 7, D(2024, 7, 15, 10), expiration_date="2030-01-01", result=""),
            _exam(11, 7, D(2024, 1, 15, 10), expiration_date="2029-01-01", no_show=1),
        ],
        "examination_details": [
            dict(id=i, examination_id=3, test_id=t) for i, t in enumerate([100, 101, 109, 110, 113, 110])
        ] + [dict(id=50, examination_id=8, test_id=101),
             dict(id=51, examination_id=8, test_id=100, deleted_at=D(2024, 5, 6))],
    }
    for name, rows in data.items():
        spark.createDataFrame(_rows(name, rows), SOURCE_SCHEMAS[name]).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def report(spark, tables):
    return {r.patient_id: r for r in jobs.fitness_report_job(spark, tables).collect()}


def test_latest_exam_on_ended_contract_drops_employee(report):
    assert 10 not in report


def test_tie_on_start_goes_to_higher_id(report):
    assert report[13].result == "Idoneo"


def test_backfill_uses_deleted_exam_and_other_company(report):
    assert report[11].expiration_date == dt.date(2025, 5, 5)
    assert report[12].expiration_date == dt.date(2020, 6, 1)
    assert report[12].transmission_to_worker == dt.date(2019, 7, 1)
    assert report[12].transmission_to_employer == report[12].transmission_to_worker


def test_same_instant_and_no_show_never_backfill(report):
    assert report[14].expiration_date is None


def test_soft_deleted_patient_and_risk_still_appear(report):
    assert report[11].risk_factors == "A, b, Z"
    assert report[11].mansione == ""


def test_judgement_text_rules(report):
    assert report[11].judgement_date == ""
    assert report[12].judgement_date == "junk"


def test_basic_tests_are_not_listed(report):
    assert report[11].integrative_tests == "T100, T110"
    assert report[13].integrative_tests is None


def test_lookups_and_positions(report):
    assert report[11].medico_competente == "Ada Doc "
    assert report[11].company_name == "Acme" and report[11].office_location == "Main"
    order = sorted(report.values(), key=lambda r: r.position)
    assert [r.patient_id for r in order] == [11, 12, 13, 14]
    assert report[11].last_visit_date == D(2024, 1, 1, 10)
    assert report[14].last_visit_date == D(2024, 7, 15, 12)


def test_payload_fields(spark, tables):
    rows = {r.patient_id: r for r in jobs.payload_mapping_job(spark, tables).collect()}
    assert rows[11].prescriptionsLimitations == "-"
    assert rows[11].judgementDate is None and rows[12].judgementDate is None
    assert rows[14].lastVisitDateTime == "2024-07-15T10:00:00.000Z"
    assert rows[11].lastVisitDateTime == "2024-01-01T08:00:00.000Z"


def test_unsendable_rows(spark, tables):
    rows = {r.patient_id: r.reason for r in jobs.unsendable_rows_job(spark, tables).collect()}
    assert rows == {12: "null_key"}
