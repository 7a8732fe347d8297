"""The occupational-health fitness report and its building blocks.

For one company the report has one row per active employee describing the
employee's latest valid examination: who they are, their job role and its
risks, the tests done, the fitness judgement and its dates (missing dates are
taken from earlier examinations), the doctor, the company and the site.

Plan outline (``fitness_report``):

1. tenant offices -> contracts at those offices -> eligible exams on them;
2. latest eligible exam per patient (map-side-combined ``max(struct)``),
   dropped when its contract has ended;
3. per-duty risk lists and per-exam test lists, each aggregated *before* it is
   joined, so the risk-by-test fan-out of a naive join never exists;
4. dates missing on the chosen exam come from the patient's latest strictly
   earlier attended exam that has them (any company, any state);
5. lookups (patient, duty, doctor, company) and the collated position.

Catalogue tables whose size does not grow with the data (companies, users,
tests, risks) are broadcast; everything else is left to the planner and to
adaptive execution, which broadcasts small join sides from measured sizes.
"""

from __future__ import annotations

import math
import numbers
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.functions.dates import is_missing_date, text_to_date, utc_to_zone
from fitrelay.functions.text import coalesce_override, concat_name, fold
from fitrelay.operators.asof import AsofValue, asof_for_single_targets, asof_latest_before
from fitrelay.operators.latest import latest_per_key
from fitrelay.operators.listagg import distinct_list_agg
from fitrelay.operators.positions import add_positions
from fitrelay.schemas import REPORT_COLUMNS
from fitrelay.session import cut_lineage
from fitrelay.sources.tables import SourceTables

DEFAULT_COMPANY_ID = 189

# Test ids of the basic visit, which the report does not list as extra tests.
BASIC_VISIT_TEST_IDS = [101, 102, 103, 104, 105, 106, 107, 108, 109, 113]

# The three examination dates that are backfilled, with their presence rule.
BACKFILLED_DATES = ["expiration_date", "transmission_date", "result_file_date"]


def checked_company_id(company_id) -> int | float:
    """The company id as a number; NULL, NaN, infinities and text are errors.

    A fraction is a finite number that no company has.
    """
    if isinstance(company_id, bool) or not isinstance(company_id, (numbers.Real, Decimal)):
        raise ValueError(f"company id must be a finite number, got {company_id!r}")
    if not math.isfinite(float(company_id)):
        raise ValueError(f"company id must be a finite number, got {company_id!r}")
    return int(company_id) if company_id == int(company_id) else float(company_id)


# --------------------------------------------------------------------------
# Filters
# --------------------------------------------------------------------------

def tenant_offices(offices: DataFrame, company_id) -> DataFrame:
    """One company's offices, soft-deleted ones included."""
    cid = checked_company_id(company_id)
    return offices.where(F.col("company_id") == F.lit(cid)).select(
        F.col("id").alias("office_id"), "company_id", "name")


def eligibility() -> Column:
    """Not deleted, attended, with a non-empty result, and released."""
    return (F.col("deleted_at").isNull() & (F.col("no_show") == 0) & F.col("result").isNotNull()
            & (F.col("result") != "") & F.col("release_date").isNotNull())


def eligible_exams(exams: DataFrame) -> DataFrame:
    """Examinations that count for the report (no company filter)."""
    return exams.where(eligibility()).select(
        F.col("id").alias("examination_id"), "assumption_id", "start_date", "result")


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------

def inner_join_chain(t: SourceTables) -> DataFrame:
    """Exams attached to contract, office and patient; exams missing a link drop out."""
    e = t.examinations.select(F.col("id").alias("examination_id"), "assumption_id")
    a = t.assumptions.select(F.col("id").alias("assumption_id"), "patient_id", "office_id")
    o = t.offices.select(F.col("id").alias("office_id"), "company_id")
    p = t.patients.select(F.col("id").alias("patient_id"))
    # Contracts get their links first, so the far larger exams are joined once.
    linked = a.join(o, "office_id").join(p, "patient_id")
    return (e.join(linked, "assumption_id")
            .select("examination_id", "assumption_id", "patient_id", "office_id", "company_id"))


def lookup_enrich(t: SourceTables) -> DataFrame:
    """Optional many-to-one lookups of every exam: duty, doctor, office and company."""
    e = t.examinations.select(F.col("id").alias("examination_id"), "assumption_id", "user_id")
    a = t.assumptions.select(F.col("id").alias("assumption_id"), "duty_id", "office_id")
    d = t.duties.select(F.col("id").alias("duty_id"), F.col("description").alias("duty_description"),
                        "base_periodicity")
    u = t.bounded_broadcast("users", t.users.select(
        F.col("id").alias("user_id"), F.col("name").alias("doctor_name"),
        F.col("surname").alias("doctor_surname")))
    o = t.offices.select(F.col("id").alias("office_id"), F.col("name").alias("office_name"),
                         "company_id")
    c = t.bounded_broadcast("companies", t.companies.select(
        F.col("id").alias("company_id"), F.col("business_name").alias("company_name")))
    # Contracts get their labels first, so the far larger exams are joined once.
    labelled = (a.join(d, "duty_id", "left").join(o, "office_id", "left")
                .join(c, "company_id", "left"))
    return (e.join(labelled, "assumption_id", "left").join(u, "user_id", "left")
            .select("examination_id", "duty_description", "base_periodicity", "doctor_name",
                    "doctor_surname", "office_name", "company_name"))


def duty_risk_lists(t: SourceTables) -> DataFrame:
    """Per duty id present in the bridge: its linked risk labels as one list.

    Repeated (duty, risk) pairs count once and links to missing risks are
    ignored (inner join to the risk catalogue, which is broadcast).
    """
    r = t.bounded_broadcast("risks", t.risks.select(
        F.col("id").alias("risk_id"), F.col("description"),
        fold("description").alias("label_fold")))
    bridge = t.duty_has_risk.select("duty_id", "risk_id").join(r, "risk_id", "inner")
    return distinct_list_agg(bridge, ["duty_id"], "description", "risk_factors",
                             fold_col="label_fold")


def bridge_join(t: SourceTables) -> DataFrame:
    """One row per duty with its risk list; duties without risks get NULL."""
    duties = t.duties.select(F.col("id").alias("duty_id"))
    return duties.join(duty_risk_lists(t), "duty_id", "left").select("duty_id", "risk_factors")


def exam_test_lists(t: SourceTables, exam_ids: DataFrame | None = None,
                    broadcast_ids: bool = False) -> DataFrame:
    """Per exam with remaining tests: the list of tests actually done.

    Deleted details and basic-visit tests are ignored.  When ``exam_ids`` (a
    one-column ``examination_id`` frame) is given, only those exams are
    aggregated; the semi join lets the largest table be cut down before its
    shuffle.  With ``broadcast_ids`` (the caller checked the id list is
    small) the semi join happens where the details are read, so even an exam
    holding a large share of all details is spread over many tasks.
    """
    details = t.examination_details.where(
        F.col("deleted_at").isNull() & ~F.col("test_id").isin(*BASIC_VISIT_TEST_IDS)
    ).select("examination_id", "test_id")
    if exam_ids is not None:
        ids = F.broadcast(exam_ids) if broadcast_ids else exam_ids
        details = details.join(ids, "examination_id", "left_semi")
    tests = t.bounded_broadcast("tests", t.tests.select(
        F.col("id").alias("test_id"), "description", fold("description").alias("label_fold")))
    return distinct_list_agg(details.join(tests, "test_id", "inner"), ["examination_id"],
                             "description", "integrative_tests", fold_col="label_fold")


def filtered_left_join(t: SourceTables) -> DataFrame:
    """Every exam with its list of extra tests; NULL when none remains."""
    exams = t.examinations.select(F.col("id").alias("examination_id"))
    return exams.join(exam_test_lists(t), "examination_id", "left").select(
        "examination_id", "integrative_tests")


def coalesce_override_lookup(t: SourceTables) -> DataFrame:
    """Per contract: the duty alias if set (even empty), else the duty label."""
    a = t.assumptions.select(F.col("id").alias("assumption_id"), "duty_id", "duty_alias")
    d = t.duties.select(F.col("id").alias("duty_id"), "description")
    return a.join(d, "duty_id", "left").select(
        "assumption_id", coalesce_override("duty_alias", "description").alias("mansione"))


# --------------------------------------------------------------------------
# Latest exam per patient
# --------------------------------------------------------------------------

# Largest number of contracts that are broadcast.
BROADCAST_MAX_CONTRACTS = 4_000_000

_DETAIL_COLS = ["user_id", "description", "result", "prescription_to_company", *BACKFILLED_DATES]


def _contracts(t: SourceTables) -> DataFrame:
    return t.assumptions.select(
        F.col("id").alias("assumption_id"), "office_id", "patient_id", "duty_id", "duty_alias",
        F.col("end_date").alias("contract_end"))


def _candidate_exams(t: SourceTables, contracts: DataFrame) -> DataFrame:
    """Ids and times of eligible exams, with the fields of their contract."""
    exams = t.examinations.where(eligibility()).select("id", "assumption_id", "start_date")
    return exams.join(contracts, "assumption_id", "inner")


def tenant_candidate_exams(t: SourceTables, company_id) -> DataFrame:
    """Eligible exams on contracts at the company's offices, with contract fields.

    The company's contracts are counted and, if few enough, broadcast: other
    companies' exams are then dropped where they are read.
    """
    offices = tenant_offices(t.offices, company_id).select("office_id")
    contracts = _contracts(t).join(offices, "office_id", "left_semi")
    if contracts.count() <= BROADCAST_MAX_CONTRACTS:
        contracts = F.broadcast(contracts)
    return _candidate_exams(t, contracts)


def all_tenant_candidate_exams(t: SourceTables) -> DataFrame:
    """Eligible exams with contract fields and the company of the contract's office.

    Only offices of companies present in the company table count.
    """
    companies = t.companies.select(F.col("id").alias("company_id"))
    offices = t.offices.select(F.col("id").alias("office_id"), "company_id").join(
        companies, "company_id", "left_semi")
    return _candidate_exams(t, _contracts(t).join(offices, "office_id", "inner"))


def latest_exam_per_patient(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Latest candidate exam per key: latest start_date, then the higher exam id."""
    return latest_per_key(candidates, keys, ["start_date", "id"])


def _with_details(t: SourceTables, chosen: DataFrame, broadcast_chosen: bool,
                  columns: list[str] = _DETAIL_COLS) -> DataFrame:
    """Add ``columns`` (doctor, texts and dates) to chosen exams; no other exam's texts leave the scan.

    Of an exam stored more than once, the greatest values count.
    """
    exams = t.examinations.where(eligibility()).select(
        "id", "assumption_id", F.struct("start_date", *columns).alias("_details"))
    found = (exams.join(F.broadcast(chosen) if broadcast_chosen else chosen, ["id", "assumption_id"])
             .groupBy(*chosen.columns).agg(F.max("_details").alias("_details")))
    return found.select(*chosen.columns, *[F.col("_details")[c].alias(c) for c in columns])


def latest_per_key_report(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """Each patient's latest eligible exam at the company, active contract or not."""
    chosen = latest_exam_per_patient(tenant_candidate_exams(t, company_id), ["patient_id"])
    return chosen.select("patient_id", F.col("id").alias("examination_id"), "start_date",
                         F.col("contract_end").isNull().alias("contract_active"))


def latest_valid_exam(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """Each active employee's latest eligible exam at the company (minimum report slice)."""
    chosen = latest_exam_per_patient(tenant_candidate_exams(t, company_id), ["patient_id"])
    return chosen.where(F.col("contract_end").isNull()).select(
        "patient_id", F.col("id").alias("examination_id"), "assumption_id", "office_id",
        "start_date")


def active_employment(t: SourceTables) -> DataFrame:
    """Latest eligible exam per patient over all companies, kept only on an active contract."""
    contracts = t.assumptions.select(
        F.col("id").alias("assumption_id"), "patient_id", F.col("end_date").alias("contract_end"))
    exams = t.examinations.where(eligibility()).select("id", "assumption_id", "start_date")
    chosen = latest_exam_per_patient(exams.join(contracts, "assumption_id"), ["patient_id"])
    return chosen.where(F.col("contract_end").isNull()).select(
        "patient_id", F.col("id").alias("examination_id"), "assumption_id")


# --------------------------------------------------------------------------
# Backfill
# --------------------------------------------------------------------------

def backfill_history(t: SourceTables, patients: DataFrame | None = None,
                     dates: list[str] = BACKFILLED_DATES) -> DataFrame:
    """Attended exams of every company and state, with their patient.

    With ``patients`` (a checked-small frame of ``patient_id``), only those
    patients' contracts are kept; when their counted number allows, they are
    broadcast, so the exams are matched where they are read and the
    examinations table is never shuffled.
    """
    contracts = t.assumptions.select(F.col("id").alias("assumption_id"), "patient_id")
    if patients is not None:
        contracts = contracts.join(
            F.broadcast(patients.select("patient_id")), "patient_id", "left_semi")
        # Two narrow columns re-scanned for the broadcast: cheaper than a written copy.
        if contracts.count() <= BROADCAST_MAX_CONTRACTS:
            contracts = F.broadcast(contracts)
    exams = t.examinations.where(F.col("no_show") == 0).select(
        "id", "assumption_id", "start_date", *dates)
    return exams.join(contracts, "assumption_id", "inner")


def _backfill_values(dates: list[str] = BACKFILLED_DATES) -> list[AsofValue]:
    return [AsofValue(c, F.col(c), ~is_missing_date(c)) for c in dates]


def exam_backfill(t: SourceTables, dates: list[str] = BACKFILLED_DATES, only: Column | None = None) -> DataFrame:
    """For every exam, each of ``dates``: its own value or the latest earlier one.

    Returns examination_id, patient_id, office_id, start_date, whether the exam is
    ``eligible`` for the report, and per date column the chosen text plus
    ``<col>_source`` (the exam id that supplied a backfilled value).  An exam whose
    contract is missing from the extract keeps its own dates.  ``only`` limits the exams
    returned, not those that dates are taken from.

    Exams meet their contracts once; the few columns needed are written and serve both
    as the exams to fill and as their history.
    """
    contracts = t.assumptions.select(F.col("id").alias("assumption_id"), "patient_id", "office_id")
    linked = cut_lineage(t.examinations.select(
        F.col("id").alias("examination_id"), "assumption_id", "start_date", "no_show",
        F.coalesce(eligibility(), F.lit(False)).alias("eligible"), *dates).join(contracts, "assumption_id", "left"), "exam_dates")
    exams = linked if only is None else linked.where(only)
    missing = F.array_contains(F.array(*map(is_missing_date, dates)), True)
    found = asof_latest_before(
        linked.where("no_show = 0 AND patient_id IS NOT NULL"),
        exams.where(missing & F.col("patient_id").isNotNull()).select("patient_id", F.col("start_date").alias("target_time")),
        "patient_id", "start_date", "examination_id", _backfill_values(dates))
    joined = exams.join(found.withColumnsRenamed({"patient_id": "found_patient"} | {c: f"found_{c}" for c in dates}),
                        (F.col("patient_id") == F.col("found_patient")) & (F.col("start_date") == F.col("target_time")), "left")
    filled = [column for c in dates for column in (
        F.when(is_missing_date(c), F.col(f"found_{c}.v")).otherwise(F.col(c)).alias(c),
        F.when(is_missing_date(c), F.col(f"found_{c}.id")).alias(f"{c}_source"))]
    return joined.select("examination_id", "patient_id", "office_id", "start_date", "eligible", *filled)


# Largest number of chosen exams (one per employee) whose keys are broadcast.
BROADCAST_MAX_TARGETS = 2_000_000


def _fits_broadcast(checkpointed: DataFrame) -> bool:
    """Whether a checkpointed per-employee frame is small enough to broadcast its keys.

    Counting a checkpointed frame re-reads its stored rows only.
    """
    return checkpointed.count() <= BROADCAST_MAX_TARGETS


def _apply_backfill(chosen: DataFrame, found: DataFrame, join_cols: list[str],
                    dates: list[str] = BACKFILLED_DATES) -> DataFrame:
    """Replace missing dates of ``chosen`` with the found (t, id, v) structs."""
    found = found.select(*join_cols, *[F.col(c).alias(f"_found_{c}") for c in dates])
    joined = chosen.join(found, join_cols, "left")
    out = []
    for c in chosen.columns:
        if c in dates:
            missing = is_missing_date(F.col(c))
            out.append(F.when(missing, F.col(f"_found_{c}.v")).otherwise(F.col(c)).alias(c))
            out.append(F.when(missing, F.col(f"_found_{c}.id")).alias(f"{c}_source"))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# --------------------------------------------------------------------------
# Report
# --------------------------------------------------------------------------

def _report_columns(t: SourceTables, chosen: DataFrame, exam_ids: DataFrame | None = None,
                    broadcast_ids: bool = False) -> DataFrame:
    """Attach lookups and lists to chosen exams and project the report columns.

    ``exam_ids`` (default: the ids of ``chosen``) limits which exams' test
    lists are built; pass the ids of an already written frame so they are
    not recomputed.
    """
    patients = t.patients.select(F.col("id").alias("patient_id"), "surname", "name", "fiscal_code")
    duties = t.duties.select(F.col("id").alias("duty_id"), F.col("description").alias("duty_label"),
                             "base_periodicity")
    duty_info = duties.join(duty_risk_lists(t), "duty_id", "left")
    users = t.bounded_broadcast("users", t.users.select(
        F.col("id").alias("user_id"), F.col("name").alias("u_name"),
        F.col("surname").alias("u_surname")))
    offices = t.offices.select(F.col("id").alias("office_id"), F.col("name").alias("office_name"),
                               F.col("company_id").alias("office_company"))
    companies = t.bounded_broadcast("companies", t.companies.select(
        F.col("id").alias("office_company"), "business_name"))
    if exam_ids is None:
        exam_ids = chosen.select(F.col("id").alias("examination_id"))
    tests = exam_test_lists(t, exam_ids, broadcast_ids=broadcast_ids)

    r = (chosen.join(patients, "patient_id", "inner")
         .join(duty_info, "duty_id", "left")
         .join(users, "user_id", "left")
         .join(offices, "office_id", "left")
         .join(companies, "office_company", "left")
         .join(tests, chosen["id"] == tests["examination_id"], "left"))
    null_text = F.lit(None).cast("string")
    return r.select(
        *[c for c in ("company_id",) if c in chosen.columns],
        "patient_id",
        F.col("surname").alias("last_name"),
        F.col("name").alias("first_name"),
        "fiscal_code",
        coalesce_override("duty_alias", "duty_label").alias("mansione"),
        F.col("description").alias("tipologia"),
        "base_periodicity",
        "risk_factors",
        "integrative_tests",
        "result",
        F.col("prescription_to_company").alias("prescriptions"),
        utc_to_zone("start_date").alias("last_visit_date"),
        text_to_date("expiration_date").alias("expiration_date"),
        null_text.alias("immuno_judgement"),
        null_text.alias("immuno_expiration"),
        concat_name("u_name", "u_surname").alias("medico_competente"),
        text_to_date("transmission_date").alias("transmission_to_worker"),
        text_to_date("transmission_date").alias("transmission_to_employer"),
        F.col("result_file_date").alias("judgement_date"),
        F.col("business_name").alias("company_name"),
        F.col("office_name").alias("office_location"),
    )


def _chosen_and_filled(t: SourceTables, company_id, columns: list[str] = _DETAIL_COLS
                       ) -> tuple[DataFrame, DataFrame, bool]:
    """(written chosen exams, the same with ``columns`` and dates backfilled, whether their keys fit a broadcast)."""
    dates = [c for c in columns if c in BACKFILLED_DATES]
    chosen = latest_exam_per_patient(tenant_candidate_exams(t, company_id), ["patient_id"])
    # One row per active employee, read by the backfill, its result and the
    # test lists: written once.
    chosen = cut_lineage(chosen.where(F.col("contract_end").isNull()))
    fits = _fits_broadcast(chosen)
    targets = chosen.select("patient_id", F.col("start_date").alias("target_time"))
    history = backfill_history(t, chosen if fits else None, dates)
    found = asof_for_single_targets(
        history, targets, "patient_id", "start_date", "id", _backfill_values(dates),
        broadcast_targets=fits)
    return chosen, _apply_backfill(_with_details(t, chosen, fits, columns), found, ["patient_id"], dates), fits


def chosen_exams(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """Latest eligible exam per active employee of the company, dates backfilled.

    Backfill sources are recorded in ``<date>_source`` columns.
    """
    return _chosen_and_filled(t, company_id)[1]


def report_order(last_name: str = "last_name", tiebreak: str = "patient_id") -> list[Column]:
    """Collated surname order, ties broken by patient id."""
    return [fold(last_name), F.col(tiebreak)]


def fitness_report(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """The fitness report of one company with its collated position.

    Columns: patient_id, position, then the twenty report columns.
    """
    chosen, filled, fits = _chosen_and_filled(t, company_id)
    body = _report_columns(t, filled, chosen.select(F.col("id").alias("examination_id")), fits)
    with_pos = add_positions(body, report_order())
    return with_pos.select("patient_id", "position", *[n for n, _ in REPORT_COLUMNS])


def fitness_report_all_tenants(t: SourceTables) -> DataFrame:
    """The fitness report of every company in one pass, positions per company.

    A patient appears under every company where their latest eligible exam
    (taken per company) lies on an active contract.
    """
    # Exams meet contracts once; the written columns serve both the choice and the backfill.
    companies = t.companies.select(F.col("id").alias("company_id"))
    offices = t.offices.select(F.col("id").alias("office_id"), "company_id").join(
        companies, "company_id", "left_semi")
    linked = cut_lineage(t.examinations.select(
        "id", "assumption_id", "start_date", "no_show", eligibility().alias("eligible"), *BACKFILLED_DATES)
        .where("eligible OR no_show = 0").join(_contracts(t), "assumption_id"), "exam_dates")
    candidates = linked.where("eligible").drop("no_show", "eligible", *BACKFILLED_DATES).join(offices, "office_id")
    chosen = latest_exam_per_patient(candidates, ["company_id", "patient_id"])
    chosen = cut_lineage(chosen.where(F.col("contract_end").isNull()))
    targets = chosen.select("patient_id", F.col("start_date").alias("target_time"))
    found = asof_latest_before(linked.where("no_show = 0"), targets, "patient_id", "start_date", "id",
                               _backfill_values())
    found = found.withColumnRenamed("target_time", "start_date")
    fits = _fits_broadcast(chosen)
    filled = _apply_backfill(_with_details(t, chosen, fits), found, ["patient_id", "start_date"])
    body = _report_columns(t, filled, chosen.select(F.col("id").alias("examination_id")), fits)
    with_pos = add_positions(body, [F.col("company_id"), fold("last_name"), F.col("patient_id")])
    # Rank within the company: subtract the company's first global position.
    first = with_pos.groupBy("company_id").agg(F.min("position").alias("_first"))
    out = with_pos.join(first, "company_id").withColumn(
        "position", (F.col("position") - F.col("_first") + 1).cast("int"))
    return out.select("company_id", "patient_id", "position", *[n for n, _ in REPORT_COLUMNS])


def report_projection(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """Plain report columns of each chosen exam, without lookups, lists or backfill.

    The transmission columns carry the exam's own date (NULL when missing).
    """
    chosen = latest_exam_per_patient(tenant_candidate_exams(t, company_id), ["patient_id"])
    chosen = cut_lineage(chosen.where(F.col("contract_end").isNull()))
    exams = _with_details(t, chosen, _fits_broadcast(chosen),
                          ["description", "result", "prescription_to_company", "transmission_date"])
    patients = t.patients.select(F.col("id").alias("patient_id"), "surname", "name", "fiscal_code")
    offices = t.offices.select(F.col("id").alias("office_id"), F.col("name").alias("office_name"),
                               F.col("company_id").alias("office_company"))
    companies = t.bounded_broadcast("companies", t.companies.select(
        F.col("id").alias("office_company"), "business_name"))
    r = (exams.join(patients, "patient_id")
         .join(offices, "office_id", "left").join(companies, "office_company", "left"))
    null_text = F.lit(None).cast("string")
    own_tx = text_to_date(F.col("transmission_date"))
    return r.select(
        "patient_id", F.col("surname").alias("last_name"), F.col("name").alias("first_name"),
        "fiscal_code", F.col("description").alias("tipologia"), "result",
        F.col("prescription_to_company").alias("prescriptions"),
        null_text.alias("immuno_judgement"), null_text.alias("immuno_expiration"),
        own_tx.alias("transmission_to_worker"), own_tx.alias("transmission_to_employer"),
        F.col("business_name").alias("company_name"), F.col("office_name").alias("office_location"))


def asof_backfill(t: SourceTables) -> DataFrame:
    """Every exam's three dates after backfill: two as dates, the judgement date as text."""
    filled = exam_backfill(t)
    return filled.select(
        "examination_id",
        text_to_date("expiration_date").alias("expiration_date"),
        text_to_date("transmission_date").alias("transmission_date"),
        "result_file_date")


def _people(t: SourceTables) -> DataFrame:
    return t.patients.select(F.col("id").alias("patient_id"), F.col("surname").alias("last_name"),
                             F.col("name").alias("first_name"), "fiscal_code")


def report_people(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """Names and business key of everyone in the company's report, without its other columns."""
    return latest_valid_exam(t, company_id).select("patient_id").join(_people(t), "patient_id")


def collated_positions(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """patient_id, last_name and position of the company's report rows."""
    return add_positions(report_people(t, company_id).select("patient_id", "last_name"), report_order())


def unsendable_rows(report: DataFrame) -> DataFrame:
    """Report rows whose business key is NULL, empty, or shared with another row.

    Keys are compared exactly.  Shared keys are found by counting rows per key
    (a map-side-combined aggregate) and joining the counts back.
    """
    shared = (report.where(F.col("fiscal_code").isNotNull() & (F.col("fiscal_code") != ""))
              .groupBy("fiscal_code").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    r = report.select("patient_id", "fiscal_code").join(shared, "fiscal_code", "left")
    reason = (F.when(F.col("fiscal_code").isNull(), F.lit("null_key"))
              .when(F.col("fiscal_code") == "", F.lit("empty_key"))
              .when(F.col("_n").isNotNull(), F.lit("shared_key")))
    return r.select("patient_id", "fiscal_code", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def dropped_by_ended_contract(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """Employees whose latest eligible exam lies on an ended contract.

    ``rehired`` tells whether the patient still holds an active contract at
    one of the company's offices, which the report nevertheless ignores.
    """
    chosen = latest_exam_per_patient(tenant_candidate_exams(t, company_id), ["patient_id"])
    dropped = chosen.where(F.col("contract_end").isNotNull())
    offices = tenant_offices(t.offices, company_id).select("office_id")
    active = (t.assumptions.where(F.col("end_date").isNull()).select("patient_id", "office_id")
              .join(offices, "office_id", "left_semi").select("patient_id").distinct()
              .withColumn("rehired", F.lit(True)))
    return dropped.join(active, "patient_id", "left").select(
        "patient_id", F.col("id").alias("examination_id"),
        F.col("contract_end").alias("end_date"),
        F.coalesce(F.col("rehired"), F.lit(False)).alias("rehired"))


def backfill_provenance(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """For each backfilled date of the report's exams, the exam that supplied it."""
    cid = checked_company_id(company_id)
    chosen = chosen_exams(t, company_id)
    long = chosen.select(
        "patient_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_source").alias("source"))
            for c in BACKFILLED_DATES])).alias("_p"))
    # A few rows per employee, read twice: written once.
    long = cut_lineage(long.select("patient_id", "_p.column_name",
                                   F.col("_p.source").alias("source_examination_id")).where(
        F.col("source_examination_id").isNotNull()))
    src = (t.examinations.select(F.col("id").alias("source_examination_id"), "assumption_id")
           .join(long.select("source_examination_id"), "source_examination_id", "left_semi")
           .join(t.assumptions.select(F.col("id").alias("assumption_id"), "office_id"),
                 "assumption_id", "left")
           .join(t.offices.select(F.col("id").alias("office_id"), "company_id"), "office_id",
                 "left"))
    return long.join(src, "source_examination_id", "left").select(
        "patient_id", "column_name", "source_examination_id",
        (~F.coalesce(F.col("company_id") == F.lit(cid), F.lit(False))).alias("other_company"))


def collapse_per_entity(t: SourceTables, company_id=DEFAULT_COMPANY_ID) -> DataFrame:
    """Rows the risk-by-test join would produce per employee before collapsing.

    Counting each side per key and multiplying avoids ever producing them.
    """
    # Read twice (the join and the detail semi join): written once.
    chosen = cut_lineage(latest_valid_exam(t, company_id).join(
        t.assumptions.select(F.col("id").alias("assumption_id"), "duty_id"), "assumption_id"))
    risks = t.duty_has_risk.groupBy("duty_id").agg(F.count(F.lit(1)).alias("_r"))
    tests = (t.examination_details.where(F.col("deleted_at").isNull())
             .join(chosen.select("examination_id"), "examination_id", "left_semi")
             .groupBy("examination_id").agg(F.count(F.lit(1)).alias("_t")))
    r = chosen.join(risks, "duty_id", "left").join(tests, "examination_id", "left")
    one = F.lit(1).cast("long")
    rr = F.when(F.coalesce(F.col("_r"), F.lit(0)) == 0, one).otherwise(F.col("_r"))
    tt = F.when(F.coalesce(F.col("_t"), F.lit(0)) == 0, one).otherwise(F.col("_t"))
    return r.select("patient_id", "examination_id", (rr * tt).cast("long").alias("fanout_rows"))


def fitness_expiring_soon(t: SourceTables, company_id=DEFAULT_COMPANY_ID,
                          within_days: int = 60, as_of=None) -> DataFrame:
    """Active employees whose fitness judgement has expired or expires soon.

    ``as_of`` defaults to the calendar date of the latest recorded visit, so a
    run over an extract is reproducible.  Rows without an expiration date are
    not listed.  ``days_left`` is negative for judgements already expired.
    """
    _, filled, _ = _chosen_and_filled(t, company_id, ["expiration_date"])
    report = add_positions(filled.select("patient_id", text_to_date("expiration_date").alias("expiration_date"))
                           .join(_people(t), "patient_id"), report_order())
    if as_of is None:
        # A single scalar: the calendar date of the latest recorded visit.
        as_of = t.examinations.agg(F.to_date(F.max("start_date"))).first()[0]
    days_left = F.datediff(F.col("expiration_date"), F.lit(as_of).cast("date"))
    out = report.where(F.col("expiration_date").isNotNull() & (days_left <= within_days))
    return out.select(
        "patient_id", "position", "last_name", "first_name", "fiscal_code", "expiration_date",
        days_left.cast("int").alias("days_left"),
        F.when(days_left < 0, F.lit("expired")).otherwise(F.lit("expiring")).alias("status"))
