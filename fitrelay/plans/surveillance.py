"""Who is examined, who is not, and with what outcome, over all companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.functions.dates import text_to_date, utc_to_zone
from fitrelay.functions.text import fold
from fitrelay.operators.latest import latest_per_key
from fitrelay.operators.periods import uncovered_periods
from fitrelay.plans.report import eligibility, exam_backfill
from fitrelay.session import cut_lineage
from fitrelay.sources.tables import SourceTables

# What an examination must pass to count for the report, in the order in which reasons are given.
CONDITIONS = {
    "deleted": "deleted_at IS NULL",
    "no_show": "no_show = 0",
    "no_result": "result <> ''",
    "unreleased": "release_date IS NOT NULL",
}

# Judgements by what they mean for work.
FIT = ["Idoneo"]
RESTRICTED = ["Idoneo con prescrizioni", "Idoneo con limitazioni", "Idoneo con limitazioni e prescrizioni"]
UNFIT = ["Non idoneo", "Non idoneo temporaneamente", "Non idoneo permanentemente"]


def missing_from_report(t: SourceTables) -> DataFrame:
    """Employees with an active contract whom their company's fitness report leaves out, and why.

    ``reason`` is ``no_exam``, or the first condition that none of the employee's
    examinations at the company passes together with those before it, or
    ``ended_contract`` if the latest one that counts lies on another, ended contract.

    Each examination is read once and reduced to the number of conditions it passes in
    turn; an employee's largest number gives the reason.
    """
    offices = t.offices.select(F.col("id").alias("office_id"), "company_id").join(
        t.companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    contracts = cut_lineage(t.assumptions.select(
        F.col("id").alias("assumption_id"), "office_id", "patient_id", F.col("start_date").alias("active_since"), "end_date")
        .join(offices, "office_id").join(t.patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi"), "contracts")

    passed = F.lit(len(CONDITIONS))
    for number, condition in reversed(list(enumerate(CONDITIONS.values()))):
        passed = F.when(F.coalesce(F.expr(condition), F.lit(False)), passed).otherwise(number)
    exams = t.examinations.select("id", "assumption_id", "start_date", passed.alias("passed"))
    people = exams.join(contracts, "assumption_id").groupBy("company_id", "patient_id").agg(
        F.count("*").alias("exams"), F.max("passed").alias("passed"),
        F.max_by(F.col("end_date").isNull(), F.when(F.col("passed") == len(CONDITIONS), F.struct("start_date", "id"))).alias("reported"))
    active = contracts.where("end_date IS NULL").groupBy("company_id", "patient_id").agg(F.min("active_since").alias("active_since"))
    reasons = F.array(*map(F.lit, [*CONDITIONS, "ended_contract"]))
    return active.join(people, ["company_id", "patient_id"], "left").where("reported IS NOT TRUE").select(
        "company_id", "patient_id", F.coalesce(F.get(reasons, F.col("passed")), F.lit("no_exam")).alias("reason"),
        F.coalesce("exams", F.lit(0)).alias("exams"), "active_since")


def fitness_coverage_gaps(t: SourceTables) -> DataFrame:
    """Periods in which an employee worked for a company without a valid fitness judgement.

    A judgement holds at the company that asked for it, from the visit (in Rome) to its
    expiry, which may come from an earlier examination as in the report.  Only days from
    the first to the last visit in the data count, as nothing is known of others.
    """
    visit = F.to_date(utc_to_zone("start_date"))
    known = t.examinations.where(eligibility()).agg(F.min(visit).alias("first"), F.max(visit).alias("last")).first()
    first, last = F.lit(known["first"]).cast("date"), F.lit(known["last"]).cast("date")

    offices = t.offices.select(F.col("id").alias("office_id"), "company_id")
    end = F.coalesce("end_date", last)
    worked = (t.assumptions.where((F.col("start_date") <= last) & (end >= first)).join(offices, "office_id")
              .select("company_id", "patient_id", F.greatest("start_date", first).alias("first"), F.least(end, last).alias("last")))
    judged = (exam_backfill(t, ["expiration_date"], F.col("eligible")).join(offices, "office_id")
              .select("company_id", "patient_id", visit.alias("first"), text_to_date("expiration_date").alias("last")))
    return uncovered_periods(worked, judged, ["company_id", "patient_id"]).select(
        "company_id", "patient_id", F.col("first").alias("gap_start"), F.col("last").alias("gap_end"),
        (F.datediff("last", "first") + 1).alias("days"))


def yearly_health_summary(t: SourceTables) -> DataFrame:
    """Workers examined per company, year and risk, by gender and judgement.

    A worker's latest examination of the year counts.  The row without a risk covers all
    workers of that company and year.  Workers are counted per duty first: those of one duty
    share its risks, so only counts are spread over risks and nobody counts twice.
    """
    offices = t.offices.select(F.col("id").alias("office_id"), "company_id")
    patients = t.patients.select(F.col("id").alias("patient_id"), "gender")
    contracts = t.assumptions.select(F.col("id").alias("assumption_id"), "office_id", "patient_id", "duty_id").join(
        offices, "office_id").join(patients, "patient_id").drop("office_id")
    exams = t.examinations.where(eligibility()).select(
        "id", "assumption_id", "start_date", "result", F.year(utc_to_zone("start_date")).alias("year"))
    latest = latest_per_key(exams.join(contracts, "assumption_id").drop("assumption_id"),
                            ["company_id", "year", "patient_id"], ["start_date", "id"])
    counts = {"workers": F.lit(True), "women": F.col("gender") == "F", "men": F.col("gender") == "M",
              "fit": F.col("result").isin(FIT), "restricted": F.col("result").isin(RESTRICTED), "unfit": F.col("result").isin(UNFIT)}
    by_duty = latest.groupBy("company_id", "year", "duty_id").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])

    risks = t.bounded_broadcast("risks", t.risks.select(F.col("id").alias("risk_id"), fold("description").alias("risk")))
    # No more labels than the risk catalogue holds; NULL stands for all workers of the duty.
    labels = t.duty_has_risk.join(risks, "risk_id").groupBy("duty_id").agg(F.collect_set("risk").alias("risks"))
    everyone = F.array(F.lit(None).cast("string"))
    spread = F.explode(F.concat(everyone, F.coalesce("risks", F.array().cast("array<string>")))).alias("risk")
    return (by_duty.join(labels, "duty_id", "left").select("company_id", "year", spread, *counts)
            .groupBy("company_id", "year", "risk").agg(*[F.sum(name).alias(name) for name in counts]))
