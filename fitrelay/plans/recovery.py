"""What the receiver already holds, rebuilt from the recorded deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.operators.delivery import parse_acks
from fitrelay.plans.report import all_tenant_candidate_exams, latest_exam_per_patient
from fitrelay.schemas import REPORT_COLUMNS
from fitrelay.session import cut_lineage
from fitrelay.sources.snapshots import SnapshotStore
from fitrelay.sources.tables import SourceTables


def delivered_rows(deliveries: DataFrame, rows: DataFrame) -> DataFrame:
    """Each row sent, with its company, time, and whether the receiver took it.

    A row is taken if the accepted answer to its own delivery has a success entry for
    exactly its fiscal code.  Rows of unknown deliveries are left out.
    """
    answers = deliveries.select(F.col("id").alias("delivery_id"), "execution_id", "status_code", "body")
    taken = (parse_acks(answers, ["delivery_id"]).where("succeeded")
             .select("delivery_id", F.col("tax_id_code").alias("fiscal_code"), F.lit(True).alias("taken")).distinct())
    runs = deliveries.select(F.col("id").alias("delivery_id"), "company_id", "sent_at")
    return (rows.select("delivery_id", "fiscal_code", "row_hash").join(runs, "delivery_id")
            .join(taken, ["delivery_id", "fiscal_code"], "left").withColumn("taken", F.coalesce("taken", F.lit(False))))


def acknowledged_hashes(deliveries: DataFrame, rows: DataFrame) -> DataFrame:
    """Per company and row fingerprint that the receiver took: when it was first sent and taken, after how many attempts.

    A row that fails again and again is reduced to its attempts up to the first success
    by joins on the fingerprint, which Spark can split, not by gathering its history.
    """
    attempt = F.struct("sent_at", "delivery_id")
    keys = ["company_id", "row_hash"]
    attempts = cut_lineage(delivered_rows(deliveries, rows).groupBy(*keys, "sent_at", "delivery_id")
                           .agg(F.bool_or("taken").alias("taken")), "attempts")
    first = attempts.where("taken").groupBy(*keys).agg(F.min(attempt).alias("first_taken"))
    return (attempts.join(first, keys).where(attempt <= F.col("first_taken")).groupBy(*keys).agg(
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("acknowledged_at"), F.count("*").alias("attempts")))


def save_recovered(store: SnapshotStore, hashes: DataFrame, version: str) -> str:
    """Store recovered fingerprints as a new snapshot version, so that a sync doesn't send those rows again.

    To recover one company's sync, pass that company's hashes only.  The other
    columns are NULL until the next full version takes them from current rows.
    """
    unknown = [F.lit(None).cast(kind).alias(name) for name, kind in REPORT_COLUMNS]
    return store.write(hashes.select(F.col("row_hash").alias("_hash")).distinct().select(*unknown, "_hash"), version)


def departed_employees(t: SourceTables, deliveries: DataFrame, rows: DataFrame) -> DataFrame:
    """Fiscal codes that a company's receiver took but the company's present report no longer has.

    A code counts as present whichever of the company's employees carries it now.
    """
    keys = ["company_id", "fiscal_code"]
    taken = delivered_rows(deliveries, rows).where("taken").groupBy(*keys).agg(F.max("sent_at").alias("last_taken_at"))
    reported = latest_exam_per_patient(all_tenant_candidate_exams(t), ["company_id", "patient_id"]).where("contract_end IS NULL")
    present = reported.select("company_id", "patient_id").join(
        t.patients.select(F.col("id").alias("patient_id"), "fiscal_code"), "patient_id").select(*keys).distinct()
    return taken.join(present, keys, "left_anti")
