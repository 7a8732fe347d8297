"""Business keys that keep failing and so block a capped sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.operators.delivery import parse_acks


def sync_failures(deliveries: DataFrame, rows: DataFrame) -> DataFrame:
    """Per company and business key, the unbroken run of failures up to its latest delivery.

    ``deliveries`` holds one request and its answer per sync run of a company,
    ``rows`` the report rows sent in each.  A run fails a key it sent unless its
    accepted answer has a success entry for exactly that key, so NULL and empty
    keys always fail.  Runs that did not send a key say nothing about it; keys
    that succeeded in their latest run are left out.
    """
    answers = deliveries.select(F.col("id").alias("delivery_id"), "execution_id", "status_code", "body")
    outcomes = (parse_acks(answers, ["delivery_id"]).groupBy("delivery_id", "tax_id_code")
                .agg(F.bool_or("succeeded").alias("succeeded"), F.bool_or(~F.col("succeeded")).alias("rejected")))
    sent = rows.groupBy("delivery_id", "fiscal_code").agg(F.count("*").alias("blocked_rows"))
    runs = (sent.join(deliveries.select(F.col("id").alias("delivery_id"), "company_id", "sent_at"), "delivery_id")
            .join(outcomes.withColumnRenamed("tax_id_code", "fiscal_code"), ["delivery_id", "fiscal_code"], "left")
            .withColumn("run", F.struct("sent_at", "delivery_id")))
    last_success = F.expr("max(CASE WHEN succeeded THEN run END) OVER (PARTITION BY company_id, fiscal_code)")
    return (runs.withColumn("last_success", last_success)
            .where(F.col("last_success").isNull() | (F.col("run") > F.col("last_success")))
            .groupBy("company_id", "fiscal_code")
            .agg(F.count("*").alias("failed_runs"), F.min("sent_at").alias("failing_since"),
                 F.max("sent_at").alias("last_failed_at"), F.count_if("rejected").alias("rejections"),
                 F.max_by("blocked_rows", "run").alias("blocked_rows")))
