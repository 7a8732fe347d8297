"""Change detection and acknowledgement bookkeeping between runs.

A snapshot holds every report row the receiver has acknowledged so far,
fingerprinted by ``_hash``.  Rows whose fingerprint was never delivered are
pending; a run sends some of them, and only rows whose business key the
receiver acknowledged enter the next snapshot.  Old fingerprints are never
removed, so this is a set of delivered row versions, not a keyed upsert.

All set logic is expressed as semi and anti joins on the fingerprint or the
key; Spark picks broadcast or sort-merge joins from their measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitrelay.operators.positions import add_positions
from fitrelay.schemas import SNAPSHOT_SCHEMA


def delivered_hashes(snapshot: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty fingerprints of a snapshot."""
    return snapshot.where(F.col("_hash").isNotNull() & (F.col("_hash") != "")).select(
        "_hash").distinct()


def delivered_hash_copies(snapshot: DataFrame) -> DataFrame:
    """Each delivered fingerprint with the number of snapshot rows carrying it."""
    return (snapshot.where(F.col("_hash").isNotNull() & (F.col("_hash") != ""))
            .groupBy("_hash").agg(F.count(F.lit(1)).alias("copies")))


def delivered_hash_count_approx(snapshot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct fingerprints (relative error ~``rsd``)."""
    return snapshot.where(F.col("_hash").isNotNull() & (F.col("_hash") != "")).agg(
        F.approx_count_distinct("_hash", rsd).cast("double").alias("distinct_hashes"))


def changeset(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Current rows whose fingerprint was never delivered (all rows if none was)."""
    return current.join(delivered_hashes(snapshot), "_hash", "left_anti")


def capped_batch(pending: DataFrame, max_rows: int | None, order_col: str = "position"
                 ) -> DataFrame:
    """The first ``max_rows`` pending rows in ``order_col`` order, numbered from 1.

    ``None`` means no cap; positions are then assigned in parallel.
    """
    if max_rows is None:
        return add_positions(pending, [F.col(order_col)], "batch_position")
    if max_rows < 0:
        raise ValueError("max_rows must be non-negative")
    head = pending.orderBy(order_col).limit(max_rows)
    # At most max_rows rows reach this window.
    return head.withColumn("batch_position",
                           F.row_number().over(Window.orderBy(order_col)).cast("int"))


def acknowledged_rows(sent: DataFrame, success: DataFrame, key: str = "fiscal_code"
                      ) -> DataFrame:
    """Sent rows whose key has a success entry (exact match; NULL and '' never match)."""
    ok = success.where(F.col("tax_id_code").isNotNull() & (F.col("tax_id_code") != ""))
    return sent.join(ok.select(F.col("tax_id_code").alias("_k")).distinct(),
                     F.col(key) == F.col("_k"), "left_semi")


def unacknowledged_rows(sent: DataFrame, success: DataFrame, key: str = "fiscal_code"
                        ) -> DataFrame:
    """Sent rows whose key has no success entry, NULL and empty keys included."""
    ok = success.where(F.col("tax_id_code").isNotNull() & (F.col("tax_id_code") != ""))
    return sent.join(ok.select(F.col("tax_id_code").alias("_k")).distinct(),
                     F.col(key) == F.col("_k"), "left_anti")


def failed_keys(sent: DataFrame, acks: DataFrame, key: str = "fiscal_code") -> DataFrame:
    """Distinct keys that failed: rejected entries plus sent keys without a success."""
    rejected = acks.where(~F.col("succeeded")).select("tax_id_code")
    ok = acks.where("succeeded").select("tax_id_code")
    unacked = unacknowledged_rows(sent, ok, key).select(F.col(key).alias("tax_id_code"))
    return rejected.unionByName(unacked).distinct()


def _report_cols() -> list[str]:
    return [f.name for f in SNAPSHOT_SCHEMA.fields]


def snapshot_carryover(previous: DataFrame, current: DataFrame, sent: DataFrame,
                       order_col: str = "position") -> DataFrame:
    """Previous rows kept for the next snapshot, refreshed from current rows.

    Keeps every previous row with a non-empty fingerprint that was not just
    sent (in its multiplicity); where a current row has the same fingerprint
    (the one first in ``order_col``) its values replace the stored ones.
    """
    cols = _report_cols()
    sent_hashes = sent.select("_hash").where(F.col("_hash").isNotNull()).distinct()
    kept = (previous.where(F.col("_hash").isNotNull() & (F.col("_hash") != ""))
            .join(sent_hashes, "_hash", "left_anti"))
    value_cols = [c for c in cols if c != "_hash"]
    fresh = (current.groupBy("_hash")
             .agg(F.min(F.struct(F.col(order_col), *[F.col(c) for c in value_cols]))
                  .alias("_cur")))
    joined = kept.join(fresh, "_hash", "left")
    return joined.select(*[
        F.col("_hash") if c == "_hash"
        else F.when(F.col("_cur").isNotNull(), F.col(f"_cur.{c}")).otherwise(F.col(c)).alias(c)
        for c in cols])


def snapshot_merge(carried: DataFrame, acknowledged: DataFrame) -> DataFrame:
    """Carried rows plus one row per acknowledged fingerprint not already carried."""
    cols = _report_cols()
    new = (acknowledged.select(*cols).dropDuplicates(["_hash"])
           .join(carried.select("_hash").distinct(), "_hash", "left_anti"))
    return carried.select(*cols).unionByName(new.select(*cols))


def run_summary(current: DataFrame, pending: DataFrame, sent: DataFrame, failed: DataFrame,
                dry_run: bool = False) -> DataFrame:
    """One row of counts and the derived status, computed from the four inputs."""
    flags = (current.select(F.lit("t").alias("_k"))
             .unionByName(pending.select(F.lit("p").alias("_k")))
             .unionByName(sent.select(F.lit("s").alias("_k")))
             .unionByName(failed.select(F.lit("f").alias("_k"))))
    counts = flags.agg(*[F.count_if(F.col("_k") == k).alias(name) for k, name in
                         [("t", "total_rows"), ("p", "changed_rows"), ("s", "returned_rows"),
                          ("f", "failed_count")]])
    status = (F.when(F.col("returned_rows") == 0, F.lit("no_changes"))
              .when(F.lit(dry_run), F.lit("dry_run"))
              .when(F.col("failed_count") > 0, F.lit("partial_failure"))
              .otherwise(F.lit("success")))
    return counts.select("total_rows", "changed_rows", "returned_rows", "failed_count",
                         status.alias("status"))


def delivery_outcomes(sent: DataFrame, acks: DataFrame, execution_id: str,
                      key: str = "fiscal_code") -> DataFrame:
    """Per sent row: acked, rejected or unanswered (keys, hashes and outcome only)."""
    per_key = (acks.groupBy("tax_id_code")
               .agg(F.max(F.col("succeeded").cast("int")).alias("_ok"),
                    F.max((~F.col("succeeded")).cast("int")).alias("_bad")))
    joined = sent.join(per_key, F.col(key) == F.col("tax_id_code"), "left")
    valid = F.col(key).isNotNull() & (F.col(key) != "")
    outcome = (F.when(valid & (F.col("_ok") == 1), F.lit("acked"))
               .when(valid & (F.col("_bad") == 1), F.lit("rejected"))
               .otherwise(F.lit("unanswered")))
    return joined.select(F.lit(execution_id).alias("execution_id"), "patient_id", key, "_hash",
                         outcome.alias("outcome"))
