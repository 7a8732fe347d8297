"""As-of lookups: the latest earlier value per key.

For each target ``(key, t)`` and each value column, find the history row of
the same key with ``time < t`` (strictly earlier) where the value is present,
preferring the latest time and then the highest id.

Two plans are offered:

* :func:`asof_for_single_targets` - when every key has at most one target
  (one chosen exam per patient).  History is joined to its key's target and
  reduced with a map-side-combined ``max(struct)``; each history row meets at
  most one target, so the work is linear in the history.  The join is salted
  so that one key with a huge history is still spread over many tasks.

* :func:`asof_latest_before` - for any number of targets per key.  It never
  pairs rows with each other and never builds a window over a whole key:
  history is first reduced to one summary per (key, instant), then to one per
  (key, day); a window over day summaries gives the best value of all earlier
  days, and a window inside each (key, day) adds earlier instants of the same
  day.  Window groups are bounded by the number of calendar days and by the
  instants within one day, not by how many rows one key holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AsofValue:
    """One value to look up: its output name, value expression and presence test."""

    name: str
    value: Column
    present: Column


def _candidate(v: AsofValue, time_col: str, id_col: str) -> Column:
    return F.when(v.present, F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"),
                                      v.value.alias("v")))


def asof_for_single_targets(
    history: DataFrame,
    targets: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    values: list[AsofValue],
    target_time: str = "target_time",
    salt_buckets: int = 16,
    broadcast_targets: bool = False,
) -> DataFrame:
    """Best earlier value per key when ``targets`` holds at most one row per key.

    ``targets`` has ``key`` and ``target_time``; ``history`` has ``key``,
    ``time_col``, ``id_col`` and whatever the value expressions read.  Returns
    ``key`` plus, per value, a struct ``<name>`` of (t, id, v) or NULL.

    History rows are spread over ``salt_buckets`` sub-keys (a hash of their
    id) and each target is repeated once per sub-key, so a key holding a large
    share of the history is joined and pre-aggregated by many tasks; the
    per-sub-key maxima are then combined per key.  When the caller has
    checked that ``targets`` is small (``broadcast_targets``), the targets are
    broadcast instead: history is then joined where it is read, and only the
    map-side-combined maxima are shuffled.
    """
    if broadcast_targets:
        hist = history.select(
            F.col(key), F.col(time_col),
            *[_candidate(v, time_col, id_col).alias(f"_c_{v.name}") for v in values])
        joined = hist.join(F.broadcast(targets.select(key, target_time)), key, "inner").where(
            F.col(time_col) < F.col(target_time))
        return joined.groupBy(key).agg(*[F.max(f"_c_{v.name}").alias(v.name) for v in values])
    hist = history.select(
        F.col(key), F.col(time_col), F.col(id_col),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(salt_buckets)).alias("_salt"),
        *[_candidate(v, time_col, id_col).alias(f"_c_{v.name}") for v in values])
    salted = targets.select(key, target_time,
                            F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"))
    joined = hist.join(salted, [key, "_salt"], "inner").where(
        F.col(time_col) < F.col(target_time))
    partial = joined.groupBy(key, "_salt").agg(
        *[F.max(f"_c_{v.name}").alias(v.name) for v in values])
    return partial.groupBy(key).agg(*[F.max(v.name).alias(v.name) for v in values])


def asof_latest_before(
    history: DataFrame,
    targets: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    values: list[AsofValue],
    target_time: str = "target_time",
) -> DataFrame:
    """Best earlier value for every distinct ``(key, target_time)`` of ``targets``.

    Returns ``key``, ``target_time`` and one struct column (t, id, v) per value,
    NULL when no earlier history row has the value.  ``time_col`` and
    ``target_time`` are ``timestamp_ntz`` (or ``timestamp``) columns.
    """
    names = [v.name for v in values]
    # 1. One summary per (key, instant): the best present value at that instant.
    instants = (
        history.select(
            F.col(key), F.col(time_col).alias("_t"),
            *[_candidate(v, time_col, id_col).alias(v.name) for v in values])
        .groupBy(key, "_t")
        .agg(*[F.max(n).alias(n) for n in names])
        .withColumn("_d", F.to_date("_t"))
    )
    points = (targets.select(F.col(key), F.col(target_time).alias("_t")).distinct()
              .withColumn("_d", F.to_date("_t")))
    nulls = [F.lit(None).cast(instants.schema[n].dataType).alias(n) for n in names]

    # 2. Best value over all strictly earlier days.  Target rows sort before the
    #    history row of their own day, so a ROWS frame ending at -1 sees only
    #    earlier days.
    days = instants.groupBy(key, "_d").agg(*[F.max(n).alias(n) for n in names])
    day_rows = days.select(key, "_d", F.lit(1).alias("_target_last"), *names).unionByName(
        points.select(key, "_d", F.lit(0).alias("_target_last"), *nulls).distinct())
    w_days = (Window.partitionBy(key).orderBy("_d", "_target_last")
              .rowsBetween(Window.unboundedPreceding, -1))
    before_day = (day_rows.select(
        key, "_d", "_target_last", *[F.max(n).over(w_days).alias(f"_pd_{n}") for n in names])
        .where(F.col("_target_last") == 0).drop("_target_last"))

    # 3. Best value over earlier instants of the same day, same ordering trick.
    inst_rows = instants.select(key, "_d", "_t", F.lit(1).alias("_target_last"), *names)
    inst_rows = inst_rows.unionByName(
        points.select(key, "_d", "_t", F.lit(0).alias("_target_last"), *nulls))
    w_inst = (Window.partitionBy(key, "_d").orderBy("_t", "_target_last")
              .rowsBetween(Window.unboundedPreceding, -1))
    within_day = (inst_rows.select(
        key, "_d", "_t", "_target_last",
        *[F.max(n).over(w_inst).alias(f"_wd_{n}") for n in names])
        .where(F.col("_target_last") == 0).drop("_target_last"))

    combined = within_day.join(before_day, [key, "_d"], "inner")
    return combined.select(
        F.col(key), F.col("_t").alias(target_time),
        *[F.greatest(F.col(f"_wd_{n}"), F.col(f"_pd_{n}")).alias(n) for n in names])
