"""Arithmetic on periods of whole days, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uncovered_periods(needed: DataFrame, covering: DataFrame, keys: list[str]) -> DataFrame:
    """Longest unbroken periods inside ``needed`` and outside ``covering``, per ``keys``.

    Both hold the keys with ``first`` and ``last``, both days included; so does the result.
    Periods may overlap, touch or repeat.  Those without a first or last day, or that
    end before they start, hold no day.

    Each period becomes a step up on its first day and one down after its last.  Steps are
    summed per key and day before they meet, so a key takes no more rows than its periods
    span days, however many periods it has.
    """
    def steps(periods: DataFrame, name: str) -> DataFrame:
        edges = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias(name)),
                        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias(name)))
        return periods.where("first <= last").select(*keys, F.inline(edges))

    days = (steps(needed, "needed").unionByName(steps(covering, "covered"), allowMissingColumns=True)
            .groupBy(*keys, "day").agg(F.sum("needed").alias("needed"), F.sum("covered").alias("covered")))
    in_order = Window.partitionBy(*keys).orderBy("day")
    total = {name: F.coalesce(F.sum(name).over(in_order), F.lit(0)) for name in ("needed", "covered")}
    states = days.select(*keys, "day", ((total["needed"] > 0) & (total["covered"] == 0)).alias("open"))
    turns = states.withColumn("before", F.lag("open", 1, False).over(in_order)).where("open <> before")
    return (turns.withColumn("last", F.date_sub(F.lead("day").over(in_order), 1)).where("open")
            .select(*keys, F.col("day").alias("first"), "last"))
