"""Global row positions (1, 2, 3, ...) in a total order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order columns and sorted within
each partition; every row then knows its partition index and its offset in
the partition (from ``monotonically_increasing_id``), per-partition counts
give each partition's starting position, and a broadcast of those few counts
(one row per partition) turns local offsets into global positions.

The tagged rows are written once (a lineage cut) before the counts are taken, so the
counts and the rows come from one materialised range partitioning (two
separate range exchanges could sample different bounds).  The order columns
must form a unique key (end them with an id) so positions are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def add_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus an int column ``name`` holding each row's 1-based rank in ``order``."""
    key_names = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order, key_names)])
    ranged = keyed.repartitionByRange(*key_names).sortWithinPartitions(*key_names)
    mid = F.monotonically_increasing_id()
    tagged = cut_lineage(ranged.select(
        "*",
        F.shiftright(mid, _LOCAL_BITS).alias("_part"),
        (mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    ))
    # One count per partition (bounded by the partition count, not the data):
    # prefix sums over them give each partition's first position.
    counts = sorted((r["_part"], r["_n"]) for r in tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n")).collect())
    starts, total = [], 0
    for part, n in counts:
        starts.append((part, total))
        total += n
    starts_df = tagged.sparkSession.createDataFrame(starts, "_part long, _start long")
    out = tagged.join(F.broadcast(starts_df), "_part", "inner")
    return out.select(
        *df.columns, (F.col("_start") + F.col("_local") + 1).cast("int").alias(name))
