"""Latest record per key.

Picks, per key, the row with the greatest ordering tuple as a hash
aggregation of ``max(struct(order..., payload...))``.  Unlike a ranking
window this is combined map-side before the shuffle, so a key holding a third
of all rows still sends one row per map task, and nothing is buffered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    payload_cols: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` with the greatest ``order_cols`` (compared left to right).

    Later columns of ``order_cols`` break ties of earlier ones, so end the list
    with a unique id to make the choice deterministic.  The result holds the
    keys, the order columns and ``payload_cols`` (default: all other columns).
    NULL order values sort lowest.
    """
    if payload_cols is None:
        payload_cols = [c for c in df.columns if c not in keys and c not in order_cols]
    packed: Column = F.struct(*[F.col(c) for c in order_cols + payload_cols])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in order_cols + payload_cols])
