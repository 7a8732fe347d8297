"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    The component is the smallest node id reachable.  Each step joins every
    node's larger neighbours to its smallest neighbour, then every node's
    smaller neighbours to the smallest of them, so long chains shorten by a
    constant factor and the link count never grows.  Links stay in written
    tables; only two totals per step reach the driver.  An empty table gives
    an empty result; links of a node to itself are ignored.
    """
    links = cut_lineage(_ordered(links.select("a", "b")), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _ordered(_to_smallest(both, larger=True))
        links = cut_lineage(_ordered(_to_smallest(links, larger=False)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours ``b`` of each ``a`` to the smallest of them and ``a`` itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = links.join(smallest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smallest.select("a", F.col("low").alias("b"))))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
