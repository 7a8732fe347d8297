"""What each filter of a cleaning chain removes, for every order of the filters."""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.llm.texts import map_texts

TEXT_FILTERS = "ABCDE"
DUPLICATE = 1 << TEXT_FILTERS.index("E")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Step at which each row is removed under each order of the filters, from 0.

    ``fails`` (rows x filters) marks failed filters, ``places`` (orders x filters)
    gives each filter's place in an order.  The result (rows x orders) is their
    min-plus product with cost 0 for a failed filter and no way through a passed
    one; rows that pass all filters get the number of filters.
    """
    steps = np.full((len(fails), len(places)), fails.shape[1])
    for failed, place in zip(fails.T, places.T):
        np.minimum(steps, place, out=steps, where=failed[:, None])
    return steps


def audit_orders(masks: np.ndarray, weights: np.ndarray, filters: str) -> pd.DataFrame:
    """Counts for every order and step of ``filters``.

    ``masks`` holds bit sets of failed filters, ``weights`` (masks x 3) the rows,
    good rows and toxic rows of each.
    """
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    fails = (masks[:, None] >> np.arange(size) & 1).astype(bool)
    steps = removal_steps(fails, np.argsort(orders, axis=1))
    removed = np.zeros((len(orders), size + 1, 3), np.int64)
    np.add.at(removed, (np.arange(len(orders))[None], steps), weights[:, None])
    removed = removed[:, :size]
    rows = weights[:, 0]
    failing = rows @ fails
    alone = rows @ (fails & (fails.sum(1) == 1)[:, None])
    shares = np.zeros(size, np.int64)
    np.add.at(shares, orders, removed[:, :, 0])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[at] for at in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1), len(orders)),
        "kept": (rows.sum() - removed[:, :, 0].cumsum(1)).ravel(),
        "removed": removed[:, :, 0].ravel(),
        "redundant": (failing[orders] - removed[:, :, 0]).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(),
        "shapley": shares[orders].ravel()})


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` (one letter each) and step.

    ``counts`` has ``part``, ``mask`` (bit i is set if the i-th filter fails) and
    the numbers ``rows``, ``good`` and ``toxic``; it may hold a mask more than once.  Per
    step: rows ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but
    removed before), ``unique_fails`` (failing this filter only), ``good_lost`` and
    ``toxic_lost``; ``shapley`` sums what the filter removes over all orders.

    Rows are summed by mask first, so a task holds at most 2 ** len(filters) of
    them, however large the part.  An empty table gives an empty result.
    """
    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    schema = f"part string, filter_order string, step int, {', '.join(f'{name} long' for name in measures)}"

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        made = audit_orders(part["mask"].to_numpy(), part[["rows", "good", "toxic"]].to_numpy(), filters)
        made.insert(0, "part", part["part"].iloc[0])
        return made

    summed = counts.groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in ("rows", "good", "toxic")])
    return summed.groupBy("part").applyInPandas(audit, schema)


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` of failed text filters and ``digest`` of each text.

    The filters, over words between ASCII white space: A, fewer than 200 words; B,
    under half of the words distinct; C, over 2 % capitals A-Z; D, one of ``#$%&*|``.
    NULL texts count as empty; ``part`` is the source, empty if NULL.
    """
    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "")
        masks, digests = [], []
        for data, length in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist()):
            words = data.split()
            capitals = len(data) - len(data.translate(None, _CAPITALS))
            failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * length,
                      len(data.translate(None, _SYMBOLS)) < len(data))
            masks.append(sum(bit << at for at, bit in enumerate(failed)))
            digests.append(hashlib.blake2b(data, digest_size=16).digest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
            names=["doc_id", "part", "mask", "digest"])

    docs = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, part string, mask int, digest binary", judge)


def _marked(column: str) -> Column:
    return F.coalesce(F.max((F.col(column) == 1).cast("int")), F.lit(0)).alias(column)


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters, with how many are good and toxic.

    To the text filters it adds E: the text equals that of a smaller id in any part.
    Documents without an id equal none; of rows with one id and text, all or none fail.
    Copies of a text are counted by part and label before they meet, so a text that
    fills a third of the table sends a few rows.
    """
    labels = labels.groupBy("doc_id").agg(_marked("quality"), _marked("toxic"))
    group = ("digest", "part", "mask", "quality", "toxic")
    copies = (text_failures(docs).join(labels, "doc_id", "left").fillna(0, ["quality", "toxic"])
              .groupBy("doc_id", *group).agg(F.count("*").alias("rows")))
    groups = copies.groupBy(*group).agg(
        F.sum("rows").alias("rows"), F.min("doc_id").alias("first"), F.min_by("rows", "doc_id").alias("first_rows"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("nameless"))
    passed = F.expr("nameless + if(first = min(first) OVER (PARTITION BY digest), first_rows, 0)")
    split = groups.withColumn("passed", F.coalesce(passed, "nameless")).select(
        *group[1:], F.explode(F.array(
            F.struct(F.lit(0).alias("more"), F.col("passed").alias("rows")),
            F.struct(F.lit(DUPLICATE).alias("more"), (F.col("rows") - F.col("passed")).alias("rows")))).alias("part_of"))
    rows = F.col("part_of.rows")
    return split.select("part", F.col("mask").bitwiseOR(F.col("part_of.more")).alias("mask"), rows.alias("rows"),
                        (rows * F.col("quality")).alias("good"), (rows * F.col("toxic")).alias("toxic"))
