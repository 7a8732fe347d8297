"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.llm.graph import components
from fitrelay.llm.texts import map_texts
from fitrelay.session import cut_lineage

# Fingerprints of one block value compared in one piece of work.
GROUP_SIZE = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: each bit is the majority of that bit in the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = (b" ".join(words[i:i + shingle_words])
                for i in range(max(1, len(words) - shingle_words + 1)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each whole text.

    Letters A-Z are lower-cased; words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; NULL and blank texts have fingerprint 0.
    """
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [simhash(text, shingle_words) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))],
            names=["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, fingerprint long", hashed)


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the values exactly as all pairs within ``max_bits`` would.

    A value, once reached, is compared only with values not reached yet.
    """
    links = []
    while len(values) > 1:
        waiting, values = [values[0]], values[1:]
        while waiting and len(values):
            value = waiting.pop()
            near = np.bitwise_count(values ^ value) <= max_bits
            if near.any():
                reached = values[near]
                links.extend((int(value), int(other)) for other in reached)
                waiting.extend(reached)
                values = values[~near]
    return links


def _block_values(max_bits: int, pieces: int) -> Column:
    """One key for each choice of ``pieces - max_bits`` pieces of the fingerprint."""
    edges = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(pieces), pieces - max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*[F.struct(F.lit(number).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for number, mask in enumerate(signed)])


def near_links(distinct: DataFrame, max_bits: int = 4, pieces: int = 6) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` of each other.

    Two fingerprints that differ in ``max_bits`` bits agree in at least
    ``pieces - max_bits`` of ``pieces`` blocks, so they share one of the block
    keys.  Members of a common key are split into groups of bounded size and
    every two groups meet in a task of their own, so no task holds a whole hot
    key and no pair is missed.  More pieces give longer keys: 6 suit up to
    about 10^8 distinct fingerprints, 8 up to 10^11.
    """
    keyed = (distinct.select("fingerprint", F.explode(_block_values(max_bits, pieces)).alias("block"))
             .select("fingerprint", "block.*"))
    shared = keyed.groupBy("choice", "bits").count().where("count > 1")
    groups = F.ceil(F.col("count") / F.lit(GROUP_SIZE)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), groups).cast("int")
    met = (keyed.join(shared, ["choice", "bits"])
           .withColumn("groups", groups).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
           .select("choice", "bits", F.least("own", "other").alias("low"),
                   F.greatest("own", "other").alias("high"), "fingerprint"))
    keys = ["choice", "bits", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = np.stack([np.asarray(column).astype(np.int64) for column in batch.columns])
            if held is not None:
                table = np.concatenate([held, table], axis=1)
            ends = np.flatnonzero((table[:4, 1:] != table[:4, :-1]).any(0)) + 1
            if len(ends):
                yield _links_of(table[4, :ends[-1]], ends[:-1], max_bits)
                table = table[:, ends[-1]:]
            held = table
        if held is not None:
            yield _links_of(held[4], np.array([], int), max_bits)

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def _links_of(values: np.ndarray, ends: np.ndarray, max_bits: int) -> pa.RecordBatch:
    bits = values.view(np.uint64) if values.flags.c_contiguous else values.copy().view(np.uint64)
    found = []
    for start, end in zip([0, *ends], [*ends, len(bits)]):
        if end - start > 1:
            found.extend(spanning_links(bits[start:end], max_bits))
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
                                      names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    pieces: int = 6) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links,
    itself included.  Rows with equal fingerprints are handled once.  Rows
    without an id get the component of their fingerprint like any other.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(near_links(firsts, max_bits, pieces))
    joined = cut_lineage(firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                         .withColumn("component", F.coalesce("component", "fingerprint")), "members")
    # Written before the join, so that Spark splits a component of very many fingerprints.
    smallest = cut_lineage(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "components")
    classes = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
