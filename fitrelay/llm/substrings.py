"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.llm.texts import Remembered, map_texts, row_key, worker_state
from fitrelay.session import cut_lineage

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2^64."""
    def table(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return table(BASE), table(pow(BASE, -1, 1 << 64))


class Rolling:
    """Hashes of any stretch of a text's words, from one pass of prefix sums."""

    def __init__(self, words: list[bytes]):
        size = 1 << max(16, len(words).bit_length())
        self.up, down = _powers(size)
        known = worker_state(Remembered, xxhash.xxh64_intdigest)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes * down[:len(words)], out=self.sums[1:])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.up[first]

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ``width`` consecutive words."""
        count = len(self.sums) - width
        return (self.sums[width:] - self.sums[:count]) * self.up[:count]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_runs(words: list[bytes], width: int) -> tuple[np.ndarray, ...] | None:
    """Group a text's windows into runs that share a counter.

    A window's counter is the smallest hash among its stretches of ``width // 2``
    words, so equal windows share it wherever they stand, and so do most
    neighbours.  Returns per run: counter, hash of all its words, first window,
    number of windows, and how often the counter's stretch occurs in the text.
    """
    if len(words) < width:
        return None
    rolling = Rolling(words)
    stretch = max(1, width // 2)
    parts = rolling.windows(stretch)
    parts = (parts ^ (parts >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    parts ^= parts >> np.uint64(32)
    counters = _sliding_min(parts, width - stretch + 1)
    first = np.concatenate([[0], np.flatnonzero(counters[1:] != counters[:-1]) + 1])
    count = np.diff(np.append(first, len(counters)))
    whole = rolling.between(first, first + count + width - 1)
    parts.sort()
    chosen = counters[first]
    times = np.searchsorted(parts, chosen, "right") - np.searchsorted(parts, chosen, "left")
    return chosen, whole, first, count, times


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """``(key, spans)``: per document, the windows whose words also start elsewhere.

    ``docs`` has ``key`` and ``text``; a span is its first window and the number
    of windows.  The first pass adds up, in each partition and then over all,
    how often each counter was hit.  Counters are shared, so this count is never
    too low: windows whose counter was hit once are unique and go no further.
    The second pass groups the others exactly: first whole runs with the same
    words, then the single windows of one copy of each run that differs from
    others at its counter.
    """
    def runs(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            made = window_runs((text or "").encode().split(), width)
            if made is not None:
                found.append((np.full(len(made[0]), key, np.int64), *made))
        if not found:
            return None
        key, counter, words, first, count, times = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(counter.view(np.int64)), pa.array(words.view(np.int64)),
             pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
             pa.array(np.minimum(times, 2).astype(np.int32))],
            names=["key", "counter", "words", "first", "count", "times"])

    every = cut_lineage(map_texts(
        docs, "key long, counter long, words long, first int, count int, times int", runs), "runs")
    # Each list of keys is written before its join: Spark then splits a counter that very many runs share.
    hit = cut_lineage(every.groupBy("counter").agg(F.sum("times").alias("hits"))
                      .where("hits > 1").select("counter"), "counters")
    suspects = cut_lineage(every.join(hit, "counter"), "suspects")

    same = ["counter", "words", "count"]
    kinds = cut_lineage(suspects.groupBy(*same).agg(
        F.count("*").alias("copies"), F.max("times").alias("times"),
        F.min(F.struct("key", "first")).alias("place")), "kinds")
    alike = suspects.join(kinds.where("copies > 1").select(*same), same).select("key", "first", "count")
    mixed = cut_lineage(kinds.groupBy("counter").agg(F.count("*").alias("kinds"), F.max("times").alias("times"))
                        .where("kinds > 1 OR times > 1").select("counter"), "mixed")
    places = (kinds.join(mixed, "counter")
              .select("place.key", F.struct("place.first", "count", F.expr("copies > 1").alias("known"))
                      .alias("span"))
              .groupBy("key").agg(F.collect_list("span").alias("spans")))

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        hashes, keys, firsts, knowns = [], [], [], []
        for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "spans"))):
            all_hashes = Rolling(text.encode().split()).windows(width)
            for span in spans:
                at = np.arange(span["first"], span["first"] + span["count"], dtype=np.int32)
                hashes.append(all_hashes[at])
                firsts.append(at)
                keys.append(np.full(len(at), key, np.int64))
                knowns.append(np.full(len(at), span["known"]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in
             ([h.view(np.int64) for h in hashes], keys, firsts, knowns)],
            names=["window", "key", "first", "known"])

    single = cut_lineage(map_texts(docs.join(places, "key").select("key", "text", "spans"),
                                   "window long, key long, first int, known boolean", windows), "windows")
    again = single.groupBy("window").count().where("count > 1").select("window")
    found = (single.where("NOT known").join(again, "window")
             .select("key", "first", F.lit(1).alias("count")))
    return (alike.unionByName(found).groupBy("key")
            .agg(F.collect_list(F.struct("first", "count")).alias("spans")))


def remove_repeated(docs: DataFrame, width: int = 35) -> DataFrame:
    """Drop every word covered by a window of ``width`` words that also starts elsewhere.

    Words end at ASCII white space and are compared unchanged.  Returns per input
    row ``doc_id``, ``n_words``, ``n_removed`` and ``text``, where each removed
    word goes with the white space after it.  Windows are judged on the input,
    repeats within one document included; all copies are removed.  NULL texts
    have no words and become empty; repeated rows count as copies of each other.
    Windows are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    marked = docs.join(repeated_spans(docs, width), "key", "left").select("doc_id", "text", "spans")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, removed, texts = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = (text or "").encode()
            total = stay = len(data.split())
            if spans:
                edges = np.zeros(total + 1, np.int64)
                for span in spans:
                    edges[span["first"]] += 1
                    edges[span["first"] + span["count"] + width - 1] -= 1
                kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                spaced = _SPACED_WORD.findall(data)
                data, stay = b"".join([spaced[at] for at in kept]), len(kept)
            totals.append(total)
            removed.append(total - stay)
            texts.append(data.decode())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(marked, f"doc_id {id_type}, n_words long, n_removed long, text string", cut)
