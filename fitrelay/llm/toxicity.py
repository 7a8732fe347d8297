"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.llm.texts import Remembered, map_texts, slices
from fitrelay.session import cut_lineage

PUNCTUATION = ".,;:!?\"'()[]{}*_-"
STEM = 5
# Examples per block of the index, and texts compared with it at once.
BLOCK = 256


def terms_of(word: str) -> tuple[str, ...]:
    """A word's terms: the word itself, and its first letters for inflected forms."""
    word = word.strip(PUNCTUATION)
    return (word, word[:STEM] + "~") if len(word) > STEM else (word,) if word else ()


def count_terms(text: str | None) -> Counter:
    found: Counter = Counter()
    for word, times in Counter((text or "").lower().split()).items():
        for term in terms_of(word):
            found[term] += times
    return found


class KnownTerms:
    """Counts the terms of texts that have a number."""

    def __init__(self, numbers: dict[str, int]):
        def both(word: str) -> int:
            """One more than the number of a word's first term, and of its second in the upper half."""
            terms = terms_of(word)
            if not terms:
                return 0
            first = numbers.get(terms[0], -1) + 1
            return first if len(terms) == 1 else first | numbers.get(terms[1], -1) + 1 << 32
        self.words = Remembered(both)

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms in ``text``, ascending, and how often each occurs."""
        words = Counter((text or "").lower().split())
        pairs = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        times = np.fromiter(words.values(), np.int64, len(words))
        terms = np.concatenate([pairs & 0xFFFFFFFF, pairs >> 32])
        known = terms > 0
        terms, at = np.unique(terms[known] - 1, return_inverse=True)
        return terms, np.bincount(at, np.concatenate([times, times])[known], len(terms))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """The weight of each term in each example, listed by term and block of examples.

    Each entry (a term in a block) keeps its largest weight, so blocks without any of the
    nearest examples are passed over.  Terms of more than a 32nd of the examples are
    kept as full rows instead and added up for many texts at once.
    """

    def __init__(self, terms: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_terms: int, n_examples: int):
        self.n_blocks = -(-n_examples // BLOCK)
        sizes = np.bincount(terms, minlength=n_terms)
        common = sizes > n_examples / 32
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((int(common.sum()), self.n_blocks * BLOCK), np.float32)
        full = common[terms]
        self.rows[self.row[terms[full]], examples[full]] = weights[full]

        terms, examples, weights = terms[~full], examples[~full], weights[~full].astype(np.float32)
        order = np.lexsort((examples, terms))
        self.examples, self.weights = examples[order].astype(np.int32), weights[order]
        entries = terms[order] * self.n_blocks + self.examples // BLOCK
        self.posting_starts = np.flatnonzero(np.diff(entries, prepend=-1))
        self.posting_counts = np.diff(self.posting_starts, append=len(entries))
        entries = entries[self.posting_starts]
        self.blocks = (entries % max(self.n_blocks, 1)).astype(np.int32)
        self.largest = np.maximum.reduceat(self.weights, self.posting_starts) if len(entries) else self.weights
        self.entry_counts = np.bincount(entries // max(self.n_blocks, 1), minlength=n_terms)
        self.entry_starts = np.cumsum(self.entry_counts) - self.entry_counts

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text's terms and weights, the ``k`` examples of highest cosine and their cosines.

        The result is exact; of equally near examples the first count.
        """
        spread = np.zeros((len(texts), len(self.rows)), np.float32)
        for at, (terms, weights) in enumerate(texts):
            rows = self.row[terms]
            spread[at, rows[rows >= 0]] = weights[rows >= 0]
        return [self._finish(scores, terms, weights, k) for scores, (terms, weights) in zip(spread @ self.rows, texts)]

    def _finish(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the listed terms to the ``scores`` of common ones, where that can matter."""
        counts = self.entry_counts[terms]
        entries, weights = _ranges(self.entry_starts[terms], counts), np.repeat(weights, counts)
        blocks = self.blocks[entries]
        # No weight is negative, so the nearest are at least as near as they are by common terms.
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0
        most = scores.reshape(-1, BLOCK).max(1) + np.bincount(blocks, self.largest[entries] * weights, self.n_blocks)
        open_blocks = (most >= least - 1e-5)[blocks]
        entries, weights = entries[open_blocks], weights[open_blocks]
        counts = self.posting_counts[entries]
        at = _ranges(self.posting_starts[entries], counts)
        scores = scores + np.bincount(self.examples[at], self.weights[at] * np.repeat(weights, counts), len(scores))
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0
        near = np.flatnonzero((scores >= least) & (scores > 0))
        near = near[np.argsort(-scores[near], kind="stable")][:k]
        return near, scores[near]


@dataclass
class Examples:
    """Labelled examples as an inverted index of all their terms, with vectors of unit length."""

    terms: list[str]
    term_weights: np.ndarray
    index: BlockMaxIndex
    labels: np.ndarray
    ids: list
    label_weights: tuple[float, float]
    no_terms_score: float

    @cached_property
    def known(self) -> KnownTerms:
        """Made once in each worker, so that it remembers words from task to task."""
        return KnownTerms({term: at for at, term in enumerate(self.terms)})

    def scores(self, texts: Iterable[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[float, list]]:
        """For each text's terms and their counts, the share of toxic votes and the toxic examples that voted.

        The nearest ``k`` examples vote, each weighed by closeness.
        """
        vectors = []
        for terms, counts in texts:
            weights = (1 + np.log(counts)) * self.term_weights[terms]
            vectors.append((terms, (weights / max(np.linalg.norm(weights), 1e-9)).astype(np.float32)))
        for near, closeness in self.index.nearest(vectors, k):
            labels = self.labels[near]
            voted = closeness ** 2 * np.where(labels == 1, self.label_weights[1], self.label_weights[0])
            score = float((voted * labels).sum() + 0.01 * self.no_terms_score) / float(voted.sum() + 0.01)
            yield min(1.0, max(0.0, score)), [self.ids[at] for at in near[labels == 1][:3]]


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = 4000) -> Examples:
    """Build the index from ``labels(doc_id, toxic)`` and the texts of those documents.

    At most ``max_examples`` labelled documents are used, half of each label as
    far as there are enough, picked by the hash of their id; of near-copies, told
    by three equal minimum hashes of their terms, one stays.  All their terms
    are indexed.  A term weighs its inverse document frequency, counted over all
    ``docs``, times the root of its chi-squared, which says how unevenly it is
    spread over the two labels: by frequency alone, topics outweigh insults.
    """
    spark = docs.sparkSession
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    totals = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [labels.where(F.col("toxic") == label).orderBy(*order).limit(max_examples // 2) for label in (0, 1)]
    picked = cut_lineage(picked[0].unionByName(picked[1]), "labelled")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [count_terms(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"),
             pa.array([list(x) for x in found], pa.list_(pa.string())),
             pa.array([list(x.values()) for x in found], pa.list_(pa.int64()))],
            names=["doc_id", "toxic", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    toxic_type = labels.schema["toxic"].dataType.simpleString()
    examples = cut_lineage(map_texts(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text"),
        f"doc_id {id_type}, toxic {toxic_type}, terms array<string>, counts array<long>", count), "examples")
    # Copies of one text would make its chance words look telling: one of each group counts.
    same = [F.array_min(F.transform("terms", lambda term, seed=seed: F.xxhash64(F.lit(seed), term))) for seed in range(3)]
    examples = (examples.withColumn("_same", F.array(*same)).withColumn(
        "_copy", F.expr("row_number() OVER (PARTITION BY toxic, _same ORDER BY doc_id)"))
        .where("_copy = 1").drop("_same", "_copy"))
    found = examples.select("doc_id", "toxic", "terms", "counts").orderBy(*order).toArrow()
    is_toxic = np.array(found["toxic"].to_pylist(), int)
    toxic, clean = int(is_toxic.sum()), int((1 - is_toxic).sum())
    rows = np.repeat(np.arange(len(is_toxic)), np.array(pc.list_value_length(found["terms"]).to_pylist(), int))
    words = pa.array([], pa.string()).dictionary_encode() if not len(rows) else (
        pc.list_flatten(found["terms"]).combine_chunks().dictionary_encode())
    terms, held = words.dictionary.to_pylist(), words.indices.to_numpy()
    times = pc.list_flatten(found["counts"]).to_numpy()
    numbers = {term: at for at, term in enumerate(terms)}

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = KnownTerms(numbers), np.zeros(len(numbers) + 1, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                seen[known.count(text)[0]] += 1
                seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["term", "n"])

    counted = (docs.select("text").mapInArrow(frequencies, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    seen = np.zeros(len(terms) + 1)
    seen[counted["term"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    # Chi-squared of the two-by-two table of label and term.
    a = np.bincount(held, is_toxic[rows], len(terms))
    b = np.bincount(held, 1 - is_toxic[rows], len(terms))
    chi = ((toxic + clean) * (a * (clean - b) - b * (toxic - a)) ** 2
           / ((a + b) * np.maximum(toxic + clean - a - b, 0.5) * max(toxic, 0.5) * max(clean, 0.5)))
    term_weights = idf * np.sqrt(chi)
    weights = (1 + np.log(times)) * term_weights[held]
    norms = np.sqrt(np.bincount(rows, weights ** 2, len(is_toxic)))
    index = BlockMaxIndex(held, rows, weights / np.maximum(norms, 1e-9)[rows], len(terms), len(is_toxic))
    # Weigh votes so that the picked examples stand for all labelled documents.
    label_weights = totals.get(0, 0) / max(clean, 1), totals.get(1, 0) / max(toxic, 1)
    silent = [label_weights[label] * int(((norms == 0) & (is_toxic == label)).sum()) for label in (0, 1)]
    if not sum(silent):
        silent = [totals.get(0, 0), totals.get(1, 0)]
    return Examples(terms, term_weights, index, is_toxic, found["doc_id"].to_pylist(), label_weights,
                    silent[1] / max(sum(silent), 1e-9))


def score_texts(docs: DataFrame, examples: Examples, neighbours: int = 15) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of toxic examples) of each whole text.

    Texts without a known term, empty and NULL ones included, get the share of
    toxic documents among examples without one, or among all labelled documents
    if every example has one.  The index has a fixed largest
    size and is sent to every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, found = batch.column("text").to_pylist(), []
        for at in range(0, len(texts), BLOCK):
            found.extend(shared.value.scores(map(shared.value.known.count, texts[at:at + BLOCK]), neighbours))
        scores, evidence = zip(*found)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores, pa.float64()),
             pa.array(evidence, pa.list_(batch.schema.field("doc_id").type))], names=["doc_id", "score", "evidence"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, score double, evidence array<{id_type}>", score)
