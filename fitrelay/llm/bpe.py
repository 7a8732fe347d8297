"""Byte-level BPE encoding by replaying merges over many words at once."""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fitrelay.llm.texts import map_texts

# Splits a text into the pieces that merges never cross.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Merges of this many successive ranks share an entry of the index.
BAND = 1000

# Encoded words a worker remembers between slices.
REMEMBERED_WORDS = 500_000


class ByteBpe:
    """A rank file: one base64 token and its rank per line; the rank is the id.

    Ranks must come from BPE training, which makes every token before any longer
    token that is built from it.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.byte_ids = np.array([self.ranks[bytes([value])] for value in range(256)], np.int64)
        merges = sorted((self.ranks[token[:at]] << 32 | self.ranks[token[at:]], rank)
                        for token, rank in self.ranks.items() for at in range(1, len(token))
                        if token[:at] in self.ranks and token[at:] in self.ranks)
        self.pairs, self.merged_ranks = map(np.array, zip(*merges))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split(text) for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        known = self.words
        new = list({word for words in split for word in words if word not in known})
        known.update(zip(new, self.replay([word.encode() for word in new])))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two tokens as one, or -1; a token of -1 has no partner."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged_ranks[at], -1)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Apply every merge, lowest rank first, to all words together.

        The words' tokens lie in one array, linked to their neighbours.  ``spots``
        is the inverted index: for each band of merges, the positions of their left
        tokens.  Words don't affect each other, so a step takes from the lowest band
        each word's merge of lowest rank, wherever it applies, and touches only
        those positions and their two neighbours.
        """
        if not words:
            return []
        whole = np.fromiter((self.ranks.get(word, -1) for word in words), np.int64, len(words))
        sizes = np.where(whole >= 0, 1, np.fromiter(map(len, words), np.int64, len(words)))
        ends = np.cumsum(sizes)
        count = int(ends[-1])
        raw = b"".join(b"\0" if rank >= 0 else word for word, rank in zip(words, whole.tolist()))
        # The last place stands for "no neighbour".
        ids = np.append(self.byte_ids[np.frombuffer(raw, np.uint8)], -1)
        ids[(ends - sizes)[whole >= 0]] = whole[whole >= 0]
        word_at = np.repeat(np.arange(len(words)), sizes)
        after = np.append(np.arange(1, count + 1), count)
        before = np.append(np.arange(-1, count - 1), count)
        after[ends - 1] = before[ends - sizes] = count

        ranks = np.full(count + 1, -1)
        spots: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(places: np.ndarray) -> None:
            """Look up the merges that start at ``places`` and enter them in the index."""
            found = ranks[places] = self.merged(ids[places], ids[after[places]])
            places = places[found >= 0]
            bands = found[found >= 0] // BAND
            order = np.argsort(bands, kind="stable")
            places, bands = places[order], bands[order]
            starts = np.flatnonzero(np.diff(bands, prepend=-1))
            for band, part in zip(bands[starts].tolist(), np.split(places, starts[1:])):
                if band not in spots:
                    spots[band] = []
                    heapq.heappush(waiting, band)
                spots[band].append(part)

        note(np.arange(count))
        while waiting:
            band = heapq.heappop(waiting)
            left = np.sort(np.concatenate(spots.pop(band)))
            left = left[np.diff(left, prepend=-1) > 0]
            found = ranks[left]
            current = (found >= 0) & (found // BAND == band)
            left, found = left[current], found[current]
            if not len(left):
                continue
            starts = np.flatnonzero(np.diff(word_at[left], prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(found, starts), np.diff(np.append(starts, len(left))))
            if (found > lowest).any():
                spots[band] = [left[found > lowest]]
                heapq.heappush(waiting, band)
            left = left[found == lowest]
            if (after[left][:-1] == left[1:]).any():
                left = _apart(left, after[left])
            right = after[left]
            follower = after[right]
            ids[left], ids[right], ranks[right] = ranks[left], -1, -1
            after[left], before[follower] = follower, left
            touched = np.concatenate([left, before[left]])
            note(touched[touched < count])
        stay = ids[:count] >= 0
        limits = (4 * np.append(0, np.cumsum(stay)[ends - 1])).tolist()
        flat = ids[:count][stay].astype(np.int32).tobytes()
        return [flat[start:end] for start, end in zip(limits, limits[1:])]


def _apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in a run of one letter, every other one from the left."""
    at = np.arange(len(left))
    first = np.append(True, right[:-1] != left[1:])
    return left[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]


@lru_cache(maxsize=2)
def tokenizer(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The worker's tokenizer for a rank file, kept between tasks."""
    return ByteBpe(path, pattern)


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded`` (binary), one row
    per input row.  NULL and empty texts have no ids.  ``rank_file`` must be
    readable on every executor.  Each task gathers the distinct words of a slice
    of the corpus and replays the merges over all of them at once; nothing is
    shuffled and other columns of ``docs`` are not read.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = tokenizer(rank_file, pattern)
        encoded = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded))),
             pa.array([bpe.decode(ids) for ids in encoded], pa.binary())],
            names=["doc_id", "ids", "decoded"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, ids array<int>, decoded binary", encode)
