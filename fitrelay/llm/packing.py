"""Pack tokenised documents into training sequences of a fixed capacity."""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitrelay.llm.texts import Remembered, map_texts, worker_state
from fitrelay.session import cut_lineage

# Letters whose lower case is one composed letter, then ASCII punctuation other than apostrophes.
_LATIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\\[-`{-~]*)")
# Byte-level tokenizers write the bytes without a visible character, in order, as U+0100 and up.
_BYTE_CHARACTERS = {byte: 256 + at for at, byte in enumerate(
    [*range(0, 33), *range(127, 161), 173])}


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Token ids of texts, remembering each word's ids.

    For tokenizers with lower-casing, byte-level characters and no merges across
    white space or between letters and punctuation: a text's ids are then those
    of its parts in a row.  Words of Latin letters go straight to the merge table;
    all others go through the tokenizer's own normalisation and splitting.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.words = Remembered(self.word)

    def ids(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def merge(self, letters: str) -> bytes:
        """Ids of one lower-case word of Latin letters."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return _bytes([token.id for token in self.tokenizer.model.tokenize(letters)])

    def word(self, word: str) -> bytes:
        parts = _LATIN_WORD.fullmatch(word)
        if not parts:
            return self.ids(word)
        letters = parts[1].lower()
        return self.merge(word) if letters == word else self.words[letters] + (self.words[parts[2]] if parts[2] else b"")

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those over ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers).  Only documents longer than the
    capacity are cut, into full pieces and a rest.  NULL texts count as empty:
    one piece that holds ``end_id`` alone.  The tokenizer file must be readable
    on every executor and belong to a tokenizer that drops white space.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = worker_state(WordIds, tokenizer_file).encode
        rows, pieces, starts, ids = [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            made = encode(text or "") + end
            for piece, start in enumerate(range(0, len(made), 4 * capacity)):
                rows.append(row)
                pieces.append(piece)
                starts.append(start // 4)
                ids.append(made[start:start + 4 * capacity])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
             pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, piece int, start long, length long, ids binary", cut)


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Plan sequences for ``counts`` pieces of each length: ``(lengths, times)``.

    Each sequence starts with the longest piece left and takes the longest that
    still fits until none does.  Then, while it has a gap, its smallest piece
    gives way to two unpacked ones that fill the widened gap more tightly.  The
    same fill is used as often as the counts allow, so there are about as many
    fills as lengths, however many pieces there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        free, fill, gap = left.copy(), [], capacity
        while gap and (fitting := np.flatnonzero(free[:gap + 1])).size:
            fill.append(int(fitting[-1]))
            free[fill[-1]] -= 1
            gap -= fill[-1]
        while gap and len(fill) > 1:
            pair = _best_two(free, gap + fill[-1])
            if sum(pair) <= fill[-1]:
                break
            free[fill.pop()] += 1
            for length in pair:
                free[length] -= 1
            fill = sorted([*fill, *pair], reverse=True)
            gap = capacity - sum(fill)
        used = np.bincount(fill, minlength=capacity + 1)
        lengths = np.flatnonzero(used)
        times = int((left[lengths] // used[lengths]).min())
        left -= used * times
        plan.append((fill, times))
    return plan


def _best_two(free: np.ndarray, room: int) -> tuple[int, int]:
    """The two free lengths with the largest sum up to ``room``, or zeros."""
    lengths = np.flatnonzero(free[:room])
    if not lengths.size:
        return 0, 0
    # For each length, the longest partner that still fits beside it.
    at = np.searchsorted(lengths, room - lengths, "right") - 1
    alone = (at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2)
    at = np.where(alone, at - 1, at)
    sums = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(lengths[at[best]])) if sums[best] else (0, 0)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: each piece's sequence and place in it.

    ``pieces`` needs ``length`` from 1 to ``capacity``; other columns stay, so
    leave heavy ones out and join them afterwards.  Pieces of one length are
    alike, so the plan needs only the number of pieces of each length; that, and
    a plan of at most ``capacity`` fills, is all the driver sees.  Each piece is
    then placed by its number among those of its length, counted within its part
    of the written table plus the counts of earlier parts.  Sequences have no
    gaps before or between pieces.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    pieces = cut_lineage(pieces.select(F.struct("*").alias("_piece"), "length", F.spark_partition_id().alias("_part"),
                                       F.monotonically_increasing_id().alias("_row")), "pieces")
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("count"))
    counts = {row["length"]: row["count"]
              for row in parts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    placed = dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    for fill, times in fill_sequences(counts, capacity):
        offset = 0
        for length in dict.fromkeys(fill):
            each = fill.count(length)
            slots.append((length, placed[length], placed[length] + each * times, sequence, each, offset))
            placed[length] += each * times
            offset += each * length
        sequence += times
    slots = spark.createDataFrame(
        slots, "length long, _from long, _to long, _sequence long, _each long, _offset long")

    earlier = parts.select("length", "_part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_earlier"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    numbered = (pieces.withColumn("_number", number).join(earlier, ["length", "_part"])
                .withColumn("_number", F.col("_number") + F.col("_earlier")))
    inside = F.col("_number") - F.col("_from")
    return (numbered.join(F.broadcast(slots), "length")
            .where((F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to")))
            .select(*[F.col("_piece")[column].alias(column) for column in columns],
                    (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + inside % F.col("_each") * F.col("length")).alias("offset")))
