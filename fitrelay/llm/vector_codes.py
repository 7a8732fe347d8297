"""Compress vectors into short codes with one codebook per part, in exact integer arithmetic."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.session import cut_lineage

# Vectors per block of the stored table.
BLOCK = 32
# Rows sorted and stored together.
SLICE = 8192


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of integer ``points`` (rows x axes) along a Hilbert curve.

    Each axis is scaled to a few bits, as many as fit a 63-bit number; of more
    than 63 axes the first 63 count.
    """
    points = points[:, :63]
    axes = points.shape[1]
    bits = min(10, 63 // axes)
    low = points.min(0)
    span = np.maximum(points.max(0) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    # From the top bit down, undo the turns and reflections of the curve's cells.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(axes):
            inside = (x[axis] >> bit & 1).astype(bool)
            turned = np.where(inside, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(inside, below, turned)
            x[axis] ^= turned
    # The Gray code of the cells, then one number from the bits of all axes.
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = key << 1 | (x[axis] ^ flips) >> bit & 1
    return np.argsort(key, kind="stable")


class PartBlocks:
    """One part of many vectors, sorted and cut into blocks with their boxes and sums."""

    def __init__(self, points: np.ndarray):
        count, axes = points.shape
        starts = np.arange(0, count, BLOCK)
        self.points = points
        # The last block is filled up with copies of the last point.
        filled = np.concatenate([points, np.repeat(points[-1:], -count % BLOCK, 0)])
        self.blocks = filled.reshape(-1, BLOCK, axes)
        self.low, self.high = self.blocks.min(1), self.blocks.max(1)
        self.sums = np.add.reduceat(points, starts)
        self.sizes = np.diff(starts, append=count)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries may be nearest to some point of each block (blocks x entries).

        An entry is out if its least distance to the box exceeds the greatest
        distance of another: that one is then nearer to every point in the box.
        """
        under, over = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
        greatest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(2)
        return least <= greatest.min(1)[:, None]

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point and its squared distance."""
        codes, errors = nearest_listed(self.blocks, entries, self.shortlists(entries))
        return codes.ravel()[:len(self.points)], errors.ravel()[:len(self.points)]

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Number and sum of the points nearest to each entry (entries x (1 + axes)).

        Blocks with a single listed entry add their stored sums.
        """
        listed = self.shortlists(entries)
        found = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
        single = listed.sum(1) == 1
        np.add.at(found, listed[single].argmax(1), np.column_stack([self.sizes, self.sums])[single])
        points = self.points[np.repeat(~single, self.sizes)]
        codes, _ = nearest_listed(self.blocks[~single], entries, listed[~single])
        np.add.at(found, codes.ravel()[:len(points)], np.insert(points, 0, 1, axis=1))
        return found


def nearest_listed(blocks: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest listed entry of each point in each block, and its squared distance.

    Blocks with equally many listed entries are compared together.  The lower
    index wins ties.
    """
    codes = np.empty(blocks.shape[:2], np.int64)
    errors = np.empty_like(codes)
    sizes = listed.sum(1)
    order = np.argsort(~listed, axis=1, kind="stable")
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        choice = order[at, :size]
        away = np.zeros((len(at), BLOCK, size), np.int64)
        for axis in range(entries.shape[1]):
            away += (blocks[at, :, axis, None] - entries[choice, axis][:, None]) ** 2
        best = away.argmin(2)
        codes[at] = np.take_along_axis(choice, best, 1)
        errors[at] = np.take_along_axis(away, best[:, :, None], 2)[:, :, 0]
    return codes, errors


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _scaled(batch: pa.RecordBatch, dimension: int, scale: int) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.floor(values * scale)
    # Squared distances of whole vectors, and their sums in a block, must fit 64 bits.
    if values.size and np.abs(values).max() > math.isqrt((1 << 60) // dimension):
        raise ValueError("components are too large for exact codes")
    return values.astype(np.int64).reshape(-1, dimension)


def store_blocks(vectors: DataFrame, dimension: int, parts: int, scale: int) -> DataFrame:
    """Slices of ``vectors(vec_id, label, vector)``, each part of them sorted along a Hilbert curve."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                whole = _scaled(rows, dimension, scale)
                orders, points = [], []
                for part in np.split(whole, parts, axis=1):
                    orders.append(hilbert_order(part).astype("<i4"))
                    points.append(part[orders[-1]].astype("<i4"))
                ends = pa.array([0, rows.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, rows.column(name)) for name in ("vec_id", "label")]
                    + [pa.array([np.concatenate(orders).tobytes()]), pa.array([np.concatenate(points).tobytes()])],
                    names=["vec_id", "label", "orders", "points"])

    types = [vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    return cut_lineage(vectors.mapInArrow(
        store, f"vec_id array<{types[0]}>, label array<{types[1]}>, orders binary, points binary"), "vector_blocks")


def _read_points(data: bytes, parts: int, width: int) -> np.ndarray:
    return np.frombuffer(data, "<i4").astype(np.int64).reshape(parts, -1, width)


def refine(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry (parts x entries x axes) by the floored mean of its points.

    Tasks send one sum per part and entry, and the driver gets their totals: as
    many numbers as the codebooks hold.  Entries without points stay.
    """
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for data in batch.column("points"):
                for part, points in enumerate(_read_points(data.as_py(), parts, width)):
                    found[part] += PartBlocks(points).totals(codebooks[part])
        part, entry = (x.ravel() for x in np.indices((parts, entries)))
        used = found[:, :, 0].ravel() > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[used]), pa.array(entry[used]), pa.array(list(found.reshape(-1, 1 + width)[used]), pa.list_(pa.int64()))],
            names=["part", "entry", "sums"])

    sums = blocks.select("points").mapInArrow(add, "part long, entry long, sums array<long>")
    totals = sums.groupBy("part", "entry").agg(*[F.sum(F.col("sums")[at]).alias(f"s{at}") for at in range(1 + width)])
    refined = codebooks.copy()
    for part, entry, count, *total in totals.collect():
        refined[part, entry] = [x // count for x in total]
    return refined


def assign(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and squared ``error`` of every vector."""
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                points = _read_points(batch.column("points")[row].as_py(), parts, width)
                orders = np.frombuffer(batch.column("orders")[row].as_py(), "<i4").reshape(parts, -1)
                codes = np.empty((points.shape[1], parts), np.uint8)
                errors = np.zeros(points.shape[1], np.int64)
                for part, order in enumerate(orders):
                    codes[order, part], away = PartBlocks(points[part]).nearest(codebooks[part])
                    errors[order] += away
                text = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name)[row].values for name in ("vec_id", "label")]
                    + [pa.array([text[at:at + 2 * parts] for at in range(0, len(text), 2 * parts)], pa.string()),
                       pa.array(errors)], names=["vec_id", "label", "code", "error"])

    types = {name: blocks.schema[name].dataType.elementType.simpleString() for name in ("vec_id", "label")}
    return blocks.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def _first_vectors(vectors: DataFrame, count: int) -> list[list[float]]:
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(count)
    return [row["vector"] for row in first.collect()]


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (parts x entries x axes) they refer to.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``.  Components become the integers
    ``floor(scale * x)`` and vectors are cut into ``parts`` equal pieces.  The codebooks
    start from the vectors of the smallest ids and are refined in ``rounds`` passes
    over stored blocks; no vector is shuffled.  There may be at most 256 entries.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left
    out, as are those not as long as the first; repeated rows each count.
    Without any usable vector the result is empty and the codebooks have no entries.
    A length that ``parts`` does not divide is an error, as are components so large
    that squared distances leave 64 bits.
    """
    vectors = vectors.select("vec_id", "label", "vector").where(usable("vector"))
    first = _first_vectors(vectors, entries)
    dimension = len(first[0]) if first else parts
    if dimension % parts:
        raise ValueError(f"{dimension} components cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == dimension)
    if any(len(vector) != dimension for vector in first):
        first = _first_vectors(vectors, entries)
    start = np.floor(np.array(first, np.float64).reshape(-1, dimension) * scale).astype(np.int64)
    codebooks = np.stack(np.split(start, parts, axis=1))
    blocks = store_blocks(vectors, dimension, parts, scale)
    for _ in range(rounds if first else 0):
        codebooks = refine(blocks, codebooks)
    return assign(blocks, codebooks), codebooks
