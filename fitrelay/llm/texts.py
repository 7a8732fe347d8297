"""Shared helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text worked on at once; one longer text is a slice of its own.
SLICE_BYTES = 8 << 20
# Bytes of results that a worker remembers.
REMEMBERED_BYTES = 64 << 20

_held: dict[Hashable, Any] = {}


class Remembered(dict):
    """Results of ``function`` by argument; all are forgotten when they take up ``limit`` bytes."""

    def __init__(self, function: Callable[[Any], Any], limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.function, self.limit, self.size = function, limit, 0

    def __missing__(self, key: Any) -> Any:
        value = self.function(key)
        # A dictionary needs about 100 bytes for each entry besides.
        self.size += sys.getsizeof(key) + sys.getsizeof(value) + 100
        if self.size > self.limit:
            self.clear()
            self.size = 0
        self[key] = value
        return value


def worker_state(make: Callable[..., Any], *arguments: Hashable) -> Any:
    """``make(*arguments)``, kept by the worker for later slices until another operator keeps its own."""
    if (make, arguments) not in _held:
        _held.clear()
        _held[make, arguments] = make(*arguments)
    return _held[make, arguments]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of bounded text size, in order."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > SLICE_BYTES:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(df: DataFrame, schema: str | StructType,
              function: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> DataFrame:
    """Apply ``function`` to bounded slices of ``df``, which must hold a ``text`` column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = function(part)
            if made is not None and made.num_rows:
                yield made
    return df.mapInArrow(run, schema)


def row_key(*columns: str) -> Column:
    """A key for matching derived rows to their document.

    It covers the text as well as the id, so rows with a missing or repeated
    id meet only copies of themselves.
    """
    return F.xxhash64(*columns)
