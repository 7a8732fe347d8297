"""Versioned snapshot store of delivered report rows.

Each version is an immutable Parquet folder ``<root>/snapshots/<version>``.
Writing never overwrites: a version that already exists is an error, so a
reader of version N can never see it change.  A missing version reads as an
empty snapshot (with a warning), which makes every row pending again.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitrelay.plans.payload import with_fingerprint
from fitrelay.schemas import SNAPSHOT_SCHEMA
from fitrelay.session import one_row

log = logging.getLogger(__name__)

_VERSION_RE = re.compile(r"^[A-Za-z0-9._-]+$")


def _text_to(c: Column, data_type: T.DataType) -> Column:
    """Cast document text to a report column type; unreadable values become NULL."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.DateType):
        return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    if isinstance(data_type, T.TimestampNTZType):
        text = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
        return text.try_cast("timestamp_ntz")
    return c.try_cast(data_type)


class SnapshotExistsError(FileExistsError):
    """The snapshot version is already stored."""


def new_version_name(execution_id: str, when: dt.datetime | None = None) -> str:
    """A fresh version name: UTC time plus the execution id (no colons)."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return f"{when.strftime('%Y%m%dT%H%M%S%fZ')}-{execution_id}"


PARENT_SCHEMA = "parent string, depth int, ancestors array<string>"

# Longest chain of delta versions before a version is stored in full again.
MAX_CHAIN = 32


def _delivered(rows: DataFrame) -> DataFrame:
    """Rows with a non-empty fingerprint: the part of a snapshot that carries over."""
    return rows.where(F.col("_hash").isNotNull() & (F.col("_hash") != ""))


class SnapshotStore:
    """Immutable snapshot versions below ``root``.

    A version is stored either in full (``<version>/rows``) or as a delta on
    a parent version (``<version>/rows`` holds only the added rows and
    ``<version>/parent`` names the parent).  A delta version reads as the
    parent's delivered rows (non-empty fingerprint) plus its own rows, which
    is exactly what a sync commit produces: a delivered fingerprint is never
    pending again, so each commit only adds newly acknowledged rows.  Chains
    longer than ``max_chain`` are cut by storing the version in full.
    """

    def __init__(self, spark: SparkSession, root: str, max_chain: int = MAX_CHAIN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_chain = max_chain

    def path(self, version: str) -> str:
        if not _VERSION_RE.match(version):
            raise ValueError(f"invalid snapshot version name {version!r}")
        return f"{self.root}/snapshots/{version}"

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)

    def _try_read(self, path: str, schema) -> DataFrame | None:
        try:
            df = self.spark.read.schema(schema).parquet(path)
            df.schema
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def _parent(self, version: str) -> tuple[str | None, list[str]]:
        """(parent version, all ancestors nearest first) of a stored version."""
        meta = self._try_read(f"{self.path(version)}/parent", PARENT_SCHEMA)
        row = meta.first() if meta is not None else None
        if row is None:
            raise RuntimeError(f"snapshot version {version!r} has rows but no parent pointer")
        return row.parent, list(row.ancestors)

    def exists(self, version: str | None) -> bool:
        if version is None:
            return False
        return self._try_read(f"{self.path(version)}/rows", SNAPSHOT_SCHEMA) is not None

    def read(self, version: str | None) -> DataFrame:
        """The rows of ``version``; an empty snapshot when it is NULL or absent.

        A delta version reads as its own rows plus the delivered rows of all
        its ancestors, in one scan over their folders.
        """
        if version is None:
            return self.empty()
        own = self._try_read(f"{self.path(version)}/rows", SNAPSHOT_SCHEMA)
        if own is None:
            log.warning("snapshot version %s not found; treating it as empty", version)
            return self.empty()
        _, ancestors = self._parent(version)
        if not ancestors:
            return own
        older = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(
            *[f"{self.path(v)}/rows" for v in ancestors])
        return _delivered(older).unionByName(own)

    def _store(self, rows: DataFrame, version: str, parent: str | None, chain: list[str]) -> str:
        """Write the pointer, then the rows: a version without rows does not exist yet."""
        path = self.path(version)
        pointer = one_row(self.spark, {"parent": parent, "depth": len(chain), "ancestors": chain}, PARENT_SCHEMA)
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields])
        try:
            pointer.write.mode("errorifexists").parquet(f"{path}/parent")
            rows.write.mode("errorifexists").parquet(f"{path}/rows")
        except AnalysisException as err:
            if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
                raise SnapshotExistsError(f"snapshot version {version!r} already exists") from err
            raise
        return path

    def write(self, rows: DataFrame, version: str) -> str:
        """Store ``rows`` in full as a new version; fails if the version exists."""
        return self._store(rows, version, None, [])

    def write_next(self, parent: str | None, added: DataFrame, version: str) -> str:
        """Store ``parent``'s delivered rows plus ``added`` as a new version.

        Written as a delta on ``parent`` unless the parent is missing or its
        chain is already ``max_chain`` long, in which case the whole content
        is written.  ``added`` must not repeat fingerprints the parent holds.
        """
        if parent is not None and self.exists(parent):
            _, ancestors = self._parent(parent)
            chain = [parent] + ancestors
            if len(chain) < self.max_chain:
                return self._store(added, version, parent, chain)
            return self.write(_delivered(self.read(parent)).unionByName(
                added.select(*[f.name for f in SNAPSHOT_SCHEMA.fields])), version)
        return self.write(added, version)

    def import_document(self, path: str, version: str) -> str:
        """Store snapshot documents ``{"version": ..., "rows": [...]}`` as a new version.

        Rows are read with the report's column names; dates and times given
        as text are cast, fields a document lacks are NULL, and every row is
        fingerprinted again with this library's fingerprint so that later
        change detection compares like with like.  Returns the version path.
        """
        row_type = T.StructType([T.StructField(f.name, T.StringType())
                                 for f in SNAPSHOT_SCHEMA.fields])
        doc_schema = T.StructType([T.StructField("version", T.StringType()),
                                   T.StructField("rows", T.ArrayType(row_type))])
        docs = self.spark.read.option("multiLine", True).schema(doc_schema).json(path)
        rows = docs.select(F.inline("rows"))
        typed = rows.select(*[
            _text_to(F.col(f.name), f.dataType).alias(f.name)
            for f in SNAPSHOT_SCHEMA.fields if f.name != "_hash"])
        return self.write(with_fingerprint(typed), version)

    def read_tagged(self, version: str | None) -> DataFrame:
        """The rows of ``version`` with a leading ``version`` column."""
        return self.read(version).select(F.lit(version).cast("string").alias("version"), "*")
