"""Declared-schema scans of the clinic's relational tables.

Tables are read from an extract folder of Parquet files (``<dir>/<table>.parquet``)
or straight from the database over JDBC.  Either way every column is cast to
its declared type right at the scan, so plans above never see driver-specific
types, and a missing declared column fails the job instead of silently
becoming NULL.  The casts are no-ops when the file types already match, so
Parquet filter pushdown and column pruning still reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitrelay.schemas import RECEIVER_RESPONSES_SCHEMA, REPORT_TABLES, SOURCE_SCHEMAS


# Largest catalogue (in rows) that is broadcast to every task of a join.
BROADCAST_MAX_ROWS = 200_000

# Lookup tables whose size does not grow with the data.
CATALOGUE_TABLES = ["companies", "users", "tests", "risks"]


class MissingColumnError(ValueError):
    """A declared column is absent from a source table."""


def apply_declared_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns with their declared types, failing on gaps."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def unreadable_values(raw: DataFrame, schema: T.StructType) -> Column:
    """Number of values in ``raw`` that do not convert to their declared type.

    Only columns stored with another type are read for it.
    """
    stored = {field.name.lower(): field for field in raw.schema}
    total = F.lit(0)
    for declared in schema:
        field = stored[declared.name.lower()]
        if field.dataType != declared.dataType:
            value = raw[field.name]
            total = total + F.count_if(value.isNotNull() & value.try_cast(declared.dataType).isNull())
    return total


def read_parquet_table(spark: SparkSession, location: str, table: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """One table of a Parquet extract folder, with its declared schema."""
    schema = schema or SOURCE_SCHEMAS[table]
    return apply_declared_schema(_stored_table(spark, location, table), schema, table)


def _stored_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


@dataclass
class JdbcSource:
    """Connection settings for a parallel JDBC read of the clinic database.

    Each table is split into ``num_partitions`` id ranges between the bounds
    given in ``id_bounds`` (query ``min(id), max(id)`` once per run, or use the
    auto-increment counters).  Date columns that may hold zero dates are
    selected as text by the database, so Spark never casts ``0000-00-00``.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 64
    id_bounds: dict[str, tuple[int, int]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """One table with the types that the database gives its columns."""
        schema = SOURCE_SCHEMAS[table]
        select_list = ", ".join(
            f"CAST({f.name} AS CHAR) AS {f.name}"
            if f.name in ("expiration_date", "transmission_date", "result_file_date")
            else f.name
            for f in schema.fields
        )
        subquery = f"(SELECT {select_list} FROM {table}) AS src"
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", subquery)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if table in self.id_bounds:
            low, high = self.id_bounds[table]
            reader = (reader.option("partitionColumn", "id").option("lowerBound", str(low))
                      .option("upperBound", str(high))
                      .option("numPartitions", str(self.num_partitions)))
        return reader.load()


class SourceTables:
    """Lazy access to the report's source tables from one location.

    ``location`` is either a folder of Parquet extracts or a :class:`JdbcSource`.
    Each table is scanned on first use; nothing is read eagerly.
    """

    def __init__(self, spark: SparkSession, location: str | JdbcSource):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = apply_declared_schema(self.stored(table), SOURCE_SCHEMAS[table], table)
        return self._cache[table]

    def stored(self, table: str) -> DataFrame:
        """A table as it is stored, before its declared types are applied."""
        if isinstance(self.location, JdbcSource):
            return self.location.read(self.spark, table)
        return _stored_table(self.spark, self.location, table)

    def row_count(self, table: str) -> int:
        """Rows of a table, counted once per instance.

        The first request counts every catalogue table in one job (Parquet
        answers from file footers), since they are usually checked together.
        """
        if table not in self._counts:
            names = sorted({table, *CATALOGUE_TABLES} - set(self._counts))
            counted = source_row_counts(self, names).collect()
            self._counts.update({r.table_name: r.rows for r in counted})
        return self._counts[table]

    def bounded_broadcast(self, table: str, df: DataFrame,
                          max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """``df`` (a projection of ``table``) hinted for broadcast if the table is small.

        Catalogue tables (companies, doctors, tests, risks) keep their size as
        the data grows; their row count is checked rather than assumed, and a
        table above ``max_rows`` is joined the ordinary way.
        """
        if self.row_count(table) <= max_rows:
            return F.broadcast(df)
        return df

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        return self[table]


def read_receiver_responses(spark: SparkSession, location: str) -> DataFrame:
    """Raw answers of the receiver, one row per HTTP response as received."""
    return read_parquet_table(spark, location, "receiver_responses", RECEIVER_RESPONSES_SCHEMA)


def source_row_counts(tables: SourceTables, names: list[str] | None = None) -> DataFrame:
    """Rows read per source table, soft-deleted and repeated rows included.

    Reading the result fails if a table holds a value that does not convert to its
    declared type; the same scan counts those.  The union of the one-row results is tiny.
    """
    parts = []
    for name in names or REPORT_TABLES:
        tables[name]  # fails if a declared column is missing
        stored = tables.stored(name)
        counts = stored.agg(F.count(F.lit(1)).alias("rows"), unreadable_values(stored, SOURCE_SCHEMAS[name]).alias("unreadable"))
        problem = F.concat(F.col("unreadable").cast("string"), F.lit(f" values of table {name} do not have their declared type"))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.when(
            F.col("unreadable") > 0, F.raise_error(problem).cast("long")).otherwise(F.col("rows")).alias("rows")))
    return reduce(DataFrame.unionByName, parts)
