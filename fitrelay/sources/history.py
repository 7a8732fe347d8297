"""Append-only run history and the sync state derived from it.

Every finished run appends one row.  The current state of a sync key is its
latest row: the later ``last_run_at`` wins, and on equal times the later
append (``append_seq``).  Nothing is ever updated in place, so a run that
stops before appending its row leaves no trace: the run row is the commit
point of a sync cycle.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitrelay.operators.latest import latest_per_key
from fitrelay.session import one_row

HISTORY_SCHEMA = T.StructType([
    T.StructField("sync_key", T.StringType()),
    T.StructField("execution_id", T.StringType()),
    T.StructField("current_version", T.StringType()),
    T.StructField("last_run_at", T.TimestampType()),
    T.StructField("last_status", T.StringType()),
    T.StructField("last_total_rows", T.LongType()),
    T.StructField("last_changed_rows", T.LongType()),
    T.StructField("last_returned_rows", T.LongType()),
    T.StructField("last_status_code", T.IntegerType()),
    T.StructField("last_failed_keys", T.ArrayType(T.StringType())),
    T.StructField("last_error", T.StringType()),
    T.StructField("append_seq", T.LongType()),
])

STATE_COLUMNS = ["sync_key", "current_version", "last_run_at", "last_status", "last_total_rows",
                 "last_changed_rows", "last_returned_rows", "last_status_code",
                 "last_failed_keys", "last_error"]


@dataclass
class RunRecord:
    """What one committed run leaves behind."""

    sync_key: str
    execution_id: str
    current_version: str | None
    last_run_at: dt.datetime
    last_status: str
    last_total_rows: int
    last_changed_rows: int
    last_returned_rows: int
    last_status_code: int | None = None
    failed: DataFrame | None = None
    last_error: str | None = None


def row_with_keys(spark: SparkSession, values: dict, failed: DataFrame | None, schema: T.StructType) -> DataFrame:
    """One row of ``schema``: ``values``, and the keys in ``failed(tax_id_code)`` as its array column.

    Keys are sorted, NULL first.  Spark puts them into the row; the driver never holds them.
    """
    keys = next(field.name for field in schema if isinstance(field.dataType, T.ArrayType))
    if failed is None:
        return one_row(spark, values | {keys: []}, schema)
    row = failed.agg(F.sort_array(F.collect_list(F.struct("tax_id_code"))).getField("tax_id_code").alias(keys))
    return row.select(*[F.col(keys) if field.name == keys else F.lit(values[field.name]).cast(field.dataType).alias(field.name)
                        for field in schema])


class RunHistory:
    """The run-history table at ``<root>/run_history`` (Parquet, append only)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/run_history"

    def append(self, record: RunRecord) -> None:
        values = {name: getattr(record, name, None) for name in HISTORY_SCHEMA.names} | {"append_seq": time.time_ns()}
        row_with_keys(self.spark, values, record.failed, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def rows(self) -> DataFrame:
        try:
            df = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)
            df.schema
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], HISTORY_SCHEMA)
            raise

    def current_states(self) -> DataFrame:
        """One row per sync key: its latest appended run."""
        latest = latest_per_key(self.rows(), ["sync_key"], ["last_run_at", "append_seq"])
        return latest.select(*STATE_COLUMNS)

    def current_state(self, sync_key: str) -> dict | None:
        """The state of one key as a dict, or None before its first run."""
        rows = (self.current_states().where(F.col("sync_key") == sync_key).limit(1).collect())
        return rows[0].asDict() if rows else None

    def is_committed(self, sync_key: str, execution_id: str) -> bool:
        """Whether a run row exists for this key and execution id."""
        return not self.rows().where((F.col("sync_key") == sync_key)
                                     & (F.col("execution_id") == execution_id)).isEmpty()
