"""Where each run's full export went, dry and failed runs included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitrelay.session import one_row
from fitrelay.sources.exports import append_table
from fitrelay.sources.history import RunHistory

LOG_SCHEMA = ("sync_key string, execution_id string, dry_run boolean, export_path string, record_count long, "
              "exported_at timestamp")


class ExportError(RuntimeError):
    """A logged export does not hold the records that were written to it."""


class ExportLog:
    """The table at ``<root>/export_log``: one row per run, appended before delivery and never changed.

    The run history tells only of runs that committed; this log also has those that
    sent nothing or failed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.path = f"{root.rstrip('/')}/export_log"

    def append(self, sync_key: str, execution_id: str, dry_run: bool, export_path: str, record_count: int,
               exported_at: dt.datetime) -> None:
        row = {"sync_key": sync_key, "execution_id": execution_id, "dry_run": dry_run, "export_path": export_path,
               "record_count": record_count, "exported_at": exported_at}
        append_table(one_row(self.spark, row, LOG_SCHEMA), self.path)

    def rows(self) -> DataFrame:
        """The logged exports, with whether their run ``committed`` a run-history row."""
        runs = RunHistory(self.spark, self.root).rows().select("sync_key", "execution_id", F.lit(True).alias("committed")).distinct()
        return (self.spark.read.schema(LOG_SCHEMA).parquet(self.path).join(runs, ["sync_key", "execution_id"], "left")
                .fillna(False, ["committed"]))

    def check(self, since: dt.datetime | None = None) -> None:
        """Read the exports logged ``since`` then back and compare their numbers of records.

        Raises :class:`ExportError` for an export with other records than logged; one
        that is gone makes the read itself fail.
        """
        logged = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        if since is not None:
            logged = logged.where(F.col("exported_at") >= F.lit(since))
        expected = {row["export_path"].rsplit("/", 1)[1]: row for row in logged.collect()}
        if not expected:
            return
        # A record may span lines; the first of each export is its header.
        records = (self.spark.read.schema("first_field string").option("multiLine", True).option("escape", '"')
                   .csv([row["export_path"] for row in expected.values()]))
        folder = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias("export")
        found = {row["export"]: row["count"] - 1 for row in records.groupBy(folder).count().collect()}
        wrong = [row["export_path"] for name, row in expected.items() if found.get(name) != row["record_count"]]
        if wrong:
            raise ExportError(f"exports with other records than logged: {wrong}")
