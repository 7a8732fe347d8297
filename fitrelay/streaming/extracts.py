"""Sync runs driven by report extracts arriving as a stream.

A producer publishes each full report extract as a Parquet folder and then a
small marker naming it (:func:`publish_extract`); the marker is written only
after the extract is complete, so the stream never sees half an extract.
The stream reads the markers one file per micro-batch and runs one sync cycle
per extract; the extract itself is read as an ordinary parallel scan.

The execution id is derived from the micro-batch id, and an execution already
committed in the run history is skipped, so replaying the last micro-batch
after a restart does not run it twice.  Delivery state lives in the snapshot
store rather than in streaming state: a row counts as delivered only once the
receiver acknowledged it, so failed rows are offered again by later extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitrelay.plans.sync import SyncConfig, run_sync
from fitrelay.sources.history import RunHistory

MARKER_SCHEMA = "extract string"


def publish_extract(report: DataFrame, landing_root: str, name: str) -> str:
    """Write one extract and then its marker; returns the extract path."""
    root = landing_root.rstrip("/")
    path = f"{root}/extracts/{name}"
    report.write.mode("errorifexists").parquet(path)
    spark = report.sparkSession
    spark.createDataFrame([(path,)], MARKER_SCHEMA).coalesce(1).write.mode(
        "errorifexists").json(f"{root}/markers/{name}")
    return path


def start_extract_sync(
    spark: SparkSession,
    landing_root: str,
    config: SyncConfig,
    checkpoint_path: str,
    execution_prefix: str,
    available_now: bool = True,
):
    """Start the stream over ``<landing_root>/markers``; returns the StreamingQuery."""
    history = RunHistory(spark, config.store_root)

    def run_batch(markers: DataFrame, batch_id: int) -> None:
        # One marker per micro-batch (a few bytes each) names its extract.
        paths = sorted(r.extract for r in markers.collect())
        for i, path in enumerate(paths):
            execution_id = f"{execution_prefix}-{batch_id}-{i}"
            if history.is_committed(config.sync_key, execution_id):
                continue
            run_sync(spark, spark.read.parquet(path), config, execution_id)

    stream = (spark.readStream.schema(MARKER_SCHEMA).option("maxFilesPerTrigger", 1)
              .json(f"{landing_root.rstrip('/')}/markers/*/part-*.json"))
    writer = (stream.writeStream.foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
