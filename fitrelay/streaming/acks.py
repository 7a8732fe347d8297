"""Receiver answers as a stream: per-key acknowledgement status.

Answers land as Parquet files; the stream reads them in whatever splits they
arrive, drops exact repeats (state keeps one fingerprint per distinct
answer), expands accepted answers into per-key entries and keeps one row per
key: ever acknowledged, ever rejected, number of entries and the latest
receipt time.  Each micro-batch writes the complete result as a new folder
``<output>/epoch=<n>``; a restart resumes from the checkpoint, so no answer is
counted twice and a half-written epoch is simply superseded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fitrelay.operators.delivery import parse_acks
from fitrelay.schemas import RECEIVER_RESPONSES_SCHEMA


def answer_fingerprint() -> F.Column:
    """SHA-256 of an answer's full content (NULLs kept), for exact-repeat removal."""
    return F.sha2(F.to_json(F.struct(*[
        F.unix_micros(f.name).alias(f.name) if f.dataType == TimestampType() else F.col(f.name)
        for f in RECEIVER_RESPONSES_SCHEMA.fields]),
                            {"ignoreNullFields": "false"}), 256)


def key_status(answers: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per key: acked, rejected, entries and last_received_at (batch or stream)."""
    if not deduplicated:
        answers = answers.dropDuplicates()
    entries = parse_acks(answers, ["received_at"], deduplicate=False)
    return entries.groupBy("tax_id_code").agg(
        F.bool_or("succeeded").alias("acked"),
        F.bool_or(~F.col("succeeded")).alias("rejected"),
        F.count(F.lit(1)).alias("entries"),
        F.max("received_at").alias("last_received_at"))


def start_ack_stream(spark: SparkSession, answers_dir: str, output_path: str,
                     checkpoint_path: str, file_glob: str | None = None,
                     files_per_trigger: int | None = None, available_now: bool = True,
                     bytes_per_trigger: int = 1 << 30):
    """Start the streaming reconciliation; returns the StreamingQuery.

    ``answers_dir`` is the landing folder; ``file_glob`` optionally restricts
    which file names in it hold answers.  Each micro-batch writes the complete
    result, so it takes as many waiting files as ``bytes_per_trigger`` allows,
    unless ``files_per_trigger`` sets their number.
    """
    reader = spark.readStream.schema(RECEIVER_RESPONSES_SCHEMA)
    reader = (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger
              else reader.option("maxBytesPerTrigger", bytes_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(answers_dir)
    unique = (stream.withColumn("_answer", answer_fingerprint())
              .dropDuplicates(["_answer"]).drop("_answer"))
    status = key_status(unique, deduplicated=True)

    base = output_path.rstrip("/")

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/epoch={epoch:012d}")
        # A one-row pointer, appended after the epoch is complete.
        spark.createDataFrame([(epoch,)], "epoch long").coalesce(1).write.mode(
            "append").parquet(f"{base}/_epochs")

    writer = (status.writeStream.outputMode("complete").foreachBatch(write_epoch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_status(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows of the most recent complete epoch written by the stream.

    The pointer table names epochs only after they are fully written, so the
    newest pointer always names a complete result; only that epoch is read.
    Before any answer has arrived the result has no rows.
    """
    base = output_path.rstrip("/")
    try:
        newest = spark.read.parquet(f"{base}/_epochs").agg(F.max("epoch")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return key_status(spark.createDataFrame([], RECEIVER_RESPONSES_SCHEMA))
    return spark.read.parquet(f"{base}/epoch={newest:012d}")
