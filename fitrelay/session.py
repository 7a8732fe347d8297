"""Session helpers: a tuned local session and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings every job relies on.  UTC keeps audit timestamps readable; all
# wall-time arithmetic in the library works on timestamp_ntz and does not
# depend on the session zone.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "fitrelay",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` to roughly (shuffled bytes / 128 MB); adaptive
    execution coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, local_fallback: str | None = None,
               make_fallback: bool = False) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, run folders and snapshot stores of ad-hoc runs live there so
    that any executor can read them after a failure.  When the setting is
    absent (a laptop or a test) a fallback folder is registered as the
    checkpoint folder; on a cluster always configure the shared setting.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if local_fallback is None and make_fallback and spark.sparkContext.master.startswith("local["):
        local_fallback = tempfile.mkdtemp(prefix="fitrelay-")
    if local_fallback is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    os.makedirs(local_fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(local_fallback)
    spark.conf.set("spark.checkpoint.dir", local_fallback)
    return local_fallback.rstrip("/")


def fresh_subdir(base: str, prefix: str) -> str:
    """A new, unique path below ``base`` (never reused, never deleted)."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system Spark reads, is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def together(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps at the same time; their results in order.

    For steps of short Spark jobs, which leave most cores idle.  An error is raised
    when all steps have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def one_row(spark: SparkSession, values: dict, schema: T.StructType | str) -> DataFrame:
    """A table of one row, written into the plan itself, so that no Python worker has to read it."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0, 1, 1, 1).select(*[F.lit(values[field.name]).cast(field.dataType).alias(field.name) for field in fields])


def cut_lineage(df, name: str = "lineage"):
    """Write ``df`` as a table in the shared folder and continue from the written copy.

    Use when one result feeds several branches of a job: it is computed once,
    every branch reads exactly the same rows, and the copy survives the loss
    of the executors that computed it.  (An RDD checkpoint would compute the
    plan twice - once for the action, once for the write.)  Each call writes a
    new folder below ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = fresh_subdir(shared_dir(spark, make_fallback=True), name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
