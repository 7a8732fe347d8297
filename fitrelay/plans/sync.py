"""The acknowledged incremental sync cycle.

One run, in order of its actions:

1. read the sync state (latest run row of the key) and the snapshot it points
   to, or a chosen ``compare_version``;
2. write the fingerprinted report once, so the export and the diff see the same
   rows; repeated runs of one report share that table;
3. write the full CSV export and log where it went (dry runs included);
4. pending rows = report rows whose fingerprint was never delivered; take the
   first ``max_rows`` by position (``None``: all of them) and write them;
5. a dry run stops here and returns the request it would send;
6. put the sent rows into one request, or with ``max_rows=None`` into requests of
   at most ``batch_size`` items, deliver each through the transport once, and
   write the answers;
7. reconcile: acknowledged rows enter the next snapshot, failed keys are
   recorded, and the snapshot is written as a new immutable version;
8. append the per-key delivery audit;
9. append the run row - the commit point.  A run stopped before this step
   leaves nothing a later run reads, so the next run resends its rows
   (delivery is at least once).

Rows cross into Python only inside the delivery tasks; the driver receives
counts and the run summary.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fitrelay.operators import changes as ch
from fitrelay.operators.delivery import (
    Transport, accept_repeated_fields, assign_batches, dry_run_request, parse_acks, request_bodies,
    response_verdict, send_requests)
from fitrelay.plans.payload import payload_item, with_fingerprint
from fitrelay.schemas import REPORT_COLUMNS, RUN_SCHEMA, SNAPSHOT_SCHEMA
from fitrelay.session import together
from fitrelay.sources.export_log import ExportLog
from fitrelay.sources.exports import append_table, csv_records, export_path, write_csv_export
from fitrelay.sources.history import RunHistory, RunRecord, row_with_keys
from fitrelay.sources.snapshots import SnapshotStore, new_version_name

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Every request of a run failed (HTTP error or malformed answer)."""


@dataclass
class SyncConfig:
    """Where a sync keeps its state and how it delivers."""

    store_root: str
    sync_key: str
    endpoint: str = ""
    transport: Transport | None = None
    authorization: str | None = None
    max_rows: int | None = None
    batch_size: int = 20
    dry_run: bool = False
    compare_version: str | None = None
    delivery_parallelism: int | None = None


@dataclass
class SyncResult:
    """The outcome of one run."""

    execution_id: str
    dry_run: bool
    compared_to: str | None
    total_rows: int
    total_changed_rows: int
    count: int
    status: str
    success: bool
    failed: DataFrame | None = None
    acknowledged: int = 0
    current_version: str | None = None
    export_path: str | None = None
    status_code: int | None = None
    preview: DataFrame | None = None

    @property
    def failed_keys(self) -> list[str | None]:
        """Keys that failed, NULL first; reading them collects them."""
        keys = [] if self.failed is None else [row[0] for row in self.failed.collect()]
        return sorted(keys, key=lambda key: (key is not None, key or ""))


def results_frame(spark: SparkSession, results: list[SyncResult]) -> DataFrame:
    """Run results as a DataFrame with the run-summary columns."""
    rows = [row_with_keys(spark, vars(result), result.failed, RUN_SCHEMA) for result in results]
    return reduce(DataFrame.unionByName, rows)


def _materialise(df: DataFrame, path: str, **metrics) -> DataFrame | tuple[DataFrame, dict]:
    """Write ``df`` as a table of the run and continue from the written copy.

    Named ``metrics`` (aggregate Columns) are observed while writing, so counts
    come with the write instead of a separate job.
    """
    if metrics:
        obs = Observation(f"m{abs(hash(path))}")
        df.observe(obs, *[c.alias(n) for n, c in metrics.items()]).write.mode(
            "errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path), obs.get
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fingerprinted(report: DataFrame, path: str) -> tuple[DataFrame, int]:
    """The report with fingerprints as a written table, and its number of rows."""
    cols = ["patient_id", "position"] + [n for n, _ in REPORT_COLUMNS]
    hashed, seen = _materialise(with_fingerprint(report.select(*cols)), path, rows=F.count(F.lit(1)))
    return hashed, seen["rows"]


def run_sync(
    spark: SparkSession,
    report: DataFrame,
    config: SyncConfig,
    execution_id: str,
    run_time: dt.datetime | None = None,
    before_commit: Callable[[], None] | None = None,
) -> SyncResult:
    """Run one sync cycle of ``report`` (patient_id, position and the report columns)."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    hashed, total_rows = _fingerprinted(report, f"{_run_dir(config, execution_id, run_time)}/report")
    return _sync(spark, hashed, total_rows, config, execution_id, run_time, before_commit)


def _run_dir(config: SyncConfig, execution_id: str, run_time: dt.datetime | None = None) -> str:
    return f"{config.store_root.rstrip('/')}/runs/{new_version_name(execution_id, run_time)}"


def _sync(spark: SparkSession, hashed: DataFrame, total_rows: int, config: SyncConfig, execution_id: str,
          run_time: dt.datetime, before_commit: Callable[[], None] | None = None) -> SyncResult:
    """One cycle of a report that is fingerprinted and written."""
    root = config.store_root.rstrip("/")
    run_dir = _run_dir(config, execution_id, run_time)
    history = RunHistory(spark, root)
    store = SnapshotStore(spark, root)

    csv_path = export_path(root, execution_id, run_time)

    def export() -> None:
        write_csv_export(csv_records(hashed, REPORT_COLUMNS, "position"), csv_path)
        ExportLog(spark, root).append(config.sync_key, execution_id, config.dry_run, csv_path, total_rows, run_time)

    def choose() -> tuple[str | None, str | None, DataFrame, int, int]:
        state = history.current_state(config.sync_key)
        stored_version = state["current_version"] if state else None
        compared_to = config.compare_version or stored_version
        pending = ch.changeset(hashed, store.read(compared_to))
        # A capped batch is chosen from all pending rows, which are counted on the way.
        waiting = Observation(f"pending-{execution_id}")
        source = pending if config.max_rows is None else pending.observe(waiting, F.count(F.lit(1)).alias("rows"))
        sent, seen = _materialise(ch.capped_batch(source, config.max_rows), f"{run_dir}/sent", rows=F.count(F.lit(1)))
        count = seen["rows"]
        if config.max_rows is None or count < config.max_rows:
            return stored_version, compared_to, sent, count, count
        # A cap of 0 reads no rows.
        return stored_version, compared_to, sent, count, waiting.get["rows"] if count else pending.count()

    _, (stored_version, compared_to, sent, count, changed) = together(spark, export, choose)

    def result(status: str, **kw) -> SyncResult:
        return SyncResult(execution_id=execution_id, dry_run=config.dry_run,
                          compared_to=compared_to, total_rows=total_rows,
                          total_changed_rows=changed, count=count, status=status,
                          success=status in ("success", "no_changes", "dry_run"),
                          export_path=csv_path, **kw)

    log.info("run %s: %d report rows, %d pending, %d to send", execution_id, total_rows,
             changed, count)
    if count == 0:
        out = result("no_changes", current_version=stored_version)
        if not config.dry_run:
            history.append(RunRecord(config.sync_key, execution_id, stored_version, run_time,
                                     "no_changes", total_rows, changed, 0))
        return out

    batched = assign_batches(sent, config.batch_size if config.max_rows is None else count, "position", ["patient_id", "_hash"],
                             execution_id, total_rows=count)
    bodies = request_bodies(batched, "batch_id", "position", payload_item(), F.lit(execution_id))
    if config.dry_run:
        return result("dry_run", current_version=stored_version,
                      preview=dry_run_request(bodies, config.endpoint))

    if config.transport is None:
        raise ValueError("a transport is required to deliver")
    requests = _materialise(bodies, f"{run_dir}/requests")
    accept_repeated_fields(requests)
    verdict = response_verdict(F.col("status_code"), F.col("body"))
    answers, summary = _materialise(
        send_requests(requests, config.endpoint, config.transport, config.authorization,
                      config.delivery_parallelism),
        f"{run_dir}/responses", ok=F.count_if(verdict == "ok"), code=F.max("status_code"))
    if not summary["ok"]:
        kinds = answers.select(F.concat_ws(":", F.col("status_code").cast("string"), verdict)).distinct().collect()
        raise DeliveryError(f"every request of {execution_id} failed: {sorted(kind for kind, in kinds)}")
    status_code = summary["code"]

    # parse_acks keeps entries of accepted answers only.  A key's success covers
    # every row with that key in any accepted batch; rows of failed batches stay
    # pending, as the receiver never took them.
    acks = parse_acks(answers, ["batch_id"], deduplicate=False)  # one answer a batch
    accepted = answers.where(verdict == "ok").select(
        "batch_id").withColumn("_taken", F.lit(True))
    sent_b = batched.select("batch_id", "patient_id", "fiscal_code", "_hash",
                            *[n for n, _ in REPORT_COLUMNS if n != "fiscal_code"]
                            ).join(accepted, "batch_id", "left")
    succeeded = acks.where("succeeded").select(F.col("tax_id_code").alias("_k"))
    covered = F.col("_taken") & (F.col("fiscal_code") == F.col("_k"))
    acked = sent_b.join(succeeded, covered, "left_semi")
    unacked_keys = sent_b.join(succeeded, covered, "left_anti")
    failed_df = (acks.where(~F.col("succeeded")).select("tax_id_code")
                 .unionByName(unacked_keys.select(F.col("fiscal_code").alias("tax_id_code")))
                 .distinct())

    # The next snapshot is the compared version's delivered rows plus the newly
    # acknowledged fingerprints (sent rows were pending, so none of them is
    # already delivered); it is stored as a delta on that version.
    added = acked.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]).dropDuplicates(["_hash"])
    version = new_version_name(execution_id, run_time)

    per_key = acks.groupBy("tax_id_code").agg(
        F.max(F.col("succeeded").cast("int")).alias("_ok"),
        F.max((~F.col("succeeded")).cast("int")).alias("_bad"))
    outcomes = sent_b.join(per_key, F.col("_taken") & (F.col("fiscal_code") == F.col("tax_id_code")),
                           "left")
    valid = F.col("fiscal_code").isNotNull() & (F.col("fiscal_code") != "")
    audit = outcomes.select(
        F.lit(execution_id).alias("execution_id"), "patient_id", "fiscal_code", "_hash",
        (F.when(valid & (F.col("_ok") == 1), F.lit("acked"))
         .when(valid & (F.col("_bad") == 1), F.lit("rejected"))
         .otherwise(F.lit("unanswered"))).alias("outcome"),
        F.lit(run_time).cast("timestamp").alias("run_at"))
    # The acknowledged-row count is observed while the audit is appended.
    seen = Observation(f"audit-{execution_id}")
    (failed, found), _, _ = together(
        spark,
        lambda: _materialise(failed_df, f"{run_dir}/failed", rows=F.count(F.lit(1))),
        lambda: store.write_next(compared_to, added, version),
        lambda: append_table(audit.observe(seen, F.count_if(F.col("outcome") == "acked").alias("acked")),
                             f"{root}/delivery_audit"))
    failed_count, acked_count = found["rows"], seen.get["acked"]

    if before_commit is not None:
        before_commit()
    status = "partial_failure" if failed_count else "success"
    log.info("run %s: %d acknowledged, %d failed keys, committing version %s", execution_id,
             acked_count, failed_count, version)
    history.append(RunRecord(config.sync_key, execution_id, version, run_time, status,
                             total_rows, changed, count, status_code, failed))
    return result(status, failed=failed, acknowledged=acked_count,
                  current_version=version, status_code=status_code)


def incremental_sync(
    spark: SparkSession,
    report: DataFrame,
    config: SyncConfig,
    execution_prefix: str,
    max_runs: int | None = None,
) -> list[tuple[int, int, int, int, str]]:
    """Repeat sync runs until one sends nothing or acknowledges nothing.

    Returns one tuple per run: (run_number, pending_before, sent,
    acknowledged, status).  Failing rows stay pending and keep their place.
    The report is fingerprinted and written once; every run reads that table.
    """
    hashed, total_rows = _fingerprinted(report, f"{_run_dir(config, execution_prefix)}-input")
    out = []
    n = 0
    while max_runs is None or n < max_runs:
        n += 1
        res = _sync(spark, hashed, total_rows, config, f"{execution_prefix}-{n}", dt.datetime.now(dt.timezone.utc))
        out.append((n, res.total_changed_rows, res.count, res.acknowledged, res.status))
        if res.count == 0 or res.acknowledged == 0:
            break
    return out
