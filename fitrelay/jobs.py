"""Ready-to-run jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder of Parquet extracts of the clinic database (one
``<table>.parquet`` per table) and, for the delivery jobs, the receiver's
raw answers (``receiver_responses.parquet``).  Other parameters have
production defaults and can be passed as keywords.  Jobs that also write
(exports, quarantines, stream outputs) write below ``output_root``, by default
a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitrelay.functions import dates as fd
from fitrelay.functions.text import blank_default, concat_name
from fitrelay.operators import delivery as dl
from fitrelay.operators.listagg import distinct_list_agg
from fitrelay.plans import payload as pl
from fitrelay.plans import report as rp
from fitrelay.plans import surveillance
from fitrelay.plans.failures import sync_failures
from fitrelay.plans.people import duplicate_people
from fitrelay.plans.recovery import acknowledged_hashes, departed_employees, save_recovered
from fitrelay.plans.sync import SyncConfig, results_frame, run_sync
from fitrelay.schemas import REPORT_COLUMNS
from fitrelay.session import cut_lineage, fresh_subdir, is_folder, shared_dir
from fitrelay.sources.exports import append_table, csv_records, export_path, write_csv_export
from fitrelay.sources.integrity import source_integrity
from fitrelay.sources.snapshots import SnapshotStore
from fitrelay.sources.tables import SourceTables, read_receiver_responses, source_row_counts
from fitrelay.streaming.acks import latest_status, start_ack_stream

log = logging.getLogger(__name__)

DEFAULT_EXECUTION_ID = "fitness-export"
DEFAULT_ENDPOINT = "https://receiver.invalid/employees"


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def work_root(spark: SparkSession, output_root: str | None, prefix: str) -> str:
    """A fresh folder for one job's files, below ``output_root`` or the shared folder.

    The shared folder is ``spark.checkpoint.dir``; only when a session has
    none (a laptop run) is a private folder registered in its place.
    """
    base = output_root or shared_dir(spark, make_fallback=True)
    return fresh_subdir(base, prefix)


# --------------------------------------------------------------------------
# Scans, filters and joins
# --------------------------------------------------------------------------

def source_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per source table, with every declared column type applied."""
    return source_row_counts(_tables(spark, source_dir))


def source_integrity_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Links between the source tables, with NULLs and orphans counted; orphans go to a quarantine table."""
    return source_integrity(_tables(spark, source_dir), f"{work_root(spark, output_root, 'integrity')}/quarantine_orphans")


def tenant_filter_job(spark: SparkSession, source_dir: str,
                      company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """The company's offices (office_id, company_id, name)."""
    return rp.tenant_offices(_tables(spark, source_dir).offices, company_id)


def eligible_exams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Examinations that count for the report, over all companies."""
    return rp.eligible_exams(_tables(spark, source_dir).examinations)


def inner_join_chain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exams with their contract, office, company and patient."""
    return rp.inner_join_chain(_tables(spark, source_dir))


def lookup_enrich_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exam with its duty, doctor, office and company labels."""
    return rp.lookup_enrich(_tables(spark, source_dir))


def bridge_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every duty with its collated risk list."""
    return rp.bridge_join(_tables(spark, source_dir))


def filtered_left_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exam with its collated list of extra tests."""
    return rp.filtered_left_join(_tables(spark, source_dir))


def coalesce_override_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contract, the job title shown: alias if set, else the duty label."""
    return rp.coalesce_override_lookup(_tables(spark, source_dir))


def union_by_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doctors and patients stacked on the union of their column names."""
    t = _tables(spark, source_dir)
    users = t.users.select("id", "name", "surname", "email")
    patients = t.patients.select("id", "surname", "name", "fiscal_code", "gender")
    return users.unionByName(patients, allowMissingColumns=True)


def distinct_list_agg_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per office of the duty catalogue, its distinct duty labels as one list."""
    duties = _tables(spark, source_dir).duties
    return distinct_list_agg(duties, ["office_id"], "description", "labels")


# --------------------------------------------------------------------------
# Column functions over examinations and doctors
# --------------------------------------------------------------------------

def concat_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each doctor's full name as the report shows it."""
    users = _tables(spark, source_dir).users
    return users.select(F.col("id").alias("user_id"),
                        concat_name("name", "surname").alias("medico_competente"))


def blank_default_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions as sent: a dash for missing or blank text."""
    exams = _tables(spark, source_dir).examinations
    return exams.select(F.col("id").alias("examination_id"),
                        blank_default("prescription_to_company").alias("prescriptions_out"))


def zero_date_to_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three date texts with zero dates turned into NULL."""
    exams = _tables(spark, source_dir).examinations
    return exams.select(F.col("id").alias("examination_id"),
                        *[fd.zero_date_to_null(c).alias(c) for c in rp.BACKFILLED_DATES])


def convert_timezone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit start times in Rome wall time."""
    exams = _tables(spark, source_dir).examinations
    return exams.select(F.col("id").alias("examination_id"), "start_date",
                        fd.utc_to_zone("start_date").alias("rome_time"))


def shifted_iso_timestamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit time as the receiver gets it: Rome time minus two hours, ISO with Z."""
    exams = _tables(spark, source_dir).examinations
    return exams.select(F.col("id").alias("examination_id"),
                        fd.shifted_iso_timestamp(fd.utc_to_zone("start_date"))
                        .alias("last_visit_iso"))


def date_only_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three date texts reduced to yyyy-MM-dd, NULL when unreadable."""
    exams = _tables(spark, source_dir).examinations
    return exams.select(F.col("id").alias("examination_id"),
                        *[fd.date_only(c).alias(c) for c in rp.BACKFILLED_DATES])


def date_text_check_job(spark: SparkSession, source_dir: str,
                        output_root: str | None = None) -> DataFrame:
    """Counts of each kind of date text; invalid values go to a quarantine table."""
    exams = _tables(spark, source_dir).examinations
    kinds = exams.select(
        F.col("id").alias("examination_id"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), fd.date_text_kind(c).alias("kind"))
            for c in rp.BACKFILLED_DATES])).alias("_k")
    ).select("examination_id", "_k.column_name", "_k.kind")
    root = work_root(spark, output_root, "date-text-check")
    append_table(kinds.where(F.col("kind") == "invalid")
                 .select("examination_id", F.col("column_name").alias("column")),
                 f"{root}/quarantine_date_text")
    return kinds.groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------
# Latest exam and the report
# --------------------------------------------------------------------------

def latest_per_key_job(spark: SparkSession, source_dir: str,
                       company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """Each patient's latest eligible exam at the company, with contract activity."""
    return rp.latest_per_key_report(_tables(spark, source_dir), company_id)


def latest_valid_exam_job(spark: SparkSession, source_dir: str,
                          company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """Each active employee's latest eligible exam at the company."""
    return rp.latest_valid_exam(_tables(spark, source_dir), company_id)


def active_employment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest eligible exam per patient over all companies, on an active contract."""
    return rp.active_employment(_tables(spark, source_dir))


def dropped_by_ended_contract_job(spark: SparkSession, source_dir: str,
                                  company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """Employees left out because their latest exam is on an ended contract."""
    return rp.dropped_by_ended_contract(_tables(spark, source_dir), company_id)


def asof_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exam's dates with missing ones taken from the latest earlier exam."""
    return rp.asof_backfill(_tables(spark, source_dir))


def backfill_provenance_job(spark: SparkSession, source_dir: str,
                            company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """Which earlier exam supplied each backfilled report date."""
    return rp.backfill_provenance(_tables(spark, source_dir), company_id)


def report_projection_job(spark: SparkSession, source_dir: str,
                          company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """The plain (un-enriched) report columns of each chosen exam."""
    return rp.report_projection(_tables(spark, source_dir), company_id)


def collapse_per_entity_job(spark: SparkSession, source_dir: str,
                            company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """How many rows a naive risk-by-test join would give per employee."""
    return rp.collapse_per_entity(_tables(spark, source_dir), company_id)


def fitness_report_job(spark: SparkSession, source_dir: str,
                       company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """The company's fitness report: one row per active employee, with position."""
    return rp.fitness_report(_tables(spark, source_dir), company_id)


def fitness_report_all_tenants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitness report of every company in one pass."""
    return rp.fitness_report_all_tenants(_tables(spark, source_dir))


def fitness_expiring_soon_job(spark: SparkSession, source_dir: str,
                              company_id=rp.DEFAULT_COMPANY_ID, within_days: int = 60
                              ) -> DataFrame:
    """Active employees whose fitness has expired or expires within ``within_days``."""
    return rp.fitness_expiring_soon(_tables(spark, source_dir), company_id, within_days)


def collated_sort_job(spark: SparkSession, source_dir: str,
                      company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """Report order: collated surname, then patient id."""
    return rp.collated_positions(_tables(spark, source_dir), company_id)


def hashed_report_job(spark: SparkSession, source_dir: str,
                      company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """The fitness report with each row's fingerprint."""
    return pl.with_fingerprint(fitness_report_job(spark, source_dir, company_id))


def row_fingerprint_job(spark: SparkSession, source_dir: str,
                        company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """patient_id and the fingerprint of each report row."""
    return hashed_report_job(spark, source_dir, company_id).select("patient_id", "_hash")


def payload_mapping_job(spark: SparkSession, source_dir: str,
                        company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """The receiver's eighteen fields of each report row."""
    return pl.payload_mapping(fitness_report_job(spark, source_dir, company_id))


def unsendable_rows_job(spark: SparkSession, source_dir: str,
                        company_id=rp.DEFAULT_COMPANY_ID) -> DataFrame:
    """Report rows whose business key is missing, empty or shared."""
    # Two narrow columns, read by the count of keys and by its join.
    return rp.unsendable_rows(cut_lineage(rp.report_people(_tables(spark, source_dir), company_id)
                                          .select("patient_id", "fiscal_code"), "business_keys"))


def request_envelope_job(spark: SparkSession, source_dir: str,
                         company_id=rp.DEFAULT_COMPANY_ID,
                         execution_id: str = DEFAULT_EXECUTION_ID,
                         max_rows: int = 20) -> DataFrame:
    """The first request of a first run: the first rows by position, serialised."""
    report = fitness_report_job(spark, source_dir, company_id)
    batch = report.orderBy("position").limit(max_rows)
    return pl.single_request(batch, execution_id)


def csv_export_job(spark: SparkSession, source_dir: str,
                   company_id=rp.DEFAULT_COMPANY_ID, execution_id: str = DEFAULT_EXECUTION_ID,
                   output_root: str | None = None) -> DataFrame:
    """Write the CSV audit export of the report and return its records."""
    report = fitness_report_job(spark, source_dir, company_id)
    records = csv_records(report, REPORT_COLUMNS, "position")
    root = work_root(spark, output_root, "csv-export")
    path = write_csv_export(records, export_path(root, execution_id))
    log.info("CSV export written to %s", path)
    return records


# --------------------------------------------------------------------------
# Receiver answers
# --------------------------------------------------------------------------

def parse_acks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-key outcomes of the receiver's accepted answers."""
    return dl.parse_acks(read_receiver_responses(spark, source_dir))


def response_shape_check_job(spark: SparkSession, source_dir: str,
                             output_root: str | None = None) -> DataFrame:
    """Verdict per distinct answer; failed deliveries go to a quarantine table."""
    responses = read_receiver_responses(spark, source_dir)
    checked = dl.accept_repeated_fields(responses).dropDuplicates().withColumn(
        "verdict", dl.response_verdict(F.col("status_code"), F.col("body")))
    root = work_root(spark, output_root, "response-check")
    append_table(checked.where(F.col("verdict") != "ok"), f"{root}/quarantine_responses")
    return checked.select("execution_id", "received_at", "status_code", "verdict")


def ack_stream_reconcile_job(spark: SparkSession, source_dir: str,
                             output_root: str | None = None) -> DataFrame:
    """Stream the receiver's answers and return per-key acknowledgement status."""
    root = work_root(spark, output_root, "ack-stream")
    table = "receiver_responses.parquet"
    # A stream reads folders: the table's own, or the one that holds its single file.
    folder, name = ((f"{source_dir}/{table}", None) if is_folder(spark, f"{source_dir}/{table}")
                    else (source_dir, table))
    query = start_ack_stream(spark, folder, f"{root}/status", f"{root}/checkpoint", file_glob=name)
    query.awaitTermination()
    return latest_status(spark, f"{root}/status")


# --------------------------------------------------------------------------
# Sync runs that need no receiver
# --------------------------------------------------------------------------

def sync_run_dry_job(spark: SparkSession, source_dir: str,
                     company_id=rp.DEFAULT_COMPANY_ID, execution_id: str = DEFAULT_EXECUTION_ID,
                     max_rows: int | None = 20, store_root: str | None = None) -> DataFrame:
    """A dry run: export the CSV and compute the request, without delivering."""
    root = store_root or work_root(spark, None, "sync-store")
    config = SyncConfig(store_root=root, sync_key=f"company:{company_id}",
                        endpoint=DEFAULT_ENDPOINT, max_rows=max_rows, dry_run=True)
    report = fitness_report_job(spark, source_dir, company_id)
    return results_frame(spark, [run_sync(spark, report, config, execution_id)])


def dry_run_preview_job(spark: SparkSession, source_dir: str,
                        company_id=rp.DEFAULT_COMPANY_ID, execution_id: str = DEFAULT_EXECUTION_ID,
                        endpoint: str = DEFAULT_ENDPOINT, max_rows: int | None = 20,
                        store_root: str | None = None) -> DataFrame:
    """The masked request a run would send; nothing is sent or advanced."""
    root = store_root or work_root(spark, None, "sync-store")
    config = SyncConfig(store_root=root, sync_key=f"company:{company_id}", endpoint=endpoint,
                        max_rows=max_rows, dry_run=True)
    report = fitness_report_job(spark, source_dir, company_id)
    result = run_sync(spark, report, config, execution_id)
    if result.preview is None:
        return spark.createDataFrame(
            [], "method string, url string, authorization string, content_type string, "
                "employee_count int, body string")
    return result.preview


def _deliveries(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Recorded requests with their answers, and the rows sent in them."""
    return (spark.read.parquet(f"{source_dir}/sync_deliveries.parquet"),
            spark.read.parquet(f"{source_dir}/sync_delivery_rows.parquet"))


def sync_failure_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys whose latest deliveries all failed: how often, since when and how many rows they hold."""
    return sync_failures(*_deliveries(spark, source_dir))


def snapshot_recovery_job(spark: SparkSession, source_dir: str, company_id: int | None = None,
                          version: str = "recovered", store_root: str | None = None) -> DataFrame:
    """Rows that the receiver already took, saved as a snapshot version that a sync can compare with.

    ``company_id`` limits both to one company's deliveries.
    """
    found = acknowledged_hashes(*_deliveries(spark, source_dir))
    if company_id is not None:
        found = found.where(F.col("company_id") == company_id)
    found = cut_lineage(found, "recovered")
    save_recovered(SnapshotStore(spark, store_root or work_root(spark, None, "recovery")), found, version)
    return found


def departed_employees_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whom a company's receiver still holds although they have left its report."""
    return departed_employees(_tables(spark, source_dir), *_deliveries(spark, source_dir))


# --------------------------------------------------------------------------
# Health surveillance over all companies
# --------------------------------------------------------------------------

def missing_from_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active employees whom the fitness report leaves out, with the reason."""
    return surveillance.missing_from_report(_tables(spark, source_dir))


def fitness_coverage_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which an employee worked without a valid fitness judgement."""
    return surveillance.fitness_coverage_gaps(_tables(spark, source_dir))


def yearly_health_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workers examined per company, year and risk, by gender and judgement."""
    return surveillance.yearly_health_summary(_tables(spark, source_dir))


def duplicate_people_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient records of people registered more than once."""
    return duplicate_people(_tables(spark, source_dir))
