"""Receiver payloads and fingerprints of report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.functions.dates import date_only, shifted_iso_timestamp
from fitrelay.functions.fingerprint import row_fingerprint
from fitrelay.functions.text import blank_default
from fitrelay.operators.delivery import request_bodies
from fitrelay.schemas import PAYLOAD_FIELDS, REPORT_COLUMNS

# Report columns sent as plain calendar dates.
_DATE_FIELDS = {"expiration_date", "transmission_to_worker", "transmission_to_employer",
                "judgement_date"}


def payload_field(field: str, source: str | None) -> Column:
    """The receiver value of one payload field, computed from report columns."""
    if source is None:
        return F.lit(None).cast("string").alias(field)
    if source == "prescriptions":
        return blank_default(source).alias(field)
    if source == "last_visit_date":
        return shifted_iso_timestamp(source).alias(field)
    if source in _DATE_FIELDS:
        return date_only(source).alias(field)
    return F.col(source).alias(field)


def payload_item() -> Column:
    """The receiver object of a report row as a struct, fields in payload order."""
    return F.struct(*[payload_field(f, s) for f, s in PAYLOAD_FIELDS])


def payload_mapping(report: DataFrame) -> DataFrame:
    """patient_id and the eighteen receiver fields of each report row."""
    return report.select("patient_id", *[payload_field(f, s) for f, s in PAYLOAD_FIELDS])


def with_fingerprint(report: DataFrame) -> DataFrame:
    """Report rows plus ``_hash`` over the twenty report columns only."""
    return report.withColumn("_hash", row_fingerprint(REPORT_COLUMNS))


def single_request(report_rows: DataFrame, execution_id: str, order_col: str = "position"
                   ) -> DataFrame:
    """One request body holding all given rows in ``order_col`` order.

    Callers pass an already capped batch (the reference size is 20 rows).
    """
    items = report_rows.withColumn("_batch", F.lit(execution_id))
    bodies = request_bodies(items, "_batch", order_col, payload_item(), F.lit(execution_id))
    return bodies.select("execution_id", "employee_count", "body")
