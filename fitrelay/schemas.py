"""Declared schemas of the source tables, the report and the receiver payload."""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()

_AUDIT = [("created_at", TS), ("updated_at", TS), ("deleted_at", TS)]


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared column types of the clinic database tables.  Ids are 64-bit, flags
# are int, datetimes are UTC wall time (timestamp_ntz), audit columns are
# instants, and three date columns stay text because they may hold zero dates.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        [("id", L), ("business_name", S), ("name", S), ("fiscal_code", S), ("vat_number", S),
         ("ateco_code", S), ("email", S)] + _AUDIT),
    "users": _schema([("id", L), ("name", S), ("surname", S), ("email", S), ("status", I)] + _AUDIT),
    "tests": _schema(
        [("id", L), ("description", S), ("component", S), ("alias", S), ("periodicity", I)] + _AUDIT),
    "risks": _schema([("id", L), ("description", S), ("risk_suggestion_id", I)] + _AUDIT),
    "offices": _schema(
        [("id", L), ("is_main", I), ("company_id", L), ("name", S), ("address", S),
         ("zipcode", S)] + _AUDIT),
    "duties": _schema(
        [("id", L), ("office_id", L), ("description", S), ("base_periodicity", I)] + _AUDIT),
    "duty_has_risk": _schema(
        [("id", L), ("duty_id", L), ("risk_id", L), ("created_at", TS), ("updated_at", TS)]),
    "patients": _schema(
        [("id", L), ("name", S), ("surname", S), ("gender", S), ("fiscal_code", S), ("email", S),
         ("birthdate", D), ("company_id", L), ("note", S)] + _AUDIT),
    "assumptions": _schema(
        [("id", L), ("office_id", L), ("patient_id", L), ("duty_id", L), ("duty_alias", S),
         ("start_date", D), ("end_date", D), ("note", S)] + _AUDIT),
    "examinations": _schema(
        [("id", L), ("description", S), ("status", I), ("no_show", I), ("start_date", NTZ),
         ("end_date", NTZ), ("user_id", L), ("assumption_id", L), ("result", S),
         ("result_file_date", S), ("release_date", D), ("expiration_date", S),
         ("transmission_date", S), ("transmission_method", S), ("prescription_to_company", S),
         ("prescription_to_employee", S)] + _AUDIT + [("note", S)]),
    "examination_details": _schema(
        [("id", L), ("examination_id", L), ("test_id", L), ("component_name", S), ("json", S),
         ("start_date", NTZ), ("user_id", L)] + _AUDIT),
}

# The eleven tables the report reads, in the order a reader meets them.
REPORT_TABLES = [
    "examinations", "assumptions", "offices", "companies", "patients", "duties",
    "duty_has_risk", "risks", "users", "examination_details", "tests",
]

RECEIVER_RESPONSES_SCHEMA = _schema(
    [("execution_id", S), ("received_at", TS), ("status_code", I), ("body", S)])

# The twenty report columns, in the order that feeds the fingerprint.
REPORT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("last_name", S), ("first_name", S), ("fiscal_code", S), ("mansione", S), ("tipologia", S),
    ("base_periodicity", I), ("risk_factors", S), ("integrative_tests", S), ("result", S),
    ("prescriptions", S), ("last_visit_date", NTZ), ("expiration_date", D),
    ("immuno_judgement", S), ("immuno_expiration", S), ("medico_competente", S),
    ("transmission_to_worker", D), ("transmission_to_employer", D), ("judgement_date", S),
    ("company_name", S), ("office_location", S),
]
REPORT_COLUMN_NAMES = [n for n, _ in REPORT_COLUMNS]
REPORT_SCHEMA = _schema(REPORT_COLUMNS)
SNAPSHOT_SCHEMA = _schema(REPORT_COLUMNS + [("_hash", S)])

# Receiver field names, in payload order, with the report column each comes from.
PAYLOAD_FIELDS: list[tuple[str, str | None]] = [
    ("firstName", "first_name"),
    ("lastName", "last_name"),
    ("taxIdCode", "fiscal_code"),
    ("jobTitle", "mansione"),
    ("type", "tipologia"),
    ("visitFrequency", "base_periodicity"),
    ("riskFactorsEvaluated", "risk_factors"),
    ("additionalExaminations", "integrative_tests"),
    ("fitnessJudgement", "result"),
    ("prescriptionsLimitations", "prescriptions"),
    ("lastVisitDateTime", "last_visit_date"),
    ("fitnessExpirationDate", "expiration_date"),
    ("immunologicalCoverageStatus", None),
    ("immunologicalCoverageExpiration", None),
    ("competentDoctor", "medico_competente"),
    ("sentToWorkerDate", "transmission_to_worker"),
    ("sentToEmployerDate", "transmission_to_employer"),
    ("judgementDate", "judgement_date"),
]
PAYLOAD_FIELD_NAMES = [n for n, _ in PAYLOAD_FIELDS]

RUN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("execution_id", S), ("dry_run", T.BooleanType()), ("compared_to", S), ("total_rows", L),
    ("total_changed_rows", L), ("count", L), ("status", S), ("success", T.BooleanType()),
    ("failed_keys", T.ArrayType(S)),
]
RUN_SCHEMA = _schema(RUN_COLUMNS)
