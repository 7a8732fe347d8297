"""Request bodies, delivery through a transport, and receiver answers.

* :func:`request_bodies` nests ordered items per batch under an execution id
  and serialises them; a batch never holds more than its batch size, so the
  per-batch gather is bounded.
* :func:`assign_batches` chunks any number of pending rows into batches of a
  bounded size without a global ranking: rows are spread over hash buckets,
  numbered inside their bucket, and cut into chunks.
* :func:`send_requests` calls a transport once per request from executor
  tasks (``mapInPandas``); callers write its result once and read it back so
  a later action never sends again.
* :func:`parse_acks` / :func:`response_verdicts` read the raw answers with
  Spark's strict JSON parser into per-key outcomes and per-response verdicts.
"""

from __future__ import annotations

import base64
import datetime as dt
import http.client
import math
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitrelay.functions.fingerprint import canonical_json

# A transport takes (url, headers, body) and returns (status_code, response_body).
Transport = Callable[[str, dict, str], tuple[int, str]]


def request_bodies(
    items: DataFrame,
    batch_col: str,
    order_col: str,
    item: Column,
    execution_id: Column,
) -> DataFrame:
    """One row per batch: batch id, item count and the serialised request body.

    ``item`` is a struct column (the receiver object of one row); items are
    placed in ``order_col`` order.  The body is
    ``{"executionId": ..., "employeeDataList": [...]}`` with NULLs kept.
    """
    grouped = items.groupBy(batch_col).agg(
        F.first(execution_id).alias("_exec"),
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("_o"), item.alias("_i"))))
        .alias("_items"))
    body = canonical_json(F.struct(
        F.col("_exec").alias("executionId"),
        F.transform("_items", lambda x: x["_i"]).alias("employeeDataList")))
    return grouped.select(
        F.col(batch_col), F.col("_exec").alias("execution_id"),
        F.size("_items").cast("int").alias("employee_count"), body.alias("body"))


def assign_batches(
    pending: DataFrame,
    batch_size: int,
    order_col: str,
    spread_cols: list[str],
    execution_id: str,
    rows_per_bucket: int = 1_000_000,
    total_rows: int | None = None,
) -> DataFrame:
    """Add ``batch_id`` so that every batch holds 1..``batch_size`` rows.

    Rows are spread over ``ceil(total / rows_per_bucket)`` hash buckets of
    ``spread_cols`` (use a row-unique key, not the business key, so a key
    shared by many rows cannot overload one bucket), numbered by
    ``order_col`` within their bucket and cut into consecutive chunks.  Items
    of a batch therefore follow ``order_col``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    if total_rows is None:
        total_rows = pending.count()
    buckets = max(1, math.ceil(total_rows / rows_per_bucket))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(buckets))
    w = Window.partitionBy("_bucket").orderBy(order_col)
    numbered = pending.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(w))
    chunk = F.floor((F.col("_rn") - 1) / F.lit(batch_size))
    return numbered.withColumn(
        "batch_id",
        F.concat_ws("-", F.lit(execution_id), F.col("_bucket").cast("string"),
                    chunk.cast("string"))).drop("_bucket", "_rn")


def basic_auth_header(username: str, password: str) -> str:
    token = base64.b64encode(f"{username}:{password}".encode()).decode()
    return f"Basic {token}"


def http_transport(timeout_s: float = 60.0) -> Transport:
    """A transport that POSTs with urllib; non-2xx answers are returned, not raised."""
    def send(url: str, headers: dict, body: str) -> tuple[int, str]:
        req = urllib.request.Request(url, data=body.encode("utf-8"), headers=headers,
                                     method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return send


RESPONSE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("execution_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def send_requests(
    requests: DataFrame,
    url: str,
    transport: Transport,
    authorization: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Call ``transport`` once per request row (batch_id, execution_id, body).

    Runs inside executor tasks through ``mapInPandas``; ``parallelism`` bounds
    how many requests are in flight at once.  Credentials travel in the
    closure, never in a column.  A request without an answer (timeout, refused
    or broken connection) is recorded with a NULL status and the error as its
    body, so it does not affect the others.  The result is lazy: write it once.
    """
    headers = {"Content-Type": "application/json"}
    if authorization:
        headers["Authorization"] = authorization

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for batch_id, exec_id, body in zip(pdf["batch_id"], pdf["execution_id"], pdf["body"]):
                try:
                    status, answer = transport(url, dict(headers), body)
                except (OSError, http.client.HTTPException) as err:
                    status, answer = None, f"{type(err).__name__}: {err}"
                out.append((batch_id, exec_id, dt.datetime.now(dt.timezone.utc), status, answer))
            answers = pd.DataFrame(out, columns=["batch_id", "execution_id", "received_at",
                                                 "status_code", "body"])
            yield answers.astype({"status_code": "Int32"})

    src = requests.select("batch_id", "execution_id", "body")
    if parallelism:
        src = src.repartition(parallelism, "batch_id")
    return src.mapInPandas(call, RESPONSE_SCHEMA)


# --------------------------------------------------------------------------
# Receiver answers
# --------------------------------------------------------------------------

def accept_repeated_fields(df: DataFrame) -> DataFrame:
    """Let this session parse objects that repeat a field name; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _parsed(body: Column) -> Column:
    """The body's JSON value; NULL unless the whole body is one valid value.

    The parser ignores text after a value, so the body is read as the first of
    exactly two elements of an array.
    """
    text = F.when(body.isNull() | (body == ""), F.lit("{}")).otherwise(body)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))),
                             "$", "array<variant>")
    return F.when(F.size(pair) == 2, F.get(pair, F.lit(0)))


def _result_list(body: Column) -> Column:
    return F.try_variant_get(_parsed(body), "$.saveResultList", "array<variant>")


def response_verdict(status_code: Column, body: Column) -> Column:
    """http_error, invalid_json, missing_list or ok for one raw answer."""
    non_empty = body.isNotNull() & (body != "")
    return (F.when(status_code.isNull() | (status_code < 200) | (status_code > 299),
                   F.lit("http_error"))
            .when(non_empty & _parsed(body).isNull(), F.lit("invalid_json"))
            .when(_result_list(body).isNull(), F.lit("missing_list"))
            .otherwise(F.lit("ok")))


def response_verdicts(responses: DataFrame) -> DataFrame:
    """One row per distinct answer with its verdict; only ``ok`` may advance a snapshot."""
    return accept_repeated_fields(responses).dropDuplicates().select(
        "execution_id", "received_at", "status_code",
        response_verdict(F.col("status_code"), F.col("body")).alias("verdict"))


def parse_acks(responses: DataFrame, keep_cols: list[str] | None = None,
               deduplicate: bool = True) -> DataFrame:
    """Per-key outcomes of accepted answers.

    Exact repeated answers count once.  An answer is accepted when its status
    is 2xx, its body is valid JSON (empty reads as ``{}``) and
    ``saveResultList`` is an array.  One row per entry whose ``taxIdCode`` is
    present and non-empty: execution_id, entry_index (0-based, skipped
    entries counted), tax_id_code as written, and succeeded - true only for
    JSON ``true`` or the string ``"true"``.
    """
    keep_cols = keep_cols or []
    accept_repeated_fields(responses)
    if deduplicate:
        responses = responses.dropDuplicates()
    ok = responses.where(
        (F.col("status_code") >= 200) & (F.col("status_code") <= 299))
    entries = ok.select(
        "execution_id", *keep_cols,
        F.posexplode(_result_list(F.col("body"))).alias("entry_index", "_e"))
    success = F.variant_get(F.col("_e"), "$.success", "variant")
    kind = F.schema_of_variant(success)
    text = F.try_variant_get(F.col("_e"), "$.success", "string")
    succeeded = F.coalesce(kind.isin("BOOLEAN", "STRING") & (text == "true"), F.lit(False))
    key = F.try_variant_get(F.col("_e"), "$.taxIdCode", "string")
    return entries.select(
        "execution_id", F.col("entry_index").cast("int").alias("entry_index"), *keep_cols,
        key.alias("tax_id_code"), succeeded.alias("succeeded"),
    ).where(F.col("tax_id_code").isNotNull() & (F.col("tax_id_code") != ""))


def success_keys(acks: DataFrame) -> DataFrame:
    """Distinct keys with at least one success entry."""
    return acks.where("succeeded").select("tax_id_code").distinct()


def dry_run_request(bodies: DataFrame, url: str) -> DataFrame:
    """The request a run would send, with the credential masked."""
    return bodies.select(
        F.lit("POST").alias("method"), F.lit(url).alias("url"),
        F.lit("Basic <redacted>").alias("authorization"),
        F.lit("application/json").alias("content_type"),
        "employee_count", "body")

