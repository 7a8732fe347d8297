"""CSV audit exports and append-only audit tables.

The CSV export is written as text records so that the exact format is under
our control: a header record, then one record per report row in position
order; fields are joined by commas, a value holding a comma, double quote,
CR or LF is quoted with inner quotes doubled, NULL is an empty field, dates
are ``yyyy-MM-dd`` and the visit time ``yyyy-MM-ddTHH:mm:ss.SSS``.  The export
is a folder of part files; read in name order they form one CSV document
(the header sits in the first part only).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitrelay.functions.fingerprint import json_ready
from fitrelay.session import one_row


def csv_field(c: Column) -> Column:
    """One CSV field: quoted only when it holds a comma, quote, CR or LF."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(text.isNull(), F.lit(""))
            .when(text.rlike('[,"\r\n]'), quoted)
            .otherwise(text))


def csv_records(rows: DataFrame, columns: list[tuple[str, T.DataType]], order_col: str
                ) -> DataFrame:
    """``record_no`` and ``record`` text: 0 is the header, i the row at position i."""
    header = ",".join(n for n, _ in columns)
    body = rows.select(
        F.col(order_col).cast("int").alias("record_no"),
        F.concat_ws(",", *[csv_field(json_ready(F.col(n), t)) for n, t in columns])
        .alias("record"))
    head = one_row(rows.sparkSession, {"record_no": 0, "record": header}, "record_no int, record string")
    return head.unionByName(body)


def export_path(root: str, execution_id: str, when: dt.datetime | None = None) -> str:
    """``<root>/exports/<UTC time>-<execution id>.csv`` (colon-free for Hadoop paths)."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return f"{root.rstrip('/')}/exports/{when.strftime('%Y%m%dT%H%M%S%fZ')}-{execution_id}.csv"


def write_csv_export(records: DataFrame, path: str) -> str:
    """Write the records in ``record_no`` order as a text export; returns the path."""
    (records.repartitionByRange("record_no").sortWithinPartitions("record_no")
     .select("record").write.mode("errorifexists").text(path))
    return path


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table (audit trails, quarantines)."""
    df.write.mode("append").parquet(path)
