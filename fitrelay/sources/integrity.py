"""Whether source tables extracted one by one still fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.session import cut_lineage
from fitrelay.sources.exports import append_table
from fitrelay.sources.tables import CATALOGUE_TABLES, SourceTables

# Columns that hold ids of another table, by the table they stand in.
LINKS = {
    "examinations": {"assumption_id": "assumptions", "user_id": "users"},
    "examination_details": {"examination_id": "examinations", "test_id": "tests", "user_id": "users"},
    "assumptions": {"patient_id": "patients", "office_id": "offices", "duty_id": "duties"},
    "offices": {"company_id": "companies"},
    "patients": {"company_id": "companies"},
    "duties": {"office_id": "offices"},
    "duty_has_risk": {"duty_id": "duties", "risk_id": "risks"},
}


def checked_links(t: SourceTables, table: str) -> DataFrame:
    """Rows and NULLs of each link of ``table``, counted apart for every row that points nowhere.

    ``orphan_id`` is such a row's id, and NULL for all others together.  The table is
    read once for all its links.
    """
    rows = t[table].select("id", *LINKS[table])
    for column, parent in LINKS[table].items():
        known = t[parent].select(F.col("id").alias(column), F.lit(True).alias(f"{column}_known")).distinct()
        rows = rows.join(t.bounded_broadcast(parent, known) if parent in CATALOGUE_TABLES else known, column, "left")
    links = F.array(*[F.struct(
        F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), F.col(column).isNull().alias("missing"),
        F.when(F.col(column).isNotNull() & F.col(f"{column}_known").isNull(), F.col("id")).alias("orphan_id"))
        for column, parent in LINKS[table].items()])
    return (rows.select(F.inline(links)).groupBy("child_column", "parent_table", "orphan_id")
            .agg(F.count("*").alias("rows"), F.count_if("missing").alias("nulls"))
            .select(F.lit(table).alias("child_table"), "*"))


def source_integrity(t: SourceTables, quarantine: str) -> DataFrame:
    """Per link between tables: rows of the child table, NULLs, and orphans that point to a missing row.

    Orphans are appended to the table at ``quarantine`` as ``child_table``,
    ``child_column`` and ``row_id``.  An empty child table has all its links with zeros.
    """
    checked = cut_lineage(reduce(DataFrame.unionByName, [checked_links(t, table) for table in LINKS]), "links")
    append_table(checked.where("orphan_id IS NOT NULL").select(
        "child_table", "child_column", F.col("orphan_id").alias("row_id")), quarantine)
    links = t.spark.createDataFrame([(table, *link) for table, found in LINKS.items() for link in found.items()],
                                    "child_table string, child_column string, parent_table string")
    keys = links.columns
    totals = checked.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.sum(F.when(F.col("orphan_id").isNotNull(), F.col("rows")).otherwise(0)).alias("orphans"))
    return links.join(totals, keys, "left").fillna(0)
