"""People who are registered under several patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.functions.text import fold
from fitrelay.plans.report import eligibility
from fitrelay.session import cut_lineage
from fitrelay.sources.tables import SourceTables


def duplicate_people(t: SourceTables) -> DataFrame:
    """Patient records that share their person with another, and whether a newer visit lies under one of those.

    A person is a fiscal code without outer spaces, in upper case; missing and empty codes
    match nobody.  Records are compared with their person's smallest and largest values
    instead of each other: if the person's latest visit is later than a record's own, it
    belongs to another record.
    """
    exams = t.examinations.where(eligibility()).select("assumption_id", "start_date")
    visits = exams.join(t.assumptions.select(F.col("id").alias("assumption_id"), "patient_id"), "assumption_id").groupBy(
        "patient_id").agg(F.max("start_date").alias("visit"))
    records = t.patients.select(F.col("id").alias("patient_id"), F.upper(F.trim("fiscal_code")).alias("person"),
                                fold("name").alias("name"), fold("surname").alias("surname")).where("person <> ''")
    records = cut_lineage(records.join(visits, "patient_id", "left"), "records")
    people = records.groupBy("person").agg(
        F.min("patient_id").alias("person_id"), F.count("*").alias("records"),
        ((F.min("name") == F.max("name")) & (F.min("surname") == F.max("surname"))).alias("same_name"),
        F.max("visit").alias("latest")).where("records > 1")
    newer = F.col("latest").isNotNull() & (F.col("visit").isNull() | (F.col("latest") > F.col("visit")))
    return records.join(people, "person").select(
        "patient_id", "person_id", "records", "same_name", newer.alias("newer_visit_elsewhere"))
