"""Turn a table of documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitrelay.llm.jobs import pack_documents
from fitrelay.llm.lines import drop_site_lines
from fitrelay.llm.quality import keep_good
from fitrelay.llm.simhash import near_duplicates
from fitrelay.llm.substrings import remove_repeated
from fitrelay.llm.texts import row_key
from fitrelay.session import cut_lineage


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the weighed quality rules accept."""
    return keep_good(docs)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a source repeats in many of its documents."""
    return _with_length(drop_site_lines(docs, "source"), docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that of the smallest id."""
    key = row_key("doc_id", "text")
    marked = near_duplicates(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text"))
    chosen = marked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id.key").distinct()
    # Of fully repeated rows, which share a key, the first stays.
    return (docs.select(F.struct("*").alias("row"), key.alias("key")).join(chosen, "key")
            .withColumn("copy", F.expr("row_number() OVER (PARTITION BY key ORDER BY key)"))
            .where("copy = 1").select("row.*"))


def passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once."""
    others = [name for name in docs.columns if name != "text"]
    left = remove_repeated(docs.select(F.struct(*others).alias("doc_id"), "text"))
    return _with_length(left.select("doc_id.*", "text"), docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return pack_documents(docs)


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("repeated passages", passage_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each reads what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
