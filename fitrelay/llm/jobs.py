"""Ready-to-run corpus jobs, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitrelay.llm import bpe, packing, quality, simhash, substrings, toxicity, vector_codes, winnowing
from fitrelay.llm.filter_audit import TEXT_FILTERS, audit_filters, mask_counts
from fitrelay.llm.lines import drop_site_lines, host_of, html_lines
from fitrelay.session import cut_lineage


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_texts(_read(spark, source_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def fingerprint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each document, compare it with the next one and with an edited version.

    The edited version replaces the last third of the text by the start of the next one.
    """
    docs = _read(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = winnowing.with_fingerprint(docs, "text", "kept")
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = winnowing.with_next(docs, "doc_id", ["text", "kept"], blocks)
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumn("edited", F.expr(
        "concat(left(text, int(n_chars - n_chars div 3)), left(next_text, int(n_chars div 3)))")).drop("text", "next_text")
    docs = winnowing.with_fingerprint(docs, "edited", "edited_kept")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.as_text(F.col("kept")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        winnowing.likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))


def simhash_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    marked = simhash.near_duplicates(_read(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
    return marked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words found more than once."""
    left = substrings.remove_repeated(_read(spark, source_dir, "documents"), width=35)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality facts of each document and the verdict of the weighed rules."""
    docs = _read(spark, source_dir, "documents")
    facts = cut_lineage(docs.select("doc_id", quality.text_facts("text").alias("facts")), "facts")
    judged = quality.judge(facts, quality.fit_rules(quality.vote_counts(facts)))
    return judged.select("doc_id", *[f"facts.{name}" for name in quality.FACTS[:5]],
                         "base_failed", "kept", "good_probability")


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    return pack_documents(_read(spark, source_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Spans of tokens with a checksum of their ids, and their places in sequences."""
    pieces = packing.token_pieces(docs, _tokenizer_file("word_bpe_49k.json"), capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces, capacity)


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the documents never serves as examples."""
    docs = _read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = toxicity.learn(docs, _read(spark, source_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, examples)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def site_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text of each web page without the lines that its host repeats on many pages."""
    pages = _read(spark, source_dir, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    return drop_site_lines(cut_lineage(pages, "page_text"), "host")


def vector_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short code of each embedding, its error, the error of all with its label, and a digest of the codebooks."""
    vectors = _read(spark, source_dir, "embeddings").withColumnRenamed("embedding", "vector")
    codes, codebooks = vector_codes.compress(vectors)
    codes = cut_lineage(codes, "vector_codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("same")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def filter_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order, with the good and toxic documents lost."""
    counts = mask_counts(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"))
    return audit_filters(counts, TEXT_FILTERS)
