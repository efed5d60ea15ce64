"""Each operator applied to its whole table: query(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe,
    embeddings,
    filter_audit,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    packing,
    phrases,
    quality,
    secrets,
    sharding,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40, its slot there, and its shard of 41."""
    rows = sharding.shard_documents(_table(spark, tables_dir, "documents"))
    return rows.withColumn("law", F.lit("key"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    return quality.quality_report(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       language.identify_language(docs, model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                       "found.score", "found.accepted")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it stands for the group."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's direct links and its group of near copies."""
    return embeddings.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's candidates for secrets, located but not shown, with verdicts."""
    docs = _table(spark, tables_dir, "documents")
    found = secrets.scan(docs).select(
        "text_id", F.col("path").alias("source"), "start",
        F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("sha256"),
        "probability", "is_secret")
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_id"),
                      F.coalesce("source", F.lit("")).alias("source"))
    return ids.join(found, ["text_id", "source"]).drop("text_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = html_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most firmly."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes from every language's documents, in every order of filters."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"),
                                      _table(spark, tables_dir, "labels"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines, how many of them other documents share, and a digest
    of the text without these."""
    found = line_dedup.drop_shared_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
