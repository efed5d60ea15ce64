"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept. ``run`` reads the
``documents`` table of a folder and applies the stages in order, writing each
result to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import fit_languages, identify_language
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import keep_good
from ledgerlens.llm.secrets import mask_secrets
from ledgerlens.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a quality rule rejects, null and empty texts among them."""
    return keep_good(docs)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that are in none of the labelled languages.

    Texts without a letter go too. If no document is labelled, all stay.
    """
    model = fit_languages(docs)
    return docs.where(identify_language(docs, model)["accepted"]) if len(model.languages) else docs


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Documents with one id but different texts stay together.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.dropDuplicates(["doc_id", "text"]).join(
        kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks the secrets in the texts; null texts stay null."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences; an empty table gives no pieces."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("secret masking", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
