"""Removes lines that many documents share: menus, notices, licence texts.

Every line is reduced to a key, and keys are counted by the documents that hold
them. A key that enough documents hold stays in one of them only. Texts don't
travel with their lines: only hashes of the keys are counted, and only the places
of lines to drop come back to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality import let
from ledgerlens.llm.storage import stored
from ledgerlens.operators.joins import bounded_broadcast

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARGIN = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_MARGIN)), _UPPER, _UPPER.lower())


def _placed_keys(rows: DataFrame, min_chars: int) -> DataFrame:
    """``id``, ``version``, ``at`` and the 128-bit hash (``one``, ``two``) of every
    line whose key is long enough."""
    lines = rows.select("id", "version", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    # Lines that are too short even with their margins needn't be trimmed.
    keys = (lines.where(F.length("line") >= min_chars)
            .select("id", "version", "at", line_key(F.col("line")).alias("line"))
            .where(F.length("line") >= min_chars))
    return keys.select("id", "version", "at", F.xxhash64("line").alias("one"),
                       F.xxhash64(F.lit("second"), "line").alias("two"))


def _shared_keys(keys: DataFrame, min_documents: int) -> DataFrame:
    """Hashes that enough documents hold, with the ``last`` of these documents.

    A hash is first counted once for each document, which deals even the most
    frequent line over all tasks.
    """
    held = keys.select("one", "two", "id").distinct()
    return (held.groupBy("one", "two").agg(F.count("id").alias("documents"), F.max("id").alias("last"))
            .where(F.col("documents") >= min_documents).select("one", "two", "last"))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Texts without the lines that ``min_documents`` or more documents share.

    Keys of at least ``min_chars`` characters count; in the document with the
    greatest ``key`` that holds one, its lines stay. Returns ``key``, ``text``
    (the other lines, in order), ``n_lines`` (before) and ``n_dropped``. A null
    text counts as empty. Rows with the same key are one document and each is
    returned; a row without a key isn't counted and loses every shared line.
    Other columns are left out.
    """
    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"),
                       F.xxhash64(docs[text]).alias("version"))
    keys = _placed_keys(rows, min_chars)
    shared = stored(_shared_keys(keys, min_documents))
    dropped = (keys.join(bounded_broadcast(shared), ["one", "two"])
               .where(F.col("id").isNull() | (F.col("id") < F.col("last")))
               .groupBy("id", "version").agg(F.collect_set("at").alias("dropped"))
               .withColumnsRenamed({"id": "of", "version": "in"}))
    found = rows.join(dropped, rows["id"].eqNullSafe(dropped["of"])
                      & (rows["version"] == dropped["in"]), "left")

    def left_over(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
                F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")).alias("text"))

    return (found.withColumn("left", let(lines_of(F.col("text")), left_over))
            .select(F.col("id").alias(key), F.col("left.text").alias(text), "left.n_lines",
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
