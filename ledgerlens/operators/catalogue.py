"""The catalogue of charge codes: one clean description for each category.

Lines are reduced to their distinct spellings first, so texts are cleaned once
for each spelling, not for each line.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space, as the inside of a character class.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE_RUN = re.compile(f"[{_WHITE}]+")


def clean_description(text: str | None) -> str | None:
    """One form for the spellings of a text: UTF-8 that was read as Latin-1 is
    repaired, accents are composed, white space and case are evened out. None if
    nothing is left."""
    if text is None:
        return None
    try:
        text = text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    return _WHITE_RUN.sub(" ", unicodedata.normalize("NFC", text)).strip(" ").lower() or None


@F.pandas_udf(StringType())
def cleaned(texts: pd.Series) -> pd.Series:
    return texts.map(clean_description)


def trimmed(text: str) -> Column:
    """A column's text without Unicode white space around it."""
    return F.regexp_replace(text, rf"^[{_WHITE}]+|[{_WHITE}]+\z", "")


def description_spellings(lines: DataFrame) -> DataFrame:
    """``category`` (without white space around it), ``spelling``, its clean
    ``description`` (null if blank) and ``lines``."""
    return (lines.select(trimmed("category").alias("category"), F.col("description").alias("spelling"))
            .where("category != ''").groupBy("category", "spelling").agg(F.count(F.lit(1)).alias("lines"))
            .select("category", "spelling", cleaned("spelling").alias("description"), "lines"))


def charge_catalogue(spellings: DataFrame) -> DataFrame:
    """Per category: the clean description on most of its lines (ties to the
    first in code-point order), its numbers of spellings and of clean
    descriptions, and its lines."""
    texts = spellings.groupBy("category", "description").agg(
        F.count("spelling").alias("spellings"), F.sum("lines").alias("lines"))
    named = F.col("description").isNotNull()
    return texts.groupBy("category").agg(
        F.min_by("description", F.when(named, F.struct((-F.col("lines")).alias("n"), "description")))
        .alias("description"),
        F.coalesce(F.sum(F.when(named, F.col("spellings"))), F.lit(0)).alias("spellings"),
        F.count("description").alias("descriptions"), F.sum("lines").alias("lines"))
