"""Count of whole-row repeats, without shuffling whole rows.

Equal rows (all columns, nulls equal) have the same 128-bit fingerprint, so one
narrow aggregate over the fingerprints counts the distinct rows. Two different
rows would have to agree in all 128 bits to be taken for repeats; among a
trillion rows the chance of one such pair is below 1 in 10**14. The same
aggregate carries row totals and per-row sums, so the rows are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def fingerprint(df: DataFrame, columns: Sequence[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes of the listed columns; -0.0 hashes like 0.0, as grouping treats them."""
    parts = [F.col(c) + F.lit(0.0) if isinstance(df.schema[c].dataType, (DoubleType, FloatType))
             else F.col(c) for c in columns]
    # Hashing skips nulls, so where they stand is hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(nulls, *parts), F.xxhash64(F.lit("second"), *parts, nulls)


def row_repeats(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                row_sums: dict[str, Column] | None = None) -> DataFrame:
    """Per group of ``keys``: ``rows``, ``duplicate_records`` (rows minus
    distinct rows over ``columns``, nulls equal) and one sum per entry of
    ``row_sums`` (an expression evaluated on each row)."""
    keys = list(keys)
    row_sums = row_sums or {}
    one, two = fingerprint(df, columns)
    tagged = df.select(*keys, one.alias("_one"), two.alias("_two"),
                       *[e.alias(name) for name, e in row_sums.items()])
    distinct = tagged.groupBy(*keys, "_one", "_two").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(name).alias(name) for name in row_sums])
    return distinct.groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), *[F.sum(name).alias(name) for name in row_sums],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_records"))
