"""Checks that depend on the data and fail the job when it runs.

They are part of the plan, so building a plan never starts a job; the error
surfaces at the action, like any other failure of the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fail_if_empty(df: DataFrame, message: str) -> DataFrame:
    """``df`` unchanged, but the query fails with ``message`` when it has no rows.

    A one-row count of ``df`` is filtered to nothing when positive and raises
    otherwise; that empty branch is appended to ``df``.
    """
    guard = (df.agg(F.count(F.lit(1)).alias("_n"))
             .where(F.when(F.col("_n") > 0, F.lit(False))
                    .otherwise(F.raise_error(F.lit(message)).cast("boolean"))))
    filler = guard.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(filler)


def fail_when(df: DataFrame, bad, message: str) -> DataFrame:
    """``df`` unchanged, but the query fails with ``message`` when ``bad`` holds
    for a row, whichever columns are read."""
    return df.where(F.when(bad, F.raise_error(F.lit(message)).cast("boolean")).otherwise(F.lit(True)))
