"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that each group is dealt into, so that no task numbers a whole hot group.
PARTS = 128


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str,
             spread: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, without gaps.

    Rows of a group are dealt into parts by a hash of ``spread`` and numbered
    there by ``order``; each part starts where the parts before it end. Rows
    that tie in every ``order`` column get their numbers in any order. Group
    columns must not be null. ``df`` is read twice.
    """
    part, before = "__part", "__before"
    rows = df.withColumn(part, F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*groups, part).agg(F.count("*").alias("__rows"))
              .select(*groups, part,
                      F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias(before)))
    within = F.row_number().over(Window.partitionBy(*groups, part).orderBy(*order)) - 1
    return (rows.withColumn(name, within).join(starts, [*groups, part])
            .withColumn(name, F.col(name) + F.col(before)).drop(part, before))
