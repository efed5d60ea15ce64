"""Charge-category rankings within a series (year) and within a month.

All of them start from one reduction of the lines to
``(keys, category, month)`` revenue and line counts; the null category is
kept in that reduction so a month with only uncategorised lines still counts
as loaded. Ranking windows run over that small result, never over lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import earliest_by, from_units, rnd, usum

YEAR = ("year",)


def category_months(lines: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """``(keys, category, month)`` with exact revenue (in units) and line count."""
    return lines.groupBy(*keys, "category", "month").agg(
        F.coalesce(usum("amount"), F.lit(0).cast("bigint")).alias("revenue_units"),
        F.count(F.lit(1)).alias("records"))


def top_categories(lines: DataFrame, n: int = 5, keys: Sequence[str] = YEAR,
                   cat_months: DataFrame | None = None) -> DataFrame:
    """Each series' top ``n`` categories by revenue with share of the series
    (1 place), monthly mean and sample std over the months it has lines, CV%
    (1 place), months of lowest and highest revenue and line count."""
    keys = list(keys)
    cm = (cat_months if cat_months is not None else category_months(lines, keys))
    cm = cm.where(F.col("category").isNotNull()).withColumn("revenue", from_units("revenue_units"))
    per_cat = cm.groupBy(*keys, "category").agg(
        F.sum("revenue_units").alias("_total"),
        F.avg("revenue").alias("avg_monthly"),
        F.stddev_samp("revenue").alias("std_monthly"),
        earliest_by("month", "revenue", largest=False).alias("min_month"),
        earliest_by("month", "revenue", largest=True).alias("max_month"),
        F.sum("records").cast("bigint").alias("records_total"))
    w_all = Window.partitionBy(*keys)
    w_rank = Window.partitionBy(*keys).orderBy(F.col("_total").desc(), F.col("category").asc())
    ranked = (per_cat
              .withColumn("_grand", F.sum("_total").over(w_all))
              .withColumn("rank", F.row_number().over(w_rank).cast("int"))
              .where(F.col("rank") <= n))
    avg, std = F.col("avg_monthly"), F.col("std_monthly")
    return ranked.select(
        *keys, "rank", "category",
        from_units("_total").alias("total_revenue"),
        rnd(F.try_divide(F.col("_total"), F.when(F.col("_grand") != 0, F.col("_grand"))) * 100.0,
            1).alias("pct_of_total"),
        "avg_monthly", "std_monthly",
        F.when(std.isNull(), F.lit(None).cast("double"))
        .when(avg > 0, rnd(100.0 * std / avg, 1)).otherwise(F.lit(0.0)).alias("cv_monthly"),
        F.col("min_month").cast("int"), F.col("max_month").cast("int"), "records_total")


def category_month_matrix(lines: DataFrame, n: int = 5, keys: Sequence[str] = YEAR,
                          cat_months: DataFrame | None = None) -> DataFrame:
    """Revenue of each series' top ``n`` categories in every loaded month of the
    series, 0 where the category has no lines."""
    keys = list(keys)
    cm = cat_months if cat_months is not None else category_months(lines, keys)
    top = top_categories(lines, n, keys, cm).select(*keys, "category")
    months = cm.select(*keys, "month").distinct()
    sums = cm.where(F.col("category").isNotNull()).select(*keys, "category", "month", "revenue_units")
    return (top.join(months, keys, "inner")
            .join(sums, [*keys, "category", "month"], "left")
            .select(*keys, "category", F.col("month").cast("int"),
                    F.coalesce(from_units("revenue_units"), F.lit(0.0)).alias("revenue")))


def category_evolution(lines: DataFrame, n: int = 10, keys: Sequence[str] = YEAR,
                       cat_months: DataFrame | None = None) -> DataFrame:
    """The top ``n`` categories by revenue within each month, ranked 1..n."""
    keys = list(keys)
    cm = cat_months if cat_months is not None else category_months(lines, keys)
    w = Window.partitionBy(*keys, "month").orderBy(F.col("revenue_units").desc(), F.col("category").asc())
    return (cm.where(F.col("category").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select(*keys, F.col("month").cast("int"), "rank", "category",
                    from_units("revenue_units").alias("revenue")))
