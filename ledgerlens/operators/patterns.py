"""Patterns of every extract file, from three reads of the lines.

One read gives the statistics of each of a file's categories, billing periods,
descriptions and amounts, as grouping sets. One gives each file's correlations and
empty cells, and one finds repeated lines. Every table of the pattern report follows
from these small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import earliest_by, invoice_period, rnd
from ledgerlens.operators import describe as D
from ledgerlens.operators.joins import join_keys
from ledgerlens.operators.repeats import row_repeats
from ledgerlens.session import materialised
from ledgerlens.tables import LINE_COLUMNS, SOURCE_COLUMNS

FILE = ["file_id"]
PARTS = ("category", "invoice_period", "description", "amount")


def part_statistics(lines: DataFrame) -> DataFrame:
    """Statistics of amounts and quantities per file, and per file and category, billing
    period, description or amount.

    ``part`` names what a row is about: one of these columns, or ``file``.
    """
    part = F.lit("file")
    for name in PARTS:
        part = F.when(F.grouping(name) == 0, name).otherwise(part)
    tagged = lines.withColumn("invoice_period", invoice_period("invoice_id"))
    return tagged.groupingSets([FILE, *([*FILE, name] for name in PARTS)], *FILE, *PARTS).agg(
        part.alias("part"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("amount") == 0).alias("zero_price"),
        F.count_if(F.col("amount") < 0).alias("negative_prices"),
        *D.value_stats("amount", "amount_"), *D.value_stats("quantity", "quantity_"))


def price_profile(stats: DataFrame) -> DataFrame:
    """The ``price_profile`` per file, from ``part_statistics``."""
    return D.profile_of_prices(stats.where("part = 'amount'").select(
        *FILE, F.col("amount").alias("value_seen"), F.col("amount_count").alias("rows_seen")), FILE)


def cell_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Correlations and empty cells per file, from one read of the lines."""
    figures = materialised(lines.groupBy(*FILE).agg(*D.null_figures(SOURCE_COLUMNS), *D.co_moments()))
    return {"correlation_matrix": D.correlations_of(figures, keys=FILE),
            "null_counts": D.nulls_of(figures, SOURCE_COLUMNS, FILE)}


def _rounded(stats: DataFrame, name: str, counts: Sequence[str], figures: dict[str, str]) -> DataFrame:
    """A table about one kind of part, with figures rounded to cents."""
    return stats.where((F.col("part") == name) & F.col(name).isNotNull()).select(
        *FILE, name, *counts, *[rnd(source, 2).alias(column) for column, source in figures.items()])


def part_tables(stats: DataFrame) -> dict[str, DataFrame]:
    """Period, category, price and volume tables per file, each as the single analysis
    gives it, from ``part_statistics``."""
    whole = stats.where("part = 'file'")
    with_volume = F.col("quantity_count") > 0
    every = ("sum", "mean", "std", "min", "max")
    periods = _rounded(stats, "invoice_period", ["amount_count"], {c: f"amount_{c}" for c in every})
    periods = periods.withColumnRenamed("amount_count", "count")
    volumes = {"total_volume": "sum", "mean": "mean", "std": "std", "min": "min", "max": "max"}
    return {
        "period_stats": periods,
        "period_extremes": D.extremes_of_periods(periods, FILE),
        "category_stats": _rounded(stats, "category", ["amount_count"], {
            c: c for c in ("amount_sum", "amount_mean", "amount_std", "quantity_sum", "quantity_mean")}),
        "price_by_category": _rounded(stats.where("amount_count > 0"), "category", [], {
            c: f"amount_{c}" for c in ("min", "mean", "max", "std")}),
        "volume_by_category": _rounded(stats, "category", ["quantity_count"], {
            c: f"quantity_{c}" for c in ("sum", "mean", "std")}).withColumnRenamed("quantity_count", "count"),
        "volume_profile": whole.select(*FILE, *[
            F.when(with_volume, F.col(f"quantity_{source}")).otherwise(F.lit(0.0)).alias(column)
            for column, source in volumes.items()]),
        "price_profile": price_profile(stats),
    }


def file_patterns(lines: DataFrame, stats: DataFrame, prices: DataFrame) -> DataFrame:
    """Per file: quality, repeated lines, descriptions, categories and amount outliers.

    ``stats`` are the ``part_statistics`` and ``prices`` the ``price_profile`` per file.
    """
    category = F.col("part") == "category"
    named = stats.where(category & F.col("category").isNotNull()).groupBy(*FILE).agg(
        earliest_by("category", "records", largest=True).alias("dominant_category"))
    counts = stats.groupBy(*FILE).agg(
        F.count_if(category).alias("category_count"),
        F.count_if((F.col("part") == "description") & F.col("description").isNotNull())
        .alias("unique_descriptions"))
    report = stats.where("part = 'file'").select(*FILE, "records", "zero_price", "negative_prices")
    repeats = row_repeats(lines, FILE, LINE_COLUMNS).drop("rows")
    outliers = prices.select(*FILE, "outlier_count", "outlier_percentage")
    for other in (repeats, counts, named, outliers):
        report = join_keys(report, other, FILE, "left")
    return report.select(
        *FILE, "records", "zero_price", "negative_prices", "duplicate_records",
        rnd(100.0 * F.col("duplicate_records") / F.col("records"), 2).alias("duplicate_percentage"),
        "unique_descriptions", "category_count", "dominant_category", "outlier_count", "outlier_percentage")
