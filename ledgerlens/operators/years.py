"""Comparisons across years, all over the per-month and per-year roll-ups.

The inputs here have one row per year or per (year, month), so every window
and join below works on at most a few hundred rows, whatever the size of
the lines behind them.

``keys`` name what is compared apart, e.g. ``["client"]``; each group is compared
over its own years and months, as if the others did not exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import earliest_by, pct_change, rnd
from ledgerlens.operators.checks import fail_when
from ledgerlens.operators.joins import join_keys


def yearly_totals(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per year: revenue, records, invoices, mean monthly revenue, CV% and
    months loaded, from the yearly summary."""
    return summary.select(
        *keys, "year", F.col("total_revenue").alias("revenue"), F.col("total_records").alias("records"),
        F.col("total_invoices").alias("invoices"), "avg_monthly_revenue",
        F.col("cv_pct").alias("cv_monthly_revenue"), "months_loaded")


def growth_rates(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """% growth of revenue, records and invoices between consecutive loaded
    years (1 place; 0 when the earlier value is not positive)."""
    w = Window.partitionBy(*keys).orderBy("year")
    prev = {c: F.lag(c).over(w) for c in ("year", "revenue", "records", "invoices")}
    pairs = totals.select(
        *keys, prev["year"].alias("year_from"), F.col("year").alias("year_to"),
        *[rnd(pct_change(F.col(c).cast("double"), prev[c].cast("double")), 1).alias(f"{c}_growth")
          for c in ("revenue", "records", "invoices")])
    return pairs.where(F.col("year_from").isNotNull()).select(
        *keys, F.col("year_from").cast("int"), F.col("year_to").cast("int"),
        "revenue_growth", "records_growth", "invoices_growth")


def compare_years(totals: DataFrame, year_a: int = 2024, year_b: int = 2025,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Revenue, records and invoices of two years with % change against
    ``year_a`` (1 place). A year without loaded months is an error; with
    ``keys``, a group that lacks a year has no rows instead."""
    def pick(metric: str, year: int):
        return F.max(F.when(F.col("year") == year, F.col(metric).cast("double")))

    both = totals.groupBy(*keys).agg(
        F.count_if(F.col("year") == year_a).alias("na"), F.count_if(F.col("year") == year_b).alias("nb"),
        *[pick(m, y).alias(f"{m}_{t}") for m in ("revenue", "records", "invoices")
          for y, t in ((year_a, "a"), (year_b, "b"))])
    absent = (F.col("na") == 0) | (F.col("nb") == 0)
    both = both.where(~absent) if keys else fail_when(
        both, absent, f"year {year_a} or {year_b} has no loaded month")
    rows = [F.struct(F.lit(m).alias("metric"), F.col(f"{m}_a").alias("value_a"),
                     F.col(f"{m}_b").alias("value_b"),
                     rnd(pct_change(F.col(f"{m}_b"), F.col(f"{m}_a")), 1).alias("change_pct"))
            for m in ("revenue", "records", "invoices")]
    return both.select(*keys, F.inline(F.array(*rows)))


def compare_year_categories(top_a: DataFrame, top_b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Categories in either year's top list with their revenue in each (0 when
    outside that year's list) and % change against the first year (1 place;
    null unless the first year's revenue is positive)."""
    a = top_a.select(*keys, "category", F.col("total_revenue").alias("ra"))
    b = top_b.select(*keys, "category", F.col("total_revenue").alias("rb"))
    ra, rb = F.coalesce("ra", F.lit(0.0)), F.coalesce("rb", F.lit(0.0))
    return a.join(b, [*keys, "category"], "full_outer").select(
        *keys, "category", ra.alias("revenue_a"), rb.alias("revenue_b"),
        F.when(ra > 0, rnd((rb - ra) / ra * 100.0, 1)).alias("change_pct"))


def common_months(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Month numbers loaded in every loaded year, with the number of years."""
    n_years = metrics.groupBy(*keys).agg(F.count_distinct("year").alias("years"))
    per_month = metrics.groupBy(*keys, "month").agg(F.count_distinct("year").alias("_n"))
    return (join_keys(per_month, n_years, keys)
            .where(F.col("_n") == F.col("years"))
            .select(*keys, F.col("month").cast("int"), F.col("years").cast("bigint")))


def seasonal_breakdown(metrics: DataFrame, summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """For each shared month and year: revenue and whether it was the year's
    peak or low month (chosen among all the year's months)."""
    shared = common_months(metrics, keys).select(*keys, "month")
    extremes = summary.select(*keys, "year", "peak_month", "low_month")
    return join_keys(join_keys(metrics, shared, [*keys, "month"]), extremes, [*keys, "year"]).select(
        *keys, F.col("month").cast("int"), F.col("year").cast("int"), "revenue",
        (F.col("month") == F.col("peak_month")).alias("was_peak"),
        (F.col("month") == F.col("low_month")).alias("was_low"))


def peak_and_low(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each year's months of largest and smallest revenue, ties to the
    earliest month; the same as the yearly summary's, from monthly totals."""
    return metrics.groupBy(*keys, "year").agg(
        earliest_by("month", "revenue", largest=True).cast("int").alias("peak_month"),
        earliest_by("month", "revenue", largest=False).cast("int").alias("low_month"))


def recurring_extremes(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each year's peak and low month, and the month shared by every year's
    peak (or low), else null."""
    agree = summary.groupBy(*keys).agg(
        F.when(F.min("peak_month") == F.max("peak_month"), F.min("peak_month")).alias("recurring_peak"),
        F.when(F.min("low_month") == F.max("low_month"), F.min("low_month")).alias("recurring_low"))
    return join_keys(summary.select(*keys, "year", "peak_month", "low_month"), agree, keys).select(
        *keys, "year", "peak_month", "low_month",
        F.col("recurring_peak").cast("int"), F.col("recurring_low").cast("int"))
