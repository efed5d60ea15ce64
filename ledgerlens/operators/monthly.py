"""Monthly and yearly roll-ups of period lines.

A series is identified by ``keys`` (``["year"]`` by default; ``["client",
"year"]`` analyses every client in the same job) and ordered by ``month``.

Monthly metrics come from two reductions of the lines, each combined on the
map side before its shuffle:

* per ``(keys, month, invoice_id)``: line count and exact amount/quantity
  sums, so the exact distinct-invoice count costs one shuffle of
  per-invoice partials rather than of lines;
* per ``(keys, month, amount)``: the number of rows, for the exact median.

Everything after that works on one row per month, which is tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    direction, earliest_by, from_units, pct_change, rnd, usum,
)
from ledgerlens.operators.distribution import distribution, median_of
from ledgerlens.operators.joins import join_keys
from ledgerlens.operators.repeats import row_repeats
from ledgerlens.tables import LINE_COLUMNS, SOURCE_COLUMNS

YEAR = ("year",)


def _g(keys: Sequence[str]) -> list[str]:
    return [*keys, "month"]


def monthly_metrics(lines: DataFrame, keys: Sequence[str] = YEAR,
                    price: DataFrame | None = None) -> DataFrame:
    """Per series and month: records, revenue, distinct invoices, mean and
    median amount and mean quantity (0 when there are no values).

    ``price``, an already computed ``price_evolution`` of the same lines,
    supplies the medians instead of a second pass over the amounts.
    """
    g = _g(keys)
    a, q = F.col("amount"), F.col("quantity")
    per_invoice = lines.groupBy(*g, "invoice_id").agg(
        F.count(F.lit(1)).alias("n"),
        usum(a).alias("a_sum"), F.count(a).alias("a_n"),
        usum(q).alias("q_sum"), F.count(q).alias("q_n"))
    monthly = per_invoice.groupBy(*g).agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum("a_sum").alias("a_sum"), F.sum("a_n").alias("a_n"),
        F.sum("q_sum").alias("q_sum"), F.sum("q_n").alias("q_n"),
        F.count("invoice_id").alias("invoices"))
    if price is not None:
        medians = price.select(*g, F.col("median").alias("median_price"))
    else:
        medians = median_of(lines, g, "amount", "median_price")
    zero = F.lit(0.0)
    return (join_keys(monthly, medians, g, "left").select(
        *[F.col(k) for k in keys], F.col("month").cast("int").alias("month"), "records",
        F.coalesce(from_units("a_sum"), zero).alias("revenue"),
        "invoices",
        F.coalesce(from_units(F.try_divide("a_sum", "a_n")), zero).alias("avg_price"),
        F.coalesce("median_price", zero).alias("median_price"),
        F.coalesce(from_units(F.try_divide("q_sum", "q_n")), zero).alias("avg_quantity")))


def yearly_summary(metrics: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """Per series, over its loaded months: revenue total and monthly statistics
    (population std), CV%, records, invoices (sum of monthly distinct counts),
    lines per invoice, and peak and low months (ties to the earliest)."""
    keys = list(keys)
    r = F.col("revenue")
    s = metrics.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months_loaded"),
        F.sum(r).alias("total_revenue"),
        F.avg(r).alias("avg_monthly_revenue"),
        F.median(r).alias("median_monthly_revenue"),
        F.stddev_pop(r).alias("std_monthly_revenue"),
        F.min(r).alias("min_monthly_revenue"),
        F.max(r).alias("max_monthly_revenue"),
        F.sum("records").cast("bigint").alias("total_records"),
        F.avg("records").alias("avg_monthly_records"),
        F.sum("invoices").cast("bigint").alias("total_invoices"),
        earliest_by("month", "revenue", largest=True).alias("peak_month"),
        earliest_by("month", "revenue", largest=False).alias("low_month"))
    mean, std = F.col("avg_monthly_revenue"), F.col("std_monthly_revenue")
    return s.select(
        *keys, "months_loaded", "total_revenue", "avg_monthly_revenue", "median_monthly_revenue",
        "std_monthly_revenue", "min_monthly_revenue", "max_monthly_revenue",
        F.when(mean > 0, 100.0 * std / mean).otherwise(F.lit(0.0)).alias("cv_pct"),
        "total_records", "avg_monthly_records", "total_invoices",
        F.when(F.col("total_invoices") > 0, F.col("total_records") / F.col("total_invoices"))
        .otherwise(F.lit(0.0)).alias("avg_lines_per_invoice"),
        F.col("peak_month").cast("int"), F.col("low_month").cast("int"))


def monthly_changes(metrics: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """% change of revenue and records against the previous loaded month of the
    same series (1 place; 0 when the previous value is not positive), with a
    direction arrow. Null for the first loaded month."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("month")
    prev_r, prev_n = F.lag("revenue").over(w), F.lag("records").over(w)
    change = pct_change(F.col("revenue"), prev_r)
    return metrics.select(
        *keys, "month", "revenue", "records",
        rnd(change, 1).alias("revenue_change"),
        rnd(pct_change(F.col("records").cast("double"), prev_n.cast("double")), 1).alias("records_change"),
        direction(change).alias("direction"))


def monthly_detail(metrics: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """The exported monthly table: revenue, records, invoices, mean amount
    (2 places) and revenue change (1 place)."""
    keys = list(keys)
    changes = monthly_changes(metrics, keys)
    return metrics.join(changes.select(*keys, "month", "revenue_change"), [*keys, "month"]).select(
        *keys, "month", "revenue", "records", "invoices", rnd("avg_price", 2).alias("avg_price"),
        "revenue_change")


def price_evolution(lines: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """Per month: mean, median, sample std, min, max and quartiles of the amounts
    (linear interpolation). Undefined values are 0."""
    g = _g(keys)
    d = distribution(lines.select(*g, "amount"), g, "amount", (0.25, 0.5, 0.75))
    zero = F.lit(0.0)
    return d.select(*keys, F.col("month").cast("int").alias("month"),
                    *[F.coalesce(F.col(src), zero).alias(dst) for src, dst in
                      (("mean", "avg"), ("q_05", "median"), ("std", "std"), ("min", "min"),
                       ("max", "max"), ("q_025", "q25"), ("q_075", "q75"))])


def approx_price_evolution(lines: DataFrame, keys: Sequence[str] = YEAR,
                           accuracy: int = 10000) -> DataFrame:
    """Per month with amounts: exact count and approximate quartiles.

    ``percentile_approx`` returns actual amounts whose rank is within
    ``n / accuracy`` of the exact rank, in one bounded-memory pass, so it
    suits months too large for the exact histogram.
    """
    g = _g(keys)
    a = F.col("amount")
    q = F.percentile_approx(a, [0.25, 0.5, 0.75], accuracy)
    s = lines.where(a.isNotNull()).groupBy(*g).agg(F.count(a).alias("n"), q.alias("_q"))
    return s.select(*keys, F.col("month").cast("int").alias("month"), "n",
                    F.get("_q", 0).alias("q25"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q75"))


def approx_monthly_invoices(lines: DataFrame, keys: Sequence[str] = YEAR, rsd: float = 0.01) -> DataFrame:
    """Per month: exact records and a HyperLogLog++ estimate of distinct
    invoices (relative standard deviation ``rsd``), capped at the records."""
    g = _g(keys)
    s = lines.groupBy(*g).agg(F.count(F.lit(1)).alias("records"),
                              F.approx_count_distinct("invoice_id", rsd).alias("_est"))
    return s.select(*keys, F.col("month").cast("int").alias("month"), "records",
                    F.least("_est", "records").cast("bigint").alias("invoices_approx"))


def monthly_quality(lines: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """Per month: zero and negative amounts, whole-row repeats (16 columns,
    nulls equal) and the % of null cells among the 15 source columns."""
    g = _g(keys)
    a = F.col("amount")
    nulls = sum((F.col(c).isNull().cast("int") for c in SOURCE_COLUMNS), F.lit(0))
    s = row_repeats(lines, g, LINE_COLUMNS, {"_zero": (a == 0).cast("int"), "_neg": (a < 0).cast("int"),
                                             "_nulls": nulls})
    n_cols = len(SOURCE_COLUMNS)
    zero = F.lit(0).cast("bigint")
    return s.select(*keys, F.col("month").cast("int").alias("month"),
                    F.coalesce(F.col("_zero").cast("bigint"), zero).alias("zero_price"),
                    F.coalesce(F.col("_neg").cast("bigint"), zero).alias("negative_price"),
                    "duplicate_records",
                    rnd(100.0 * F.col("_nulls") / (F.col("rows") * n_cols), 2).alias("null_percentage"))
