"""Descriptive statistics, profiles and data-quality checks over invoice lines.

These are whole-table or per-group analyses of a lines table. Each is one
aggregate plan with a map-side partial aggregation; where an analysis needs
the median, rows are counted per value (``operators.distribution``). Grouping drops null keys, categories and
descriptions are compared exactly as written, and money sums are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.expressions import (
    direction, earliest_by, from_units, usum, invoice_period, numeric_text, pct_change, rnd, xmean, xsum,
)
from ledgerlens.operators.checks import fail_if_empty, fail_when
from ledgerlens.operators.distribution import distribution, distribution_of, value_counts
from ledgerlens.operators.joins import join_keys
from ledgerlens.operators.repeats import row_repeats
from ledgerlens.tables import LINE_COLUMNS

AGGREGATIONS = ("sum", "mean", "count", "min", "max")
CORRELATED = ("unit_price", "amount", "quantity", "tax")


def _require_columns(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"column(s) not found: {', '.join(missing)}")


def _numeric(df: DataFrame, name: str):
    """The column as a number; text is coerced, junk becoming null."""
    if isinstance(df.schema[name].dataType, StringType):
        return numeric_text(name)
    return F.col(name).cast("double")


def summary_stats(lines: DataFrame, keys: Sequence[str] = ("client",),
                  value: str = "amount") -> DataFrame:
    """Count, sum, mean, median, sample std, min and max of the non-null values
    per group. With no values the sum is 0 and the rest are null."""
    keys = list(keys)
    _require_columns(lines, *keys, value)
    d = distribution(lines.select(*keys, _numeric(lines, value).alias(value)), keys, value, (0.5,))
    return d.select(*keys, F.col("n").alias("count"),
                    F.coalesce("total", F.lit(0.0)).alias("sum"),
                    "mean", F.col("q_05").alias("median"), "std", "min", "max")


def group_aggregate(lines: DataFrame, group: str = "category", value: str = "amount",
                    aggregation: str = "sum") -> DataFrame:
    """One aggregate of ``value`` per non-null ``group``, in a column named after
    the upper-cased aggregation (sum, mean, count, min or max)."""
    agg = aggregation.lower()
    if agg not in AGGREGATIONS:
        raise ValueError(f"aggregation must be one of {', '.join(AGGREGATIONS)}; got {aggregation!r}")
    _require_columns(lines, group, value)
    v = _numeric(lines, value)
    expr = {"sum": xsum(v), "mean": xmean(v), "count": F.count(v),
            "min": F.min(v), "max": F.max(v)}[agg]
    return (lines.where(F.col(group).isNotNull()).groupBy(group)
            .agg(expr.alias(agg.upper())))


def value_stats(value: str, prefix: str = "") -> list[Column]:
    """Aggregates for the count, sum, mean, sample std, min and max of a column."""
    v = F.col(value)
    return [F.count(v).alias(f"{prefix}count"), xsum(v).alias(f"{prefix}sum"),
            xmean(v).alias(f"{prefix}mean"), F.stddev_samp(v).alias(f"{prefix}std"),
            F.min(v).alias(f"{prefix}min"), F.max(v).alias(f"{prefix}max")]


def period_stats(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per invoice billing period: count, sum, mean, sample std, min and max of
    the amounts, rounded to cents after computing."""
    keys = list(keys)
    with_period = lines.select(*keys, invoice_period("invoice_id").alias("invoice_period"), "amount")
    stats = (with_period.where(F.col("invoice_period").isNotNull())
             .groupBy(*keys, "invoice_period").agg(*value_stats("amount")))
    return stats.select(*keys, "invoice_period", "count",
                        *[rnd(c, 2).alias(c) for c in ("sum", "mean", "std", "min", "max")])


def period_extremes(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Best and worst invoice periods by rounded total, the mean period total
    and the number of periods. Ties go to the smallest period text."""
    return extremes_of_periods(period_stats(lines, keys), keys)


def extremes_of_periods(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``period_extremes`` from already computed ``period_stats``."""
    keys = list(keys)
    return stats.groupBy(*keys).agg(
        earliest_by("invoice_period", "sum", largest=True).alias("top_month"),
        earliest_by("invoice_period", "sum", largest=False).alias("lowest_month"),
        F.avg("sum").alias("avg_monthly_revenue"),
        F.count(F.lit(1)).alias("month_count"))


def category_stats(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per category: amount count, sum, mean and sample std; quantity sum and
    mean. All but the count rounded to cents."""
    keys = list(keys)
    a, q = F.col("amount"), F.col("quantity")
    stats = (lines.where(F.col("category").isNotNull()).groupBy(*keys, "category").agg(
        F.count(a).alias("amount_count"), xsum(a).alias("amount_sum"),
        xmean(a).alias("amount_mean"), F.stddev_samp(a).alias("amount_std"),
        xsum(q).alias("quantity_sum"), xmean(q).alias("quantity_mean")))
    return stats.select(*keys, "category", "amount_count",
                        *[rnd(c, 2).alias(c) for c in ("amount_sum", "amount_mean", "amount_std",
                                                       "quantity_sum", "quantity_mean")])


def category_overview(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct categories (sorted), their number (null counts as one more) and
    the category on the most lines, ties to the smallest code."""
    counts = lines.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("category").isNotNull()
    return counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(named, F.col("category")))).alias("categories"),
        F.count(F.lit(1)).alias("category_count"),
        F.min_by(F.when(named, F.col("category")),
                 F.when(named, F.struct((-F.col("n")).alias("n"), "category"))).alias("dominant_category"))


def price_profile(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean, median, sample std, min and max of all amounts, and the number and
    share of lines strictly outside mean ± 2 std. All 0 without amounts."""
    return profile_of_prices(value_counts(lines, keys, "amount"), keys)


def profile_of_prices(hist: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``price_profile`` from the amounts' ``value_counts``."""
    keys = list(keys)
    d = distribution_of(hist, keys, (0.5,))
    bounds = d.select(*keys, (F.col("mean") - 2 * F.col("std")).alias("lo"),
                      (F.col("mean") + 2 * F.col("std")).alias("hi"))
    outside = (F.col("value_seen") < F.col("lo")) | (F.col("value_seen") > F.col("hi"))
    joined = join_keys(hist, bounds, keys)
    outliers = (joined.groupBy(*keys)
                .agg(F.coalesce(F.sum(F.when(outside, F.col("rows_seen"))), F.lit(0)).cast("bigint")
                     .alias("outlier_count")))
    has = F.col("n") > 0
    zero = F.lit(0.0)
    both = join_keys(d, outliers, keys, "left")
    return both.select(*keys,
        F.when(has, F.col("mean")).otherwise(zero).alias("mean"),
        F.when(has, F.col("q_05")).otherwise(zero).alias("median"),
        F.when(has, F.col("std")).otherwise(zero).alias("std"),
        F.when(has, F.col("min")).otherwise(zero).alias("min"),
        F.when(has, F.col("max")).otherwise(zero).alias("max"),
        F.coalesce("outlier_count", F.lit(0).cast("bigint")).alias("outlier_count"),
        F.when(has, rnd(100.0 * F.coalesce("outlier_count", F.lit(0)) / F.col("n"), 2)).otherwise(zero)
        .alias("outlier_percentage"))


def price_outliers(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Lines whose amount is strictly outside mean ± 2 sample std of all amounts
    (of its group), with their z-score. None when the std is undefined or 0."""
    stats = lines.groupBy(*keys).agg(xmean("amount").alias("m"), F.stddev_samp("amount").alias("s"))
    a = F.col("amount")
    return (join_keys(lines.select(*keys, "file_id", "invoice_id", "line_no", "category", "amount"), stats, keys)
            .where((F.col("s") > 0) & ((a < F.col("m") - 2 * F.col("s")) | (a > F.col("m") + 2 * F.col("s"))))
            .select(*keys, "file_id", "invoice_id", "line_no", "category", "amount",
                    ((a - F.col("m")) / F.col("s")).alias("z")))


def price_by_category(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per category with amounts: min, mean, max and sample std, rounded to cents."""
    keys = list(keys)
    a = F.col("amount")
    stats = (lines.where(F.col("category").isNotNull() & a.isNotNull()).groupBy(*keys, "category")
             .agg(F.min(a).alias("min"), xmean(a).alias("mean"), F.max(a).alias("max"),
                  F.stddev_samp(a).alias("std")))
    return stats.select(*keys, "category", *[rnd(c, 2).alias(c) for c in ("min", "mean", "max", "std")])


def volume_profile(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total quantity and the mean, sample std, min and max of line quantities;
    all 0 without quantities."""
    keys = list(keys)
    q = F.col("quantity")
    stats = lines.groupBy(*keys).agg(F.count(q).alias("n"), xsum(q).alias("total_volume"), xmean(q).alias("mean"),
                      F.stddev_samp(q).alias("std"), F.min(q).alias("min"), F.max(q).alias("max"))
    has = F.col("n") > 0
    return stats.select(*keys, *[F.when(has, F.col(c)).otherwise(F.lit(0.0)).alias(c)
                          for c in ("total_volume", "mean", "std", "min", "max")])


def volume_by_category(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per category: count, sum, mean and sample std of quantities, rounded to 2 places."""
    keys = list(keys)
    q = F.col("quantity")
    stats = (lines.where(F.col("category").isNotNull()).groupBy(*keys, "category")
             .agg(F.count(q).alias("count"), xsum(q).alias("sum"), xmean(q).alias("mean"),
                  F.stddev_samp(q).alias("std")))
    return stats.select(*keys, "category", "count", *[rnd(c, 2).alias(c) for c in ("sum", "mean", "std")])


def first_of(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in this order, with their ``rank`` from 1."""
    if not keys:
        rows = rows.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def top_volume_descriptions(lines: DataFrame, n: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The ``n`` descriptions with the largest rounded quantity sum, with count,
    sum and mean of quantities (2 places); ties by description."""
    q = F.col("quantity")
    stats = (lines.where(F.col("description").isNotNull()).groupBy(*keys, "description")
             .agg(F.count(q).alias("count"), rnd(xsum(q), 2).alias("sum"), rnd(xmean(q), 2).alias("mean")))
    top = first_of(stats, keys, [F.col("sum").desc(), F.col("description").asc()], n)
    return top.select(*keys, "rank", "description", "count", "sum", "mean")


def co_moments(columns: Sequence[str] = CORRELATED) -> list[Column]:
    """The aggregates that ``correlations_of`` needs for these columns."""
    aggs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            tag = f"{x}__{y}"
            cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
            aggs += [F.regr_count(cy, cx).alias(f"n_{tag}"), F.regr_sxx(cy, cx).alias(f"sxx_{tag}"),
                     F.regr_syy(cy, cx).alias(f"syy_{tag}"), F.regr_sxy(cy, cx).alias(f"sxy_{tag}")]
    return aggs


def correlation_matrix(lines: DataFrame, columns: Sequence[str] = CORRELATED,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Pairwise-complete Pearson correlations of every ordered pair of
    ``columns``, unrounded and rounded to 3 places. Null when fewer than two
    complete rows or either side is constant on them; the diagonal is 1."""
    return correlations_of(lines.groupBy(*keys).agg(*co_moments(columns)), columns, keys)


def correlations_of(sums: DataFrame, columns: Sequence[str] = CORRELATED,
                    keys: Sequence[str] = ()) -> DataFrame:
    """``correlation_matrix`` from already computed ``co_moments``."""
    cells = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            a, b = (x, y) if i <= j else (y, x)
            tag = f"{a}__{b}"
            n, sxx, syy, sxy = (F.col(f"{p}_{tag}") for p in ("n", "sxx", "syy", "sxy"))
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if x == y else sxy / F.sqrt(sxx * syy)
            cells.append(F.struct(F.lit(x).alias("var1"), F.lit(y).alias("var2"),
                                  F.when(defined, r).alias("correlation_raw")))
    return (sums.select(*keys, F.inline(F.array(*cells)))
            .select(*keys, "var1", "var2", rnd("correlation_raw", 3).alias("correlation"), "correlation_raw"))


def quality_profile(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero and negative amounts, whole-row repeats (all 16 columns, nulls
    equal) and their share, and distinct non-null descriptions."""
    keys = list(keys)
    a = F.col("amount")
    counted = row_repeats(lines, keys, LINE_COLUMNS,
                          {"_zero": (a == 0).cast("int"), "_neg": (a < 0).cast("int")})
    zero = F.lit(0).cast("bigint")
    stats = counted.select(
        *keys, F.coalesce(F.col("_zero").cast("bigint"), zero).alias("zero_price"),
        F.coalesce(F.col("_neg").cast("bigint"), zero).alias("negative_prices"),
        "duplicate_records", F.coalesce("rows", zero).alias("rows"))
    descriptions = (lines.where(F.col("description").isNotNull()).select(*keys, "description").distinct()
                    .groupBy(*keys).agg(F.count(F.lit(1)).alias("unique_descriptions")))
    both = (stats.join(descriptions, keys, "left") if keys else stats.crossJoin(descriptions))
    return both.select(
        *keys, "rows", "zero_price", "negative_prices", "duplicate_records",
        F.when(F.col("rows") > 0, rnd(100.0 * F.col("duplicate_records") / F.col("rows"), 2))
        .otherwise(F.lit(0.0)).alias("duplicate_percentage"),
        F.coalesce("unique_descriptions", F.lit(0)).cast("bigint").alias("unique_descriptions"))


def null_counts(lines: DataFrame, columns: Sequence[str] | None = None,
                keys: Sequence[str] = ()) -> DataFrame:
    """Number of null values in each column, one row per column in table order."""
    columns = list(columns or lines.columns)
    return nulls_of(lines.groupBy(*keys).agg(*null_figures(columns)), columns, keys)


def null_figures(columns: Sequence[str]) -> list[Column]:
    """The aggregates that ``nulls_of`` needs for these columns."""
    return [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns]


def nulls_of(counts: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``null_counts`` from already computed ``null_figures``."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{c}").cast("bigint").alias("nulls"))
             for c in columns]
    return counts.select(*keys, F.inline(F.array(*cells)))


def period_snapshot(lines: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """Per file: records, distinct invoices, revenue, mean and median amount,
    lines per invoice, distinct categories and the dominant category."""
    keys = list(keys)
    invoices = (lines.groupBy(*keys, "invoice_id").agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*keys).agg(F.sum("n").cast("bigint").alias("records"),
                                    F.count("invoice_id").alias("invoices")))
    amounts = distribution(lines, keys, "amount", (0.5,), with_std=False)
    cats = (lines.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("category").isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("categories"),
                                earliest_by("category", "n", largest=True).alias("dominant_category")))
    return (join_keys(join_keys(invoices, amounts, keys), cats, keys, "left")
            .select(*keys, "records", "invoices",
                    F.coalesce("total", F.lit(0.0)).alias("revenue"),
                    F.col("mean").alias("avg_price"), F.col("q_05").alias("median_price"),
                    F.try_divide(F.col("records").cast("double"), F.col("invoices")).alias("lines_per_invoice"),
                    F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
                    "dominant_category"))


def compare_datasets(lines: DataFrame, current: Column, baseline: Column,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Revenue, records and mean amount of the ``current`` lines against the ``baseline``
    ones (two conditions), with % change (1 place) and direction, per group of ``keys``.
    Revenue and records change is 0 when the baseline is 0; mean-amount change is 0 when
    the baseline is not positive."""
    figures = []
    for side, tag in ((current, "c"), (baseline, "b")):
        amount = F.when(side, F.col("amount"))
        figures += [xsum(amount).alias(f"revenue_{tag}"), xmean(amount).alias(f"avg_price_{tag}"),
                    F.count_if(side).cast("double").alias(f"records_{tag}")]
    # A group without lines on either side compares nothing with nothing, as a table would.
    both = (lines if keys else lines.where(current | baseline)).groupBy(*keys).agg(*figures)
    rows = []
    for metric, strict, arrow in (("revenue", False, True), ("records", False, True),
                                  ("avg_price", True, False)):
        cur, base = F.col(f"{metric}_c"), F.col(f"{metric}_b")
        change = pct_change(cur, base, strict=strict)
        rows.append(F.struct(F.lit(metric).alias("metric"), cur.alias("current"), base.alias("baseline"),
                             rnd(change, 1).alias("change_pct"),
                             (direction(change) if arrow else F.lit(None).cast("string")).alias("direction")))
    return both.select(*keys, F.inline(F.array(*rows)))


def _category_totals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (lines.where(F.col("category").isNotNull()).groupBy(*keys, "category")
            .agg(xsum("amount").alias("total")))


def _ranked(totals: DataFrame, keys: Sequence[str], n: int, value: str = "total") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col("category").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def ranked_categories(lines: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The top ``n`` non-null categories by total amount per group, ranked 1..n,
    ties by ascending code."""
    return _ranked(_category_totals(lines, keys), keys, n)


def top_by_value(lines: DataFrame, n: int = 10, group: str = "category",
                 value: str = "amount", keys: Sequence[str] = ()) -> DataFrame:
    """The ``n`` groups with the largest total value, ranked 1..n; ties by group."""
    if n <= 0:
        raise ValueError(f"n must be positive; got {n}")
    _require_columns(lines, group, value)
    totals = (lines.where(F.col(group).isNotNull()).groupBy(*keys, group)
              .agg(xsum(_numeric(lines, value)).alias("total")))
    top = first_of(totals, keys, [F.col("total").desc(), F.col(group).asc()], n)
    return top.select(*keys, "rank", group, "total")


def category_share(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each category's total amount and its % share of all categories' total."""
    totals = (lines.where(F.col("category").isNotNull()).groupBy(*keys, "category")
              .agg(usum("amount").alias("_t")))
    grand = totals.groupBy(*keys).agg(F.sum("_t").alias("_g"))
    return join_keys(totals, grand, keys).select(
        *keys, "category", F.coalesce(from_units("_t"), F.lit(0.0)).alias("total"),
        (F.try_divide(F.coalesce(F.col("_t"), F.lit(0)), F.when(F.col("_g") != 0, F.col("_g")))
         * 100.0).alias("share_pct"))


def top_category_overview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The top ``n`` categories with their share of those ``n``, beside the sum
    and mean of all amounts."""
    top = top_by_value(lines, n)
    overall = lines.agg(xsum("amount").alias("overall_sum"), xmean("amount").alias("overall_mean"))
    top_sum = top.agg(F.sum("total").alias("_s"))
    return (top.crossJoin(F.broadcast(top_sum)).crossJoin(F.broadcast(overall))
            .select("rank", "category", "total",
                    (F.try_divide(F.col("total"), F.when(F.col("_s") != 0, F.col("_s"))) * 100.0)
                    .alias("share_of_top"), "overall_sum", "overall_mean")
            .orderBy("rank"))


def period_totals(lines: DataFrame, periods: Sequence[str] = ("year", "month"),
                  value: str = "quantity") -> DataFrame:
    """Sum of ``value`` per period, 0 when all null, in period order."""
    periods = list(periods)
    _require_columns(lines, *periods, value)
    return (lines.groupBy(*periods).agg(xsum(_numeric(lines, value)).alias("total"))
            .orderBy(*periods))


def compare_periods(lines: DataFrame, period1: str = "003", period2: str = "004",
                    keys: Sequence[str] = ()) -> DataFrame:
    """Total amount of two invoice periods, their difference and % change
    (2 places; 0 when the first total is 0). A period without rows is an error;
    with ``keys``, a group that lacks a period has no row instead."""
    p = invoice_period("invoice_id")
    a = F.col("amount")
    one, two = p == F.lit(str(period1)), p == F.lit(str(period2))
    sums = lines.groupBy(*keys).agg(
        F.count_if(one).alias("n1"), F.count_if(two).alias("n2"),
        xsum(F.when(one, a)).alias("t1"), xsum(F.when(two, a)).alias("t2"))
    absent = (F.col("n1") == 0) | (F.col("n2") == 0)
    sums = sums.where(~absent) if keys else fail_when(
        sums, absent, f"invoice period {period1!s} or {period2!s} has no rows")
    diff = F.col("t2") - F.col("t1")
    return sums.select(*keys, F.lit(str(period1)).alias("period1"), F.lit(str(period2)).alias("period2"),
                       F.col("t1").alias("period1_total"), F.col("t2").alias("period2_total"),
                       diff.alias("difference"),
                       F.when(F.col("t1") != 0, rnd(diff / F.col("t1") * 100.0, 2))
                       .otherwise(F.lit(0.0)).alias("percentage_change"))


def compare_period_categories(lines: DataFrame, period1: str = "003", period2: str = "004",
                              n: int = 10) -> DataFrame:
    """Categories in the top ``n`` of both invoice periods, with both totals.

    An absent period, or no category common to both lists, is an error.
    """
    tagged = lines.select(invoice_period("invoice_id").alias("_p"), "category", "amount")
    chosen = tagged.where(F.col("_p").isin(str(period1), str(period2)))
    totals = _ranked(_category_totals(chosen, ["_p"]), ["_p"], n)
    first = totals.where(F.col("_p") == str(period1)).select("category", F.col("total").alias("period1_total"))
    second = totals.where(F.col("_p") == str(period2)).select("category", F.col("total").alias("period2_total"))
    both = first.join(second, "category", "inner")
    return fail_if_empty(both, f"no category in the top {n} of both periods {period1} and {period2}")


__all__ = [
    "category_overview", "category_share", "category_stats", "compare_datasets",
    "compare_period_categories", "compare_periods", "correlation_matrix", "group_aggregate",
    "null_counts", "period_extremes", "period_snapshot", "period_stats", "period_totals",
    "price_by_category", "price_outliers", "price_profile", "quality_profile", "summary_stats",
    "top_by_value", "top_category_overview", "top_volume_descriptions", "volume_by_category",
    "volume_profile", "ranked_categories",
]
