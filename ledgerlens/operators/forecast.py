"""Linear-trend forecasts, trend statistics and plan accuracy.

A series is one row per loaded month, identified by ``keys``. Least-squares
fits use Spark's regression aggregates (``regr_slope``/``regr_intercept``),
so every series is fitted in one grouped pass. A series' points (at most 12
per year) are gathered in month order only to look seasonal factors up by
position.

Notation: ``n`` loaded months, ``x`` the month number, ``L`` the last loaded
month, ``a``/``b`` intercept and slope. For horizon ``h`` the target month is
``(L + h - 1) mod 12 + 1`` and the trend value is ``a + b * (L + h)``; bounds
are ``max(0, f - e)`` and ``f + e`` with ``e = 1.96 * sigma / sqrt(n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import xmean, xsum

YEAR = ("year",)
Z95 = 1.96
STABLE_TOLERANCE = 1e-9


def monthly_totals(lines: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """Per series and month: records, revenue and mean amount (0 without
    amounts) from one line-level aggregate; the light input of the forecast
    and anomaly operators."""
    a = F.col("amount")
    s = lines.groupBy(*keys, "month").agg(
        F.count(F.lit(1)).alias("records"),
        xsum(a).alias("revenue"),
        F.coalesce(xmean(a), F.lit(0.0)).alias("avg_price"))
    return s.select(*keys, F.col("month").cast("int"), "records", "revenue", "avg_price")


def _fit(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per series: n, intercept, slope, mean, population std, first and last
    month and the points in month order."""
    y, x = F.col(value).cast("double"), F.col("month").cast("double")
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b"),
        F.avg(y).alias("mean"), F.stddev_pop(y).alias("sigma"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.sort_array(F.collect_list(F.struct(F.col("month").alias("m"), y.alias("y")))).alias("points"))


def _horizons(fit: DataFrame, periods: int) -> DataFrame:
    L = F.col("last_month")
    h = F.col("horizon")
    return (fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(periods))))
            .withColumn("month", (F.pmod(L + h - 1, F.lit(12)) + 1).cast("int"))
            .withColumn("trend", F.col("a") + F.col("b") * (L + h)))


def _bounds(forecast, e):
    lower = F.greatest(F.lit(0.0), forecast - e)
    upper = forecast + e
    return lower, upper


def forecast_revenue(series: DataFrame, periods: int = 3, keys: Sequence[str] = YEAR,
                     value: str = "revenue", seasonal: bool = True) -> DataFrame:
    """Forecasts for the next ``periods`` months of each series with two or more
    loaded months: trend times the seasonal factor of the ``month``-th loaded
    month (1 beyond ``n``), floored at 0, with 95% bounds."""
    keys = list(keys)
    fit = _fit(series, keys, value).where(F.col("n") >= 2)
    rows = _horizons(fit, periods)
    if seasonal:
        point = F.try_element_at(F.col("points"), F.col("month"))
        factor = F.when(F.col("month") <= F.col("n"),
                        F.try_divide(point["y"], F.col("mean"))).otherwise(F.lit(1.0))
    else:
        factor = F.lit(1.0)
    forecast = F.greatest(F.lit(0.0), F.col("trend") * factor)
    e = F.lit(Z95) * F.col("sigma") / F.sqrt(F.col("n"))
    rows = rows.withColumn("forecast", forecast).withColumn("_e", e)
    lower, upper = _bounds(F.col("forecast"), F.col("_e"))
    return rows.select(*keys, F.col("horizon").cast("int"), "month", "forecast",
                       lower.alias("lower_bound"), upper.alias("upper_bound"),
                       (upper - lower).alias("confidence_interval_width"))


def forecast_price(series: DataFrame, periods: int = 3, keys: Sequence[str] = YEAR) -> DataFrame:
    """Forecasts of the monthly mean amount: the trend floored at 0, no seasonal
    factor, with 95% bounds."""
    return forecast_revenue(series, periods, keys, value="avg_price", seasonal=False).drop(
        "confidence_interval_width")


def forecast_category_revenue(matrix: DataFrame, months_per_series: DataFrame, periods: int = 3,
                              keys: Sequence[str] = YEAR) -> DataFrame:
    """Forecasts per series and category from the zero-filled category-month
    matrix. Factors use positive months only (1 elsewhere, their mean beyond
    ``n``); sigma falls back to 0.2 * forecast when it is 0."""
    keys = list(keys)
    ck = [*keys, "category"]
    y = F.col("revenue")
    fit = matrix.groupBy(*ck).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, F.col("month").cast("double")).alias("a"),
        F.regr_slope(y, F.col("month").cast("double")).alias("b"),
        F.avg(F.when(y > 0, y)).alias("mu"),
        F.coalesce(F.stddev_pop(F.when(y > 0, y)), F.lit(0.0)).alias("sigma"),
        F.max(F.abs(y)).alias("_absmax"),
        F.max("month").alias("last_month"),
        F.sort_array(F.collect_list(F.struct(F.col("month").alias("m"), y.alias("y")))).alias("points"))
    eligible = months_per_series.where(F.col("months") >= 2).select(*keys)
    fit = fit.join(eligible, keys, "left_semi").where(F.col("_absmax") > 0)
    factors = F.transform("points", lambda p: F.when(p["y"] > 0, F.try_divide(p["y"], F.col("mu")))
                          .otherwise(F.lit(1.0)))
    fit = fit.withColumn("factors", factors).withColumn(
        "mean_factor", F.aggregate("factors", F.lit(0.0), lambda acc, v: acc + v) / F.col("n"))
    rows = _horizons(fit, periods)
    factor = F.when(F.col("month") <= F.col("n"), F.try_element_at("factors", F.col("month"))) \
        .otherwise(F.col("mean_factor"))
    rows = rows.withColumn("forecast", F.greatest(F.lit(0.0), F.col("trend") * factor))
    sigma = F.when(F.col("sigma") == 0, 0.2 * F.col("forecast")).otherwise(F.col("sigma"))
    e = F.lit(Z95) * sigma / F.sqrt(F.col("n"))
    lower, upper = _bounds(F.col("forecast"), e)
    return rows.select(*keys, "category", F.col("horizon").cast("int"), "month", "forecast",
                       lower.alias("lower_bound"), upper.alias("upper_bound"))


def trend_analysis(series: DataFrame, keys: Sequence[str] = YEAR, value: str = "revenue") -> DataFrame:
    """Per series with two or more months: slope, direction, monthly % rate,
    volatility (population CV%), half-year seasonality and strength label."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("month")
    ranked = series.withColumn("_pos", F.row_number().over(w))
    y, x = F.col(value).cast("double"), F.col("month").cast("double")
    s = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope(y, x).alias("slope"), F.avg(y).alias("mean"), F.stddev_pop(y).alias("sigma"),
        F.avg(F.when(F.col("_pos") <= 6, y)).alias("_first"),
        F.avg(F.when(F.col("_pos") > 6, y)).alias("_rest")).where(F.col("months") >= 2)
    mean, slope = F.col("mean"), F.col("slope")
    tol = F.lit(STABLE_TOLERANCE) * F.abs(mean)
    trend_type = (F.when(slope > tol, F.lit("increasing")).when(slope < -tol, F.lit("decreasing"))
                  .otherwise(F.lit("stable")))
    nz_mean = F.when(mean != 0, mean)
    annual = F.when(trend_type == "stable", F.lit(0.0)).otherwise(100.0 * slope / nz_mean)
    return s.select(
        *keys, F.col("months").cast("bigint"), "slope", trend_type.alias("trend_type"),
        annual.alias("annual_pct_change"),
        (100.0 * F.col("sigma") / nz_mean).alias("volatility_cv"),
        F.when(F.col("months") > 6, 100.0 * F.abs(F.col("_first") - F.col("_rest")) / nz_mean)
        .alias("seasonality_strength"),
        F.when(F.abs(annual) > 10, F.lit("strong")).otherwise(F.lit("weak")).alias("trend_strength"))


def forecast_summary(series: DataFrame, periods: int = 3, keys: Sequence[str] = YEAR,
                     forecasts: DataFrame | None = None) -> DataFrame:
    """Per series with forecasts: base period, historical monthly mean and
    population std, projected total and mean revenue, confidence level."""
    keys = list(keys)
    fc = forecasts if forecasts is not None else forecast_revenue(series, periods, keys)
    projected = fc.groupBy(*keys).agg(F.sum("forecast").alias("projected_total_revenue"))
    history = series.groupBy(*keys).agg(
        F.min("month").alias("_f"), F.max("month").alias("_l"),
        F.avg("revenue").alias("historical_avg_monthly"),
        F.stddev_pop("revenue").alias("historical_std_monthly"))
    base = F.format_string("Months %02d-%02d", F.col("_f"), F.col("_l"))
    return (projected.join(history, keys, "inner")
            .select(*keys, base.alias("base_period"), "historical_avg_monthly", "historical_std_monthly",
                    "projected_total_revenue",
                    (F.col("projected_total_revenue") / F.lit(float(periods))).alias("projected_avg_monthly"),
                    F.lit(0.95).alias("forecast_confidence")))


def trend_line(series: DataFrame, keys: Sequence[str] = YEAR, value: str = "revenue") -> DataFrame:
    """Each loaded month's value beside the drawn trend line
    ``b * position + mean`` and the least-squares fit ``a + b * month``."""
    keys = list(keys)
    w_all = Window.partitionBy(*keys)
    w_ord = Window.partitionBy(*keys).orderBy("month")
    y, x = F.col(value).cast("double"), F.col("month").cast("double")
    s = (series.withColumn("position", (F.row_number().over(w_ord) - 1).cast("int"))
         .withColumn("_n", F.count(F.lit(1)).over(w_all))
         .withColumn("_a", F.regr_intercept(y, x).over(w_all))
         .withColumn("_b", F.regr_slope(y, x).over(w_all))
         .withColumn("_mean", F.avg(y).over(w_all))
         .where(F.col("_n") >= 2))
    return s.select(*keys, "month", F.col(value).alias("revenue"), "position",
                    (F.col("_b") * F.col("position") + F.col("_mean")).alias("trend"),
                    (F.col("_a") + F.col("_b") * F.col("month")).alias("fitted"))


def history_with_forecast(series: DataFrame, periods: int = 3, keys: Sequence[str] = YEAR) -> DataFrame:
    """Actual monthly revenue and mean amount with their forecasts and bounds,
    as one long series per key (``metric`` revenue/price, ``kind`` actual/forecast)."""
    keys = list(keys)
    counts = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    actual = series.join(counts.select(*keys), keys, "left_semi")
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")
    parts = []
    for metric, col in (("revenue", "revenue"), ("price", "avg_price")):
        parts.append(actual.select(*keys, F.lit(metric).alias("metric"), F.lit("actual").alias("kind"),
                                   "month", null_i.alias("horizon"), F.col(col).alias("value"),
                                   null_d.alias("lower_bound"), null_d.alias("upper_bound")))
    for metric, fc in (("revenue", forecast_revenue(series, periods, keys)),
                       ("price", forecast_price(series, periods, keys))):
        parts.append(fc.select(*keys, F.lit(metric).alias("metric"), F.lit("forecast").alias("kind"),
                               "month", "horizon", F.col("forecast").alias("value"),
                               "lower_bound", "upper_bound"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_plan(plan: DataFrame) -> DataFrame:
    """Planned revenue of the highest version of each (client, year, month),
    dropping months whose current value is null."""
    latest = plan.groupBy("client", "year", "month").agg(
        F.max_by("planned_revenue", "version").alias("predicted"))
    return latest.where(F.col("predicted").isNotNull())


def forecast_errors(actual: DataFrame, plan: DataFrame) -> DataFrame:
    """The errors of the current plan per client, year and month."""
    return prediction_errors(actual, current_plan(plan))


def prediction_errors(actual: DataFrame, predicted: DataFrame,
                      keys: Sequence[str] = ("client", "year", "month")) -> DataFrame:
    """Per key on both sides: ``actual``, ``predicted``, error and % error against
    the actual (0 when the actual is 0)."""
    keys = list(keys)
    j = actual.select(*keys, "actual").join(predicted.select(*keys, "predicted"), keys, "inner")
    err = F.col("actual") - F.col("predicted")
    return j.select(*[F.col(k).cast("int") if k in ("year", "month") else k for k in keys],
                    "actual", "predicted", err.alias("error"),
                    F.when(F.col("actual") != 0, 100.0 * err / F.col("actual")).otherwise(F.lit(0.0))
                    .alias("pct_error"))


def forecast_accuracy(errors: DataFrame, plan: DataFrame) -> DataFrame:
    """Per planned client: MAE, RMSE, MAPE and sample size over its errors;
    zeros when nothing matches."""
    e = F.col("error")
    stats = errors.groupBy("client").agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs("pct_error")).alias("mape"), F.count(F.lit(1)).alias("sample_size"))
    clients = plan.select("client").distinct()
    zero = F.lit(0.0)
    return clients.join(stats, "client", "left").select(
        "client", F.coalesce("mae", zero).alias("mae"), F.coalesce("rmse", zero).alias("rmse"),
        F.coalesce("mape", zero).alias("mape"),
        F.coalesce("sample_size", F.lit(0)).cast("bigint").alias("sample_size"))


def plan_accuracy_by_version(actual: DataFrame, plan: DataFrame) -> DataFrame:
    """Per client and plan version: MAE, RMSE, MAPE and number of months, zeros
    without any, and how much closer it came than the version before it.

    ``improvement`` compares the months that an earlier version planned too, and
    is null without one.
    """
    month = ["client", "year", "month"]
    before = F.lag("planned_revenue").over(Window.partitionBy(*month).orderBy("version"))
    rows = (plan.where("planned_revenue is not null").withColumn("before", before)
            .join(actual.select(*month, "actual"), month))
    error = F.abs(F.col("actual") - F.col("planned_revenue"))
    closer = F.abs(F.col("actual") - F.col("before")) - error
    stats = rows.groupBy("client", "version").agg(
        F.avg(error).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.when(F.col("actual") == 0, 0.0).otherwise(
            F.try_divide(100.0 * error, F.abs("actual")))).alias("mape"),
        F.count(F.lit(1)).alias("sample_size"), F.avg(closer).alias("improvement"),
        F.count(closer).alias("compared_months"))
    zero, none = F.lit(0.0), F.lit(0).cast("bigint")
    return plan.select("client", "version").distinct().join(stats, ["client", "version"], "left").select(
        "client", "version", *[F.coalesce(c, zero).alias(c) for c in ("mae", "rmse", "mape")],
        F.coalesce("sample_size", none).alias("sample_size"), "improvement",
        F.coalesce("compared_months", none).alias("compared_months"))


def forecast_backtest(series: DataFrame, periods: int = 3) -> DataFrame:
    """Forecasts from every month with at least one loaded month before it in its
    year, made from the months up to it only, beside the revenue that followed."""
    upto = series.select("year", F.col("month").alias("origin_month")).join(series, "year").where(
        "month <= origin_month")
    origin = ["year", "origin_month"]
    upto = upto.withColumn("mean", F.avg("revenue").over(Window.partitionBy(*origin))).where("mean != 0")
    target = F.col("origin_month") + F.col("horizon") - 1
    made = forecast_revenue(upto, periods, origin).withColumn(
        "target_year", (F.col("year") + F.floor(target / 12)).cast("int"))
    actual = series.select(F.col("year").alias("target_year"), "month", F.col("revenue").alias("actual"))
    error = F.col("actual") - F.col("forecast")
    return made.join(actual, ["target_year", "month"]).select(
        F.col("year").cast("int"), "origin_month", "horizon", "target_year", F.col("month").alias("target_month"),
        "forecast", "actual", error.alias("error"),
        F.when(F.col("actual") == 0, 0.0).otherwise(F.try_divide(100.0 * error, "actual")).alias("pct_error"),
        F.col("actual").between(F.col("lower_bound"), F.col("upper_bound")).alias("within_bounds"))


def backtest_accuracy(tested: DataFrame) -> DataFrame:
    """Per horizon: MAE, RMSE, MAPE, sample size and the share within bounds."""
    error = F.col("error")
    return tested.groupBy("horizon").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs("pct_error")).alias("mape"), F.count(F.lit(1)).alias("sample_size"),
        F.avg(F.col("within_bounds").cast("double")).alias("within_bounds"))
