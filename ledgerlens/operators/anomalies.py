"""Anomaly detection on monthly series, alerts and risk scoring.

z-scores use the population std of a series (0 when it is 0) and strict
comparisons. Every window here is partitioned by the series keys and runs
over monthly rows, never over lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import rnd

YEAR = ("year",)
THRESHOLD = 2.0


def _zscore(series: DataFrame, part: Sequence[str], value: str) -> DataFrame:
    w = Window.partitionBy(*part)
    y = F.col(value).cast("double")
    s = (series.withColumn("series_mean", F.avg(y).over(w))
         .withColumn("series_std", F.stddev_pop(y).over(w)))
    std = F.col("series_std")
    z = F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise((y - F.col("series_mean")) / std)
    return s.withColumn("z_score", z)


def zscore_anomalies(series: DataFrame, value: str, keys: Sequence[str] = YEAR,
                     threshold: float = THRESHOLD, floor: float = 1.0) -> DataFrame:
    """Months of each series with abs(z) > min(threshold, floor): z-score,
    deviation from the mean (%), severity and whether it passes the threshold."""
    keys = list(keys)
    z = _zscore(series, keys, value)
    az = F.abs(F.col("z_score"))
    y = F.col(value).cast("double")
    mean = F.col("series_mean")
    return z.where(az > min(threshold, floor)).select(
        *keys, F.col("month").cast("int"), value, "z_score",
        (F.try_divide(y - mean, F.when(mean != 0, mean)) * 100.0).alias("deviation_from_mean_pct"),
        F.when(az > threshold, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        (az > threshold).alias("anomaly"), "series_mean", "series_std")


def revenue_anomalies(series: DataFrame, keys: Sequence[str] = YEAR, threshold: float = THRESHOLD) -> DataFrame:
    return zscore_anomalies(series, "revenue", keys, threshold)


def price_anomalies(series: DataFrame, keys: Sequence[str] = YEAR, threshold: float = THRESHOLD) -> DataFrame:
    return zscore_anomalies(series, "avg_price", keys, threshold)


def volume_anomalies(series: DataFrame, keys: Sequence[str] = YEAR, threshold: float = THRESHOLD) -> DataFrame:
    """Anomalies of the monthly line count (records), not of quantity."""
    return zscore_anomalies(series, "records", keys, threshold)


def category_anomalies(matrix: DataFrame, keys: Sequence[str] = YEAR, threshold: float = THRESHOLD,
                       floor: float = 1.5) -> DataFrame:
    """Months where a leading category's zero-filled revenue has
    abs(z) > min(threshold, floor). Series that sum to 0 or have std 0 are skipped."""
    keys = list(keys)
    part = [*keys, "category"]
    z = _zscore(matrix, part, "revenue").withColumn(
        "_sum", F.sum("revenue").over(Window.partitionBy(*part)))
    az = F.abs(F.col("z_score"))
    return (z.where((F.col("_sum") != 0) & (F.col("series_std") != 0) & (az > min(threshold, floor)))
            .select(*keys, "category", F.col("month").cast("int"), "revenue", "z_score",
                    F.when(az > threshold, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
                    "series_mean", "series_std"))


def anomaly_matrix(series: DataFrame, keys: Sequence[str] = YEAR, threshold: float = THRESHOLD) -> DataFrame:
    """Every loaded month with 0/1 flags for high revenue, price and volume anomalies."""
    keys = list(keys)
    s = series
    flags = []
    for value, name in (("revenue", "revenue_flag"), ("avg_price", "price_flag"), ("records", "volume_flag")):
        s = _zscore(s.drop("series_mean", "series_std", "z_score"), keys, value).withColumnRenamed(
            "z_score", f"_z_{name}")
        flags.append((F.abs(F.col(f"_z_{name}")) > threshold).cast("int").alias(name))
    return s.select(*keys, F.col("month").cast("int"), *flags)


def _month_label(keys: Sequence[str]):
    if "year" in keys:
        return F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    return F.format_string("%02d", F.col("month"))


def alerts(revenue: DataFrame, price: DataFrame, category: DataFrame, severity: str = "high",
           keys: Sequence[str] = YEAR) -> DataFrame:
    """Revenue, price and category anomalies as alerts, keeping those whose
    severity equals ``severity`` exactly ('all' keeps every one). z-scores are
    rounded to 2 places and deviations to 1; the message states both."""
    keys = list(keys)
    when_ = _month_label(keys)
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def from_series(df: DataFrame, kind: str, subject: str) -> DataFrame:
        dev, z = rnd("deviation_from_mean_pct", 1), rnd("z_score", 2)
        msg = F.format_string(f"{subject} in %s is %+.1f%% against the yearly average (z-score %.2f)",
                              when_, dev, z)
        return df.select(*keys, F.lit(kind).alias("type"), null_s.alias("category"), "month", "severity",
                         dev.alias("deviation_pct"), z.alias("z_score"), msg.alias("message"))

    z = rnd("z_score", 2)
    cat = category.select(
        *keys, F.lit("category").alias("type"), "category", "month", "severity",
        null_d.alias("deviation_pct"), z.alias("z_score"),
        F.format_string("Category %s has unusual revenue in %s (z-score %.2f)", F.col("category"), when_, z)
        .alias("message"))
    out = (from_series(revenue, "revenue", "Revenue")
           .unionByName(from_series(price, "price", "Average line amount"))
           .unionByName(cat))
    if severity != "all":
        out = out.where(F.col("severity") == F.lit(severity))
    return out


def anomaly_detail(revenue: DataFrame, price: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """Revenue and price anomalies of both severities as one table: value
    (2 places), z-score (2) and deviation (1)."""
    keys = list(keys)

    def part(df: DataFrame, kind: str, value: str) -> DataFrame:
        return df.select(F.lit(kind).alias("type"), *keys, "month", rnd(value, 2).alias("value"),
                         rnd("z_score", 2).alias("z_score"),
                         rnd("deviation_from_mean_pct", 1).alias("deviation_pct"), "severity")

    return part(revenue, "revenue", "revenue").unionByName(part(price, "price", "avg_price"))


def _high_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_if(F.col("anomaly")).alias(name))


def risk_report(series: DataFrame, revenue: DataFrame, price: DataFrame, volume: DataFrame,
                category: DataFrame, multivariate: DataFrame, keys: Sequence[str] = YEAR) -> DataFrame:
    """Per series: anomaly counts of the revenue, price and volume detectors
    (high only) and the multivariate detector; their total; risk score
    min(100, 50 * total / months) and level; high-severity months in detector
    order (repeats kept) and categories with anomalies."""
    keys = list(keys)
    months = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("months"))

    def highs(df: DataFrame, order: int) -> DataFrame:
        return df.where(F.col("anomaly")).select(*keys, F.lit(order).alias("_o"), "month")

    high_months = (highs(revenue, 1).unionByName(highs(price, 2)).unionByName(highs(volume, 3))
                   .groupBy(*keys).agg(F.transform(
                       F.sort_array(F.collect_list(F.struct("_o", "month"))), lambda s: s["month"])
                       .alias("high_severity_months")))
    cats = category.groupBy(*keys).agg(F.sort_array(F.collect_set("category")).alias("affected_categories"))
    mv = multivariate.groupBy(*keys).agg(F.count(F.lit(1)).alias("multivariate_anomalies"))
    out = (months
           .join(_high_count(revenue, keys, "revenue_anomalies"), keys, "left")
           .join(_high_count(price, keys, "price_anomalies"), keys, "left")
           .join(_high_count(volume, keys, "volume_anomalies"), keys, "left")
           .join(mv, keys, "left").join(high_months, keys, "left").join(cats, keys, "left"))
    counts = ["revenue_anomalies", "price_anomalies", "volume_anomalies", "multivariate_anomalies"]
    out = out.select(*keys, "months", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                     F.coalesce("high_severity_months", F.array().cast("array<int>")).alias("high_severity_months"),
                     F.coalesce("affected_categories", F.array().cast("array<string>")).alias("affected_categories"))
    total = sum((F.col(c) for c in counts), F.lit(0))
    score = F.least(F.lit(100.0), 50.0 * F.col("total_anomalies_detected") / F.col("months"))
    out = out.withColumn("total_anomalies_detected", total.cast("bigint")).withColumn("risk_score", score)
    level = (F.when(F.col("risk_score") > 50, F.lit("high")).when(F.col("risk_score") > 20, F.lit("medium"))
             .otherwise(F.lit("low")))
    return out.select(*keys, "months", *counts, "total_anomalies_detected", "risk_score",
                      level.alias("risk_level"), "high_severity_months", "affected_categories")


def risk_breakdown(report: DataFrame, category: DataFrame, all_alerts: DataFrame,
                   keys: Sequence[str] = YEAR) -> DataFrame:
    """Per series: anomaly counts by detector, alert counts by severity (zeros
    included) and the risk score and level."""
    keys = list(keys)
    cat = category.groupBy(*keys).agg(F.count(F.lit(1)).alias("category_anomalies"))
    al = all_alerts.groupBy(*keys).agg(F.count_if(F.col("severity") == "high").alias("high_alerts"),
                                       F.count_if(F.col("severity") == "medium").alias("medium_alerts"))
    out = report.join(cat, keys, "left").join(al, keys, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(*keys, "revenue_anomalies", "price_anomalies", "volume_anomalies",
                      F.coalesce("category_anomalies", zero).alias("category_anomalies"),
                      "multivariate_anomalies",
                      F.coalesce("high_alerts", zero).alias("high_alerts"),
                      F.coalesce("medium_alerts", zero).alias("medium_alerts"),
                      "risk_score", "risk_level")
