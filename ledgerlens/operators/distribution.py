"""Exact distribution statistics of one value column per group.

Rows are counted per value once, and every statistic comes from these counts, so the
rows are read once. Exact quantiles never hold a group's values in one task: the counts
are summed per narrow range of values, and only the ranges that hold a wanted position
are ranked. A hot group therefore spreads over as many tasks as a cold
one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import from_units, usum
from ledgerlens.operators.joins import join_keys

# Ranges are this many to a factor of e, so each spans 0.1% of its values.
RANGES_PER_E = 1000
_RANGE_OFFSET = 1_000_000


def distribution(df: DataFrame, keys: Sequence[str], value: str,
                 quantiles: Sequence[float] = (0.5,), with_std: bool = True) -> DataFrame:
    """Per group: ``n``, ``total`` (exact, null when ``n`` is 0), ``mean``, ``min``,
    ``max``, ``std`` (sample; null below two values) and ``q_<p>`` per quantile.

    Groups whose values are all null appear with ``n`` = 0.
    """
    return distribution_of(value_counts(df, keys, value), keys, quantiles, with_std)


def distribution_of(counts: DataFrame, keys: Sequence[str], quantiles: Sequence[float] = (0.5,),
                    with_std: bool = True) -> DataFrame:
    """``distribution`` from already computed ``value_counts``."""
    keys = list(keys)
    v, rows = F.col("value_seen"), F.col("rows_seen")
    stats = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(rows), F.lit(0)).alias("n"), usum(v, "rows_seen").alias("_total"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    mean = from_units(F.try_divide(F.col("_total"), F.col("n")))
    stats = stats.select(*keys, "n", from_units("_total").alias("total"), mean.alias("mean"), "min", "max")
    if with_std:
        apart = join_keys(counts, stats.select(*keys, "mean", "n"), keys)
        spread = F.sqrt(F.sum(rows * (v - F.col("mean")) * (v - F.col("mean"))) / (F.max("n") - 1))
        spread = apart.where("n > 1").groupBy(*keys).agg(spread.alias("std"))
        stats = join_keys(stats, spread, keys, "left")
    if quantiles:
        stats = join_keys(stats, exact_quantiles(counts, keys, quantiles), keys, "left")
    return stats


def quantile_name(p: float) -> str:
    return "q_" + f"{p:g}".replace(".", "")


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, value_seen, rows_seen``: how many rows have each value; none for null,
    which stands for the groups without values."""
    return (df.groupBy(*keys, F.col(value).cast("double").alias("value_seen"))
            .agg(F.count(value).alias("rows_seen")))


def _range_of(value: Column) -> Column:
    """A whole number that never falls as the value rises."""
    size = F.least(F.floor(F.ln(F.abs(value)) * RANGES_PER_E).cast("double"), F.lit(float(_RANGE_OFFSET)))
    return F.when(value == 0, 0).otherwise(
        F.when(value < 0, -1).otherwise(1) * (size.cast("bigint") + _RANGE_OFFSET))


def exact_quantiles(counts: DataFrame, keys: Sequence[str], quantiles: Sequence[float]) -> DataFrame:
    """``keys`` and ``q_<p>`` per quantile, from ``value_counts``: linear
    interpolation at position ``p * (n - 1)``."""
    keys = list(keys)
    counts = counts.withColumn("_range", _range_of(F.col("value_seen")))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("rows_seen").alias("_held"))
              .withColumn("_below", F.coalesce(F.sum("_held").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_held").over(group)))
    places = {p: (F.col("_n") - 1) * F.lit(float(p)) for p in quantiles}
    wanted = F.lit(False)
    for place in places.values():
        for at in (F.floor(place), F.ceil(place)):
            wanted |= (at >= F.col("_below")) & (at < F.col("_below") + F.col("_held"))
    held = join_keys(counts, ranges.where(wanted), [*keys, "_range"])
    upto = Window.partitionBy(*keys, "_range").orderBy("value_seen").rowsBetween(Window.unboundedPreceding, 0)
    ranked = held.withColumn("_end", F.col("_below") + F.sum("rows_seen").over(upto))

    def value_at(at: Column) -> Column:
        here = (at < F.col("_end")) & (at >= F.col("_end") - F.col("rows_seen"))
        return F.max(F.when(here, F.col("value_seen")))

    found = ranked.groupBy(*keys).agg(
        F.max("_n").alias("_n"),
        *[value_at(side(place)).alias(f"{name}_{quantile_name(p)}")
          for p, place in places.items() for name, side in (("_lo", F.floor), ("_hi", F.ceil))])
    cols = []
    for p, place in places.items():
        lo, hi = F.col(f"_lo_{quantile_name(p)}"), F.col(f"_hi_{quantile_name(p)}")
        between = (F.ceil(place) - place) * lo + (place - F.floor(place)) * hi
        cols.append(F.when(lo == hi, lo).otherwise(between).alias(quantile_name(p)))
    return found.select(*keys, *cols)


def median_of(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of the non-null values per group that has any."""
    return exact_quantiles(value_counts(df, keys, value), keys, (0.5,)).withColumnRenamed("q_05", name)
