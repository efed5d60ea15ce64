"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as grouped DataFrame steps.

Every series (``keys``) gets its own forest of ``n_trees`` trees. Points are
replicated once per tree and then grown level by level: at each level one
aggregate per ``(series, tree, node)`` finds each feature's range over the
node's points, a non-constant feature and a uniform cut are drawn
from a seeded hash of the node's identity, and each point moves to a child
node. The data stays distributed by ``(series, tree)`` throughout; no group
is ever gathered into one task.

Path length of a point is its depth plus ``c(size)`` of its leaf, with
``c(1) = 0``, ``c(2) = 1`` and ``c(k) = 2 (ln(k - 1) + 0.5772156649) - 2 (k - 1) / k``.
The score is ``-2 ** (-mean path / c(number of points))`` (lower is more
anomalous), and points scoring strictly below the series' ``contamination``
quantile are flagged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649
_TWO_53 = float(2 ** 53)


def _c(size):
    """Average path length of an unsuccessful search among ``size`` points."""
    k = size.cast("double")
    return (F.when(k <= 1, F.lit(0.0)).when(k == 2, F.lit(1.0))
            .otherwise(2.0 * (F.log(k - 1) + EULER_GAMMA) - 2.0 * (k - 1) / k))


def _uniform(*parts):
    """A deterministic uniform number in [0, 1) from the hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def isolation_scores(points: DataFrame, keys: Sequence[str], point_id: str, features: Sequence[str],
                     n_trees: int = 100, seed: int = 42,
                     max_points: int | None = None) -> DataFrame:
    """``keys, point_id, anomaly_score`` for every point.

    ``max_points`` bounds the number of points of one series (12 for monthly
    series within a year) and sets how many levels are grown; when it is not
    given, one small job over the series finds the longest one.
    """
    keys = list(keys)
    feats = list(features)
    nf = len(feats)
    if max_points is None:
        longest = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
        max_points = int(longest or 1)
    depth_levels = max(1, math.ceil(math.log2(max(2, max_points))))
    sid = [F.col(k) for k in keys]

    base = points.select(*keys, point_id, F.array(*[F.col(f).cast("double") for f in feats]).alias("x"))
    base = base.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    # One exchange: every later window is keyed by (series, tree, ...) and reuses it.
    pts = (base.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
           .repartition(*keys, "tree"))
    pts = (pts.withColumn("limit", F.ceil(F.log2(F.greatest("n", F.lit(2)).cast("double"))).cast("int"))
           .withColumn("node", F.lit(1).cast("bigint"))
           .withColumn("depth", F.lit(0)))
    w_node = Window.partitionBy(*keys, "tree", "node")
    carried = [*keys, point_id, "x", "n", "tree", "limit"]
    for _ in range(depth_levels):
        # Node statistics as window aggregates.
        pts = pts.select(
            *carried, "node", "depth",
            F.count(F.lit(1)).over(w_node).alias("_size"),
            F.array(*[F.min(F.col("x")[i]).over(w_node) for i in range(nf)]).alias("_lo"),
            F.array(*[F.max(F.col("x")[i]).over(w_node) for i in range(nf)]).alias("_hi"))
        vary = F.filter(F.sequence(F.lit(0), F.lit(nf - 1)),
                        lambda i: F.element_at("_hi", i + 1) > F.element_at("_lo", i + 1))
        pick = F.pmod(F.xxhash64(F.lit(seed), *sid, "tree", "node", F.lit("feature")),
                      F.greatest(F.size(vary), F.lit(1)))
        feat = F.try_element_at(vary, (pick + 1).cast("int")) + 1
        lo = F.try_element_at("_lo", feat.cast("int"))
        hi = F.try_element_at("_hi", feat.cast("int"))
        u = _uniform(F.lit(seed), *sid, "tree", "node", F.lit("cut"))
        splitting = (F.col("_size") > 1) & (F.size(vary) > 0) & (F.col("depth") < F.col("limit"))
        right = (F.try_element_at("x", feat.cast("int")) > lo + u * (hi - lo)).cast("bigint")
        pts = pts.select(
            *carried,
            F.when(splitting, F.col("node") * 2 + right).otherwise(F.col("node")).alias("node"),
            F.when(splitting, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"))
    leaf = F.count(F.lit(1)).over(w_node)
    path = pts.withColumn("_path", F.col("depth") + _c(leaf))
    mean_path = path.groupBy(*keys, point_id, "n").agg(F.avg("_path").alias("_mean_path"))
    score = -F.pow(F.lit(2.0), -F.col("_mean_path") / _c(F.col("n")))
    norm = F.when(F.col("n") > 1, score).otherwise(F.lit(-1.0))
    return mean_path.select(*keys, point_id, F.round(norm, 9).alias("anomaly_score"))


def isolation_flags(points: DataFrame, keys: Sequence[str], point_id: str, features: Sequence[str],
                    contamination: float = 0.1, **kwargs) -> DataFrame:
    """Points with their score and whether it is strictly below the series'
    ``contamination`` quantile of scores."""
    keys = list(keys)
    scores = isolation_scores(points, keys, point_id, features, **kwargs)
    cut = scores.groupBy(*keys).agg(F.percentile("anomaly_score", contamination).alias("_cut"))
    return (scores.join(cut, keys, "inner")
            .withColumn("is_anomaly", F.col("anomaly_score") < F.col("_cut")).drop("_cut"))


def multivariate_anomalies(series: DataFrame, keys: Sequence[str] = ("year",), n_trees: int = 100,
                           contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """Months flagged by an isolation forest on revenue, records, invoices and
    mean amount, with their score and the series' flagged count and share."""
    keys = list(keys)
    feats = ["revenue", "records", "invoices", "avg_price"]
    # Months of one year: at most 12 points per series, known without a job.
    bound = 12 if "year" in keys else None
    flags = isolation_flags(series, keys, "month", feats, contamination=contamination,
                            n_trees=n_trees, seed=seed, max_points=bound)
    w = Window.partitionBy(*keys)
    j = (series.select(*keys, "month", *feats).join(flags, [*keys, "month"], "inner")
         .withColumn("anomaly_count", F.count_if("is_anomaly").over(w))
         .withColumn("anomaly_percentage", 100.0 * F.col("anomaly_count") / F.count(F.lit(1)).over(w)))
    return j.where("is_anomaly").select(*keys, F.col("month").cast("int"), *feats, "anomaly_score",
                                        F.col("anomaly_count").cast("bigint"), "anomaly_percentage")
