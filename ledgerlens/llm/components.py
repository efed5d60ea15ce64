"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node around it."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .where("high > low").distinct())


def _smaller_together(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(least, "high").select(F.col("low").alias("high"),
                                             F.col("least").alias("low"))
            .where("high > low").union(least).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node.

    ``links`` has two columns of long ids. Self-links and repeated links change
    nothing; nodes without a link are left out. The two star operations take
    turns until each component is a star around its smallest node (Kiveris and
    others, 2014), in a number of steps that grows with the logarithm of the
    longest path. No node's neighbours are ever gathered in one place.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).head()
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_smaller_together(_towards_smallest(links)))
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(links.select("low", "low").distinct())
