"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection. Vectors close to a split go both ways, so near neighbours rarely part,
and several trees make up for those that do. Vectors are compared within leaves
only. Each length of vector has a forest of its own. The splits are fitted on a bounded sample; every vector is then sent down
every tree. A leaf that no split divides, such as a dense group of copies, is
compared in blocks, so no task ever holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored

SIMILAR = 0.9
TREES = 6
LEAF = 1500          # vectors that a leaf should have at most, and a block has
# How close to a split a vector goes both ways, in standard deviations of random
# vectors around it: projections shrink with the square root of a vector's length.
SPILL = 0.24
FITTED_VECTORS = 20_000


@dataclass
class Node:
    """A split of a tree, or one of its leaves."""

    leaf: int = -1
    direction: np.ndarray | None = None
    middle: float = 0.0
    below: Node | None = None
    above: Node | None = None


def _grow(rows: np.ndarray, leaf: float, rng: np.random.Generator,
          leaves: Iterator[int]) -> Node:
    if len(rows) > max(leaf, 1):
        direction = rng.normal(size=rows.shape[1])
        direction /= np.linalg.norm(direction)
        at = rows @ direction
        middle, spill = float(np.median(at)), SPILL / np.sqrt(len(direction))
        below, above = at < middle + spill, at >= middle - spill
        # Where nearly all vectors would go both ways, splitting on gains nothing.
        if max(below.sum(), above.sum()) < 0.9 * len(rows):
            return Node(direction=direction, middle=middle,
                        below=_grow(rows[below], leaf, rng, leaves),
                        above=_grow(rows[above], leaf, rng, leaves))
    return Node(leaf=next(leaves))


def grow_forest(sample: np.ndarray, vectors: int, leaves: Iterator[int], trees: int = TREES,
                seed: int = 7) -> list[Node]:
    """Trees over a sample of rows of length one, for so many vectors in all.

    ``leaves`` numbers the leaves.
    """
    rng = np.random.default_rng(seed)
    leaf = LEAF * len(sample) / max(vectors, 1)
    return [_grow(sample, leaf, rng, leaves) for _ in range(trees)]


def grow_forests(classes: DataFrame) -> dict[int, list[Node]]:
    """A forest for each length of ``vector``, with leaves numbered through all of them.

    Vectors that fit into one leaf need no splits.
    """
    sizes = classes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("vectors"))
    leaves, forests = count(), {}
    for size, vectors in sizes.orderBy("size").collect():
        if vectors <= LEAF:
            forests[size] = [Node(leaf=next(leaves))]
            continue
        sample = classes.where(F.size("vector") == size).orderBy("class").select("vector").limit(
            FITTED_VECTORS).toPandas()["vector"]
        forests[size] = grow_forest(_unit(sample), vectors, leaves)
    return forests


def leaves_of(forest: list[Node], rows: np.ndarray) -> list[list[int]]:
    """The leaves that each row reaches, ascending."""
    out: list[list[int]] = [[] for _ in rows]

    def send(node: Node, own: np.ndarray) -> None:
        if node.direction is None:
            for i in own:
                out[i].append(node.leaf)
        elif len(own):
            at, spill = rows[own] @ node.direction, SPILL / np.sqrt(len(node.direction))
            send(node.below, own[at < node.middle + spill])
            send(node.above, own[at >= node.middle - spill])

    for tree in forest:
        send(tree, np.arange(len(rows)))
    return out


def _unit(rows: Iterable[np.ndarray]) -> np.ndarray:
    rows = np.array([np.asarray(x, np.float64) for x in rows])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _met_before(a: list, b: list, leaf: int) -> np.ndarray:
    """For each pair, whether an earlier leaf than this one has both."""
    ids = {x: i for i, x in enumerate(sorted({x for own in (*a, *b) for x in own if x < leaf}))}
    sides = []
    for side in (a, b):
        reached = np.zeros((len(side), max(len(ids), 1)), np.float32)
        for i, own in enumerate(side):
            reached[i, [ids[x] for x in own if x < leaf]] = 1
        sides.append(reached)
    return sides[0] @ sides[1].T > 0


def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """The links within a leaf's block, or between two of its blocks.

    Returns per class its new links (to as many vectors as the linked classes
    have) and the smallest class that its links here lead to.
    """
    leaf, low, high = (int(rows[c].iloc[0]) for c in ("leaf", "low", "high"))
    a = rows[rows["block"] == low]
    b = a if low == high else rows[rows["block"] == high]
    if not len(a) or not len(b):
        return pd.DataFrame({"class": [], "links": [], "root": []}, dtype=np.int64)
    linked = _unit(a["vector"]) @ _unit(b["vector"]).T >= SIMILAR
    if low == high:
        np.fill_diagonal(linked, False)
    ids = [a["class"].to_numpy(), b["class"].to_numpy()]
    roots = [ids[0].copy(), ids[1].copy()]
    none = np.iinfo(np.int64).max
    while linked.any():
        new_a = np.minimum(roots[0], np.where(linked, roots[1][None, :], none).min(axis=1))
        new_b = np.minimum(roots[1], np.where(linked, new_a[:, None], none).min(axis=0))
        if low == high:
            new_a = new_b = np.minimum(new_a, new_b)
        if (new_a == roots[0]).all() and (new_b == roots[1]).all():
            break
        roots = [new_a, new_b]
    new = linked & ~_met_before(list(a["leaves"]), list(b["leaves"]), leaf)
    out = [pd.DataFrame({"class": ids[0], "links": new @ b["copies"].to_numpy(),
                         "root": roots[0]})]
    if low != high:
        out.append(pd.DataFrame({"class": ids[1], "links": new.T @ a["copies"].to_numpy(),
                                 "root": roots[1]}))
    out = pd.concat(out)
    return out[(out["links"] > 0) | (out["root"] != out["class"])]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """The links and the component of each vector under cosine 0.9 or more.

    Returns ``key`` (a whole number), ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest key reachable) and ``kept``
    (whether that is the own key). Vectors that are null, empty or zero, or have
    null or non-finite parts, link with nothing; others link with those of their length.
    Equal vectors are compared once and count as often as they occur; repeated
    rows and rows with a null key are vectors like others.
    """
    rows = vectors.select(vectors[key].cast("long").alias("key"),
                          vectors[vector].cast("array<double>").alias("vector"))
    rows = rows.withColumn("class", F.when(_usable(F.col("vector")), F.xxhash64("vector")))
    classes = stored(rows.where("class is not null").groupBy("class").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    forests = grow_forests(classes)

    def route(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["vector"].map(len)):
                yield own.assign(leaves=leaves_of(forests[size], _unit(own["vector"])))

    routed = stored(classes.select("class", "copies", "vector").mapInPandas(
        route, "class long, copies long, vector array<double>, leaves array<int>"))
    leaves = routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count("*") / LEAF).cast("int").alias("blocks"))
    placed = routed.withColumn("leaf", F.explode("leaves")).join(leaves, "leaf").withColumn(
        "block", F.pmod(F.xxhash64("class", "leaf"), F.col("blocks")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = stored(dealt.select("leaf", "low", "high", "block", "class", "copies", "vector", "leaves")
                   .groupBy("leaf", "low", "high")
                   .applyInPandas(compare_blocks, "class long, links long, root long"))

    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("class", "root"))
    members = classes.select("class", "key", "copies").join(links, "class", "left").join(
        components.withColumnRenamed("node", "class"), "class", "left")
    members = members.withColumn("component", F.coalesce("component", "class"))
    first = members.groupBy("component").agg(F.min("key").alias("component_id"))
    members = members.join(first, "component").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id")
    component = F.coalesce("component_id", "key")
    return rows.select("key", "class").join(members, "class", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
