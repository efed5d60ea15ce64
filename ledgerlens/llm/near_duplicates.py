"""Near-duplicate texts by bottom-k sketches from one hash function.

A text is the set of its five-word shingles; its sketch is the k smallest of
their hashes. Inverted lists of the retained hashes give overlaps, the sketch of
the union estimates the similarity, and full sets confirm it.

Two similar sketches share many hashes, so they share one of each sketch's
rarest ones: only those are listed, and passages that many documents have in
common don't bring them together. Within a list, texts are compared with one
pivot first. Texts that this leaves in different components are compared further, by
the rarest shingles of their full sets: again with one pivot for each shingle, and only
those still apart with all. So a large group of copies costs about as many comparisons
as it has texts. Equal sets are one class from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.quality import let
from ledgerlens.llm.storage import stored
from ledgerlens.operators.joins import bounded_broadcast

SHINGLE = 5
SKETCH = 64
# Of the 64 smallest hashes of the union, two texts of similarity 0.75 share 48 on
# average; fewer than 28 is over five standard deviations away.
SHARED = 28

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers, scattered (the finaliser of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(text: str | None) -> np.ndarray:
    """The 64-bit hashes of the distinct five-word shingles, ascending.

    Words are runs of characters other than ASCII white space, lower-cased in
    A-Z only. Fewer than five words count as one shingle; a null text or one
    without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8").lower(), np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.int64)
    data, inside = data[starts[0]:], inside[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    each = _mixed((place.astype(np.uint64) << np.uint64(8) | data) + np.uint64(1)) * inside
    words = _mixed(np.add.reduceat(each, starts))
    n = max(len(words) - SHINGLE + 1, 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        out = _mixed(out + words[i:i + n] + np.uint64(i + 1))
    return np.unique(out.view(np.int64))


def _hash_of_set(own: np.ndarray) -> int:
    """A hash of the whole set, from its ascending hashes."""
    order = np.arange(1, len(own) + 1, dtype=np.uint64)
    whole = _mixed(_mixed(own.view(np.uint64) + order).sum(dtype=np.uint64)[None])
    return int(whole.view(np.int64)[0])


@F.pandas_udf(T.StructType().add("class", "long").add("set", T.ArrayType(T.LongType())))
def whole_sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """A hash of each text's whole set, and the set."""
    for texts in batches:
        yield pd.DataFrame([(_hash_of_set(own), own) for own in map(shingles, texts)],
                           columns=["class", "set"])


@F.pandas_udf(T.StructType().add("n", "long").add("class", "long")
              .add("sketch", T.ArrayType(T.LongType())))
def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The size of each text's set, a hash of the whole set, and its smallest hashes."""
    for texts in batches:
        yield pd.DataFrame([(len(own), _hash_of_set(own), own[:SKETCH]) for own in map(shingles, texts)],
                           columns=["n", "class", "sketch"])


def _sizes_fit(a: str, b: str) -> Column:
    """Whether sets of these sizes can have a similarity of 0.75."""
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def _rarest(classes: DataFrame) -> DataFrame:
    """The inverted lists: ``value``, ``class``, ``n`` for each sketch's rarest hashes.

    A hash that no other sketch has links nothing, but takes a place among the
    rarest. ``alone`` counts those of the class: an original that others were
    copied from has few.

    A sketch lists one hash more than it can have beside those shared with a similar
    one. A whole set of n has at most n / 4 if the other set is whole too. A longer
    set has at most n / 3 hashes that this one lacks, so its sketch has at least
    SKETCH - n / 3 of this one's.
    """
    rows = classes.select("class", "n", F.size("sketch").alias("held"),
                          F.explode("sketch").alias("value"))
    shared = rows.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    own = Window.partitionBy("class")
    listed = F.when(F.col("n") <= SKETCH, F.greatest(
        F.floor(F.col("n") / 4), F.col("n") - SKETCH + F.floor(F.col("n") / 3)) + 1).otherwise(
        SKETCH - SHARED + 1)
    ranked = rows.join(shared, "value").select(
        "value", "class", "n", listed.alias("listed"),
        (F.col("held") - F.count("*").over(own)).alias("alone"),
        F.row_number().over(own.orderBy("df", "value")).alias("place"))
    return ranked.where("alone + place <= listed").select("value", "class", "n", "alone")


def _with_pivots(lists: DataFrame) -> DataFrame:
    """Each class with the pivot of each of its lists: the one least alone."""
    pivots = lists.groupBy("value").agg(F.min(F.struct("alone", "class", "n")).alias("pivot"))
    return (lists.join(pivots, "value").where("class != pivot.class")
            .where(_sizes_fit("n", "pivot.n"))
            .select(F.least("pivot.class", "class").alias("a"),
                    F.greatest("pivot.class", "class").alias("b")).distinct())


def _full_sets(wanted: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``class`` and ``set`` (all its shingles) of the wanted classes at least."""
    keys = stored(classes.join(wanted.distinct(), "class", "left_semi").select("key").distinct())
    found = texts.join(bounded_broadcast(keys), "key", "left_semi")
    return stored(found.select(whole_sets("text").alias("s")).select("s.*").dropDuplicates(["class"]))


def _in_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """The rows with the ``component`` of each ``class``; one without links is its own."""
    rows = rows.join(components.withColumnRenamed("node", "class"), "class", "left")
    return rows.withColumn("component", F.coalesce("component", "class"))


def _still_apart(rows: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of lists whose classes are in several components."""
    rows = _in_components(rows, components)
    parts = rows.select("value", "component").distinct()
    split = parts.groupBy("value").agg(F.count("*").alias("parts")).where("parts > 1")
    return rows.join(split.drop("parts"), "value").drop("component")


def _rarest_of_sets(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``shingle``s among which every set shares one with each similar set.

    If a set's shingles are placed by rarity, no similar set can lack more than its
    first quarter. ``place`` counts from 1; shingles that no other set has link
    nothing, but come first.
    """
    each = sets.join(classes, "class").select("class", "n", F.explode("set").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    own = Window.partitionBy("class")
    place = (F.col("n") - F.count("*").over(own)
             + F.row_number().over(own.orderBy("df", "shingle")))
    return each.join(shared, "shingle").withColumn("place", place).where("4 * (place - 1) <= n").drop("df")


def _with_plainest(rarest: DataFrame) -> DataFrame:
    """Each class outside a shingle's largest component, with one class of that component.

    That is the one with the fewest rarer shingles. Edits make rare shingles, so among
    the copies that share an edit it is the one with the fewest others, and most similar
    to the rest. Where several have as few, each shingle draws its own.
    """
    parts = rarest.groupBy("shingle", "component").agg(
        F.count("*").alias("size"), F.min(F.struct(
            "place", F.xxhash64("shingle", "class").alias("draw"), "class", "n")).alias("pivot"))
    split = parts.groupBy("shingle").agg(
        F.max(F.struct("size", "component", "pivot")).alias("largest"),
        F.count("*").alias("parts")).where("parts > 1").select("shingle", "largest")
    return (rarest.join(split, "shingle").where("component != largest.component")
            .where(_sizes_fit("n", "largest.pivot.n"))
            .select(F.least("class", "largest.pivot.class").alias("a"),
                    F.greatest("class", "largest.pivot.class").alias("b")).distinct())


def _size_class(n: Column) -> Column:
    """Numbers sizes that differ by up to 3 % alike."""
    return F.floor(F.log(n) / math.log(1.03)).cast("int")


def _meeting_places(rarest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where a smaller set can meet a larger one: at a shingle and a class of sizes.

    Two similar sets have 3/7 of their sizes' sum in common. So the first shingle that
    they share is among the first seventh of the smaller one. In the larger one, it can
    stand later only if the other is smaller by as much. An original's many edited
    copies share its shingles, but those stand behind the ones that their edits made.
    """
    smaller = rarest.where("7 * (place - 1) <= n").withColumn("sizes", _size_class(F.col("n")))
    most = F.least(F.col("n"), 7 * (F.col("n") - F.col("place") + 1) / 3 - F.col("n"))
    least = 3 * F.col("n") / 4
    larger = rarest.where(most >= least).withColumn("sizes", F.explode(F.sequence(
        _size_class(least * 0.999), _size_class(most * 1.001))))
    return smaller, larger


def _pairs_apart(rarest: DataFrame) -> DataFrame:
    """Pairs of classes in different components whose sets may be similar.

    Where many sets meet, most are in one component; each of the others is compared
    with all.
    """
    place = ["shingle", "sizes"]
    smaller, larger = map(stored, _meeting_places(rarest))
    parts = (smaller.select(*place, "component").union(larger.select(*place, "component"))
             .groupBy(*place, "component").agg(F.count("*").alias("size")))
    split = parts.groupBy(*place).agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    smaller, larger = (rows.join(split, place) for rows in (smaller, larger))
    other = larger.select(*place, "largest", F.struct("class", "n", "component", "place").alias("other"))
    own = "component != largest"
    others = "other.component != largest"
    return (smaller.where(own).join(other.drop("largest"), place)
            .unionByName(smaller.where(f"not ({own})").join(other.where(others).drop("largest"), place))
            .where("component != other.component")
            .where("struct(n, class) < struct(other.n, other.class)")
            .where("7 * (1 + least(n - place, other.n - other.place)) >= 3 * (n + other.n)")
            .where(_sizes_fit("n", "other.n"))
            .select(F.least("class", "other.class").alias("a"),
                    F.greatest("class", "other.class").alias("b")).distinct())


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose union sketch leaves a similarity of 0.75 possible."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(side),
                                          F.col("sketch").alias(f"sketch_{side}")), side)
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = let(union, lambda u: F.struct(
        F.size(u).alias("size"),
        F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), u)).alias("both")))
    return pairs.withColumn("s", shared).where(F.when(
        F.col("s.size") < SKETCH, 4 * F.col("s.both") >= 3 * F.col("s.size")).otherwise(
        F.col("s.both") >= SHARED)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets have a similarity of 0.75 or more."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("class").alias(side),
                                       F.col("set").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b")
    return pairs.where(let(both, lambda n: 4 * n >= 3 * (either - n))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of each document under links of similarity 0.75 or more.

    Returns ``key`` (a whole number), ``n_shingles``, ``component_id`` (the
    smallest key reachable by links, the own one included) and ``kept`` (whether
    that is the own key). Texts that are null or have no words link with nothing.
    Repeated rows stay, each with the same result. A null key can't name a
    component: if its text has copies with a key, it joins them and isn't kept;
    else its component is null and it is kept. Other columns are left out.
    """
    texts = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    rows = stored(texts.select("key", sketches("text").alias("s")).select("key", "s.*"))
    classes = stored(rows.where("n > 0 and key is not null").groupBy("class").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))

    lists = stored(_rarest(classes))
    pairs = stored(_estimated(_with_pivots(lists), classes))
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("class")), classes, texts)
    links = stored(_confirmed(pairs, sets))
    components = connected_components(links)
    apart = stored(_still_apart(lists, components).select("class", "n").distinct())
    sets = _full_sets(apart.select("class"), classes, texts)
    rarest = stored(_rarest_of_sets(apart, sets))
    for candidates in (_with_plainest, _pairs_apart):
        pairs = stored(candidates(stored(_in_components(rarest, components))))
        components = connected_components(components.union(_confirmed(_estimated(pairs, classes), sets)))

    members = _in_components(classes.select("class", "key"), components)
    first = members.groupBy("component").agg(F.min("key").alias("component_id"))
    found = members.join(first, "component").select("class", "component_id")
    out = rows.select("key", "n", F.when(F.col("n") > 0, F.col("class")).alias("class"))
    component = F.coalesce("component_id", "key")
    return out.join(found, "class", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"))
