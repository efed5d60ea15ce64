"""How filters of a corpus overlap, and what their order changes.

Each filter has posting lists: the sorted ids of the documents that fail it, for
each part of the corpus and range of ids. Within a range the lists are merged into
the union of every set of filters. A union's size says how many documents any order
of those filters removes, so the sums of these sizes over the ranges answer for all
orders at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.quality import let, words_of
from ledgerlens.llm.storage import stored

# Ids in a range; no posting list is longer.
RANGE = 1 << 16
LETTERS = "ABCDE"

# Lists beside those of the filters.
_ALL, _FIRST, _GOOD, _TOXIC = "all", "first", "good", "toxic"


def absent(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids of one sorted list that another doesn't hold.

    Gallops: every search in ``others`` begins where the one before it ended.
    """
    if not len(others):
        return ids
    at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return ids[others[at] != ids]


def unions(lists: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The sorted union of every set of the lists, by the set's letters in order."""
    found = {"": np.empty(0, np.int64)}
    for letter in sorted(lists):
        for name, held in list(found.items()):
            new = absent(lists[letter], held)
            found[name + letter] = np.insert(held, np.searchsorted(held, new), new)
    return found


def _sizes_in_range(postings: pd.DataFrame) -> pd.DataFrame:
    """Per part: the size of each union of filters, and how many of it are good or toxic."""
    none = np.empty(0, np.int64)
    lists = {(part, name): np.sort(ids) for part, name, ids in
             zip(postings["part"], postings["list"], postings["ids"], strict=True)}
    marks = [lists.get(("", name), none) for name in (_GOOD, _TOXIC)]
    rows = []
    for part in [part for part, name in lists if name == _ALL]:
        everything, first = lists[part, _ALL], lists.get((part, _FIRST), none)
        failing = {letter: lists.get((part, letter), none) for letter in LETTERS[:-1]}
        failing[LETTERS[-1]] = absent(everything, first)
        for name, ids in unions(failing).items():
            good, toxic = (len(ids) - len(absent(ids, marked)) for marked in marks)
            rows.append((part, name, len(ids), good, toxic))
        rows.append((part, _ALL, len(everything), 0, 0))
    return pd.DataFrame(rows, columns=["part", "filters", "n", "good", "toxic"])


def failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at one text only.

    A: under 100 words; B: under 80 % of the words are different; C: over 10 % of
    the characters are capitals A-Z; D: holds a sign of ``#$%&*|``.
    """
    own = words_of(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    of_words = let(own, lambda words: F.struct(
        (F.size(words) < 100).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).alias("B")))
    return {"A": of_words["A"], "B": of_words["B"], "C": 100 * capitals > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def _posting_lists(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``range``, ``part``, ``list`` and ``ids``: every list cut at the ranges' bounds."""
    def entries(rows: DataFrame, part: Column, name: Column) -> DataFrame:
        return rows.select("id", part.alias("part"), name.alias("list"))

    # The first document of each text; all others are copies.
    first = docs.groupBy("one", "two").agg(F.min(F.struct("id", "part")).alias("first")).select("first.*")
    none = F.lit("")
    rows = (entries(docs, F.col("part"), F.explode("lists"))
            .union(entries(first, F.col("part"), F.lit(_FIRST)))
            .union(entries(labels.where("quality = 1"), none, F.lit(_GOOD)))
            .union(entries(labels.where("toxic = 1"), none, F.lit(_TOXIC))))
    return (rows.groupBy(F.floor(F.col("id") / RANGE).alias("range"), "part", "list")
            .agg(F.collect_set("id").alias("ids")))


def union_sizes(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                part: str = "lang") -> DataFrame:
    """Per ``part`` and set of ``filters``: ``n`` documents that fail any of them, and how
    many of these are ``good`` and ``toxic``. The set ``all`` counts every document."""
    whole = F.coalesce(docs[text], F.lit(""))
    failed = failures(whole)
    lists = F.array_compact(F.array(F.lit(_ALL), *[F.when(bad, F.lit(x)) for x, bad in failed.items()]))
    rows = stored(docs.where(docs[key].isNotNull()).select(
        docs[key].cast("long").alias("id"), F.coalesce(docs[part], F.lit("")).alias("part"),
        lists.alias("lists"), F.xxhash64(whole).alias("one"),
        F.xxhash64(F.lit("second"), whole).alias("two")))
    marks = labels.where(labels[key].isNotNull()).select(
        labels[key].cast("long").alias("id"), labels["quality"], labels["toxic"])
    found = _posting_lists(rows, marks).groupBy("range").applyInPandas(
        _sizes_in_range,
        "part string, filters string, n long, good long, toxic long")
    return found.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def _sorted_letters(letters: Column) -> Column:
    return F.array_join(F.array_sort(F.split(letters, "")), "")


def _every_step(orders: Sequence[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(order).alias("filter_order"), F.lit(step).alias("step"))
                               for order in orders for step in range(1, len(LETTERS) + 1)]))


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """What each of five filters removes, in every order, for each part of the corpus.

    The filters are those of ``failures``, and E: the text equals that of a document
    with a smaller ``key``, in any part, removed or not. ``labels`` marks documents
    as good (``quality`` = 1) and toxic (``toxic`` = 1). Returns a row per part,
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``, the
    filter's removals summed over all orders.

    A null text counts as empty and a null part as the empty string. Rows with the
    same key and part are one document: it fails A to D if any of its texts does, and E
    if none of them is the first of its kind. Rows without a key are left out, and so
    are labels of unknown documents. An empty table gives no rows.
    """
    sizes = union_sizes(docs, labels, key, text, part).groupBy("part").agg(F.map_from_entries(
        F.collect_list(F.struct("filters", F.struct("n", "good", "toxic")))).alias("of"))
    orders = ["".join(order) for order in permutations(LETTERS)]
    rows = sizes.select("part", "of", _every_step(orders).alias("s")).select("part", "of", "s.*")

    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.col("of")[_sorted_letters(F.substring("filter_order", F.lit(1), F.col("step") - 1))]
    after = F.col("of")[_sorted_letters(F.substring("filter_order", F.lit(1), F.col("step")))]
    removed = after["n"] - before["n"]
    rest = F.col("of")[F.replace(F.lit(LETTERS), own, F.lit(""))]
    rows = rows.select(
        "part", "filter_order", "step", own.alias("filter"),
        (F.col("of")[_ALL]["n"] - after["n"]).alias("kept"), removed.alias("removed"),
        (F.col("of")[own]["n"] - removed).alias("redundant"),
        (F.col("of")[LETTERS]["n"] - rest["n"]).alias("unique_fails"),
        (after["good"] - before["good"]).alias("good_lost"),
        (after["toxic"] - before["toxic"]).alias("toxic_lost"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
