"""Packing documents into training sequences by minimum bin slack.

Long documents are cut into full windows. What remains of each document has one
of a few thousand lengths, so the packing problem is a table of lengths and
counts, whatever the size of the corpus. For the longest length left, a subset-sum
dynamic program over a bitset finds the lengths that fill the window closest to
its capacity; that pattern is used as often as the counts allow. Every pattern
uses up a length, so there are at most as many patterns as lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import encoded, tokenizer_file
from ledgerlens.llm.numbering import numbered
from ledgerlens.llm.storage import stored

WINDOW = 4096
END_OF_TEXT = 2


def fullest_pattern(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, with the longest one in it, that fills the
    capacity best: length -> how many.

    Bit s of ``sums`` says whether some multiset adds up to s. The sums before
    each length are kept, to find how many of it the best sum used.
    """
    longest = max(counts)
    pattern = {longest: 1}
    room = capacity - longest
    mask, sums, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        steps.append((length, sums))
        for _ in range(min(counts[length] - (length == longest), room // length)):
            grown = (sums | sums << length) & mask
            if grown == sums:
                break
            sums = grown
        if sums >> room:
            break
    best = sums.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> best & 1:
            pattern[length] = pattern.get(length, 0) + 1
            best -= length
    return pattern


def patterns(counts: dict[int, int], capacity: int = WINDOW) -> Iterator[tuple[int, dict]]:
    """(times, pattern) until every length is used up."""
    left = {k: v for k, v in counts.items() if v > 0}
    while left:
        pattern = fullest_pattern(left, capacity)
        times = min(left[length] // n for length, n in pattern.items())
        yield times, pattern
        for length, n in pattern.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]


def places(counts: dict[int, int], capacity: int = WINDOW) -> pd.DataFrame:
    """Where the pieces of each length go.

    A row says: of the pieces of ``length``, those numbered from ``first`` on go
    to the sequences from ``sequence`` on, ``each`` to a sequence, the first of
    them at ``offset``. Sorted by length and first.
    """
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, pattern in patterns(counts, capacity):
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    rows = pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"],
                        dtype=np.int64)
    return rows.sort_values(["length", "first"], ignore_index=True)


def pieces(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as token ids, closed by an end id and cut into windows.

    Returns per piece ``key``, ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit integers) and ``doc_tokens``.
    """
    path = tokenizer_file(tokenizer)

    def task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoded(batch["text"], path)):
                data, n = ids.tobytes() + END_OF_TEXT.to_bytes(4, "little"), len(ids) + 1
                rows += [(row, at, min(window, n - at),
                          zlib.crc32(data[4 * at:4 * (at + window)]), n)
                         for at in range(0, n, window)]
            out = pd.DataFrame(rows, columns=["row", "start", "length", "ids_crc32",
                                              "doc_tokens"])
            out["row"] = batch["key"].array.take(out["row"].to_numpy(np.int64))
            yield out.rename(columns={"row": "key"})

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInPandas(
        task, f"key {docs.schema[key].dataType.simpleString()}, start long, length long, "
              "ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: ``key``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (within the sequence, gapless from 0). Null
    and empty texts are documents of one end id; repeated rows are packed each;
    other columns are left out.
    """
    cut = stored(pieces(docs, tokenizer, window, key, text))
    # At most one row for each length up to the window.
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    where = places(counts, window)
    order = where["length"].to_numpy() * (1 << 42) + where["first"].to_numpy()
    first, each, sequence, offset = (where[c].to_numpy()
                                     for c in ("first", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(order, length * (1 << 42) + number, side="right") - 1
        number = number - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + number // each[at],
                             "offset": offset[at] + number % each[at] * length})

    ranked = numbered(cut, ["length"], ["key", "start", "ids_crc32"], "number", spread="key")
    return (ranked.withColumn("place", placed("length", "number"))
            .select(F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens",
                    "place.sequence_id", "place.offset"))
