"""Document lengths from flat token files without an index.

A token file is one long run of ids in which an end id closes each document. It is
read in blocks that know nothing of documents. Each block is searched for end ids
at once; a prefix scan over the blocks' summaries gives the position where each
block begins and the document that is open there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

# Blocks whose summaries are scanned together; the groups are scanned after that.
GROUP = 4096


def document_lengths(blocks: DataFrame, end_id: int) -> DataFrame:
    """The documents of each token file and their lengths.

    ``blocks`` has ``file``, ``block`` (its place in the file, from 0) and ``ids``
    (binary, little-endian unsigned 32-bit). Returns ``file``, ``document`` (from
    0), ``start`` and ``n_tokens`` (with the end id). Ids after a file's last end
    id belong to no closed document and are left out; so are blocks with a null
    file or block. Null and empty blocks hold no ids.
    """
    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(x or b"", "<u4") for x in batch["ids"]]
            yield pd.DataFrame({
                "file": batch["file"], "block": batch["block"], "size": [len(x) for x in ids],
                "ends": [np.flatnonzero(x == end_id) for x in ids]})

    kind = blocks.schema["file"].dataType.simpleString()
    found = stored(blocks.select("file", F.col("block").cast("long").alias("block"), "ids")
                   .where("file is not null and block is not null")
                   .mapInPandas(search, f"file {kind}, block long, size long, ends array<long>"))

    # Per block: ids and documents before it, and where its open document began.
    rows = found.select("file", "block", (F.col("block") / GROUP).cast("long").alias("group"),
                        "size", F.size("ends").cast("long").alias("n"),
                        F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))

    def before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumns({"at": F.coalesce(F.sum("size").over(w), F.lit(0)),
                                 "closed": F.coalesce(F.sum("n").over(w), F.lit(0))})
        return rows.withColumn("open", F.max(F.col("at") + F.col("last") + 1).over(w))

    inner = before(rows, ["file", "group"], "block")
    groups = inner.groupBy("file", "group").agg(
        F.sum("size").alias("size"), F.sum("n").alias("n"),
        F.max(F.col("at") + F.col("last")).alias("last"))
    outer = before(groups, ["file"], "group").select(
        "file", "group", F.col("at").alias("group_at"), F.col("closed").alias("group_closed"),
        F.coalesce("open", F.lit(0)).alias("group_open"))
    starts = inner.join(outer, ["file", "group"]).select(
        "file", "block", (F.col("group_at") + F.col("at")).alias("at"),
        (F.col("group_closed") + F.col("closed")).alias("closed"),
        F.coalesce(F.col("group_at") + F.col("open"), "group_open").alias("open"))

    ends = found.where(F.size("ends") > 0).join(starts, ["file", "block"]).select(
        "file", "at", "closed", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(
        F.col("at") + F.get("ends", F.col("i") - 1) + 1)
    return ends.select("file", (F.col("closed") + F.col("i")).alias("document"),
                       start.alias("start"), (F.col("at") + F.col("end") + 1 - start)
                       .alias("n_tokens"))
