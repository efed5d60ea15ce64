"""Sharding by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import numbered

SHARDS = 40
ROW_BYTES = 16  # what a row takes besides its text


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key (Lamping and Veach, 2014).

    A key jumps to ever later shards, each jump drawn from the key itself, and
    stays at the last one below ``shards``. So one more shard only attracts the
    keys whose next jump lands on it.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type, from 0 to ``shards - 1``; null is a key too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Deal documents into shards that depend on the key and the shard count only.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 16; a null text has
    none), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 within the shard)
    and ``grown_shard`` (where the row goes with one more shard: its old shard
    or the new one). Rows with equal keys share a shard and have slots of their
    own; a null key is a key like others; other columns are left out.
    """
    utf8 = F.encode(F.coalesce(docs[text], F.lit("")), "UTF-8")
    rows = docs.select(
        docs[key].alias("key"), (F.octet_length(utf8) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(utf8).alias("text_crc32"), shard_of(docs[key], shards).alias("shard"),
        shard_of(docs[key], shards + 1).alias("grown_shard"))
    out = numbered(rows, ["shard"], ["key", "text_crc32", "size"], "slot", spread="key")
    return out.select(F.col("key").alias(key), "size", "text_crc32", "shard",
                      F.col("slot").cast("long").alias("slot"), "grown_shard")
