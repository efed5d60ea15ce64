"""Joins against small sides whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast. A file listing or per-file
# layout row is under 200 bytes, so this caps a broadcast near 200 MB.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      bound: DataFrame | None = None) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    The rows are counted on ``bound`` when given: a plain source with at least
    as many rows as ``small`` (e.g. the raw file listing behind a selection of
    files), which is much cheaper to count than the derived side. The count
    runs one small job. Beyond the bound the side is returned unmarked, so the
    planner falls back to a shuffle join, where adaptive execution splits
    skewed keys.
    """
    n = (bound if bound is not None else small).limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to a side expected to be small, broadcasting it only after
    its size has been checked."""
    return big.join(bounded_broadcast(small, max_rows), on, how)


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, nulls equal, keeping the left side's key columns.

    Without keys, the right side must have one row, which every row gets.
    """
    if not keys:
        return left.crossJoin(F.broadcast(right))
    other = {k: f"_right_{k}" for k in keys}
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(r)) for k, r in other.items()])
    return left.join(right.withColumnsRenamed(other), same, how).drop(*other.values())
