"""Joins to aggregates and to small lookups.

A lookup is broadcast only after its row count is measured against a limit;
above the limit the join stays a shuffle join, where adaptive execution
splits partitions skewed by a dominant key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

# A lookup of up to this many rows is shipped to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def sized_lookup(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a lookup once and broadcast it if its size allows.

    The lookup is checkpointed to the shared folder (it is usually an
    aggregate over a large table, so this also stops it being computed twice)
    and counted; it gets a broadcast hint only when it has at most
    ``max_rows`` rows.
    """
    checkpoint_dir(lookup.sparkSession)
    stored = lookup.checkpoint(eager=True)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition where NULL matches NULL on every key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other; keeps the left keys once."""
    joined = left.join(right, null_safe_on(left, right, keys), how)
    for k in keys:
        joined = joined.drop(right[k])
    return joined


def join_to_aggregate(left: DataFrame, right: DataFrame, on: str, value: str, alias: str) -> DataFrame:
    """Inner join ``left`` to the per-key sum of ``right.value``.

    Aggregating first keeps the join one-to-one on the right side, so left
    rows are never multiplied.
    """
    summed = right.groupBy(on).agg(F.sum(value).alias(alias))
    return left.join(summed, on, "inner")
