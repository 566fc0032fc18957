"""Totals for every combination of grouping columns in one pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def every_grain(keys: Sequence[str], value: Callable[[str], Column] = F.col) -> Column:
    """One struct for each subset of ``keys``: ``grain``, the subset's names joined
    by commas, and all keys, null outside the subset. ``grain`` tells a total from a
    null value."""
    subsets = [s for n in range(len(keys) + 1) for s in combinations(keys, n)]
    return F.array(*[
        F.struct(F.lit(",".join(s)).alias("grain"), *[F.when(F.lit(k in s), value(k)).alias(k) for k in keys]) for s in subsets
    ])


def distinct_at_every_grain(df: DataFrame, keys: Sequence[str], member: str, name: str) -> DataFrame:
    """Distinct values of ``member`` for each combination of ``keys`` at each grain.

    Rows are shuffled once, by member, not once per grain: what a member belongs to
    at every grain follows from its own distinct combinations, which are then
    counted before the second shuffle.
    """
    places = df.groupBy(member).agg(F.collect_set(F.struct(*keys)).alias("places"))
    all_grains = F.array_distinct(F.flatten(F.transform("places", lambda p: every_grain(keys, lambda k: p[k]))))
    return places.select(F.explode(all_grains).alias("at")).groupBy("at.grain", *[f"at.{k}" for k in keys]).agg(F.count(F.lit(1)).alias(name))
