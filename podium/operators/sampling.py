"""Seeded sampling of rows by key, independent of partitioning.

Rows are scored by a hash of the seed and the key and the n lowest scores
win. The score depends only on the row, so the choice is the same under any
partitioning, and ``orderBy().limit(n)`` keeps at most n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seeded_pick(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows of a table whose ``key`` is unique."""
    score = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(score, F.col(key)).limit(n)


def inject_duplicates(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Append exact copies of n distinct rows chosen by the seed."""
    return df.unionByName(seeded_pick(df, key, n, seed))


def inject_nulls(df: DataFrame, key: str, column: str, n: int, seed: int) -> DataFrame:
    """Blank ``column`` in n distinct rows chosen by the seed.

    The picked keys are at most n rows, a proven bound, so they are broadcast.
    """
    picked = seeded_pick(df, key, n, seed).select(key).withColumn("_picked", F.lit(True))
    marked = df.join(F.broadcast(picked), key, "left")
    blanked = F.when(F.col("_picked"), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column))
    return marked.withColumn(column, blanked).select(*df.columns)


def sample_per_group(df: DataFrame, groups: Sequence[str], key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows of every group, or all if it has fewer; ``key`` is unique.

    The rows with the lowest hashes of seed and key are drawn, so each is equally
    likely and the draw doesn't depend on how the data is divided. Every task keeps
    at most ``n`` rows of a group before the shuffle, so no large group is gathered.
    """
    by_score = Window.partitionBy(*groups).orderBy(F.xxhash64(F.lit(seed), F.col(key)), key)
    return df.withColumn("_place", F.row_number().over(by_score)).where(F.col("_place") <= n).drop("_place")
