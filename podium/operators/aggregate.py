"""Projection, filtering and grouped aggregates that work on any table.

Each grouped aggregate is partial-then-final: rows are combined inside each
task before the shuffle, so a key holding a large share of the rows adds one
small partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select columns in the given order; a mapping renames old -> new."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
    return df.select(*columns)


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` is present."""
    return df.where(F.col(column).isNotNull())


def _grouped(df: DataFrame, keys: Sequence[str], *aggs) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def count_by(df: DataFrame, keys: Sequence[str], column: str, alias: str = "count") -> DataFrame:
    """Grouped count of non-NULL values of ``column``; no keys gives one row."""
    return _grouped(df, keys, F.count(column).alias(alias))


def sum_by(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Grouped sum (NULLs skipped; NULL when a group has no values)."""
    return _grouped(df, keys, F.sum(column).alias(alias or column))


def avg_by(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Grouped floating-point mean that skips NULLs."""
    return _grouped(df, keys, F.avg(F.col(column).cast("double")).alias(alias or column))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames with the same columns (matched by name), keeping repeats."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame], stage: str) -> DataFrame:
    """``stage, table_name, row_count`` for several tables, as one query."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ])
