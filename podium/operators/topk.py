"""Sorted output, top-k and pages.

``orderBy().limit(k)`` plans as TakeOrderedAndProject: every task keeps its
own best k rows and only those meet in the final merge, so a top-k never
sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_then(value: str, tiebreak: Sequence[str]) -> list[Column]:
    """Descending value with NULLs last, then tiebreak columns ascending."""
    return [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def sort_desc(df: DataFrame, value: str, tiebreak: Sequence[str]) -> DataFrame:
    """Full descending sort on ``value`` with a deterministic tiebreak."""
    return df.orderBy(*desc_then(value, tiebreak))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """At most k rows in the given order; never extended for ties."""
    return df.orderBy(*order).limit(k)


def fetch_page(df: DataFrame, order: Sequence[Column], offset: int, k: int) -> DataFrame:
    """Skip ``offset`` rows of the order, then take at most k."""
    return df.orderBy(*order).offset(offset).limit(k)
