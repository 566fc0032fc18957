"""Keyed deduplication with a deterministic survivor.

Picking one row per key is an aggregation, not a window: ``min`` over a struct
whose fields encode the preference order is associative, so Spark combines
rows map-side before the shuffle and no key group is ever held in one task.
The same ``min`` merges batches incrementally (see ``plans.incremental``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREF = "_preferred"


def preference_struct(prefer: Sequence[str], carry: Sequence[str] = ()) -> Column:
    """Struct that orders rows by ``prefer`` ascending, NULLs last.

    Each preference column becomes two fields, ``is null`` then the value, so
    the struct's natural order puts present values before NULLs. Text compares
    by code point (UTF-8 byte order). ``carry`` columns ride along unordered.
    """
    fields: list[Column] = []
    for c in prefer:
        fields.append(F.col(c).isNull().alias(f"n_{c}"))
        fields.append(F.col(c).alias(f"v_{c}"))
    for c in carry:
        fields.append(F.col(c).alias(f"v_{c}"))
    return F.struct(*fields)


def unpack_preferred(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Turn the packed preference struct back into ordinary columns."""
    return df.select(*keys, *[F.col(f"{PREF}.v_{c}").alias(c) for c in columns],
                     *[c for c in df.columns if c not in (*keys, PREF)])


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first by ``prefer`` ascending, NULLs last.

    Columns not in ``keys`` or ``prefer`` are carried from the chosen row;
    rows that tie on every preference column must agree on them (exact
    copies). With ``count_as``, the number of input rows per key is added.
    """
    others = [c for c in df.columns if c not in keys and c not in prefer]
    aggs = [F.min(preference_struct(prefer, others)).alias(PREF)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    ordered = [c for c in df.columns if c not in keys]
    out = unpack_preferred(grouped, keys, ordered)
    return out.select(*df.columns, *([count_as] if count_as else []))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of the columns; NULL counts as a value."""
    return df.select(*columns).distinct()
