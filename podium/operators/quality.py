"""Generic data-quality checks that each run as a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.arithmetic import row_total
from podium.operators.aggregate import union_all


def check_totals(df: DataFrame, parts: Sequence[str], stated: str, table_name: str) -> DataFrame:
    """Count rows whose stated total disagrees with the sum of the parts.

    A NULL on exactly one side is a mismatch; NULLs on both sides agree.
    Returns ``table_name, rows_checked, mismatches, null_parts``.
    """
    total = row_total(*parts)
    any_null = None
    for p in parts:
        c = F.col(p).isNull()
        any_null = c if any_null is None else any_null | c
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(~total.eqNullSafe(F.col(stated))).alias("mismatches"),
        F.count_if(any_null).alias("null_parts"),
    )


def _violation(column: str, rule: str, n: int | None) -> tuple[str, Column]:
    """The rule's label and whether a row breaks it."""
    if rule == "not_null":
        return "not_null", F.col(column).isNull()
    return f"max_length_{n}", F.length(F.col(column)) > n


def broken_rules(rules: Sequence[tuple[str, str, int | None]]) -> Column:
    """The rules that a row breaks, each as ``<column> <rule>``; an empty array
    for a sound row."""
    found = [(column, *_violation(column, rule, n)) for column, rule, n in rules]
    return F.array_compact(F.array(*[F.when(cond, F.lit(f"{column} {label}")) for column, label, cond in found]))


def check_constraints(df: DataFrame, table_name: str, rules: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """Count violations of NOT NULL and maximum-length rules in one pass.

    ``rules`` holds (column, 'not_null' | 'max_length', n). Lengths count
    Unicode characters and NULLs pass a length rule. Returns
    ``table_name, column_name, rule, violations``, one row per rule.
    """
    counts = []
    labels = []
    for i, rule in enumerate(rules):
        label, cond = _violation(*rule)
        counts.append(F.count_if(cond).alias(f"r{i}"))
        labels.append((rule[0], label))
    one_row = df.agg(*counts)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(lbl).alias("rule"), F.col(f"r{i}").alias("violations"))
        for i, (c, lbl) in enumerate(labels)
    ])).alias("v")
    return one_row.select(stacked).select(
        F.lit(table_name).alias("table_name"), "v.column_name", "v.rule", "v.violations"
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile every column: rows, NULLs, exact distinct values, padded text.

    ``padded`` counts non-NULL strings that change when outer U+0020 spaces
    are removed, and is NULL for other types. Each column is first counted by
    value, which combines map-side; the figures follow from those counts, so no
    row is copied for each distinct count.
    """
    n = F.col("_n")
    profiles = []
    for field in df.schema.fields:
        values = df.groupBy(F.col(field.name).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        value = F.col("_value")
        text = isinstance(field.dataType, T.StringType)
        padded = F.sum(F.when(F.trim(value) != value, n).otherwise(0)) if text else F.lit(None)
        zero = F.lit(0)
        profiles.append(values.agg(
            F.coalesce(F.sum(n), zero).alias("rows"), F.coalesce(F.sum(F.when(value.isNull(), n)), zero).alias("nulls"),
            F.count(value).alias("distinct_values"),
            (F.coalesce(padded, zero) if text else padded).cast("bigint").alias("padded"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "rows", "nulls", "distinct_values", "padded"))
    return union_all(profiles)
