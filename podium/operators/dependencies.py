"""Rules found in a table: which columns determine which others."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.aggregate import union_all

Rule = tuple[tuple[str, ...], str]

#: Rows that a task compares at once.
CHUNK_ROWS = 250_000
#: Values in at least this share of the rows are counted apart, so that no task gets all rows of one.
FREQUENT = 0.002
#: Sizes of column sets are searched together up to this number of rules.
RULES_AT_ONCE = 1000


def column_rules(table: DataFrame, most_broken: float = 0.1) -> list[tuple[tuple[str, ...], str, float]]:
    """The smallest rules "these columns determine that one" that nearly hold.

    A rule's share of broken rows is the smallest share to remove so that rows which
    agree in the determinant also agree in the dependent column; it holds up to
    ``most_broken``. Null is a value like any other. Returns ``(determinant,
    dependent, share)``; a rule is left out when part of its determinant will do.

    Single columns are searched first, then larger sets. More columns never break more
    rows, so a rule that holds settles all sets around it, and a column that all the
    columns left do not determine needs no further search. Rows that break a rule
    within some part of the table break it in the whole, so most rules are given up
    where the rows lie. Only for the others are rows brought together, once per
    column and search, with values as 64-bit hashes. ``table`` is read several times.
    """
    names = table.columns
    hashed = table.select(*[F.xxhash64(F.col(c)).alias(c) for c in names])
    rows = hashed.count()
    if not rows:
        return []
    frequent = _frequent_values(hashed, rows)
    found: list[tuple[tuple[str, ...], str, float]] = []
    open_to = {right: [c for c in names if c != right] for right in names}

    def possible(rules: list[Rule]) -> list[Rule]:
        broken = _sums(hashed.mapInPandas(_count_broken(rules), _BROKEN)) if rules else {}
        return [rule for i, rule in enumerate(rules) if broken.get(i, 0) / rows <= most_broken]

    def untried(size: int) -> list[Rule]:
        return [(left, right) for right, columns in open_to.items() for left in combinations(columns, size) if not _settled(found, left, right)]

    size = 1
    while size < len(names):
        tried, size = untried(size), size + 1
        while 2 < size < len(names) and len(tried) + len(more := untried(size)) <= RULES_AT_ONCE:
            tried, size = tried + more, size + 1
        tried = possible(tried)
        broken = _broken_rows(hashed, tried, frequent)
        for i, (left, right) in enumerate(tried):  # smaller sets come first
            share = broken.get(i, 0) / rows
            if share <= most_broken and not _settled(found, left, right):
                found.append((left, right, share))
        if size == 2:
            rest = {right: [c for c in columns if not _settled(found, (c,), right)] for right, columns in open_to.items()}
            widest = possible([(tuple(columns), right) for right, columns in rest.items() if len(columns) > 1])
            open_to = {right: rest[right] for _, right in widest}
    return found


_BROKEN = "rule int, broken long"


def _settled(found: list[tuple[tuple[str, ...], str, float]], left: tuple[str, ...], right: str) -> bool:
    return any(r == right and set(known) <= set(left) for known, r, _ in found)


def _sums(broken: DataFrame) -> dict[int, int]:
    return {r["rule"]: r["broken"] for r in broken.groupBy("rule").agg(F.sum("broken").alias("broken")).collect()}


def _chunks(batches: Iterator[pd.DataFrame], whole: str | None = None) -> Iterator[pd.DataFrame]:
    """Batches put together to ``CHUNK_ROWS`` or more. Where they are sorted by the
    column ``whole``, rows of one value stay in one chunk."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < CHUNK_ROWS:
            continue
        chunk, held, rows = pd.concat(held, ignore_index=True), [], 0
        if whole is not None:
            values = chunk[whole].to_numpy()
            cut = int((values != values[-1]).sum())  # the last value may go on in the next batch
            held, chunk = [chunk.iloc[cut:]], chunk.iloc[:cut]
        if len(chunk):
            yield chunk
    if held:
        yield pd.concat(held, ignore_index=True)


def _count_broken(rules: list[Rule], numbers: list[int] | None = None, whole: str | None = None):
    """For ``mapInPandas``: how many rows of each chunk must go for a rule to hold in it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches, whole):
            codes: dict[tuple[str, ...], np.ndarray] = {}

            def code(columns: tuple[str, ...], chunk=chunk, codes=codes) -> np.ndarray:
                """Numbers from 0 for the different values of some columns."""
                if columns not in codes:
                    *rest, last = columns
                    values = code((last,)) * len(chunk) + code(tuple(rest)) if rest else chunk[last].to_numpy()
                    codes[columns] = pd.factorize(values)[0]
                return codes[columns]

            broken = []
            for left, right in rules:
                determinant, pair = code(tuple(sorted(left))), code(tuple(sorted((*left, right))))
                times = np.bincount(pair)
                owner = np.empty(len(times), np.int64)
                owner[pair] = determinant
                kept = np.zeros(determinant.max() + 1, np.int64)
                np.maximum.at(kept, owner, times)
                broken.append(len(chunk) - kept.sum())
            yield pd.DataFrame({"rule": numbers if numbers is not None else range(len(rules)), "broken": broken})

    return count


def _frequent_values(hashed: DataFrame, rows: int) -> dict[str, dict[int, int]]:
    """Per column, values found in at least a share ``FREQUENT`` of the rows, and how
    often. Chunks report their own frequent values, so one that is missing here
    has less than twice that share."""

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches):
            for name in chunk.columns:
                times = chunk[name].value_counts()
                times = times[times >= FREQUENT * len(chunk)]
                yield pd.DataFrame({"name": name, "value": times.index, "times": times.to_numpy()})

    reported = hashed.mapInPandas(report, "name string, value long, times long").groupBy("name", "value").agg(F.sum("times").alias("times"))
    found: dict[str, dict[int, int]] = {name: {} for name in hashed.columns}
    for r in reported.where(F.col("times") >= FREQUENT * rows).collect():
        found[r["name"]][r["value"]] = r["times"]
    return found


def _broken_rows(hashed: DataFrame, rules: list[Rule], frequent: dict[str, dict[int, int]]) -> dict[int, int]:
    """Rows that break each rule, by its place in ``rules``.

    Rules are dealt to the column of their determinant whose values are least often
    frequent. Rows of one value of it come together in one task, which counts all its
    rules; rows of frequent values are counted by groups, combined before the shuffle.
    """
    dealt: dict[str, list[int]] = {}
    for i, (left, _) in enumerate(rules):
        dealt.setdefault(min(left, key=lambda c: sum(frequent[c].values())), []).append(i)
    parts = []
    for name, numbers in dealt.items():
        own = [rules[i] for i in numbers]
        used = [c for c in hashed.columns if any(c == right or c in left for left, right in own)]
        often: Column = F.col(name).isin(list(frequent[name]))
        parts.append(hashed.where(~often).select(*used).repartition(name).sortWithinPartitions(name)
                     .mapInPandas(_count_broken(own, numbers, name), _BROKEN))
        if frequent[name]:
            entries = [F.struct(F.lit(i).alias("rule"), F.xxhash64(*rules[i][0]).alias("left"), F.col(rules[i][1]).alias("right")) for i in numbers]
            parts.append(hashed.where(often).select(F.inline(F.array(*entries))).groupBy("rule", "left", "right").agg(F.count(F.lit(1)).alias("times"))
                         .groupBy("rule", "left").agg((F.sum("times") - F.max("times")).alias("broken")).select("rule", "broken"))
    return _sums(union_all(parts)) if parts else {}
