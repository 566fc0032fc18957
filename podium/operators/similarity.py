"""Joining texts that are nearly equal.

Comparing every pair of texts is out of the question for large tables. Each text is
therefore indexed under a few of its q-grams, the ones that are rarest in both
tables. One edit changes at most q of a text's q-grams, so two texts within k edits
of each other share one of their first k * q + 1 grams in any common order. Texts
with fewer grams than that are also indexed as short. The edit distance then
decides, so no pair is missed and none is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def qgrams(text: Column, q: int) -> Column:
    """The distinct runs of ``q`` characters of a text with spaces around it."""
    padded = F.concat(F.lit(" " * (q - 1)), text, F.lit(" " * (q - 1)))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - q + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(q))))


def similar_pairs(left: DataFrame, right: DataFrame, max_edits: int, q: int = 2) -> DataFrame:
    """All pairs of different ``text`` values within ``max_edits`` characters inserted,
    deleted or replaced: ``left_text, right_text, edits``.

    Both tables have a column ``text``. Nulls match nothing; equal texts are a pair
    with 0 edits; repeats count once.
    """
    sides = [df.select("text").where("text is not null").distinct().withColumn("side", F.lit(i)) for i, df in enumerate((left, right))]
    grams = sides[0].unionByName(sides[1]).withColumn("grams", qgrams(F.col("text"), q))
    each = grams.select("side", "text", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    frequency = each.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("texts", "gram"))), 1, max_edits * q + 1)["gram"]
    short = F.when(F.first("n") <= max_edits * q, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    indexed = each.join(frequency, "gram").groupBy("side", "text").agg(F.concat(rarest, short).alias("keys"))
    met = [indexed.where(F.col("side") == i).select(F.col("text").alias(f"{name}_text"), F.explode("keys").alias("key"))
           for i, name in enumerate(("left", "right"))]
    edits = F.levenshtein("left_text", "right_text", max_edits)  # -1 beyond the limit
    return met[0].join(met[1], "key").select("left_text", "right_text").distinct().withColumn("edits", edits).where("edits >= 0")
