"""Stored versions of a keyed table, and what changed between two of them.

A version's rows fall into buckets by their keys, with one fingerprint per bucket.
Every file is sorted by bucket, so storing a version moves no rows between tasks and
a reader skips the parts of a file that hold other buckets. Two versions are compared
by fingerprint first, and only the buckets that differ are read and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.tables import read_table, write_table

#: Choose a power of two that leaves some million rows per bucket.
BUCKETS = 64


def store_version(table: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> None:
    """Store ``table`` (``key`` unique) as a version. Its fingerprints are written
    last, from the rows as stored, so a stopped run leaves no complete version."""
    if buckets < 1 or buckets & (buckets - 1):
        raise ValueError("the number of buckets must be a power of two")
    placed = table.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    write_table(placed.sortWithinPartitions("_bucket"), f"{path}/rows")
    # Hashing skips nulls, so where they are is hashed too.
    row = F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns])
    stored = _rows(table.sparkSession, path, table.schema).groupBy("_bucket").agg(F.bit_xor(row).alias("mark"), F.count(F.lit(1)).alias("n"))
    write_table(stored.withColumn("buckets", F.lit(buckets)).coalesce(1), f"{path}/fingerprints")


def _rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, f"{path}/rows", schema=T.StructType([*schema.fields, T.StructField("_bucket", T.IntegerType())]))


def changed_buckets(spark: SparkSession, before: str, after: str) -> tuple[int, list[int]]:
    """The common number of buckets, and those whose fingerprints differ."""
    marks = [read_table(spark, f"{p}/fingerprints", schema=T.StructType.fromDDL("_bucket int, mark long, n long, buckets int")) for p in (before, after)]
    common = min([r[0] for m in marks for r in m.agg(F.min("buckets")).collect() if r[0]], default=1)
    sides = [m.select((F.col("_bucket") % common).alias("bucket"), "mark", "n", F.lit(i).alias("side")) for i, m in enumerate(marks)]
    per_side = [F.struct(F.coalesce(F.bit_xor(F.when(F.col("side") == i, F.col("mark"))), F.lit(0)),
                         F.coalesce(F.sum(F.when(F.col("side") == i, F.col("n"))), F.lit(0))) for i in (0, 1)]
    found = sides[0].unionByName(sides[1]).groupBy("bucket").agg((per_side[0] != per_side[1]).alias("differs")).where("differs")
    return common, sorted(r["bucket"] for r in found.select("bucket").collect())  # at most one row per bucket


def version_changes(spark: SparkSession, before: str, after: str, schema: T.StructType, key: str) -> DataFrame:
    """Keys that were added, removed or changed from one stored version to another.

    Returns ``key, change`` and, for changed rows, ``changed_columns`` in the
    table's order. Null equals null. Equal versions give no rows.
    """
    common, differing = changed_buckets(spark, before, after)
    old, new = (_rows(spark, p, schema).where((F.col("_bucket") % common).isin(differing)).drop("_bucket").alias(name)
                for p, name in ((before, "old"), (after, "new")))
    others = [c for c in schema.fieldNames() if c != key]
    columns = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others])
    change = F.when(F.col(f"old.{key}").isNull(), "added").when(F.col(f"new.{key}").isNull(), "removed").when(columns != "", "changed")
    return old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full").select(
        F.coalesce(f"old.{key}", f"new.{key}").alias(key), change.alias("change"), F.when(change == "changed", columns).alias("changed_columns"),
    ).where("change is not null")
