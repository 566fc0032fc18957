"""Incremental upsert of raw athlete batches into a stored target.

A store is a folder of batches, ``source=<name>/batch=<number>``. Each batch
holds, per athlete id, the raw row that cleaning prefers among its own; reading
the store prefers again over all batches. Preferring a row is a ``min``, which is
associative, commutative and idempotent, so batches may come split any way, in
any order and more than once. Adding a batch never reads or rewrites another one,
and running it again replaces only its own folder.

After a run, ``publish_dimension`` stores the athlete dimension of all batches, one
row per id, which reports then read as it is. ``compact_store`` copies a store with
one row per id, once a store has grown many copies of the same ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.arithmetic import GAMES_YEAR
from podium.plans.cleaning import ATHLETE_COLUMNS, finish_athletes, preferred_athletes
from podium.plans.model import dim_athlete, read_curated
from podium.plans.pipeline import write_curated
from podium.sources.schemas import RAW_SCHEMAS
from podium.sources.tables import read_or_empty, write_table

TRIPLE = ("country_code", "country", "discipline")
_COUNTS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in TRIPLE], T.StructField("athlete_count", T.LongType()),
])


def read_batches(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All rows of a store with their ``source`` and ``batch``; none if it is new."""
    whole = T.StructType([*schema.fields, T.StructField("source", T.StringType()), T.StructField("batch", T.LongType())])
    return read_or_empty(spark, store, whole)


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, source: str, number: int) -> None:
    """Add one raw batch; the same source and number replace what they wrote before."""
    write_table(preferred_athletes(batch.select(*ATHLETE_COLUMNS)), f"{target}/source={source}/batch={number}")


def merge_batches(spark: SparkSession, target: str, batches: list[DataFrame], source: str | None = None) -> None:
    """Add batches one after another. Without a ``source`` name they get one of
    their own, so they never replace another run's batches."""
    source = source or f"run-{uuid.uuid4().hex}"
    for number, batch in enumerate(batches):
        merge_batch(spark, target, batch, source, number)


def current_raw_target(spark: SparkSession, target: str) -> DataFrame:
    """The preferred raw row per id over all batches."""
    return preferred_athletes(read_batches(spark, target, RAW_SCHEMAS["athletes"]).select(*ATHLETE_COLUMNS))


def compact_store(spark: SparkSession, target: str, new_target: str) -> None:
    """Copy a store into a new one that holds one row per id."""
    merge_batch(spark, new_target, current_raw_target(spark, target), "compacted", 0)


def target_dim_athlete(spark: SparkSession, target: str, year: int = GAMES_YEAR) -> DataFrame:
    """The athlete dimension of everything merged so far."""
    return dim_athlete(finish_athletes(current_raw_target(spark, target), year))


def publish_dimension(spark: SparkSession, target: str, dimension: str, year: int = GAMES_YEAR) -> DataFrame:
    """Replace the stored athlete dimension with that of everything merged so far
    and return it as stored."""
    write_curated(target_dim_athlete(spark, target, year), "dim_athlete", dimension)
    return read_curated(spark, dimension, "dim_athlete")


def update_counts(spark: SparkSession, target: str, counts: str, source: str, number: int) -> None:
    """Publish how one merged batch changed the counts of cleaned athletes.

    Only ids of the batch can change: their preferred row over all other batches
    is taken out of its count, and their row with this batch put in. The changes
    are stored like a batch, so a rerun replaces them. The first batch of a new
    counts store publishes the counts of the whole target instead.
    """
    own = (F.col("source") == source) & (F.col("batch") == number)
    rows = read_batches(spark, target, RAW_SCHEMAS["athletes"])
    if read_batches(spark, counts, _COUNTS).where(~own).isEmpty():
        changes = finish_athletes(preferred_athletes(rows.select(*ATHLETE_COLUMNS))).select(*TRIPLE, F.lit(1).alias("n"))
    else:
        ids = rows.where(own).select("athlete_id")
        touched = rows.join(ids, "athlete_id", "left_semi")
        before = preferred_athletes(touched.where(~own).select(*ATHLETE_COLUMNS))
        after = preferred_athletes(touched.select(*ATHLETE_COLUMNS))
        changes = finish_athletes(before).select(*TRIPLE, F.lit(-1).alias("n")) \
            .unionByName(finish_athletes(after).select(*TRIPLE, F.lit(1).alias("n")))
    summed = changes.groupBy(*TRIPLE).agg(F.sum("n").alias("athlete_count")).where("athlete_count != 0")
    write_table(summed, f"{counts}/source={source}/batch={number}")


def current_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Published athlete counts per country code, country and discipline."""
    summed = read_batches(spark, counts, _COUNTS).groupBy(*TRIPLE).agg(F.sum("athlete_count").cast("int").alias("athlete_count"))
    return summed.where("athlete_count != 0")
