"""Joins on a key that most rows share are split over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.operators.graph import _join_known
from podium.plans.cleaning import rejected_athlete_rows

# Thresholds so low that a small table counts as skewed.
LOW = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW}
    for key, value in LOW.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _split(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def _hot_rows(spark):
    """Three rows in four have the id 1."""
    key = F.when(F.col("id") % 4 > 0, 1).otherwise(F.col("id"))
    return spark.range(0, 60_000, 1, 6).select(key.alias("key"), F.sha1(F.col("id").cast("string")).alias("name"))


def test_rejected_rows_of_a_hot_id(spark, low_thresholds):
    raw = _hot_rows(spark).select(
        F.col("key").alias("athlete_id"), "name", *[F.lit("x").alias(c) for c in ("gender", "country_code", "country", "discipline")],
        F.lit(2000.0).alias("birth_year"))
    assert _split(rejected_athlete_rows(raw))


def test_records_that_share_a_hot_key(spark, low_thresholds):
    rows = _hot_rows(spark).checkpoint()
    assert _split(_join_known(rows, rows.groupBy("key").count(), "key"))
