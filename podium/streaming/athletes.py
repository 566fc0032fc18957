"""Streaming ingest of athlete registrations.

Raw registration files are read as a stream with the declared schema. Every
micro-batch is added to the stored target under the stream's own id and the
batch's number; a batch replayed after a restart replaces what it wrote before.
Streams with different checkpoints, and batch loads, share a target without
touching each other's rows. The counts per (code, country, discipline) are
published after each micro-batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from podium.plans import incremental
from podium.session import checkpoint_dir
from podium.sources.schemas import RAW_SCHEMAS


#: Input of one micro-batch.
BATCH_BYTES = 10 << 30


def athlete_stream(spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw athlete Parquet files of a folder, as a stream of batches of about
    ``batch_bytes``."""
    return spark.readStream.schema(RAW_SCHEMAS["athletes"]).option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a checkpoint; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def run_athlete_ingest(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    counts: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Process every file available now, then stop.

    Upserts the target by athlete id and, when ``counts`` is given, publishes
    the athlete counts after each batch. Calling it again later picks up new
    files only; a run stopped part-way resumes from its checkpoint.
    """
    checkpoint_dir(spark)

    def upsert(batch: DataFrame, number: int) -> None:
        source = stream_id(spark, checkpoint)
        incremental.merge_batch(spark, target, batch, source, number)
        if counts is not None:
            incremental.update_counts(spark, target, counts, source, number)

    query = (
        athlete_stream(spark, source_dir, batch_bytes)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_athlete_ingest(spark: SparkSession, source_dir: str, work_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the folder into the athlete target, then store its dimension, one row
    per id, and return that."""
    target = f"{work_dir}/target"
    run_athlete_ingest(spark, source_dir, target, f"{work_dir}/checkpoint", batch_bytes=batch_bytes)
    return incremental.publish_dimension(spark, target, f"{work_dir}/dim_athlete")


def stream_athlete_counts(spark: SparkSession, source_dir: str, work_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the folder and return the athlete counts kept along the way."""
    target, counts = f"{work_dir}/target", f"{work_dir}/counts"
    run_athlete_ingest(spark, source_dir, target, f"{work_dir}/checkpoint", counts=counts, batch_bytes=batch_bytes)
    return incremental.current_counts(spark, counts)
