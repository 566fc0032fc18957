"""Medal standings of every edition, kept up to date while results stream in.

Spark keeps the ids of all results that won a medal, and the medal counts per
edition and country, in the stream's checkpoint: a repeated result is recognised
in any later batch, and a restart goes on where the last batch ended. Results
without a medal or a year are dropped before they reach that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.editions import medal_counts, medal_name, with_edition_rank
from podium.sources.schemas import EVENT_RESULTS
from podium.sources.tables import read_table, write_table
from podium.streaming.athletes import BATCH_BYTES

STANDINGS = "games_year int, country_code string, gold bigint, silver bigint, bronze bigint, total_medals bigint, medal_rank int"


def run_medal_standings(
    spark: SparkSession, source_dir: str, standings: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Process every results file available now, then stop.

    The whole standings table, a row per edition and country, is replaced after
    each batch, so a batch that runs again after a stop changes nothing.
    """
    def publish(counts: DataFrame, number: int) -> None:
        write_table(with_edition_rank(counts).coalesce(1), standings)

    results = spark.readStream.schema(EVENT_RESULTS).option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)
    winners = results.withColumn("medal", medal_name("medal")).where(F.col("medal").isNotNull() & F.col("games_year").isNotNull())
    counts = medal_counts(winners.dropDuplicates(["result_id"]), "games_year", "country_code")
    query = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def stream_medal_standings(spark: SparkSession, source_dir: str, work_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a folder of results and return the standings after its last batch."""
    run_medal_standings(spark, source_dir, f"{work_dir}/standings", f"{work_dir}/checkpoint", batch_bytes)
    return read_table(spark, f"{work_dir}/standings", schema=STANDINGS)
