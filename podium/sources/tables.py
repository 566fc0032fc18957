"""Columnar table sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = ()) -> None:
    """Write one table per folder, replacing earlier output.

    ``fmt`` is any installed data source ("parquet", "orc", or "delta" when
    its package is on the classpath).
    """
    # Static: old partitions go too, whatever the session's own mode is.
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by ``write_table``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet folder with its declared schema; no rows if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
