"""Readers for the raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from podium.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check a raw table against its declared schema and select its columns.

    Extra columns are ignored; a missing column or a different type fails.
    """
    declared = INPUT_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}.{field.name}: expected {field.dataType.simpleString()}, "
                f"found {actual[field.name].simpleString()}"
            )
    return df.select(*declared.fieldNames())


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw Parquet table ``<folder>/<table>.parquet`` and check it.

    A table folder without data files (an empty export) reads as an empty
    table with the declared schema.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)
    return conform(df, table)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read and check all five raw tables of a folder."""
    return {t: read_raw(spark, folder, t) for t in RAW_SCHEMAS}
