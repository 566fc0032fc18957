"""Loading CSV files that hold malformed records.

Files are read and parsed once. Every record goes to one table, split by how its
parsing went, so the good ones are ready for use and the others keep their file and
raw text for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.csv import _CSV_OPTIONS
from podium.sources.tables import write_table

#: A record loads, has a value that is not of its type, or has too few or too many fields.
LOADED, BAD_VALUES, BAD_FIELDS = "loaded", "bad_values", "bad_fields"
_KEPT = T.StructType([T.StructField("raw_record", T.StringType()), T.StructField("file", T.StringType())])
_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def load_csv_records(spark: SparkSession, folder: str, schema: T.StructType, table: str, multi_line: bool = False) -> None:
    """Store all records of a folder's CSV files under ``table``, replacing it.

    Each file has a header, which must name the declared columns; another header
    fails the load, because none of the file's values could be trusted. A file is
    read by several tasks unless ``multi_line`` says that values hold line breaks.
    """
    options = _CSV_OPTIONS | _SPACES
    reader = spark.read.options(**options).option("mode", "PERMISSIVE").option("enforceSchema", "false") \
        .option("multiLine", str(multi_line).lower()).option("columnNameOfCorruptRecord", "raw_record")
    records = reader.schema(T.StructType([*schema.fields, _KEPT["raw_record"]])).csv(folder).withColumn("file", F.col("_metadata.file_path"))
    # As text every value is fine, so only a wrong number of fields is left to complain of.
    texts = ", ".join([f"`{c}` string" for c in schema.fieldNames()] + ["_wrong string"])
    as_text = F.from_csv("raw_record", F.lit(texts), {k: v for k, v in options.items() if k != "header"} | {"columnNameOfCorruptRecord": "_wrong"})
    outcome = F.when(F.col("raw_record").isNull(), LOADED).when(as_text["_wrong"].isNull(), BAD_VALUES).otherwise(BAD_FIELDS)
    kept = F.when(F.col("raw_record").isNotNull(), F.col("file"))
    write_table(records.withColumn("file", kept).withColumn("outcome", outcome), table, partition_by=["outcome"])


def _stored(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, *_KEPT.fields, T.StructField("outcome", T.StringType())])).parquet(table)


def good_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The typed rows that loaded."""
    return _stored(spark, table, schema).where(F.col("outcome") == LOADED).select(*schema.fieldNames())


def quarantined_records(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The records that did not load: ``outcome, file, raw_record``."""
    return _stored(spark, table, schema).where(F.col("outcome") != LOADED).select("outcome", "file", "raw_record")


def load_report(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """One row: ``rows_read, rows_loaded, bad_values, bad_fields``."""
    counts = [F.count_if(F.col("outcome") == o).alias(n) for o, n in ((LOADED, "rows_loaded"), (BAD_VALUES, "bad_values"), (BAD_FIELDS, "bad_fields"))]
    return _stored(spark, table, schema).agg(F.count(F.lit(1)).alias("rows_read"), *counts)
