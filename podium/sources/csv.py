"""CSV reading with declared schemas and CSV export.

Quoting follows RFC 4180 (a quote inside a field is doubled), so values
holding commas or quotes come back as whole fields.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def wrong_headers(spark: SparkSession, path: str, names: list[str]) -> list[list[str]]:
    """Headers under ``path`` that differ from ``names`` in any letter or in
    order; every file's first line is compared."""
    lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).select("header").distinct()
    found = [next(csv.reader([r["header"]]), []) for r in headers.collect()]
    return [h for h in found if h != names]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    strict: bool = True,
    keep_spaces: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that have a header row.

    With a schema the header of every file must name its columns in order
    (a mismatch raises), and with ``strict`` a value that does not parse as
    its type fails the job instead of turning into NULL. Without a schema the
    types are inferred, which costs an extra pass over the data. Empty
    fields read as NULL. A quoted value may hold line breaks, for which each file
    is read by one task; without ``multi_line`` large files are split over tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if keep_spaces:
        reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    wrong = wrong_headers(spark, path, schema.fieldNames())
    if wrong:
        raise ValueError(f"{path}: the header {wrong[0]} is not {schema.fieldNames()}")
    reader = reader.schema(schema).option("enforceSchema", "false").option("multiLine", str(multi_line).lower())
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


#: Rows per exported file; a file is read back by one task.
EXPORT_FILE_ROWS = 1_000_000


def export_csv(df: DataFrame, path: str, single_file: bool = False, keep_spaces: bool = False) -> None:
    """Write a table as CSV with a header, replacing the folder's content.

    ``single_file`` funnels the last stage through one task; use it only for
    small tables that a person downloads.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**_CSV_OPTIONS)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", EXPORT_FILE_ROWS)
    if keep_spaces:
        writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    writer.csv(path)
