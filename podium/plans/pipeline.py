"""Batch jobs that write tables: curation, exports, loads and publishing.

Every job replaces its outputs, so a rerun after a failure gives the same
tables. Cleaned athletes feed four of the six curated tables; they are
written once as a table of their own, which also cuts the lineage, and the
curated tables are built from that stored copy.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.arithmetic import GAMES_YEAR
from podium.operators.aggregate import row_counts, union_all
from podium.plans import analytics, checks, dashboard
from podium.plans import model as star
from podium.plans.model import (
    CURATED_PARTITIONING, GamesModel, RawGames, load_model, model_from_curated, partition_text, read_curated,
)
from podium.sources.csv import export_csv, read_csv, wrong_headers
from podium.sources.schemas import CURATED_COLUMNS, RAW_SCHEMAS, curated_schema
from podium.sources.tables import DEFAULT_FORMAT, read_table, write_table


def run_together(writes: list[Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all.

    Each write is its own job; submitting them together lets the scheduler
    fill the cluster with the small ones instead of running them one by one.
    The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def curated_from_athletes(athletes: DataFrame, raw: RawGames) -> dict[str, DataFrame]:
    """The six curated tables from cleaned athletes and the raw small tables."""
    return {
        "dim_country": star.dim_country(athletes),
        "dim_discipline": star.dim_discipline(athletes),
        "dim_athlete": star.dim_athlete(athletes),
        "fact_medals": star.fact_medals(raw.medals),
        "fact_gender_participation": star.fact_gender_participation(raw.entries_gender),
        "fact_athlete_counts": star.fact_athlete_counts(athletes),
    }


def write_curated(df: DataFrame, table: str, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Write a curated table in its layout, replacing earlier output.

    Partitioned tables are rebalanced on the partition key before writing: the
    size of the data decides the number of tasks, a dominant key is split over
    several and small keys share one, so files stay few and even.
    """
    keys = CURATED_PARTITIONING.get(table, ())
    if keys:
        df = df.withColumns({k: partition_text(F.col(k)) for k in keys}).hint("rebalance", *keys)
    write_table(df, path, fmt, partition_by=keys)


def curate_games_model(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    fmt: str = DEFAULT_FORMAT,
    year: int = GAMES_YEAR,
    export: bool = True,
    run_time: datetime | None = None,
) -> DataFrame:
    """Read, clean, model, write and export; return row counts per stage.

    Writes ``<out>/clean_athletes``, the six curated tables as
    ``<out>/<table>`` and a CSV export with a header per table under
    ``<out>/csv/<table>``. Cleaned coaches and teams are counted, not
    written. Returns ``stage, table_name, row_count`` (14 rows); curated
    counts are taken from the tables as read back. ``export=False`` skips
    the CSV export when only the stored tables are needed. ``run_time`` (now,
    unless given; with a time zone) is stored beside the tables once they are
    complete, for ``data_refresh_date``.
    """
    started = run_time or datetime.now(timezone.utc)
    out = out_dir.rstrip("/")
    raw = RawGames.read(spark, raw_dir, year)
    write_table(raw.athletes, f"{out}/clean_athletes", fmt)
    athletes = read_table(spark, f"{out}/clean_athletes", fmt, schema=raw.athletes.schema)
    run_together([
        partial(write_curated, df, table, f"{out}/{table}", fmt)
        for table, df in curated_from_athletes(athletes, raw).items()
    ])
    stored = {t: read_curated(spark, f"{out}/{t}", t, fmt) for t in CURATED_COLUMNS}
    if export:
        run_together([partial(export_csv, df, f"{out}/csv/{table}") for table, df in stored.items()])
    write_table(spark.range(1).select(F.timestamp_seconds(F.lit(int(started.timestamp()))).alias("run_time")), f"{out}/curation_run", fmt)
    return union_all([
        row_counts({t: raw.table(t) for t in RAW_SCHEMAS}, "raw"),
        row_counts({"athletes": athletes, "coaches": raw.coaches, "teams": raw.teams}, "cleaned"),
        row_counts(stored, "curated"),
    ])


def data_refresh_date(spark: SparkSession, curated_dir: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The UTC date of the run that wrote the curated tables, one row.

    Days are counted from the stored instant, so the session's time zone does
    not matter.
    """
    run = read_table(spark, f"{curated_dir.rstrip('/')}/curation_run", fmt)
    days = F.floor(F.unix_seconds("run_time") / 86_400).cast("int")
    return run.select(F.date_from_unix_date(days).alias("refresh_date"))


def _count_parsed(df: DataFrame, name: str) -> int:
    """Rows of ``df``, counted while every field is parsed and thrown away, so a
    malformed row fails the count."""
    seen = Observation(f"parsed_{name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(seen.get["rows"])


def csv_export_roundtrip(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export each table as CSV and read it back with its declared schema.

    Rows written are counted while writing; rows read come from a strict
    read of the folder. Returns ``table_name, rows_written, rows_read``.
    """
    spark = next(iter(tables.values())).sparkSession
    out = out_dir.rstrip("/")
    seen = {table: Observation(f"export_{table}") for table in tables}
    run_together([
        partial(export_csv, df.observe(seen[table], F.count(F.lit(1)).alias("rows")), f"{out}/{table}")
        for table, df in tables.items()
    ])
    counts = [
        (table, int(seen[table].get["rows"]), _count_parsed(read_csv(spark, f"{out}/{table}", curated_schema(table)), table))
        for table in tables
    ]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint, rows_read bigint")


# Warehouse -----------------------------------------------------------------

def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the six typed tables if they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    for table, columns in CURATED_COLUMNS.items():
        ddl = ", ".join(c.ddl() for c in columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{table}'"
        )


def load_csv_into(
    spark: SparkSession,
    database: str,
    table: str,
    folder: str,
    overwrite: bool = False,
    source: DataFrame | None = None,
    keep_spaces: bool = False,
) -> tuple[str, int]:
    """Load one exported CSV folder into a warehouse table, or refuse it.

    Every file's header must name the declared columns in order, and the data
    as read back (and ``source``, the table it was exported from, when given)
    must satisfy every NOT NULL and length rule; otherwise nothing is loaded.
    Loading appends unless ``overwrite`` is set: then a loaded folder replaces
    the table's rows, and a refused one leaves it empty. Returns (status, rows
    loaded).
    """
    def refuse() -> tuple[str, int]:
        if overwrite:
            nothing = spark.createDataFrame([], curated_schema(table))
            nothing.write.insertInto(f"`{database}`.`{table}`", overwrite=True)
        return "refused", 0

    if wrong_headers(spark, folder, [c.name for c in CURATED_COLUMNS[table]]):
        return refuse()
    data = read_csv(spark, folder, curated_schema(table), strict=True, keep_spaces=keep_spaces)
    rules = checks.constraint_rules(table)
    reports = [checks.quality.check_constraints(data, table, rules)]
    if source is not None:
        # The CSV writer drops a row whose every value is NULL, so rules are
        # also checked on the table the export was made from.
        reports.append(checks.quality.check_constraints(source, table, rules))
    violations = union_all(reports).agg(F.sum("violations")).first()[0]
    if violations:
        return refuse()
    seen = Observation(f"load_{table}")
    data.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(f"`{database}`.`{table}`", overwrite=overwrite)
    return "loaded", int(seen.get["rows"])


def load_warehouse_tables(
    spark: SparkSession, curated_dir: str, database: str, location: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Create the six tables if absent and load each from its CSV export.

    ``curated_dir`` is the output of ``curate_games_model``: the stored
    tables and their CSV export under ``csv/``. Each table is loaded from
    empty (overwrite). Returns ``table_name, status, rows_loaded``.
    """
    create_tables(spark, database, location)
    root = curated_dir.rstrip("/")

    def load(table: str) -> tuple[str, int]:
        source = read_curated(spark, f"{root}/{table}", table, fmt)
        return load_csv_into(spark, database, table, f"{root}/csv/{table}", overwrite=True, source=source)

    # The six loads are independent, so their jobs run concurrently.
    with ThreadPoolExecutor(max_workers=len(CURATED_COLUMNS)) as pool:
        statuses = dict(zip(CURATED_COLUMNS, pool.map(load, CURATED_COLUMNS)))
    results = []
    for table in CURATED_COLUMNS:
        status, _ = statuses[table]
        loaded = spark.table(f"`{database}`.`{table}`").agg(F.count(F.lit(1)).alias("n"))
        results.append(loaded.select(
            F.lit(table).alias("table_name"), F.lit(status).alias("status"),
            F.when(F.lit(status) == "loaded", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        ))
    return union_all(results)


def split_valid_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows that meet every declared rule, and those that break one. Empty text
    becomes NULL first, as it does in a load."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    loaded = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}) if texts else df
    broken = F.lit(False)
    for column, rule, longest in checks.constraint_rules(table):
        value = F.col(column)
        broken |= value.isNull() if rule == "not_null" else F.coalesce(F.length(value) > longest, F.lit(False))
    return loaded.where(~broken), loaded.where(broken)


def load_valid_rows(
    spark: SparkSession, curated_dir: str, database: str, location: str, work_dir: str, fmt: str = DEFAULT_FORMAT
) -> dict[str, str]:
    """Load all rows that meet the warehouse's rules; return each table's status.

    The others go to ``<work_dir>/quarantine/<table>``, the exports that are
    loaded to ``<work_dir>/csv/<table>``.
    """
    create_tables(spark, database, location)

    def load(table: str) -> str:
        stored = read_curated(spark, f"{curated_dir.rstrip('/')}/{table}", table, fmt)
        valid, broken = split_valid_rows(stored, table)
        write_table(broken, f"{work_dir}/quarantine/{table}", fmt)
        export_csv(valid, f"{work_dir}/csv/{table}", keep_spaces=True)
        return load_csv_into(spark, database, table, f"{work_dir}/csv/{table}", overwrite=True, source=valid, keep_spaces=True)[0]

    with ThreadPoolExecutor(max_workers=len(CURATED_COLUMNS)) as pool:
        return dict(zip(CURATED_COLUMNS, pool.map(load, CURATED_COLUMNS)))


REPORTED_TABLES = ("dim_athlete", "fact_medals", "fact_gender_participation", "fact_athlete_counts")


def warehouse_reports(spark: SparkSession, database: str, status: dict[str, str]) -> DataFrame:
    """The six analytical reports over loaded tables, as ``report, label, value``.

    Raises an error when the load refused a table that a report reads.
    """
    refused = [t for t in REPORTED_TABLES if status[t] != "loaded"]
    if refused:
        raise ValueError(f"the warehouse refused {', '.join(refused)}, so its reports cannot run")
    m = load_model(spark, database=database)
    reports = {
        "top_countries_by_medals": (analytics.top_countries_by_medals(m.fact_medals), "country", "total_medals"),
        "female_pct_by_discipline": (analytics.female_pct_by_discipline(m.fact_gender_participation), "discipline", "female_pct"),
        "top_countries_by_athletes": (analytics.top_countries_by_athletes(m.fact_athlete_counts), "country", "total_athletes"),
        "discipline_popularity": (analytics.discipline_popularity(m.fact_athlete_counts), "discipline", "total_athletes"),
        "avg_age_by_discipline": (analytics.avg_age_by_discipline(m.dim_athlete), "discipline", "avg_age"),
        "medal_efficiency": (analytics.medal_efficiency(m.fact_medals, m.fact_athlete_counts), "country", "medals_per_athlete"),
    }
    return union_all([
        df.select(F.lit(name).alias("report"), F.col(label).alias("label"), F.col(value).cast("double").alias("value"))
        for name, (df, label, value) in reports.items()
    ])


# Dashboard publishing -------------------------------------------------------

def publish_dashboard_datasets(
    model: GamesModel, out_dir: str, fmt: str = DEFAULT_FORMAT, country: str = dashboard.DEFAULT_COUNTRY
) -> DataFrame:
    """Write every dashboard dataset as its own table; return rows written.

    ``model`` should come from stored curated tables (see
    ``curate_games_model``) so every dataset reads the same data.
    """
    out = out_dir.rstrip("/")
    spark = model.fact_medals.sparkSession
    datasets = dashboard.dashboard_datasets(model, country)
    run_together([partial(write_table, df, f"{out}/{name}", fmt) for name, df in datasets.items()])
    written = {name: read_table(spark, f"{out}/{name}", fmt, schema=df.schema) for name, df in datasets.items()}
    return row_counts(written, "published").select(F.col("table_name").alias("dataset_name"), "row_count")


def curated_model(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = DEFAULT_FORMAT) -> GamesModel:
    """Run the curation job and open its stored tables as a model."""
    curate_games_model(spark, raw_dir, out_dir, fmt, export=False)
    return model_from_curated(spark, out_dir, fmt)


# Physical layouts and ingest -----------------------------------------------------

def partitioned_athlete_table(dim_athlete: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write the athlete dimension partitioned by country code and read it back.

    NULL codes land in the default partition and read back as NULL, empty ones
    read back as empty; the declared schema keeps codes as text.
    """
    write_curated(dim_athlete, "dim_athlete", path, fmt)
    return read_curated(dim_athlete.sparkSession, path, "dim_athlete", fmt)


def ingest_raw_csv(spark: SparkSession, drop_dir: str, out_dir: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read raw CSV drops into typed tables, failing on a wrong header or value.

    ``<drop_dir>/<table>`` holds CSV files with a header row. Each table is
    read with its declared schema (every file's header is checked), written
    to ``<out_dir>/<table>`` and counted as read back.
    """
    out = out_dir.rstrip("/")
    for table, schema in RAW_SCHEMAS.items():
        typed = read_csv(spark, f"{drop_dir.rstrip('/')}/{table}", schema, strict=True, keep_spaces=True)
        write_table(typed, f"{out}/{table}", fmt)
    return union_all([
        read_table(spark, f"{out}/{t}", fmt, schema=RAW_SCHEMAS[t]).agg(F.count(F.lit(1)).alias("rows_read"))
        .select(F.lit(t).alias("table_name"), "rows_read")
        for t in RAW_SCHEMAS
    ])


def quarantine_rejected_athletes(rejected: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write rejected raw athlete rows to a quarantine table and read it back."""
    write_table(rejected, path, fmt)
    return read_table(rejected.sparkSession, path, fmt, schema=rejected.schema)
