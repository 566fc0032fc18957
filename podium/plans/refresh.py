"""Scheduled refresh of the games tables from numbered deliveries.

Deliveries lie in ``<deliveries>/<table>/delivery=<number>``. A refresh takes
those not taken before through three stored layers:

* ``raw``: every row taken, repeats included;
* ``cleaned``: coaches, teams and entries are cleaned row by row, so only new rows
  are. Athletes are merged with the rows preferred so far, one per id. Neither
  reads old deliveries again. The medal table, a row per country, is cleaned whole;
* ``published``: the curated tables without the rows that break a warehouse rule,
  which go to ``quarantined`` with the rules they break.

Tables that only grow get a folder per run. The others have two copies that runs
replace in turn, so readers keep the last complete one. A run counts once its list
of deliveries is written, which comes last: a stopped run leaves nothing that
readers see, and the next one writes over it. Only one refresh of a store may run
at a time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.arithmetic import GAMES_YEAR
from podium.operators.aggregate import row_counts, union_all
from podium.operators.quality import broken_rules
from podium.plans import cleaning
from podium.plans import model as star
from podium.plans.checks import constraint_rules
from podium.plans.pipeline import run_together
from podium.sources.schemas import CURATED_COLUMNS, RAW_SCHEMAS, curated_schema
from podium.sources.tables import read_or_empty, write_table

ROW_BY_ROW = {"coaches": cleaning.clean_coaches, "teams": cleaning.clean_teams, "entries_gender": cleaning.clean_entries_gender}
CLEANED = {**ROW_BY_ROW, "athletes": cleaning.clean_athletes, "medals": cleaning.clean_medals}
_TAKEN = "delivery long, run int"
_BROKEN = T.StructField("broken_rules", T.ArrayType(T.StringType()))


def _grows(layer: str, table: str) -> bool:
    return layer == "raw" or (layer == "cleaned" and table in ROW_BY_ROW)


def _schema(spark: SparkSession, layer: str, table: str) -> T.StructType:
    if layer in ("raw", "preferred"):
        return RAW_SCHEMAS[table]
    if layer == "cleaned":
        return CLEANED[table](spark.createDataFrame([], RAW_SCHEMAS[table])).schema
    return T.StructType([*curated_schema(table).fields, *([_BROKEN] if layer == "quarantined" else [])])


def _write(df: DataFrame, store: str, layer: str, table: str, run: int) -> None:
    write_table(df, f"{store}/{layer}/{table}/" + (f"run={run}" if _grows(layer, table) else f"copy={run % 2}"))


def last_run(spark: SparkSession, store: str) -> int:
    """Number of the last complete refresh; 0 before the first."""
    return read_or_empty(spark, f"{store}/taken", _TAKEN).agg(F.max("run")).first()[0] or 0


def read_layer(spark: SparkSession, store: str, layer: str, table: str, run: int | None = None) -> DataFrame:
    """A table of a layer as the last complete refresh left it."""
    run, schema = last_run(spark, store) if run is None else run, _schema(spark, layer, table)
    if not _grows(layer, table):
        return read_or_empty(spark, f"{store}/{layer}/{table}/copy={run % 2}", schema)
    rows = read_or_empty(spark, f"{store}/{layer}/{table}", T.StructType([*schema.fields, T.StructField("run", T.IntegerType())]))
    return rows.where(F.col("run") <= run).drop("run")


def _arrived(spark: SparkSession, deliveries: str, table: str) -> DataFrame:
    return read_or_empty(spark, f"{deliveries}/{table}", T.StructType([*RAW_SCHEMAS[table].fields, T.StructField("delivery", T.LongType())]))


def _publish(spark: SparkSession, store: str, run: int) -> None:
    """Build the curated tables from the cleaned layer and part them by the rules."""
    cleaned = {t: read_layer(spark, store, "cleaned", t, run) for t in ("athletes", "medals", "entries_gender")}
    curated = {
        "dim_country": star.dim_country(cleaned["athletes"]),
        "dim_discipline": star.dim_discipline(cleaned["athletes"]),
        "dim_athlete": star.dim_athlete(cleaned["athletes"]),
        "fact_medals": star.fact_medals(cleaned["medals"]),
        "fact_gender_participation": star.fact_gender_participation(cleaned["entries_gender"]),
        "fact_athlete_counts": star.fact_athlete_counts(cleaned["athletes"]),
    }
    writes = []
    for table, rows in curated.items():
        judged = rows.withColumn(_BROKEN.name, broken_rules(constraint_rules(table)))
        sound = F.size(_BROKEN.name) == 0
        writes.append(partial(_write, judged.where(sound).drop(_BROKEN.name), store, "published", table, run))
        writes.append(partial(_write, judged.where(~sound), store, "quarantined", table, run))
    run_together(writes)


def refresh(spark: SparkSession, deliveries: str, store: str, year: int = GAMES_YEAR) -> list[int]:
    """Take all new deliveries and bring every layer up to date.

    Returns the numbers taken. A delivery that arrives again under its number is
    passed over, and without a new one nothing is written. A delivery may lack
    tables. Deliveries must be complete when the refresh starts.
    """
    before = last_run(spark, store)
    run = before + 1
    # One number per delivery, however many rows it has.
    taken = read_or_empty(spark, f"{store}/taken", _TAKEN).select("delivery").distinct()
    numbers = union_all([_arrived(spark, deliveries, t).select("delivery").distinct() for t in RAW_SCHEMAS]).distinct()
    new = sorted(r["delivery"] for r in numbers.join(taken, "delivery", "left_anti").collect())
    if not new and before:
        return []
    run_together([
        partial(_write, _arrived(spark, deliveries, t).where(F.col("delivery").isin(new)), store, "raw", t, run) for t in RAW_SCHEMAS
    ])
    added = {t: read_or_empty(spark, f"{store}/raw/{t}/run={run}", RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}

    known = read_layer(spark, store, "preferred", "athletes", before)
    _write(cleaning.preferred_athletes(known.unionByName(added["athletes"])), store, "preferred", "athletes", run)
    preferred = read_layer(spark, store, "preferred", "athletes", run)
    run_together([
        partial(_write, cleaning.finish_athletes(preferred, year), store, "cleaned", "athletes", run),
        partial(_write, cleaning.clean_medals(read_layer(spark, store, "raw", "medals", run)), store, "cleaned", "medals", run),
        *[partial(_write, clean(added[t]), store, "cleaned", t, run) for t, clean in ROW_BY_ROW.items()],
    ])
    _publish(spark, store, run)
    write_table(spark.createDataFrame([(n,) for n in new or [None]], "delivery long").coalesce(1), f"{store}/taken/run={run}")
    return new


def layer_counts(spark: SparkSession, store: str) -> DataFrame:
    """``layer, table_name, row_count`` of all 22 tables of a store."""
    run = last_run(spark, store)
    tables = {"raw": RAW_SCHEMAS, "cleaned": RAW_SCHEMAS, "published": CURATED_COLUMNS, "quarantined": CURATED_COLUMNS}
    return union_all([
        row_counts({t: read_layer(spark, store, layer, t, run) for t in names}, layer) for layer, names in tables.items()
    ]).withColumnRenamed("stage", "layer")
