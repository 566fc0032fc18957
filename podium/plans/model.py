"""The star schema: three dimensions, three facts and the country lookup.

Every table is a lazy DataFrame over the cleaned raw tables, so a query that
uses several of them is planned as one job and Spark reuses the shared
shuffles (the athlete dedupe runs once per query).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.arithmetic import GAMES_YEAR
from podium.functions.text import UNKNOWN_COUNTRY
from podium.operators.dedupe import distinct_rows
from podium.plans import cleaning
from podium.session import checkpoint_dir
from podium.sources.raw import read_raw
from podium.sources.schemas import CURATED_COLUMNS, RAW_SCHEMAS, curated_schema
from podium.sources.tables import DEFAULT_FORMAT, read_table

# Names that say nothing about a country: the fill-in for a missing name
# and the empty name an all-space value trims to.
PLACEHOLDER_COUNTRIES = (UNKNOWN_COUNTRY, "")


def dim_country(athletes: DataFrame) -> DataFrame:
    """Every distinct (country_code, country) pair of cleaned athletes."""
    return distinct_rows(athletes, ["country_code", "country"])


def dim_discipline(athletes: DataFrame) -> DataFrame:
    """Every distinct discipline of cleaned athletes, as discipline_name."""
    return athletes.select(F.col("discipline").alias("discipline_name")).distinct()


def dim_athlete(athletes: DataFrame) -> DataFrame:
    """Cleaned athletes without the country name."""
    return athletes.select(*(c.name for c in CURATED_COLUMNS["dim_athlete"]))


def fact_medals(medals: DataFrame) -> DataFrame:
    """Medal counts with the recomputed total and gold-first rank."""
    return medals.select(
        "country_code", "country", "gold", "silver", "bronze",
        F.col("total_validated").alias("total_medals"),
        F.col("rank_recomputed").alias("medal_rank"),
    )


def fact_gender_participation(entries: DataFrame) -> DataFrame:
    """Male and female entries per discipline with the recomputed total."""
    return entries.select(
        "discipline", "male", "female", F.col("total_validated").alias("total_participants")
    )


def fact_athlete_counts(athletes: DataFrame) -> DataFrame:
    """Cleaned athletes per (country_code, country, discipline)."""
    return athletes.groupBy("country_code", "country", "discipline").agg(
        F.count("athlete_id").cast("int").alias("athlete_count")
    )


def preferred_country_names(pair_counts: DataFrame, count_col: str) -> DataFrame:
    """Pick one name per code from athlete counts per (code, name)."""
    usable = ~F.col("country").isin(*PLACEHOLDER_COUNTRIES)
    best = F.min(F.when(usable, F.struct((-F.col(count_col)).alias("neg_n"), F.col("country").alias("name"))))
    return pair_counts.groupBy("country_code").agg(best.alias("_best")).select(
        "country_code", F.coalesce(F.col("_best.name"), F.lit(UNKNOWN_COUNTRY)).alias("country")
    )


def country_lookup(athletes: DataFrame) -> DataFrame:
    """One row per country code (a NULL code is one row) with one name.

    The name is the one most of the code's athletes carry, ignoring
    'Unknown' and ''; ties go to the smallest name; 'Unknown' when the code
    has no other name. Counting pairs first keeps the work map-side even
    when one code holds a large share of all athletes.
    """
    pairs = athletes.groupBy("country_code", "country").agg(F.count(F.lit(1)).alias("_n"))
    return preferred_country_names(pairs, "_n")


MODEL_TABLES = (
    "dim_athlete", "dim_country", "dim_discipline", "fact_medals",
    "fact_gender_participation", "fact_athlete_counts", "country_lookup",
)


class GamesModel:
    """The curated tables plus the country lookup the relationships need.

    Each table is given as a DataFrame or as a function that builds one; a
    table is built the first time it is used, so a query pays only for the
    tables it touches. Selections return a new model (see ``measures``).
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        unknown = set(tables) - set(MODEL_TABLES)
        if unknown or len(tables) != len(MODEL_TABLES):
            raise ValueError(f"a model needs exactly the tables {MODEL_TABLES}")
        self._sources = dict(tables)
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in MODEL_TABLES:
            raise AttributeError(name)
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source() if callable(source) else source
        return self._built[name]

    def with_tables(self, **tables: DataFrame) -> GamesModel:
        """A model with some tables replaced; the others stay shared and lazy."""
        merged = {name: self._built.get(name, self._sources[name]) for name in MODEL_TABLES}
        merged.update(tables)
        return GamesModel(**merged)


class RawGames:
    """The five raw tables and the cleaned forms derived from them.

    Raw tables are opened on first use, so a query reads only its inputs.
    """

    def __init__(
        self,
        tables: dict[str, DataFrame] | None = None,
        year: int = GAMES_YEAR,
        spark: SparkSession | None = None,
        folder: str | None = None,
    ) -> None:
        self._tables = dict(tables or {})
        self.year = year
        self._spark = spark
        self._folder = folder

    @classmethod
    def read(cls, spark: SparkSession, folder: str, year: int = GAMES_YEAR) -> RawGames:
        return cls(year=year, spark=spark, folder=folder)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._spark is None:
                raise KeyError(name)
            self._tables[name] = read_raw(self._spark, self._folder, name)
        return self._tables[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_SCHEMAS}

    @cached_property
    def athletes(self) -> DataFrame:
        return cleaning.clean_athletes(self.table("athletes"), self.year)

    @cached_property
    def coaches(self) -> DataFrame:
        return cleaning.clean_coaches(self.table("coaches"))

    @cached_property
    def teams(self) -> DataFrame:
        return cleaning.clean_teams(self.table("teams"))

    @cached_property
    def entries_gender(self) -> DataFrame:
        return cleaning.clean_entries_gender(self.table("entries_gender"))

    @cached_property
    def medals(self) -> DataFrame:
        return cleaning.clean_medals(self.table("medals"))

    def stage_athletes(self) -> RawGames:
        """Materialise cleaned athletes once, for jobs that run several actions.

        The rows go to the shared checkpoint folder, which also cuts their
        lineage: later actions read them instead of repeating the dedupe.
        """
        checkpoint_dir(self.athletes.sparkSession)
        self.__dict__["athletes"] = self.athletes.checkpoint(eager=True)
        self.__dict__.pop("model", None)
        return self

    @cached_property
    def model(self) -> GamesModel:
        return GamesModel(
            dim_athlete=lambda: dim_athlete(self.athletes),
            dim_country=lambda: dim_country(self.athletes),
            dim_discipline=lambda: dim_discipline(self.athletes),
            fact_medals=lambda: fact_medals(self.medals),
            fact_gender_participation=lambda: fact_gender_participation(self.entries_gender),
            fact_athlete_counts=lambda: fact_athlete_counts(self.athletes),
            country_lookup=lambda: country_lookup(self.athletes),
        )


# Physical layout of the stored curated tables: the athlete dimension is
# partitioned by country code, so a country selection reads one partition.
CURATED_PARTITIONING = {"dim_athlete": ("country_code",)}


def partition_text(value: Column) -> Column:
    """Text as stored in a partition folder's name. An empty text would come
    back as NULL, so it is stored as ``%``, and a text that starts with ``%``
    gets another one before it."""
    return F.when((value == "") | value.startswith("%"), F.concat(F.lit("%"), value)).otherwise(value)


def read_curated(spark: SparkSession, path: str, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a stored curated table (``table`` names its kind) with its
    declared columns, in order."""
    schema = curated_schema(table)
    stored = read_table(spark, path, fmt, schema=schema).select(*schema.fieldNames())
    for key in CURATED_PARTITIONING.get(table, ()):
        stored = stored.withColumn(key, F.when(F.col(key).startswith("%"), F.substring(key, 2, 2**31 - 1)).otherwise(F.col(key)))
    return stored


def model_from_curated(spark: SparkSession, folder: str, fmt: str = DEFAULT_FORMAT) -> GamesModel:
    """Open the six curated tables written by the curation job.

    The country lookup is rebuilt from ``fact_athlete_counts``, whose counts
    per (code, name) give the same preferred name as the athletes do.
    """
    t = {name: read_curated(spark, f"{folder.rstrip('/')}/{name}", name, fmt) for name in CURATED_COLUMNS}
    counts = t["fact_athlete_counts"]
    pairs = counts.groupBy("country_code", "country").agg(F.sum("athlete_count").alias("_n"))
    lookup = preferred_country_names(pairs, "_n")
    return GamesModel(
        dim_athlete=t["dim_athlete"],
        dim_country=t["dim_country"],
        dim_discipline=t["dim_discipline"],
        fact_medals=t["fact_medals"],
        fact_gender_participation=t["fact_gender_participation"],
        fact_athlete_counts=counts,
        country_lookup=lookup,
    )


def load_model(
    spark: SparkSession, folder: str | None = None, database: str | None = None, fmt: str = DEFAULT_FORMAT
) -> GamesModel:
    """Open the reporting tables from a curated folder or a catalog database."""
    if (folder is None) == (database is None):
        raise ValueError("give exactly one of folder or database")
    if folder is not None:
        return model_from_curated(spark, folder, fmt)
    t = {name: spark.table(f"`{database}`.`{name}`") for name in CURATED_COLUMNS}
    pairs = t["fact_athlete_counts"].groupBy("country_code", "country").agg(F.sum("athlete_count").alias("_n"))
    return GamesModel(country_lookup=preferred_country_names(pairs, "_n"), **t)
