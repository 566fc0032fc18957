"""Data-quality checks of raw and curated tables.

Each check reads its tables once and returns a small report; none of them
changes data. Large tables are aggregated before any join, so the reports
stay cheap at full scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators import quality
from podium.operators.aggregate import union_all
from podium.plans.model import GamesModel
from podium.sources.schemas import CURATED_COLUMNS, RAW_SCHEMAS


def check_totals(entries_gender: DataFrame, medals: DataFrame) -> DataFrame:
    """Stated totals against the sum of their parts in the raw entries and medals."""
    return union_all([
        quality.check_totals(entries_gender, ["female", "male"], "total", "entries_gender"),
        quality.check_totals(medals, ["gold", "silver", "bronze"], "total", "medals"),
    ])


def constraint_rules(table: str) -> list[tuple[str, str, int | None]]:
    """The NOT NULL and length rules the warehouse declares for a table."""
    rules: list[tuple[str, str, int | None]] = []
    for c in CURATED_COLUMNS[table]:
        if c.not_null:
            rules.append((c.name, "not_null", None))
        if c.max_length is not None:
            rules.append((c.name, "max_length", c.max_length))
    return rules


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared rule in the six curated tables (18 rows)."""
    return union_all([quality.check_constraints(tables[t], t, constraint_rules(t)) for t in CURATED_COLUMNS])


def curated_tables(model: GamesModel) -> dict[str, DataFrame]:
    return {
        "dim_country": model.dim_country,
        "dim_discipline": model.dim_discipline,
        "dim_athlete": model.dim_athlete,
        "fact_medals": model.fact_medals,
        "fact_gender_participation": model.fact_gender_participation,
        "fact_athlete_counts": model.fact_athlete_counts,
    }


def profile_raw_tables(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values and padded text of all raw columns.

    Tables are checked against their declared columns and types first.
    """
    return union_all([quality.profile_columns(raw[t].select(*RAW_SCHEMAS[t].fieldNames()), t) for t in RAW_SCHEMAS])


def _key_report(name: str, dim_keys: DataFrame, many_counts: DataFrame) -> DataFrame:
    """Duplicate keys on the one side and orphan rows on the many side.

    ``dim_keys`` holds the dimension's key column ``k`` (one row per
    dimension row); ``many_counts`` holds ``k, n``: the many side already
    counted per key, so no fact row is joined one by one.
    """
    duplicates = dim_keys.groupBy("k").count().agg(F.count_if(F.col("count") > 1).alias("duplicate_keys"))
    present = dim_keys.where(F.col("k").isNotNull()).select("k").distinct()
    orphans = many_counts.join(present, "k", "left_anti").agg(F.sum("n").alias("orphan_rows")).scalar()
    return duplicates.select(
        F.lit(name).alias("relationship"),
        F.col("duplicate_keys").cast("bigint"),
        F.coalesce(orphans, F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def check_relationships(model: GamesModel) -> DataFrame:
    """Test the three many-to-one relationships into the country dimension."""
    dim = model.dim_country
    by_name = dim.select(F.col("country").alias("k"))
    by_code = dim.select(F.col("country_code").alias("k"))
    medals = model.fact_medals.groupBy(F.col("country").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    counts = model.fact_athlete_counts.groupBy(F.col("country_code").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    athletes = model.dim_athlete.groupBy(F.col("country_code").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return union_all([
        _key_report("fact_medals.country", by_name, medals),
        _key_report("fact_athlete_counts.country_code", by_code, counts),
        _key_report("dim_athlete.country_code", by_code, athletes),
    ])


def country_name_variants(athletes: DataFrame) -> DataFrame:
    """Codes whose cleaned athletes carry several names, with each name's count."""
    pairs = athletes.groupBy("country_code", "country").agg(F.count(F.lit(1)).alias("athletes"))
    # Pairs are already one row per spelling, so this window sees few rows per code.
    with_spellings = pairs.withColumn("_spellings", F.count(F.lit(1)).over(Window.partitionBy("country_code")))
    return with_spellings.where(F.col("_spellings") > 1).select("country_code", "country", "athletes")


# Ages outside this range at the games point to a mistyped birth year.
PLAUSIBLE_AGE = (10, 80)


def implausible_ages(dim_athlete: DataFrame, youngest: int = PLAUSIBLE_AGE[0], oldest: int = PLAUSIBLE_AGE[1]) -> DataFrame:
    """Per discipline: athletes, and those younger or older than plausible.

    Cleaning keeps outlying birth years (they are data, not blanks); this
    report shows where they sit so they can be fixed at the source.
    """
    age = F.col("age_at_games")
    return dim_athlete.groupBy("discipline").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.count_if(age < youngest).alias("too_young"),
        F.count_if(age > oldest).alias("too_old"),
    )
