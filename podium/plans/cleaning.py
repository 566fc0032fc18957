"""Cleaning of the five raw tables.

Athletes are deduplicated by id before anything else: per id the row that
comes first by birth year, raw country, name, gender, country code and
discipline (ascending, NULLs last) survives, and only then is it dropped if
it has no birth year. The other tables keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.arithmetic import GAMES_YEAR, age_at_year, row_total
from podium.functions.text import (
    UNKNOWN_COUNTRY,
    UNSPECIFIED_EVENT,
    fill_null,
    normalize_name,
    trim_or_default,
    trim_text,
)
from podium.operators.aggregate import drop_null_rows, union_all
from podium.operators.dedupe import dedupe_by_key, preference_struct
from podium.operators.ranking import rank_lexicographic
from podium.session import checkpoint_dir

ATHLETE_KEY = "athlete_id"
# Which copy of a repeated athlete id survives: first by these, ascending,
# NULLs last. Exact copies are interchangeable.
ATHLETE_PREFERENCE = ("birth_year", "country", "name", "gender", "country_code", "discipline")
ATHLETE_COLUMNS = ("athlete_id", "name", "gender", "country_code", "country", "discipline", "birth_year")


def preferred_athletes(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """One raw row per athlete id: the preferred copy, values untouched."""
    return dedupe_by_key(raw.select(*ATHLETE_COLUMNS), [ATHLETE_KEY], ATHLETE_PREFERENCE, count_as)


def finish_athletes(kept: DataFrame, year: int = GAMES_YEAR) -> DataFrame:
    """Clean preferred raw rows: drop missing birth years, repair text, add age."""
    birth_year = F.col("birth_year").cast("int")
    return drop_null_rows(kept, "birth_year").select(
        "athlete_id",
        normalize_name("name").alias("name"),
        "gender",
        "country_code",
        trim_or_default("country", UNKNOWN_COUNTRY).alias("country"),
        "discipline",
        birth_year.alias("birth_year"),
        age_at_year(birth_year, year).cast("int").alias("age_at_games"),
    )


def clean_athletes(raw: DataFrame, year: int = GAMES_YEAR) -> DataFrame:
    """Deduplicate by id, repair name and country, drop missing birth years
    and derive the age at the games."""
    return finish_athletes(preferred_athletes(raw), year)


def clean_coaches(raw: DataFrame) -> DataFrame:
    """Fill a missing event with 'Unspecified' and normalise names; every row stays."""
    return raw.select(
        "coach_id",
        normalize_name("name").alias("name"),
        "country_code",
        "country",
        "discipline",
        fill_null("event", UNSPECIFIED_EVENT).alias("event"),
    )


def clean_teams(raw: DataFrame) -> DataFrame:
    """Trim outer spaces of team names; every row stays."""
    return raw.select(
        "team_id",
        trim_text("team_name").alias("team_name"),
        "discipline",
        "country_code",
        "country",
        "num_athletes",
    )


def clean_entries_gender(raw: DataFrame) -> DataFrame:
    """Add total_validated = male + female beside the stated total."""
    return raw.select(
        "discipline", "female", "male", "total",
        row_total("male", "female").cast("int").alias("total_validated"),
    )


def clean_medals(raw: DataFrame) -> DataFrame:
    """Add the recomputed total and the gold-first rank beside the stated ones.

    rank_recomputed numbers every row 1..n by gold, silver and bronze
    descending (NULLs last), then country code and name.
    """
    with_total = raw.select(
        "country_code", "country", "gold", "silver", "bronze", "total", "rank",
        row_total("gold", "silver", "bronze").cast("int").alias("total_validated"),
    )
    # One row per country: the table's size is bounded by the number of
    # countries at any scale, so the rank is one window over the whole table.
    return rank_lexicographic(
        with_total, ["gold", "silver", "bronze"], ["country_code", "country"], "rank_recomputed", bounded=True
    )


def rejected_athlete_rows(raw: DataFrame) -> DataFrame:
    """Every raw athlete row that cleaning removes, with the reason.

    Per id the preferred row is kept; each other row with that id is a
    'duplicate_id' (an exact copy counts as often as it was repeated), and a
    kept row without birth year is a 'missing_birth_year'.

    Raw rows get a tag once (checkpointed, so it never changes); the kept
    tag per id is the preference ``min`` with the tag as last tiebreak, an
    aggregate that combines map-side and is checkpointed too. Rows are then
    labelled through a join of the two on the id: both sides come straight from
    a shuffle, so adaptive execution splits an id with very many copies.
    """
    checkpoint_dir(raw.sparkSession)
    tagged = raw.select(*ATHLETE_COLUMNS).withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    kept = tagged.groupBy(ATHLETE_KEY).agg(
        F.min(preference_struct([*ATHLETE_PREFERENCE, "_tag"])).getField("v__tag").alias("_kept_tag")
    )
    labelled = tagged.join(kept.checkpoint(), ATHLETE_KEY)
    reason = (
        F.when(F.col("_tag") != F.col("_kept_tag"), F.lit("duplicate_id"))
        .when(F.col("birth_year").isNull(), F.lit("missing_birth_year"))
    )
    return labelled.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*ATHLETE_COLUMNS, "reason")


def _rule_rows(table: str, one_row: DataFrame, rules: list) -> DataFrame:
    """Turn one row of named counts into (table_name, rule, rows) rows."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.coalesce(value, F.lit(0)).cast("bigint").alias("rows"))
        for rule, value in rules
    ])).alias("r")
    return one_row.select(stacked).select(F.lit(table).alias("table_name"), "r.rule", "r.rows")


def cleaning_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """What each cleaning rule did, per raw table: 13 (table_name, rule, rows).

    Athlete figures come from one aggregation over the per-id survivors,
    which also carry how many raw rows each id had.
    """
    kept = preferred_athletes(raw["athletes"], count_as="_copies")
    has_year = F.col("birth_year").isNotNull()
    athletes = kept.agg(
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("ids"),
        F.count_if(~has_year).alias("missing_birth_year_dropped"),
        F.count_if(has_year & F.col("country").isNull()).alias("country_filled_unknown"),
        F.count_if(has_year).alias("clean_rows"),
    )
    athlete_rows = _rule_rows("athletes", athletes, [
        ("raw_rows", F.col("raw_rows")),
        ("duplicate_rows_removed", F.col("raw_rows") - F.col("ids")),
        ("missing_birth_year_dropped", F.col("missing_birth_year_dropped")),
        ("country_filled_unknown", F.col("country_filled_unknown")),
        ("clean_rows", F.col("clean_rows")),
    ])
    coach_counts = raw["coaches"].agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event").isNull()).alias("filled")
    )
    coaches = _rule_rows("coaches", coach_counts, [
        ("raw_rows", F.col("n")), ("event_filled_unspecified", F.col("filled")), ("clean_rows", F.col("n")),
    ])
    parts = [athlete_rows, coaches]
    for table in ("teams", "entries_gender", "medals"):
        n = raw[table].agg(F.count(F.lit(1)).alias("n"))
        parts.append(_rule_rows(table, n, [("raw_rows", F.col("n")), ("clean_rows", F.col("n"))]))
    return union_all(parts)
