"""Cross-source views: coaches, teams and entries against the athlete roster.

The sources are drawn independently, so differences are expected and
reported, never corrected. Every source is aggregated to its reporting grain
first; only those small aggregates are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import folded


def outer_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join where NULL keys match; the keys appear once."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "full_outer")
    keyed = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    rest = [left[c] for c in left.columns if c not in keys] + [right[c] for c in right.columns if c not in keys]
    return joined.select(*keyed, *rest)


def _zero(*cols: str) -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def coaches_by_event(coaches: DataFrame) -> DataFrame:
    """Coach rows and distinct coaches per (discipline, event)."""
    return coaches.groupBy("discipline", "event").agg(
        F.count(F.lit(1)).alias("coach_rows"), F.count_distinct("coach_id").alias("coaches")
    )


def coach_athlete_ratio_by_country(dim_athlete: DataFrame, coaches: DataFrame) -> DataFrame:
    """Athletes per coach for each non-NULL country code."""
    athletes = dim_athlete.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("athletes")
    )
    coach_counts = coaches.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count_distinct("coach_id").alias("coaches")
    )
    joined = athletes.join(coach_counts, "country_code", "full_outer").select("country_code", *_zero("athletes", "coaches"))
    return joined.withColumn(
        "athletes_per_coach", F.when(F.col("coaches") > 0, F.col("athletes") / F.col("coaches"))
    )


def team_roster_reconciliation(teams: DataFrame, fact_athlete_counts: DataFrame) -> DataFrame:
    """Declared team sizes against registered athletes per (code, discipline)."""
    keys = ["country_code", "discipline"]
    declared = (
        teams.select("team_id", *keys, "num_athletes").dropDuplicates(["team_id"])
        .groupBy(*keys).agg(F.sum("num_athletes").alias("declared_athletes"))
    )
    registered = fact_athlete_counts.groupBy(*keys).agg(F.sum("athlete_count").alias("registered_athletes"))
    joined = outer_join_null_safe(declared, registered, keys).select(
        *keys, *_zero("declared_athletes", "registered_athletes")
    )
    return joined.withColumn("difference", F.col("declared_athletes") - F.col("registered_athletes"))


def entries_roster_gender_reconciliation(entries_gender: DataFrame, dim_athlete: DataFrame) -> DataFrame:
    """Entry counts by gender against the genders of registered athletes."""
    entries = entries_gender.distinct().groupBy("discipline").agg(
        F.sum("female").alias("entries_female"), F.sum("male").alias("entries_male")
    )
    gender = folded("gender")
    roster = dim_athlete.groupBy("discipline").agg(
        F.count_if(gender == "female").alias("roster_female"), F.count_if(gender == "male").alias("roster_male")
    )
    joined = outer_join_null_safe(entries, roster, ["discipline"])
    return joined.select("discipline", *_zero("entries_female", "entries_male", "roster_female", "roster_male"))


def gender_balance_by_country(dim_athlete: DataFrame) -> DataFrame:
    """Female, male and other athletes per country code, with the female share."""
    gender = folded("gender")
    counts = dim_athlete.groupBy("country_code").agg(
        F.count_if(gender == "female").alias("female"),
        F.count_if(gender == "male").alias("male"),
        F.count_if(gender.isNull() | ~gender.isin("female", "male")).alias("other"),
    )
    both = F.col("female") + F.col("male")
    return counts.withColumn("female_share", F.when(both > 0, F.col("female") / both))


def country_profile(
    dim_athlete: DataFrame, country_lookup: DataFrame, coaches: DataFrame, teams: DataFrame, fact_medals: DataFrame
) -> DataFrame:
    """One row per non-NULL country code seen in any source."""
    coded = F.col("country_code").isNotNull()
    athletes = dim_athlete.where(coded).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.count_distinct("discipline").alias("disciplines"),
        F.avg("age_at_games").alias("avg_age"),
    )
    coach_counts = coaches.where(coded).groupBy("country_code").agg(F.count_distinct("coach_id").alias("coaches"))
    team_counts = teams.where(coded).groupBy("country_code").agg(F.count_distinct("team_id").alias("teams"))
    medals = fact_medals.where(coded).groupBy("country_code").agg(F.sum("total_medals").alias("total_medals"))
    joined = (
        athletes.join(coach_counts, "country_code", "full_outer")
        .join(team_counts, "country_code", "full_outer")
        .join(medals, "country_code", "full_outer")
    )
    named = joined.join(country_lookup.where(coded), "country_code", "left")
    return named.select(
        "country_code", "country", *_zero("athletes", "coaches", "teams", "disciplines"),
        "avg_age", F.col("total_medals").cast("bigint"),
    )
