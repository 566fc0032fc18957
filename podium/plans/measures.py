"""Measures, relationships and selections of the reporting model.

A measure is an aggregate evaluated at any grain: ``by`` lists the grouping
columns and an empty list gives one grand-total row. Selections (slicers)
return a new ``GamesModel`` whose tables are already filtered, so every
measure evaluated on it follows the selection.

Relationships run many-to-one into the country dimension through the
country lookup (one row per code), which never multiplies fact rows:
medals relate by country name, athlete counts and athletes by code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.arithmetic import divide_or_default
from podium.functions.text import UNKNOWN_COUNTRY
from podium.operators.joins import join_null_safe, sized_lookup
from podium.operators.ranking import rank_with_ties
from podium.plans.model import PLACEHOLDER_COUNTRIES, GamesModel


def _grouped(df: DataFrame, by: Sequence[str], *aggs) -> DataFrame:
    missing = [c for c in by if c not in df.columns]
    if missing:
        raise ValueError(f"cannot group this measure by {missing}: its table has no such column")
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def total_medals(model: GamesModel, by: Sequence[str] = ()) -> DataFrame:
    """Sum of recomputed medals."""
    return _grouped(model.fact_medals, by, F.sum("total_medals").alias("total_medals"))


def total_gold(model: GamesModel, by: Sequence[str] = ()) -> DataFrame:
    """Sum of gold medals."""
    return _grouped(model.fact_medals, by, F.sum("gold").alias("total_gold"))


def total_athletes(model: GamesModel, by: Sequence[str] = ()) -> DataFrame:
    """Sum of cleaned athletes."""
    return _grouped(model.fact_athlete_counts, by, F.sum("athlete_count").alias("total_athletes"))


def female_participation(model: GamesModel, by: Sequence[str] = ()) -> DataFrame:
    """Summed female entries over summed participants: a 0-1 ratio of sums.

    0 when the participant sum is 0 or NULL; NULL when only the female sum is
    NULL. Also returns both sums.
    """
    sums = _grouped(
        model.fact_gender_participation, by,
        F.sum("female").alias("female"), F.sum("total_participants").alias("participants"),
    )
    return sums.withColumn("female_participation", divide_or_default("female", "participants"))


def medals_per_athlete(model: GamesModel, by: Sequence[str] = ()) -> DataFrame:
    """Recomputed medals over cleaned athletes, overall or ``by`` columns of both facts.

    The two facts have different grains, so each is summed on its own. Overall, the
    athlete total enters the medal row as a scalar subquery. With ``by``, a group
    that only one fact has keeps its row: NULL for the other total, and a rate of 0
    without athletes.
    """
    if by:
        both = total_medals(model, by).unionByName(total_athletes(model, by), allowMissingColumns=True)
        sums = both.groupBy(*by).agg(F.sum("total_medals").alias("total_medals"), F.sum("total_athletes").alias("total_athletes"))
        return sums.withColumn("medals_per_athlete", divide_or_default("total_medals", "total_athletes"))
    athletes = total_athletes(model).scalar()
    return total_medals(model).select(
        "total_medals", athletes.alias("total_athletes"),
    ).withColumn("medals_per_athlete", divide_or_default("total_medals", "total_athletes"))


def country_medal_rank(model: GamesModel, countries: Sequence[str] | None = None) -> DataFrame:
    """Rank every country name by summed medals against all countries.

    A NULL total counts as 0; equal totals share a rank and leave a gap.
    ``countries`` (names) filters the result only after ranking, so a
    selected country keeps the rank it has among all countries.
    """
    per_country = model.fact_medals.groupBy("country").agg(F.sum("total_medals").alias("total_medals"))
    # One row per country name: bounded by the number of countries.
    ranked = rank_with_ties(
        per_country, F.coalesce(F.col("total_medals"), F.lit(0)), "country_medal_rank", bounded=True
    )
    ranked = ranked.select("country", "total_medals", F.col("country_medal_rank").cast("int"))
    return ranked if countries is None else ranked.where(F.col("country").isin(list(countries)))


# Relationships -----------------------------------------------------------

def medals_with_country(model: GamesModel) -> DataFrame:
    """Each medal row plus the code of the lookup row with the same name.

    Lookup rows named 'Unknown' or '' are ignored; the smallest code wins
    when several share the name; NULL when none does.
    """
    by_name = (
        model.country_lookup.where(~F.col("country").isin(*PLACEHOLDER_COUNTRIES))
        .groupBy("country").agg(F.min("country_code").alias("dim_country_code"))
    )
    return model.fact_medals.join(by_name, "country", "left").select(*model.fact_medals.columns, "dim_country_code")


def athlete_counts_with_country(model: GamesModel) -> DataFrame:
    """Athlete counts with the lookup's name in place of their own."""
    counts = model.fact_athlete_counts.drop("country")
    joined = join_null_safe(counts, model.country_lookup, ["country_code"], "left")
    return joined.select("country_code", "country", "discipline", "athlete_count")


def athletes_with_country(model: GamesModel) -> DataFrame:
    """Each cleaned athlete plus the lookup's name for its code.

    The lookup is measured before it is broadcast; athlete rows never move.
    """
    lookup = sized_lookup(model.country_lookup)
    joined = join_null_safe(model.dim_athlete, lookup, ["country_code"], "left")
    return joined.select(
        "athlete_id", "name", "gender", "country_code", "country", "discipline", "birth_year", "age_at_games"
    )


def athletes_by_country_code(model: GamesModel) -> DataFrame:
    """Cleaned athletes per country code, named by the lookup."""
    per_code = model.fact_athlete_counts.groupBy("country_code").agg(F.sum("athlete_count").alias("total_athletes"))
    joined = join_null_safe(model.country_lookup, per_code, ["country_code"], "left")
    return joined.select("country_code", "country", "total_athletes")


def medals_per_athlete_by_country(model: GamesModel) -> DataFrame:
    """Medals per athlete for each coded lookup row.

    Medals reach a code through the lookup name (never 'Unknown'); athletes
    through the code itself.
    """
    medals_by_name = model.fact_medals.groupBy("country").agg(F.sum("total_medals").alias("total_medals"))
    athletes_by_code = model.fact_athlete_counts.where(F.col("country_code").isNotNull()) \
        .groupBy("country_code").agg(F.sum("athlete_count").alias("total_athletes"))
    lookup = model.country_lookup.where(F.col("country_code").isNotNull())
    named = lookup.join(athletes_by_code, "country_code", "left")
    medal_key = F.when(F.col("country") != UNKNOWN_COUNTRY, F.col("country"))
    joined = named.withColumn("_medal_key", medal_key).join(
        medals_by_name.withColumnRenamed("country", "_medal_key"), "_medal_key", "left"
    )
    return joined.select(
        "country_code", "country", "total_medals", "total_athletes",
        divide_or_default("total_medals", "total_athletes").alias("medals_per_athlete"),
    )


# Selections --------------------------------------------------------------

def slice_by_discipline(model: GamesModel, disciplines: Sequence[str]) -> GamesModel:
    """Keep the chosen disciplines (exact text) in every table that has one.

    Medals carry no discipline, so they are never filtered.
    """
    chosen = list(disciplines)
    return model.with_tables(
        dim_athlete=model.dim_athlete.where(F.col("discipline").isin(chosen)),
        dim_discipline=model.dim_discipline.where(F.col("discipline_name").isin(chosen)),
        fact_athlete_counts=model.fact_athlete_counts.where(F.col("discipline").isin(chosen)),
        fact_gender_participation=model.fact_gender_participation.where(F.col("discipline").isin(chosen)),
    )


def selected_country_names(model: GamesModel, codes: Sequence[str]) -> DataFrame:
    """Lookup names of the chosen codes, 'Unknown' excluded."""
    return (
        model.country_lookup.where(F.col("country_code").isin(list(codes)) & (F.col("country") != UNKNOWN_COUNTRY))
        .select("country").distinct()
    )


def slice_by_country(model: GamesModel, codes: Sequence[str]) -> GamesModel:
    """Carry a selection of country codes from the country dimension.

    Athlete tables are filtered by code; medals by the lookup names of the
    codes. At most one name per chosen code exists, so the names are
    broadcast. Gender participation has no country and stays whole.
    """
    chosen = list(codes)
    names = F.broadcast(selected_country_names(model, chosen))
    return model.with_tables(
        dim_athlete=model.dim_athlete.where(F.col("country_code").isin(chosen)),
        dim_country=model.dim_country.where(F.col("country_code").isin(chosen)),
        fact_athlete_counts=model.fact_athlete_counts.where(F.col("country_code").isin(chosen)),
        fact_medals=model.fact_medals.join(names, "country", "left_semi"),
        country_lookup=model.country_lookup.where(F.col("country_code").isin(chosen)),
    )
