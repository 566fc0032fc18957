"""Analytical queries over the star schema.

Sorted reports break ties on their label column so results repeat; top-k
reports never extend a list for ties at the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.arithmetic import exact_ratio_rounded, percent_of
from podium.operators.aggregate import sum_by
from podium.operators.joins import join_to_aggregate
from podium.operators.ranking import number_rows, rank_with_ties
from podium.operators.topk import desc_then, fetch_page, sort_desc, top_k


def top_countries_by_medals(fact_medals: DataFrame, k: int = 10) -> DataFrame:
    """The k medal rows with the most recomputed medals."""
    order = desc_then("total_medals", ["country", "medal_rank"])
    return top_k(fact_medals, order, k).select("country", "gold", "silver", "bronze", "total_medals", "medal_rank")


def female_pct_by_discipline(fact_gender_participation: DataFrame) -> DataFrame:
    """Female share of each discipline row on a 0-100 scale, most female first."""
    with_pct = fact_gender_participation.select(
        "discipline", "male", "female", "total_participants",
        percent_of("female", "total_participants").alias("female_pct"),
    )
    return sort_desc(with_pct, "female_pct", ["discipline"])


def athletes_per_country_name(fact_athlete_counts: DataFrame) -> DataFrame:
    """Summed athlete counts per cleaned country name ('Unknown' is a group)."""
    return sum_by(fact_athlete_counts, ["country"], "athlete_count", "total_athletes")


def top_countries_by_athletes(fact_athlete_counts: DataFrame, k: int = 15) -> DataFrame:
    """The k country names with the most cleaned athletes."""
    return top_k(athletes_per_country_name(fact_athlete_counts), desc_then("total_athletes", ["country"]), k)


def country_athletes_page(fact_athlete_counts: DataFrame, page: int = 2, page_size: int = 15) -> DataFrame:
    """One page of country names ranked by cleaned athletes (page 2 = places 16-30)."""
    order = desc_then("total_athletes", ["country"])
    return fetch_page(athletes_per_country_name(fact_athlete_counts), order, (page - 1) * page_size, page_size)


def discipline_popularity(fact_athlete_counts: DataFrame) -> DataFrame:
    """Cleaned athletes per discipline across all countries, most first."""
    summed = sum_by(fact_athlete_counts, ["discipline"], "athlete_count", "total_athletes")
    return sort_desc(summed, "total_athletes", ["discipline"])


def avg_age_by_discipline(dim_athlete: DataFrame) -> DataFrame:
    """Mean age per discipline rounded half-up to one decimal, oldest first.

    The mean is taken exactly as sum over count before rounding.
    """
    means = dim_athlete.groupBy("discipline").agg(
        exact_ratio_rounded(F.sum("age_at_games"), F.count("age_at_games"), 1).alias("avg_age")
    )
    return sort_desc(means, "avg_age", ["discipline"])


def medal_efficiency(fact_medals: DataFrame, fact_athlete_counts: DataFrame) -> DataFrame:
    """Medals per athlete for medal rows whose country name matches exactly.

    Athlete counts are summed per name before the join, so medal rows are
    never multiplied; names that differ in case or spaces drop out.
    """
    joined = join_to_aggregate(
        fact_medals.select("country", "total_medals"), fact_athlete_counts, "country", "athlete_count", "total_athletes"
    )
    out = joined.select(
        "country", "total_medals", "total_athletes",
        exact_ratio_rounded("total_medals", "total_athletes", 3).alias("medals_per_athlete"),
    )
    return sort_desc(out, "medals_per_athlete", ["country"])


def unmatched_medal_countries(fact_medals: DataFrame, fact_athlete_counts: DataFrame) -> DataFrame:
    """Medal rows whose country name matches no cleaned athlete country."""
    names = fact_athlete_counts.select("country").distinct()
    return fact_medals.join(names, "country", "left_anti").select(
        "country_code", "country", "total_medals", "medal_rank"
    )


def rank_by_total(fact_medals: DataFrame) -> DataFrame:
    """Number medal rows 1..n by recomputed total, then code and name."""
    order = desc_then("total_medals", ["country_code", "country"])
    # Medal rows are one per country, a domain bound, so one window ranks them.
    ranked = number_rows(fact_medals.select("country_code", "country", "total_medals"), order, "total_rank", bounded=True)
    return ranked.select("country_code", "country", "total_medals", "total_rank")


def medal_rank_comparison(medals: DataFrame) -> DataFrame:
    """Stated rank, gold-first rank and tie-sharing rank side by side.

    ``medals`` is the cleaned medal table (stated and recomputed columns).
    """
    base = medals.select(
        "country_code", "country",
        F.col("total").alias("stated_total"), F.col("rank").alias("stated_rank"),
        F.col("total_validated").alias("total_medals"), F.col("rank_recomputed").alias("medal_rank"),
    )
    tied = rank_with_ties(base, F.col("total_medals"), "tied_rank", bounded=True)
    return tied.select(
        "country_code", "country", "stated_total", "stated_rank", "total_medals", "medal_rank",
        F.col("tied_rank").cast("int").alias("tied_rank"),
        (~F.col("stated_rank").eqNullSafe(F.col("medal_rank"))).alias("rank_disagrees"),
    )
