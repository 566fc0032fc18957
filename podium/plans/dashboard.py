"""Datasets behind the three report pages (medals, participation, country).

Each function returns the small table one visual draws. All of them are
aggregates over the model, so they stay cheap however large the registration
history grows; only the country roster is at athlete grain, and it is
filtered to one country code before anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.arithmetic import divide_or_default
from podium.functions.text import UNKNOWN_COUNTRY, folded
from podium.operators.aggregate import union_all
from podium.operators.joins import join_null_safe
from podium.operators.topk import desc_then, sort_desc, top_k
from podium.plans import measures
from podium.plans.model import GamesModel

# Default selections of the deep-dive page and the discipline slicer.
DEFAULT_COUNTRY = "ARV"
DEFAULT_DISCIPLINES = ("Athletics", "Swimming")
DEFAULT_COUNTRY_SELECTION = ("ARV", "YOA", "QZX")


def kpi_cards(model: GamesModel) -> DataFrame:
    """One row: total medals, total gold and total athletes."""
    athletes = measures.total_athletes(model).scalar()
    return model.fact_medals.agg(
        F.sum("total_medals").alias("total_medals"), F.sum("gold").alias("total_gold")
    ).select("total_medals", "total_gold", athletes.alias("total_athletes"))


def medals_by_country(model: GamesModel) -> DataFrame:
    """Summed recomputed medals per country name: the medal map's data."""
    return measures.total_medals(model, ["country"])


def top_medal_breakdown(model: GamesModel, k: int = 10) -> DataFrame:
    """Gold, silver and bronze of the k countries with most medals, one row
    per medal type. The top k is cut first, then unpivoted."""
    per_country = model.fact_medals.groupBy("country").agg(
        F.sum("total_medals").alias("total_medals"),
        F.sum("gold").alias("gold"), F.sum("silver").alias("silver"), F.sum("bronze").alias("bronze"),
    )
    top = top_k(per_country, desc_then("total_medals", ["country"]), k)
    return top.unpivot("country", ["gold", "silver", "bronze"], "medal_type", "medals").select(
        "country", "medal_type", F.col("medals").cast("bigint")
    )


def medal_table(model: GamesModel) -> DataFrame:
    """Medal rows with both ranks: gold-first and tie-sharing by country."""
    ranks = measures.country_medal_rank(model).select("country", "country_medal_rank")
    joined = join_null_safe(model.fact_medals, ranks, ["country"], "left")
    return joined.select("country", "gold", "silver", "bronze", "total_medals", "medal_rank", "country_medal_rank")


def gender_split(model: GamesModel) -> DataFrame:
    """Male and female entries and their shares of both."""
    sums = model.fact_gender_participation.agg(F.sum("male").alias("Male"), F.sum("female").alias("Female"))
    both = F.coalesce(F.col("Male"), F.lit(0)) + F.coalesce(F.col("Female"), F.lit(0))
    rows = sums.withColumn("_both", both).unpivot("_both", ["Male", "Female"], "gender", "participants")
    return rows.select(
        "gender", F.col("participants").cast("bigint"),
        F.when(F.col("_both") == 0, F.lit(0.0))
        .otherwise(F.coalesce("participants", F.lit(0)) / F.col("_both")).alias("share"),
    )


def female_share_by_discipline(model: GamesModel) -> DataFrame:
    """Female participation per discipline, most female first."""
    shares = measures.female_participation(model, ["discipline"]).select("discipline", "female_participation")
    return sort_desc(shares, "female_participation", ["discipline"])


def age_profile(model: GamesModel) -> DataFrame:
    """Unrounded mean age at the games per discipline."""
    return model.dim_athlete.groupBy("discipline").agg(F.avg("age_at_games").alias("avg_age"))


def country_card(model: GamesModel, code: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row for a country code: medals, athletes and medals per athlete.

    Medals reach the code through its lookup name (never 'Unknown'),
    athletes through the code.
    """
    name = model.country_lookup.where(F.col("country_code") == F.lit(code)).agg(F.max("country").alias("country"))
    # At most one lookup row has the code, so this side has at most one row.
    medal_names = name.where(F.col("country") != UNKNOWN_COUNTRY)
    medals = model.fact_medals.join(F.broadcast(medal_names), "country", "left_semi").agg(
        F.sum("total_medals").alias("total_medals")
    ).scalar()
    athletes = model.fact_athlete_counts.where(F.col("country_code") == F.lit(code)).agg(
        F.sum("athlete_count").alias("total_athletes")
    ).scalar()
    return name.select(
        F.lit(code).alias("country_code"), "country", medals.alias("total_medals"), athletes.alias("total_athletes"),
    ).withColumn("medals_per_athlete", divide_or_default("total_medals", "total_athletes"))


def country_disciplines(model: GamesModel, code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cleaned athletes per discipline for one country code."""
    return (
        model.fact_athlete_counts.where(F.col("country_code") == F.lit(code))
        .groupBy("discipline").agg(F.sum("athlete_count").alias("total_athletes"))
    )


def country_roster(model: GamesModel, code: str = DEFAULT_COUNTRY) -> DataFrame:
    """The athletes of one country code, one row each."""
    return model.dim_athlete.where(F.col("country_code") == F.lit(code)).select(
        "athlete_id", "name", "discipline", "gender", "age_at_games"
    )


def sliced_kpis(model: GamesModel) -> DataFrame:
    """Headline numbers of a (possibly sliced) model, one row."""
    athletes = measures.total_athletes(model).scalar()
    female = measures.female_participation(model).select("female_participation").scalar()
    age = model.dim_athlete.agg(F.avg("age_at_games").alias("avg_age")).scalar()
    medals = model.fact_medals.agg(F.sum("total_medals").alias("total_medals"), F.sum("gold").alias("total_gold"))
    return medals.select(
        "total_medals", "total_gold", athletes.alias("total_athletes"),
        female.alias("female_participation"), age.alias("avg_age"),
    ).withColumn("medals_per_athlete", divide_or_default("total_medals", "total_athletes"))


def discipline_sliced_kpis(model: GamesModel, disciplines: Sequence[str] = DEFAULT_DISCIPLINES) -> DataFrame:
    """Headline numbers under a discipline selection (medals stay whole)."""
    return sliced_kpis(measures.slice_by_discipline(model, disciplines)).select(
        "total_medals", "total_athletes", "female_participation", "avg_age"
    )


def country_sliced_kpis(model: GamesModel, codes: Sequence[str] = DEFAULT_COUNTRY_SELECTION) -> DataFrame:
    """Headline numbers under a multi-country selection.

    Entries carry no country, so female participation stays the overall value.
    """
    return sliced_kpis(measures.slice_by_country(model, codes)).select(
        "total_medals", "total_gold", "total_athletes", "medals_per_athlete", "female_participation"
    )


def participation_page(
    model: GamesModel, disciplines: Sequence[str] = DEFAULT_DISCIPLINES, codes: Sequence[str] = DEFAULT_COUNTRY_SELECTION
) -> DataFrame:
    """The participation page under both selections at once, as ``visual, label,
    value``. Entries follow the disciplines only, since they carry no country;
    athletes follow both."""
    chosen = measures.slice_by_country(measures.slice_by_discipline(model, disciplines), codes)
    return union_all([
        df.select(F.lit(visual).alias("visual"), F.col(label).alias("label"), F.col(value).alias("value"))
        for visual, df, label, value in (
            ("gender_split", gender_split(chosen), "gender", "share"),
            ("female_participation", measures.female_participation(chosen, ["discipline"]), "discipline", "female_participation"),
            ("average_age", age_profile(chosen), "discipline", "avg_age"),
        )
    ])


def age_by_country_and_gender(model: GamesModel) -> DataFrame:
    """Athletes, mean, median and 90th-percentile age per country code and gender.

    Athletes are counted per age first, so a group's window sees one row per age
    however many athletes a country has. A percentile is the smallest age that
    enough of the group does not exceed, found in whole numbers.
    """
    word = folded("gender")
    gender = F.when(word == "female", "Female").when(word == "male", "Male").otherwise("Other")
    ages = model.dim_athlete.groupBy("country_code", gender.alias("gender"), "age_at_games").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("country_code", "gender")
    so_far = ages.withColumn("_up_to", F.sum("n").over(group.orderBy("age_at_games"))).withColumn("_all", F.sum("n").over(group))
    age = F.col("age_at_games")
    return so_far.groupBy("country_code", "gender").agg(
        F.sum("n").alias("athletes"), (F.sum(age * F.col("n")) / F.sum("n")).alias("avg_age"),
        F.min(F.when(F.col("_up_to") * 2 >= F.col("_all"), age)).alias("median_age"),
        F.min(F.when(F.col("_up_to") * 10 >= F.col("_all") * 9, age)).alias("p90_age"),
    )


def dashboard_datasets(model: GamesModel, country: str = DEFAULT_COUNTRY) -> dict[str, DataFrame]:
    """Every dataset of the three report pages, keyed by its name."""
    return {
        "kpi_cards": kpi_cards(model),
        "top_medal_breakdown": top_medal_breakdown(model),
        "medals_by_country": medals_by_country(model),
        "medal_table": medal_table(model),
        "gender_split": gender_split(model),
        "female_share_by_discipline": female_share_by_discipline(model),
        "age_profile": age_profile(model),
        "country_card": country_card(model, country),
        "country_disciplines": country_disciplines(model, country),
        "country_roster": country_roster(model, country),
    }
