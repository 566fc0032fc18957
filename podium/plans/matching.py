"""Medal countries that the athlete list spells differently.

Medals and athletes come from different exports and meet by country name, so a
misspelt name loses its medals. Here such names find the country that is meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import UNKNOWN_COUNTRY, person_match_key
from podium.operators.similarity import similar_pairs
from podium.plans.analytics import athletes_per_country_name, medal_efficiency, unmatched_medal_countries

MAX_EDITS = 2


def match_medal_countries(fact_medals: DataFrame, fact_athlete_counts: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The nearest athlete country of each medal country that has none of its name.

    Names are compared without case, outer white space and repeated white space.
    Returns ``country, matched_country, edits``; the last two are null when no name
    is within ``max_edits``. Of equally near names the one with the most athletes
    wins, then the smallest.
    """
    lost = unmatched_medal_countries(fact_medals, fact_athlete_counts).where("country is not null") \
        .select("country", person_match_key("country").alias("text")).distinct()
    known = athletes_per_country_name(fact_athlete_counts) \
        .select(F.col("country").alias("matched_country"), "total_athletes", person_match_key("country").alias("right_text")) \
        .where((F.col("matched_country") != UNKNOWN_COUNTRY) & (F.col("right_text") != ""))
    pairs = similar_pairs(lost, known.select(F.col("right_text").alias("text")), max_edits)
    best = F.min(F.struct("edits", (-F.col("total_athletes")).alias("fewer"), "matched_country")).alias("best")
    nearest = pairs.join(known, "right_text").groupBy("left_text").agg(best)
    return lost.join(nearest, lost["text"] == nearest["left_text"], "left") \
        .select("country", "best.matched_country", F.col("best.edits").cast("int").alias("edits"))


def medal_efficiency_by_meant_country(fact_medals: DataFrame, fact_athlete_counts: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Medals per athlete with misspelt medal countries under the name that is meant.

    Medal rows that come to share a name are added up first.
    """
    meant = match_medal_countries(fact_medals, fact_athlete_counts, max_edits).where("matched_country is not null")
    named = fact_medals.join(meant, "country", "left").select(F.coalesce("matched_country", "country").alias("country"), "total_medals")
    return medal_efficiency(named.groupBy("country").agg(F.sum("total_medals").alias("total_medals")), fact_athlete_counts)
