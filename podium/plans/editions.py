"""Event results of all editions of the games, and reports across editions.

The results fact is stored by edition (``games_year``; results without a year
are an edition of their own), so a corrected edition is loaded again alone and
a report on one edition reads one folder.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.arithmetic import GAMES_YEAR, divide_or_default, ratio_or_null, row_total
from podium.functions.text import folded
from podium.operators.dedupe import dedupe_by_key
from podium.sources.schemas import EVENT_RESULTS
from podium.sources.tables import DEFAULT_FORMAT, read_table, write_table

MEDALS = ("Gold", "Silver", "Bronze")
# The folder that Spark gives to the NULL partition.
_NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def medal_name(raw: Column | str) -> Column:
    """'Gold', 'Silver' or 'Bronze', whatever the case and outer spaces; else NULL."""
    word = folded(raw)
    return F.coalesce(*[F.when(word == m.lower(), m) for m in MEDALS])


def clean_results(raw: DataFrame) -> DataFrame:
    """One row per result id with its medal named; other values stay as they are."""
    columns = EVENT_RESULTS.fieldNames()
    return dedupe_by_key(raw.select(*columns), columns[:1], columns[1:]).withColumn("medal", medal_name("medal"))


def load_all_editions(raw: DataFrame, fact: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Store the results of all editions, replacing the whole fact; read it back.

    Rows are rebalanced by edition before writing: a large edition is spread over
    several tasks and small ones share one.
    """
    write_table(clean_results(raw).hint("rebalance", "games_year"), fact, fmt, partition_by=["games_year"])
    return read_results(raw.sparkSession, fact, fmt)


def load_edition(raw: DataFrame, fact: str, year: int | None, fmt: str = DEFAULT_FORMAT) -> None:
    """Store one edition again from ``raw``; no other edition is touched.

    Only the edition's folder is replaced, also when ``raw`` has no row of it, and
    a load that was stopped can simply be repeated.
    """
    own = clean_results(raw.where(F.col("games_year").eqNullSafe(F.lit(year)))).drop("games_year")
    write_table(own, f"{fact.rstrip('/')}/games_year={_NO_YEAR if year is None else year}", fmt)


def read_results(spark: SparkSession, fact: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The stored results fact with its declared columns."""
    return read_table(spark, fact, fmt, schema=EVENT_RESULTS).select(*EVENT_RESULTS.fieldNames())


def medal_counts(results: DataFrame, *by: str) -> DataFrame:
    """Gold, silver, bronze and total medals per ``by``; a team's medal is one."""
    counted = results.where(F.col("medal").isNotNull()).groupBy(*by).agg(
        *[F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS])
    return counted.withColumn("total_medals", row_total("gold", "silver", "bronze"))


def with_edition_rank(counts: DataFrame) -> DataFrame:
    """Number each edition's countries by gold, silver and bronze, then code.

    ``counts`` has one row per edition and country, so a window holds at most as
    many rows as there are countries.
    """
    best = [F.desc("gold"), F.desc("silver"), F.desc("bronze"), F.col("country_code").asc_nulls_last()]
    return counts.withColumn("medal_rank", F.row_number().over(Window.partitionBy("games_year").orderBy(*best)))


def medal_table_by_edition(results: DataFrame) -> DataFrame:
    """Every edition's medal table, and how far each country rose since the one before.

    ``rank_change`` is NULL for a country without a medal in the edition before.
    """
    ranked = with_edition_rank(medal_counts(results.where(F.col("games_year").isNotNull()), "games_year", "country_code"))
    # One row per edition and country: small enough to number the editions in one window.
    numbered = ranked.withColumn("_edition", F.dense_rank().over(Window.orderBy("games_year")))
    own = Window.partitionBy("country_code").orderBy("games_year")
    change = F.when(F.lag("_edition").over(own) == F.col("_edition") - 1, F.lag("medal_rank").over(own) - F.col("medal_rank"))
    return numbered.withColumn("rank_change", change).drop("_edition")


def medals_by_discipline(results: DataFrame, country_lookup: DataFrame, year: int = GAMES_YEAR) -> DataFrame:
    """One edition's medals per discipline and country code, named by the lookup."""
    counts = medal_counts(results.where(F.col("games_year") == year), "discipline", "country_code")
    return counts.join(country_lookup, "country_code", "left").select(
        "discipline", "country_code", "country", "gold", "silver", "bronze", "total_medals")


def participation_trends(results: DataFrame) -> DataFrame:
    """Female participation per edition and discipline, and its change since the
    discipline was last held.

    Entries that lack one of the two counts add no participants.
    """
    sums = results.where(F.col("games_year").isNotNull()).groupBy("games_year", "discipline").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("female").alias("female"),
        F.sum(row_total("female", "male")).alias("participants"),
    ).withColumn("female_participation", divide_or_default("female", "participants"))
    held = Window.partitionBy("discipline").orderBy("games_year")
    return sums.withColumn("change", F.col("female_participation") - F.lag("female_participation").over(held))


def medal_streaks(results: DataFrame) -> DataFrame:
    """The longest run of editions in which a country won a medal in a discipline.

    Editions without the discipline do not break a run. Of equally long runs the
    latest counts. The windows hold one row per edition and country of a discipline.
    """
    held = results.where("games_year is not null").groupBy("discipline", "country_code", "games_year").agg(F.count("medal").alias("medals")) \
        .withColumn("edition", F.dense_rank().over(Window.partitionBy("discipline").orderBy("games_year")))
    own = Window.partitionBy("discipline", "country_code").orderBy("games_year")
    # Within a run, the edition's number and the country's count of medal editions rise together.
    runs = held.where("medals > 0").withColumn("run", F.col("edition") - F.row_number().over(own)).groupBy("discipline", "country_code", "run") \
        .agg(F.count(F.lit(1)).alias("editions"), F.min("games_year").alias("first_year"), F.max("games_year").alias("last_year"))
    best = F.max(F.struct("editions", "last_year", "first_year")).alias("best")
    return runs.groupBy("discipline", "country_code").agg(best).select("discipline", "country_code", "best.editions", "best.first_year", "best.last_year")


def host_nation_medals(results: DataFrame, editions: DataFrame) -> DataFrame:
    """Each host's share of the medals at home and in the editions it did not host."""
    hosts = editions.where("host_code is not null").select("games_year", "host_code").distinct()
    won = results.where("games_year is not null").groupBy("games_year", "country_code").agg(F.count("medal").alias("medals"))
    # One row per edition and country from here on.
    won = won.withColumn("all_medals", F.sum("medals").over(Window.partitionBy("games_year"))).withColumnRenamed("country_code", "host_code")
    away = won.join(hosts, ["games_year", "host_code"], "left_anti").groupBy("host_code") \
        .agg(F.sum("medals").alias("away_medals"), F.sum("all_medals").alias("away_all"))
    in_all = won.groupBy("games_year").agg(F.first("all_medals").alias("home_all"))
    home = hosts.join(won.select("games_year", "host_code", F.col("medals").alias("home_medals")), ["games_year", "host_code"], "left")
    shares = home.join(in_all, "games_year", "left").join(away, "host_code", "left") \
        .fillna(0, ["home_medals", "away_medals"]).withColumns({
            "home_share": ratio_or_null("home_medals", "home_all"), "away_share": ratio_or_null("away_medals", "away_all")})
    return shares.select("games_year", "host_code", "home_medals", "home_share", "away_medals", "away_share",
                         (F.col("home_share") - F.col("away_share")).alias("home_advantage"))


#: A country needs this many medals for an interval, which rests on so many draws.
INTERVAL_MEDALS, INTERVAL_DRAWS = 50, 20_000


def medal_rate_intervals(results: DataFrame, seed: int = 42) -> DataFrame:
    """Medals per athlete sent, with the interval that chance explains in 95 % of cases.

    A country's entries are drawn again at random, with replacement. Entries of equal
    size and success are alike, so a draw needs only how many there are of each kind:
    rows are counted first, and a country's draws cost the same whatever its size.
    The draws follow from the seed and the code. Entries without both counts of
    athletes are left out; countries with few medals get no interval.
    """
    kinds = results.withColumn("size", row_total("female", "male")).where("size is not null") \
        .groupBy("country_code", "size", F.col("medal").isNotNull().alias("won")).agg(F.count(F.lit(1)).alias("n"))

    def interval(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["size", "won"])
        code, n, size = own["country_code"].iloc[0], own["n"].to_numpy(), own["size"].to_numpy(np.int64)
        won = own["won"].to_numpy(np.int64)
        medals, participants, low, high = int(n @ won), int(n @ size), None, None
        if medals >= INTERVAL_MEDALS and participants:
            rng = np.random.default_rng([seed, zlib.crc32((code or "").encode()), code is None])
            drawn = rng.multinomial(n.sum(), n / n.sum(), INTERVAL_DRAWS)
            sent = drawn @ size
            low, high = np.quantile((drawn @ won)[sent > 0] / sent[sent > 0], [0.025, 0.975])
        return pd.DataFrame([(code, medals, participants, medals / participants if participants else None, low, high)],
                            columns=["country_code", "medals", "participants", "medal_rate", "low", "high"])

    return kinds.groupBy("country_code").applyInPandas(
        interval, "country_code string, medals long, participants long, medal_rate double, low double, high double")
