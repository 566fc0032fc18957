"""Athletes of all editions: who competed, how often, and who came back.

An entry's athletes are listed apart from its result. Everything here starts from
the two joined: one row per entry and athlete.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.arithmetic import divide_or_default, row_total
from podium.operators.grains import distinct_at_every_grain, every_grain
from podium.operators.ranking import number_rows
from podium.plans.editions import MEDALS

PLACE = ("games_year", "discipline", "country_code")
#: log2 of the sketches' registers; the standard error is below 1 %.
SKETCH_BITS = 14


def entry_athletes(results: DataFrame, listed: DataFrame) -> DataFrame:
    """Each entry with each of its athletes once. Null athletes and athletes of
    unknown entries drop out, and so do entries without athletes."""
    once = listed.where("athlete_id is not null").select("result_id", "athlete_id").distinct()
    return results.join(once, "result_id")


def repeated_medallists(results: DataFrame, listed: DataFrame, dim_athlete: DataFrame) -> DataFrame:
    """Medals per athlete over all editions; each member of a team wins its medal."""
    won = entry_athletes(results.where("medal is not null").select("result_id", "games_year", "medal"), listed)
    per_athlete = won.groupBy("athlete_id").agg(
        *[F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS], F.count(F.lit(1)).alias("total_medals"),
        F.size(F.collect_set("games_year")).cast("long").alias("medal_editions"),
        F.min("games_year").alias("first_year"), F.max("games_year").alias("last_year"),
    )
    return per_athlete.join(dim_athlete.select("athlete_id", "name"), "athlete_id", "left").select(
        "athlete_id", "name", *[m.lower() for m in MEDALS], "total_medals", "medal_editions", "first_year", "last_year")


def games_measure_cube(results: DataFrame, listed: DataFrame) -> DataFrame:
    """Medals, athletes and participation for each combination of edition,
    discipline and country, with the totals of all coarser grains.

    ``grain`` names the columns that a row is about, so the total of a column is
    not taken for its null value. Athletes are counted once per row.
    """
    medal = F.col("medal")
    entries = results.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("entries"), F.count("medal").alias("total_medals"), F.count_if(medal == MEDALS[0]).alias("total_gold"),
        F.sum("female").alias("female"), F.sum(row_total("female", "male")).alias("participants"),
    )
    summed = ["entries", "total_medals", "total_gold", "female", "participants"]
    totals = entries.select(F.explode(every_grain(PLACE)).alias("at"), *summed).select("at.*", *summed)
    competed = entry_athletes(results.select("result_id", *PLACE), listed)
    athletes = distinct_at_every_grain(competed, PLACE, "athlete_id", "athletes")
    both = totals.unionByName(athletes, allowMissingColumns=True).groupBy("grain", *PLACE).agg(
        *[F.sum(c).alias(c) for c in summed], F.coalesce(F.sum("athletes"), F.lit(0)).alias("athletes"))
    return both.select(
        "grain", *PLACE, "entries", "total_medals", "total_gold", "athletes",
        divide_or_default("total_medals", "athletes").alias("medals_per_athlete"),
        divide_or_default("female", "participants").alias("female_participation"),
    )


def athlete_retention(results: DataFrame, listed: DataFrame) -> DataFrame:
    """How many of each edition's debutants competed in each later edition."""
    dated = results.where("games_year is not null").select("result_id", "games_year")
    careers = entry_athletes(dated, listed).groupBy("athlete_id").agg(F.collect_set("games_year").alias("years"))
    seen = careers.select(F.array_min("years").alias("debut_year"), F.explode("years").alias("games_year")) \
        .groupBy("debut_year", "games_year").agg(F.count(F.lit(1)).alias("athletes"))
    debuts = seen.where("debut_year = games_year").select("debut_year", F.col("athletes").alias("debut_athletes"))
    held = dated.agg(F.collect_set("games_year").alias("held")).scalar()
    later = debuts.withColumn("held", held).withColumn("games_year", F.explode("held")).where("games_year >= debut_year").drop("held")
    athletes = F.coalesce("athletes", F.lit(0))
    return later.join(seen, ["debut_year", "games_year"], "left").select(
        "debut_year", "games_year", "debut_athletes", athletes.alias("athletes"), (athletes / F.col("debut_athletes")).alias("retention"))


# Exact counts under any selection -------------------------------------------------------

@dataclass(frozen=True)
class Selection:
    """Values selected in a report. None selects every value, null included."""

    games_years: Collection[int | None] | None = None
    disciplines: Collection[str | None] | None = None
    country_codes: Collection[str | None] | None = None

    def holds(self) -> Column:
        meets = F.lit(True)
        for column, values in zip(PLACE, (self.games_years, self.disciplines, self.country_codes), strict=True):
            if values is not None:
                known = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
                meets &= known | (F.col(column).isNull() if None in values else F.lit(False))
        return meets


def store_athlete_index(results: DataFrame, listed: DataFrame, path: str) -> None:
    """Store who competed where as bitmaps: one bit per athlete, in rows of 32,768.

    Athletes are numbered by country and discipline. They rarely change either, so
    the bits of an edition, discipline and country lie close together in few rows.
    """
    competed = entry_athletes(results.select("result_id", *PLACE), listed).select("athlete_id", *PLACE).distinct()
    homes = competed.groupBy("athlete_id").agg(F.min(F.struct("country_code", "discipline")).alias("home"))
    numbers = number_rows(homes, ["home", "athlete_id"], "number").select("athlete_id", "number")
    bits = competed.join(numbers, "athlete_id").select(
        *PLACE, F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit"))
    # Bits, not bitmaps, are shuffled: a task would otherwise send 4 KB for every group it meets.
    bits.repartition(*PLACE, "bucket").groupBy(*PLACE, "bucket").agg(F.bitmap_construct_agg("bit").alias("athletes")) \
        .write.mode("overwrite").parquet(path)


def competitors_by_selection(spark: SparkSession, index: str, selections: Mapping[str, Selection]) -> DataFrame:
    """Distinct athletes in either and in both of any two selections, read from the
    stored index alone.

    Each selection is also paired with itself. An athlete belongs to a selection
    when one of their entries meets all of it.
    """
    names = sorted(selections)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    chosen = F.array_compact(F.array(*[F.when(selections[n].holds(), F.lit(n)) for n in names]))
    united = spark.read.parquet(index).select("bucket", "athletes", F.explode(chosen).alias("name")) \
        .groupBy("name", "bucket").agg(F.bitmap_or_agg("athletes").alias("athletes"))
    listed = F.array(*[F.struct(F.lit(a).alias("selection_a"), F.lit(b).alias("selection_b")) for a, b in pairs])
    own = F.filter(listed, lambda p: (p["selection_a"] == F.col("name")) | (p["selection_b"] == F.col("name")))
    either = united.select("bucket", "athletes", F.explode(own).alias("p")).groupBy("p.selection_a", "p.selection_b", "bucket") \
        .agg(F.bitmap_count(F.bitmap_or_agg("athletes")).alias("n"))
    none = spark.createDataFrame([(*p, 0) for p in pairs], "selection_a string, selection_b string, n long")
    counted = either.drop("bucket").unionByName(none).groupBy("selection_a", "selection_b").agg(F.sum("n").alias("in_either")).checkpoint()
    sizes = counted.where("selection_a = selection_b")
    return counted.join(sizes.select("selection_a", F.col("in_either").alias("a")), "selection_a") \
        .join(sizes.select("selection_b", F.col("in_either").alias("b")), "selection_b") \
        .select("selection_a", "selection_b", "in_either", (F.col("a") + F.col("b") - F.col("in_either")).alias("in_both"))


# Summaries that new editions only add to ------------------------------------------------

def store_athlete_summaries(results: DataFrame, listed: DataFrame, path: str) -> None:
    """Store one sketch of its athletes per edition and country.

    Only the editions in ``results`` are written, so adding or correcting one reads
    and changes nothing of the others.
    """
    dated = results.where("games_year is not null").select("result_id", "games_year", "country_code")
    entry_athletes(dated, listed).groupBy("games_year", "country_code") \
        .agg(F.hll_sketch_agg("athlete_id", F.lit(SKETCH_BITS)).alias("athletes")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("games_year").parquet(path)


def athletes_ever_by_country(spark: SparkSession, summaries: str) -> DataFrame:
    """Estimated distinct athletes of each country up to each edition it took part in."""
    stored = spark.read.schema("country_code string, athletes binary, games_year int").parquet(summaries)
    so_far = Window.partitionBy("country_code").orderBy("games_year").rowsBetween(Window.unboundedPreceding, 0)
    return stored.select("games_year", "country_code", F.hll_union_agg("athletes").over(so_far).alias("athletes")) \
        .select("games_year", "country_code", F.hll_sketch_estimate("athletes").cast("double").alias("approx_athletes"))
