"""Runnable jobs: one function per report or table, each ``(spark, raw_dir)``.

``raw_dir`` holds the five raw tables as ``<name>.parquet``. Jobs that write
output put it in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, as read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from podium.plans import (
    analytics, checks, cleaning, competitors, dashboard, editions, estimates, matching, measures, pipeline, reconciliation,
)
from podium.plans.incremental import merge_batches, publish_dimension
from podium.plans.model import RawGames
from podium.operators import sampling
from podium.operators.dependencies import column_rules as find_column_rules
from podium.session import run_folder
from podium.sources.raw import read_raw, read_raw_tables

# Parameters of the seeded sampling jobs.
SAMPLE_ROWS_DUPLICATED = 1000
SAMPLE_ROWS_BLANKED = 500
SAMPLE_SEED = 42
# Athletes drawn per country for checks by hand.
SAMPLE_PER_COUNTRY = 25
# Selections that the competitor report compares.
REPORT_SELECTIONS = {
    "host": competitors.Selection(country_codes=["ARV"]),
    "recent": competitors.Selection(games_years=[2017, 2021]),
    "water": competitors.Selection(disciplines=["Swimming", "Diving", "Water Polo"]),
}
# When the tables of the 2021 games were last curated.
CURATED_AT = datetime(2021, 8, 8, 23, 30, tzinfo=timezone.utc)


def _games(spark: SparkSession, raw_dir: str) -> RawGames:
    return RawGames.read(spark, raw_dir)


# Cleaning and the star schema ------------------------------------------------

def clean_athletes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).athletes


def clean_coaches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).coaches


def clean_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).teams


def clean_entries_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).entries_gender


def clean_medals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).medals


def dim_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).model.dim_country


def dim_discipline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).model.dim_discipline


def dim_athlete(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).model.dim_athlete


def fact_medals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).model.fact_medals


def fact_gender_participation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).model.fact_gender_participation


def fact_athlete_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).model.fact_athlete_counts


def country_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _games(spark, raw_dir).model.country_lookup


# Jobs that write -------------------------------------------------------------------

def curate_games_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pipeline.curate_games_model(spark, raw_dir, run_folder(spark, "curated"))


def load_warehouse_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    out = run_folder(spark, "warehouse")
    pipeline.curate_games_model(spark, raw_dir, f"{out}/curated")
    database = "games_" + out.rsplit("-", 1)[-1]
    return pipeline.load_warehouse_tables(spark, f"{out}/curated", database, f"{out}/tables")


def warehouse_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the valid curated rows into a warehouse and report from there."""
    out = run_folder(spark, "reports")
    pipeline.curate_games_model(spark, raw_dir, f"{out}/curated", export=False)
    database = "reports_" + out.rsplit("-", 1)[-1]
    status = pipeline.load_valid_rows(spark, f"{out}/curated", database, f"{out}/tables", f"{out}/load")
    return pipeline.warehouse_reports(spark, database, status)


def data_refresh_date(spark: SparkSession, raw_dir: str, run_time: datetime = CURATED_AT) -> DataFrame:
    """Curate at a given time and read the date back from the stored tables."""
    out = run_folder(spark, "refresh")
    pipeline.curate_games_model(spark, raw_dir, out, export=False, run_time=run_time)
    return pipeline.data_refresh_date(spark, out)


def csv_export_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    model = _games(spark, raw_dir).stage_athletes().model
    return pipeline.csv_export_roundtrip(checks.curated_tables(model), run_folder(spark, "csv"))


def publish_dashboard_datasets(spark: SparkSession, raw_dir: str) -> DataFrame:
    out = run_folder(spark, "dashboard")
    model = pipeline.curated_model(spark, raw_dir, f"{out}/curated")
    return pipeline.publish_dashboard_datasets(model, f"{out}/datasets")


def partitioned_athlete_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pipeline.partitioned_athlete_table(
        _games(spark, raw_dir).model.dim_athlete, run_folder(spark, "athletes_by_code")
    )


def rejected_athlete_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    rejected = cleaning.rejected_athlete_rows(read_raw_tables(spark, raw_dir)["athletes"])
    return pipeline.quarantine_rejected_athletes(rejected, run_folder(spark, "quarantine"))


def merge_raw_athlete_batches(spark: SparkSession, batches: list[DataFrame]) -> DataFrame:
    """Upsert raw athlete batches into a fresh target; return its stored dimension."""
    base = run_folder(spark, "athlete_target")
    merge_batches(spark, f"{base}/batches", batches)
    return publish_dimension(spark, f"{base}/batches", f"{base}/dim_athlete")


# Quality ------------------------------------------------------------------------------

def cleaning_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_raw_tables(spark, raw_dir))


def check_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, raw_dir)
    return checks.check_totals(raw["entries_gender"], raw["medals"])


def check_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_constraints(checks.curated_tables(_games(spark, raw_dir).model))


def profile_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.profile_raw_tables(read_raw_tables(spark, raw_dir))


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_relationships(_games(spark, raw_dir).model)


def country_name_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.country_name_variants(_games(spark, raw_dir).athletes)


def implausible_ages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.implausible_ages(_games(spark, raw_dir).model.dim_athlete)


# Dashboard ------------------------------------------------------------------------------

def kpi_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.kpi_cards(_games(spark, raw_dir).model)


def top_medal_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_medal_breakdown(_games(spark, raw_dir).model)


def medals_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.medals_by_country(_games(spark, raw_dir).model)


def medal_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.medal_table(_games(spark, raw_dir).model)


def gender_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.gender_split(_games(spark, raw_dir).model)


def female_share_by_discipline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.female_share_by_discipline(_games(spark, raw_dir).model)


def age_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.age_profile(_games(spark, raw_dir).model)


def country_card(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.country_card(_games(spark, raw_dir).model, dashboard.DEFAULT_COUNTRY)


def country_disciplines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.country_disciplines(_games(spark, raw_dir).model, dashboard.DEFAULT_COUNTRY)


def country_roster(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.country_roster(_games(spark, raw_dir).model, dashboard.DEFAULT_COUNTRY)


def discipline_sliced_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.discipline_sliced_kpis(_games(spark, raw_dir).model, dashboard.DEFAULT_DISCIPLINES)


def country_sliced_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.country_sliced_kpis(_games(spark, raw_dir).model, dashboard.DEFAULT_COUNTRY_SELECTION)


def participation_page(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.participation_page(_games(spark, raw_dir).model)


def age_by_country_and_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.age_by_country_and_gender(_games(spark, raw_dir).model)


# Editions of the games -----------------------------------------------------------------

def load_event_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the results of all editions and return the fact as read back."""
    return editions.load_all_editions(read_raw(spark, raw_dir, "event_results"), run_folder(spark, "results"))


def _results(spark: SparkSession, raw_dir: str) -> DataFrame:
    return editions.clean_results(read_raw(spark, raw_dir, "event_results"))


def medal_table_by_edition(spark: SparkSession, raw_dir: str) -> DataFrame:
    return editions.medal_table_by_edition(_results(spark, raw_dir))


def medals_by_discipline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return editions.medals_by_discipline(_results(spark, raw_dir), _games(spark, raw_dir).model.country_lookup)


def participation_trends(spark: SparkSession, raw_dir: str) -> DataFrame:
    return editions.participation_trends(_results(spark, raw_dir))


def medal_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return editions.medal_streaks(_results(spark, raw_dir))


def host_nation_medals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return editions.host_nation_medals(_results(spark, raw_dir), read_raw(spark, raw_dir, "editions"))


def medal_rate_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return editions.medal_rate_intervals(_results(spark, raw_dir))


# Athletes of all editions ----------------------------------------------------------------

def repeated_medallists(spark: SparkSession, raw_dir: str) -> DataFrame:
    listed = read_raw(spark, raw_dir, "result_athletes")
    return competitors.repeated_medallists(_results(spark, raw_dir), listed, _games(spark, raw_dir).model.dim_athlete)


def games_measure_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    return competitors.games_measure_cube(_results(spark, raw_dir), read_raw(spark, raw_dir, "result_athletes"))


def athlete_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return competitors.athlete_retention(_results(spark, raw_dir), read_raw(spark, raw_dir, "result_athletes"))


def competitors_by_selection(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Index the athletes of all editions, then answer the selections from the index."""
    index = run_folder(spark, "athlete_index")
    competitors.store_athlete_index(_results(spark, raw_dir), read_raw(spark, raw_dir, "result_athletes"), index)
    return competitors.competitors_by_selection(spark, index, REPORT_SELECTIONS)


def athletes_ever_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the summaries of all editions and estimate from them."""
    summaries = run_folder(spark, "athlete_summaries")
    competitors.store_athlete_summaries(_results(spark, raw_dir), read_raw(spark, raw_dir, "result_athletes"), summaries)
    return competitors.athletes_ever_by_country(spark, summaries)


# Measures and relationships ----------------------------------------------------------

def female_participation_overall(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.female_participation(_games(spark, raw_dir).model)


def medals_per_athlete_overall(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.medals_per_athlete(_games(spark, raw_dir).model)


def medals_per_athlete_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.medals_per_athlete_by_country(_games(spark, raw_dir).model)


def country_medal_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.country_medal_rank(_games(spark, raw_dir).model)


def medals_with_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.medals_with_country(_games(spark, raw_dir).model)


def athlete_counts_with_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.athlete_counts_with_country(_games(spark, raw_dir).model)


def athletes_with_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.athletes_with_country(_games(spark, raw_dir).stage_athletes().model)


def athletes_by_country_code(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.athletes_by_country_code(_games(spark, raw_dir).model)


# Analytical queries -------------------------------------------------------------------

def top_countries_by_medals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_countries_by_medals(_games(spark, raw_dir).model.fact_medals)


def female_pct_by_discipline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.female_pct_by_discipline(_games(spark, raw_dir).model.fact_gender_participation)


def top_countries_by_athletes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_countries_by_athletes(_games(spark, raw_dir).model.fact_athlete_counts)


def country_athletes_page(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.country_athletes_page(_games(spark, raw_dir).model.fact_athlete_counts)


def discipline_popularity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.discipline_popularity(_games(spark, raw_dir).model.fact_athlete_counts)


def avg_age_by_discipline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.avg_age_by_discipline(_games(spark, raw_dir).model.dim_athlete)


def medal_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _games(spark, raw_dir).model
    return analytics.medal_efficiency(m.fact_medals, m.fact_athlete_counts)


def unmatched_medal_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _games(spark, raw_dir).model
    return analytics.unmatched_medal_countries(m.fact_medals, m.fact_athlete_counts)


def rank_by_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rank_by_total(_games(spark, raw_dir).model.fact_medals)


def medal_rank_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.medal_rank_comparison(_games(spark, raw_dir).medals)


def match_medal_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _games(spark, raw_dir).stage_athletes().model
    return matching.match_medal_countries(m.fact_medals, m.fact_athlete_counts)


def medal_efficiency_by_meant_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _games(spark, raw_dir).stage_athletes().model
    return matching.medal_efficiency_by_meant_country(m.fact_medals, m.fact_athlete_counts)


# Reconciliations and profiles -----------------------------------------------------------

def coaches_by_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reconciliation.coaches_by_event(_games(spark, raw_dir).coaches)


def coach_athlete_ratio_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _games(spark, raw_dir)
    return reconciliation.coach_athlete_ratio_by_country(g.model.dim_athlete, g.coaches)


def team_roster_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _games(spark, raw_dir)
    return reconciliation.team_roster_reconciliation(g.teams, g.model.fact_athlete_counts)


def entries_roster_gender_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _games(spark, raw_dir)
    return reconciliation.entries_roster_gender_reconciliation(g.table("entries_gender"), g.model.dim_athlete)


def gender_balance_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reconciliation.gender_balance_by_country(_games(spark, raw_dir).model.dim_athlete)


def country_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _games(spark, raw_dir)
    m = g.model
    return reconciliation.country_profile(m.dim_athlete, m.country_lookup, g.coaches, g.teams, m.fact_medals)


# Estimates, linkage and sampling -------------------------------------------------------

def approx_distinct_athletes_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return estimates.approx_distinct_athletes_by_country(read_raw_tables(spark, raw_dir)["athletes"])


def approx_age_quantiles_by_discipline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return estimates.approx_age_quantiles_by_discipline(_games(spark, raw_dir).model.dim_athlete)


def medal_efficiency_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    per_country = measures.medals_per_athlete_by_country(_games(spark, raw_dir).model)
    return estimates.medal_efficiency_regression(per_country)


def link_athlete_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    return estimates.link_athlete_records(_games(spark, raw_dir).model.dim_athlete)


def inject_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    athletes = _games(spark, raw_dir).model.dim_athlete
    return sampling.inject_duplicates(athletes, "athlete_id", SAMPLE_ROWS_DUPLICATED, SAMPLE_SEED)


def inject_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    athletes = _games(spark, raw_dir).model.dim_athlete
    return sampling.inject_nulls(athletes, "athlete_id", "birth_year", SAMPLE_ROWS_BLANKED, SAMPLE_SEED)


def athlete_sample_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    athletes = _games(spark, raw_dir).model.dim_athlete
    return sampling.sample_per_group(athletes, ["country_code"], "athlete_id", SAMPLE_PER_COUNTRY, SAMPLE_SEED)


def column_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The smallest rules between columns that at least 90 % of a raw table's rows keep."""
    rules = [(table, ",".join(left), right, share) for table, df in read_raw_tables(spark, raw_dir).items() for left, right, share in find_column_rules(df)]
    return spark.createDataFrame(rules, "table_name string, determinant string, dependent string, breaking_share double")
