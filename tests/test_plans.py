"""Physical plans: built-in operators only, one shuffle where one is needed,
pruned scans and no single-task step over athlete rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from podium.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Reports that never touch athlete rows may rank their few rows in one window.
MEDAL_ONLY = {
    "clean_medals", "fact_medals", "medal_table", "rank_by_total", "medal_rank_comparison",
    "country_medal_rank", "top_countries_by_medals", "top_medal_breakdown", "medals_by_country",
}
READ_ONLY_JOBS = [
    "clean_athletes", "dim_athlete", "fact_athlete_counts", "country_lookup", "country_card", "kpi_cards",
    "medal_efficiency", "discipline_popularity", "country_profile", "team_roster_reconciliation",
    "check_relationships", "cleaning_audit", "profile_raw_tables", "approx_distinct_athletes_by_country",
    "medal_table", "rank_by_total", "country_medal_rank",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_windows_over_athletes(plan: str) -> list[str]:
    """Windows whose rows all come to one task and still hold athlete rows: no
    aggregation stands between the window and the scan of the athletes."""
    lines, found = plan.splitlines(), []
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    for i, line in enumerate(lines):
        if " Window [" in line:
            below = []
            for text, deep in zip(lines[i + 1:], depth[i + 1:]):
                if deep <= depth[i]:
                    break
                below.append(text)
            until = next((k for k, text in enumerate(below) if "Aggregate(" in text), len(below))
            rows = "\n".join(below[:until])
            if "Exchange SinglePartition" in rows and "athletes.parquet" in rows:
                found.append(line)
    return found


def test_single_task_windows_are_found(spark, data_root):
    athletes = spark.read.parquet(f"{data_root}/sf0.001/athletes.parquet")
    numbered = athletes.withColumn("n", F.row_number().over(Window.orderBy("athlete_id")))
    assert single_task_windows_over_athletes(plan_text(numbered))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plans(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    if name not in MEDAL_ONLY:
        assert not single_task_windows_over_athletes(plan)


def test_dedupe_is_one_shuffle_on_the_id(spark, data_root):
    plan = plan_text(jobs.clean_athletes(spark, f"{data_root}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(athlete_id" in exchanges[0]
    assert "SinglePartition" not in plan


def test_counts_combine_before_the_shuffle(spark, data_root):
    df = jobs.fact_athlete_counts(spark, f"{data_root}/sf0.001")
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in physical


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.approx_distinct_athletes_by_country(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "ReadSchema: struct<athlete_id:bigint,country_code:string>" in plan
    coaches = plan_text(jobs.coaches_by_event(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<coach_id:bigint,discipline:string,event:string>" in coaches


def test_country_selection_reads_one_partition(spark, data_root, scratch):
    from podium.plans import dashboard, pipeline
    from podium.plans.model import load_model

    pipeline.curate_games_model(spark, f"{data_root}/sf0.001", f"{scratch}/curated", export=False)
    roster = dashboard.country_roster(load_model(spark, folder=f"{scratch}/curated"), "ARV")
    plan = plan_text(roster)
    assert re.search(r"PartitionFilters: \[[^\n]*?country_code#[^\n]*?PushedFilters", plan)
    assert roster.count() == jobs.country_roster(spark, f"{data_root}/sf0.001").count()


def test_profiles_copy_no_rows(spark, data_root):
    assert "Expand" not in plan_text(jobs.profile_raw_tables(spark, f"{data_root}/sf0.001"))


def test_gender_shares_add_up_when_one_gender_is_unknown(spark, data_root):
    from podium.plans import dashboard
    from podium.plans.model import RawGames

    model = RawGames.read(spark, f"{data_root}/sf0.001").model
    model.__dict__["fact_gender_participation"] = spark.createDataFrame(
        [("Judo", None, 4, 4), ("Golf", None, 6, 6)], "discipline string, male int, female int, total_participants int")
    assert {r["gender"]: (r["participants"], r["share"]) for r in dashboard.gender_split(model).collect()} == \
        {"Male": (None, 0.0), "Female": (10, 1.0)}
