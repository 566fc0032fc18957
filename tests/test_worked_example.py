"""Reports over one small set of made-up tables, with every result worked out by hand."""

from __future__ import annotations

import pytest

from podium.plans import dashboard, jobs
from podium.plans.model import RawGames
from podium.sources.schemas import RAW_SCHEMAS

GAMES = {
    "athletes": [
        (1, "ann lee", "Female", "AAA", " Aland", "Judo", 2000.0),
        (1, "ann lee", "Female", "AAA", " Aland", "Judo", 2000.0),
        (2, "BOB RAY", "Male", "AAA", "Aland", "Judo", 1990.0),
        (3, "Cy", "male", "AAA", None, "Golf", 1980.0),
        (4, "Di", "Female", "BBB", "Borea", "Judo", 2001.0),
        (5, "Ed", "Male", "BBB", "Borea", "Golf", None),
        (6, "Flo", None, None, "Aland", "Golf", 1999.0),
    ],
    "coaches": [
        (10, "Gus", "AAA", "Aland", "Judo", None), (10, "Gus", "AAA", "Aland", "Judo", None),
        (11, "Hal", "BBB", "Borea", "Judo", "Men"),
    ],
    "teams": [(20, " Tigers ", "Judo", "AAA", "Aland", 3), (21, "Ibex", "Golf", "BBB", "Borea", 2)],
    "entries_gender": [("Judo", 3, 1, 4), ("Golf", None, 2, 2)],
    "medals": [
        ("AAA", "Aland", 2, 1, 0, 3, 1), ("BBB", "Borea", 1, 0, 1, 5, 2), ("CCC", "Cania", None, 1, 1, 2, 3),
    ],
}

EXPECTED = {
    "kpi_cards": [(5, 3, 5)],
    "gender_split": [("Male", 3, 0.5), ("Female", 3, 0.5)],
    "top_medal_breakdown": [
        ("Aland", "gold", 2), ("Aland", "silver", 1), ("Aland", "bronze", 0),
        ("Borea", "gold", 1), ("Borea", "silver", 0), ("Borea", "bronze", 1),
        ("Cania", "gold", None), ("Cania", "silver", 1), ("Cania", "bronze", 1),
    ],
    "medal_efficiency": [("Borea", 2, 1, 2.0), ("Aland", 3, 3, 1.0)],
    "medals_per_athlete_by_country": [("AAA", "Aland", 3, 3, 1.0), ("BBB", "Borea", 2, 1, 2.0)],
    "country_lookup": [("AAA", "Aland"), ("BBB", "Borea"), (None, "Aland")],
    "check_relationships": [
        ("fact_medals.country", 1, 1), ("fact_athlete_counts.country_code", 1, 1), ("dim_athlete.country_code", 1, 1),
    ],
    "check_totals": [("entries_gender", 2, 1, 1), ("medals", 3, 2, 1)],
    "cleaning_audit": [
        ("athletes", "raw_rows", 7), ("athletes", "duplicate_rows_removed", 1), ("athletes", "missing_birth_year_dropped", 1),
        ("athletes", "country_filled_unknown", 1), ("athletes", "clean_rows", 5),
        ("coaches", "raw_rows", 3), ("coaches", "event_filled_unspecified", 2), ("coaches", "clean_rows", 3),
        ("teams", "raw_rows", 2), ("teams", "clean_rows", 2), ("entries_gender", "raw_rows", 2), ("entries_gender", "clean_rows", 2),
        ("medals", "raw_rows", 3), ("medals", "clean_rows", 3),
    ],
    "coaches_by_event": [("Judo", "Unspecified", 2, 1), ("Judo", "Men", 1, 1)],
    "coach_athlete_ratio_by_country": [("AAA", 3, 1, 3.0), ("BBB", 1, 1, 1.0)],
    "team_roster_reconciliation": [
        ("AAA", "Judo", 3, 2, 1), ("AAA", "Golf", 0, 1, -1), ("BBB", "Judo", 0, 1, -1), ("BBB", "Golf", 2, 0, 2), (None, "Golf", 0, 1, -1),
    ],
    "entries_roster_gender_reconciliation": [("Judo", 3, 1, 2, 1), ("Golf", 0, 2, 0, 1)],
    "country_profile": [
        ("AAA", "Aland", 3, 1, 1, 2, 31.0, 3), ("BBB", "Borea", 1, 1, 1, 1, 20.0, 2), ("CCC", None, 0, 0, 0, 0, None, None),
    ],
    "age_by_country_and_gender": [
        ("AAA", "Female", 1, 21.0, 21, 21), ("AAA", "Male", 2, 36.0, 31, 41), ("BBB", "Female", 1, 20.0, 20, 20), (None, "Other", 1, 22.0, 22, 22),
    ],
    "warehouse_reports": [
        ("top_countries_by_medals", "Aland", 3.0), ("top_countries_by_medals", "Borea", 2.0), ("top_countries_by_medals", "Cania", None),
        ("female_pct_by_discipline", "Judo", 75.0), ("female_pct_by_discipline", "Golf", None),
        ("top_countries_by_athletes", "Aland", 3.0), ("top_countries_by_athletes", "Borea", 1.0), ("top_countries_by_athletes", "Unknown", 1.0),
        ("discipline_popularity", "Judo", 3.0), ("discipline_popularity", "Golf", 2.0),
        ("avg_age_by_discipline", "Judo", 24.0), ("avg_age_by_discipline", "Golf", 31.5),
        ("medal_efficiency", "Aland", 1.0), ("medal_efficiency", "Borea", 2.0),
    ],
}


@pytest.fixture(scope="module")
def games(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("games"))
    for table, rows in GAMES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, games, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, games).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


def test_selections(spark, games):
    model = RawGames.read(spark, games).model
    assert [tuple(r) for r in dashboard.country_card(model, "AAA").collect()] == [("AAA", "Aland", 3, 3, 1.0)]
    page = {(r["visual"], r["label"]): r["value"] for r in dashboard.participation_page(model, ["Judo"], ["AAA"]).collect()}
    assert page == {
        ("gender_split", "Male"): 0.25, ("gender_split", "Female"): 0.75, ("female_participation", "Judo"): 0.75, ("average_age", "Judo"): 26.0,
    }
