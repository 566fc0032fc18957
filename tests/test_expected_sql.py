"""Every job agrees with the DuckDB statement of its expected result."""

from __future__ import annotations

import pytest

from conftest import duck, normalized
from podium.plans import jobs
from podium.plans.expected_sql import EXPECTED_SQL

# Reports whose row order is part of the result.
ORDERED = {
    "female_pct_by_discipline", "female_share_by_discipline", "discipline_popularity",
    "avg_age_by_discipline", "medal_efficiency", "top_countries_by_athletes", "country_athletes_page",
}
JOBS = sorted(name for name in EXPECTED_SQL if hasattr(jobs, name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_expected_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    expected = duck(folder).execute(EXPECTED_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    ordered = name in ORDERED
    assert normalized(got, ordered) == normalized(expected, ordered)


def test_medal_efficiency_at_sf001(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected = duck(folder).execute(EXPECTED_SQL["medal_efficiency"]).fetchall()
    got = [tuple(r) for r in jobs.medal_efficiency(spark, folder).collect()]
    assert normalized(got, True) == normalized(expected, True)
