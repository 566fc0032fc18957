"""Event results stored by edition, and the standings kept while they stream in."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from podium.plans import editions, pipeline
from podium.sources.schemas import CURATED_COLUMNS, EVENT_RESULTS
from podium.streaming.standings import run_medal_standings, stream_medal_standings

# Results made up for these tests: a repeated row, odd medal spellings, no year, no code.
ROWS = [
    (1, 2017, "Judo", "Men Open", "AAA", 0, 1, " gold "),
    (1, 2017, "Judo", "Men Open", "AAA", 0, 1, " gold "),
    (2, 2017, "Judo", "Women Open", "BBB", 1, 0, "SILVER"),
    (3, 2021, "Judo", "Women Open", "BBB", 2, None, "Gold"),
    (4, 2021, "Judo", "Men Open", None, 0, 1, "Bronze"),
    (5, 2021, "Judo", "Men Open", "AAA", 1, 3, "medal"),
    (6, None, "Judo", "Men Open", "AAA", 0, 1, "Gold"),
]


def _results(spark, rows=ROWS):
    return spark.createDataFrame(rows, EVENT_RESULTS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_loading_one_edition_again_leaves_the_others(spark, scratch):
    fact = f"{scratch}/fact"
    whole = _rows(editions.load_all_editions(_results(spark), fact))
    assert [r[0] for r in whole] == [1, 2, 3, 4, 5, 6]
    for year in (2017, None):
        editions.load_edition(_results(spark), fact, year)
        assert _rows(editions.read_results(spark, fact)) == whole
    corrected = [(2, 2017, "Judo", "Women Open", "BBB", 1, 0, None), (9, 2021, "Judo", "Men Open", "CCC", 0, 1, "Gold")]
    editions.load_edition(_results(spark, corrected), fact, 2017)
    assert _rows(editions.read_results(spark, fact)) == sorted([corrected[0], *(r for r in whole if r[1] != 2017)], key=str)
    editions.load_edition(_results(spark, corrected), fact, None)
    assert [r[0] for r in _rows(editions.read_results(spark, fact))] == [2, 3, 4, 5]


def test_medal_table_shows_who_rose(spark):
    table = _rows(editions.medal_table_by_edition(editions.clean_results(_results(spark))))
    assert table == [
        (2017, "AAA", 1, 0, 0, 1, 1, None), (2017, "BBB", 0, 1, 0, 1, 2, None),
        (2021, "BBB", 1, 0, 0, 1, 1, 1), (2021, None, 0, 0, 1, 1, 2, None),
    ]


def test_trends_skip_incomplete_entries(spark):
    trends = _rows(editions.participation_trends(editions.clean_results(_results(spark))))
    assert trends == [(2017, "Judo", 2, 1, 2, 0.5, None), (2021, "Judo", 3, 3, 5, 0.6, pytest.approx(0.1))]


def test_standings_survive_restarts_and_late_copies(spark, scratch):
    drops, work = f"{scratch}/drops", f"{scratch}/work"
    _results(spark, ROWS[:3]).coalesce(1).write.parquet(drops)
    assert len(_rows(stream_medal_standings(spark, drops, work, batch_bytes=1))) == 2
    _results(spark, ROWS).repartition(3).write.mode("append").parquet(drops)  # the first results come again
    got = _rows(stream_medal_standings(spark, drops, work, batch_bytes=1))
    expected = editions.medal_table_by_edition(editions.clean_results(_results(spark))).drop("rank_change")
    assert got == _rows(expected)
    run_medal_standings(spark, drops, f"{work}/standings", f"{work}/checkpoint")
    assert _rows(stream_medal_standings(spark, drops, work)) == got


def test_refresh_date_is_the_utc_day_of_the_last_run(spark, data_root, scratch):
    def curated(moment):
        pipeline.curate_games_model(spark, f"{data_root}/odd", scratch, export=False, run_time=moment)
        return pipeline.data_refresh_date(spark, scratch).first()[0]

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert curated(datetime(2021, 8, 8, 23, 30, tzinfo=timezone.utc)) == date(2021, 8, 8)
        assert curated(datetime(2022, 1, 1, tzinfo=timezone.utc)) == date(2022, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_need_their_tables(spark):
    status = dict.fromkeys(CURATED_COLUMNS, "loaded") | {"fact_medals": "refused"}
    with pytest.raises(ValueError, match="fact_medals"):
        pipeline.warehouse_reports(spark, "any", status)
