"""Operators that search, compare and sample, against plain Python.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck
from podium.operators import dependencies
from podium.operators.dependencies import column_rules
from podium.operators.sampling import sample_per_group
from podium.operators.similarity import similar_pairs
from podium.plans import competitors, editions, jobs, matching, measures, versions
from podium.plans.model import RawGames
from podium.sources import quarantine
from podium.sources.csv import export_csv, read_csv
from podium.sources.raw import read_raw
from podium.sources.schemas import RAW_SCHEMAS, curated_schema


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def names(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["", "a", "ab", "é"] + ["".join(rng.choices("abé -", k=rng.randrange(1, 14))) for _ in range(n)]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_similar_pairs_match_all_pairs(spark, limit):
    left, right = names(1, 60), names(2, 90)
    expected = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= limit}
    found = similar_pairs(*[spark.createDataFrame([(t,) for t in [*x, None, x[9]]], "text string") for x in (left, right)], limit).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_medal_countries_find_the_country_that_is_meant(spark):
    medals = spark.createDataFrame([("Norland", 4), ("NORLND ", 2), ("Nowhere", 1), ("Sudland ", 3), (None, 1), ("Wetland", 5)], "country string, total_medals int")
    medals = medals.withColumns({"country_code": F.lit("X"), "medal_rank": F.lit(1)})
    counts = [("Norland", 5), ("Norland", 5), ("Norlands", 10), ("Sudland", 3), ("SUDLAND", 3), ("Unknown", 90), ("", 9), ("Westland", 8), ("Wotland", 8)]
    counts = spark.createDataFrame(counts, "country string, athlete_count int")
    found = {tuple(r) for r in matching.match_medal_countries(medals, counts).collect()}
    assert found == {("NORLND ", "Norland", 1), ("Nowhere", None, None), ("Sudland ", "SUDLAND", 0), ("Wetland", "Westland", 1)}
    rates = {r["country"]: r["total_medals"] for r in matching.medal_efficiency_by_meant_country(medals, counts).collect()}
    assert rates == {"Norland": 6, "SUDLAND": 3, "Westland": 5}


def expected_rules(rows: list[tuple], columns: list[str]) -> set:
    found = set()
    for size in range(1, len(columns)):
        for left in combinations(range(len(columns)), size):
            for right in set(range(len(columns))) - set(left):
                groups: dict = {}
                for r in rows:
                    groups.setdefault(tuple(r[i] for i in left), Counter())[r[right]] += 1
                share = 1 - sum(max(c.values()) for c in groups.values()) / len(rows)
                smaller = any(r == columns[right] and set(known) < {columns[i] for i in left} for known, r, _ in found)
                if share <= 0.1 and not smaller:
                    found.add((tuple(columns[i] for i in left), columns[right], round(share, 9)))
    return found


def test_rules_match_a_search_of_all_column_sets(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(300):
        a, b, c = rng.choice([None, 1, 2, 3]), rng.choice("xyz"), rng.choice([0.5, None])
        rows.append((a, b, c, f"{a}{b}" if rng.random() > 0.05 else "odd", (a or 0) % 2, "all"))
    table = spark.createDataFrame(rows, "a int, b string, c double, d string, e int, f string")
    found = {(left, right, round(share, 9)) for left, right, share in column_rules(table)}
    assert found == expected_rules(rows, table.columns)
    assert any(len(left) == 2 for left, _, _ in found)
    assert column_rules(table.limit(0)) == []


def test_rules_broken_where_the_rows_lie_bring_no_rows_together(spark, monkeypatch):
    rows = [(i, i % 7, i % 7 // 2, i * i % 11) for i in range(3000)]
    table, counted, count = spark.createDataFrame(rows, "id int, a int, b int, c int").coalesce(1), [], dependencies._broken_rows
    monkeypatch.setattr(dependencies, "_broken_rows", lambda hashed, rules, frequent: counted.extend(rules) or count(hashed, rules, frequent))
    assert {(left, right, round(share, 9)) for left, right, share in column_rules(table)} == expected_rules(rows, table.columns)
    assert set(counted) == {(("id",), "a"), (("id",), "b"), (("id",), "c"), (("a",), "b")}


def test_chunks_of_sorted_rows_never_part_a_value(monkeypatch):
    monkeypatch.setattr(dependencies, "CHUNK_ROWS", 50)
    rng = random.Random(8)
    table = pd.DataFrame(sorted((rng.choice([1, 2, *range(3, 60)]), rng.randrange(3), rng.randrange(4)) for _ in range(1000)), columns=["a", "b", "c"])
    rules = [(("a",), "b"), (("a", "c"), "b"), (("a", "b"), "c")]
    batches = [table.iloc[at:at + 7] for at in range(0, len(table), 7)]
    found = pd.concat(dependencies._count_broken(rules, whole="a")(iter(batches)))
    assert found["rule"].value_counts()[0] > 5
    for i, (left, right) in enumerate(rules):
        kept = table.groupby([*left, right]).size().groupby(list(left)).max().sum()
        assert found.loc[found["rule"] == i, "broken"].sum() == len(table) - kept


def test_versions_report_each_change_and_read_changed_buckets_only(spark, scratch):
    schema = curated_schema("dim_athlete")
    rows = [(i, f"n{i}", None if i % 5 else "Male", "AAA", None, 1990, 31) for i in range(400)]
    changed = [r for r in rows if r[0] != 7] + [(900, "new", None, None, None, None, None)]
    changed[3] = (3, "n3", "AAA", "Male", None, 1990, 31)
    for name, data, buckets in (("a", rows, 64), ("b", changed, 16), ("c", rows[::-1], 128), ("none", [], 8)):
        versions.store_version(spark.createDataFrame(data, schema), "athlete_id", f"{scratch}/{name}", buckets)

    def changes(x: str, y: str) -> set:
        return {tuple(r) for r in versions.version_changes(spark, f"{scratch}/{x}", f"{scratch}/{y}", schema, "athlete_id").collect()}

    both = (3, "changed", "gender,country_code")
    assert changes("a", "b") == {both, (7, "removed", None), (900, "added", None)}
    assert changes("b", "a") == {both, (7, "added", None), (900, "removed", None)}
    assert changes("a", "c") == set() and versions.changed_buckets(spark, f"{scratch}/a", f"{scratch}/c") == (64, [])
    common, differing = versions.changed_buckets(spark, f"{scratch}/a", f"{scratch}/b")
    assert common == 16 and 1 <= len(differing) <= 3
    assert len(changes("none", "a")) == 400 and {c for _, c, _ in changes("a", "none")} == {"removed"}


def test_storing_a_version_moves_no_rows_between_tasks(spark, scratch):
    table = spark.range(0, 3000, 1, 3).selectExpr("id AS athlete_id", "spark_partition_id() AS part")
    versions.store_version(table, "athlete_id", f"{scratch}/v", 16)
    stored = spark.read.parquet(f"{scratch}/v/rows").withColumn("file", F.input_file_name()).collect()
    files = {f: [r["_bucket"] for r in stored if r["file"] == f] for f in {r["file"] for r in stored}}
    assert len(stored) == 3000 and len({(r["file"], r["part"]) for r in stored}) == len(files) == 3
    assert all(buckets == sorted(buckets) for buckets in files.values())


def test_bad_records_are_kept_with_file_and_text(spark, scratch):
    good = '"2","O""x, y","Male","AAA"," Land ","Judo","1996.0"'
    bad = ['"?3","n","Male","AAA","Land","Judo","1996.0"', '"4","n","Male","AAA","Land","Judo"', '"5",,,,,,"1990.0","x"', '6,n,,,,,"x,y"']
    lines = [",".join(RAW_SCHEMAS["athletes"].fieldNames()), good, *bad, "7,,,,,,"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/drops")
    schema = RAW_SCHEMAS["athletes"]
    quarantine.load_csv_records(spark, f"{scratch}/drops", schema, f"{scratch}/table")
    assert tuple(quarantine.load_report(spark, f"{scratch}/table", schema).first()) == (6, 2, 2, 2)
    loaded = sorted(map(tuple, quarantine.good_rows(spark, f"{scratch}/table", schema).collect()))
    assert loaded == [(2, 'O"x, y', "Male", "AAA", " Land ", "Judo", 1996.0), (7, *[None] * 6)]
    kept = {r["raw_record"]: (r["outcome"], r["file"].rsplit(".", 1)[1]) for r in quarantine.quarantined_records(spark, f"{scratch}/table", schema).collect()}
    assert kept == dict(zip(bad, [(o, "txt") for o in ("bad_values", "bad_fields", "bad_fields", "bad_values")], strict=True))


def test_samples_have_the_exact_size_and_do_not_depend_on_partitions(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 > 0, F.lit("big")).when(F.col("id") % 200 == 0, F.lit("small")).alias("g"))
    drawn = {tuple(r) for r in sample_per_group(rows, ["g"], "id", 30, 42).collect()}
    assert Counter(g for _, g in drawn) == {"big": 30, "small": 25, None: 30}
    assert drawn == {tuple(r) for r in sample_per_group(rows.repartition(7), ["g"], "id", 30, 42).collect()}
    assert drawn != {tuple(r) for r in sample_per_group(rows, ["g"], "id", 30, 43).collect()}
    plan = sample_per_group(rows, ["g"], "id", 30, 42)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2  # once before the shuffle


def test_intervals_match_a_plain_bootstrap(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "AAA", int(f), int(m), "Gold" if w else None) for i, (f, m, w) in enumerate(zip(rng.integers(0, 4, 900), rng.integers(1, 9, 900), rng.random(900) < 0.1, strict=True))]
    rows += [(2000, None, 1, 1, "Gold"), (2001, "BBB", 0, 0, None), (2002, "AAA", None, 5, "Gold")]
    results = spark.createDataFrame(rows, "result_id long, country_code string, female int, male int, medal string")
    found = {r["country_code"]: tuple(r)[1:] for r in editions.medal_rate_intervals(results).collect()}
    assert found == {r["country_code"]: tuple(r)[1:] for r in editions.medal_rate_intervals(results.repartition(5)).collect()}
    assert found[None] == (1, 2, 0.5, None, None) and found["BBB"] == (0, 0, None, None, None)
    sent, won = (np.array([f(r) for r in rows[:900]]) for f in (lambda r: r[2] + r[3], lambda r: r[4] is not None))
    at = rng.integers(0, 900, (20_000, 900))
    assert found["AAA"][:2] == (won.sum(), sent.sum())
    assert found["AAA"][3:] == pytest.approx(np.quantile(won[at].sum(axis=1) / sent[at].sum(axis=1), [0.025, 0.975]), rel=0.02)


def test_summaries_grow_by_edition_and_stay_close(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    results, listed = editions.clean_results(read_raw(spark, folder, "event_results")), read_raw(spark, folder, "result_athletes")
    for part in (results.where("games_year < 2021"), results.where("games_year = 2021"), results.where("games_year = 2021")):
        competitors.store_athlete_summaries(part, listed, scratch)
    found = {tuple(r)[:2]: r[2] for r in competitors.athletes_ever_by_country(spark, scratch).collect()}
    assert found == {tuple(r)[:2]: r[2] for r in jobs.athletes_ever_by_country(spark, folder).collect()}
    rows = duck(folder).execute("""
        SELECT DISTINCT games_year, country_code, athlete_id FROM event_results JOIN result_athletes USING (result_id)
        WHERE games_year IS NOT NULL AND athlete_id IS NOT NULL""").fetchall()
    ever: dict = {}
    for year, code, athlete in rows:
        ever.setdefault(code, []).append((year, athlete))
    expected = {(year, code): len({a for y, a in seen if y <= year}) for code, seen in ever.items() for year in {y for y, _ in seen}}
    assert found == pytest.approx(expected, rel=0.05)


def test_selections_may_name_null_or_nothing(spark, scratch):
    results = [(1, 2021, "Judo", None), (2, 2017, None, "AAA"), (3, None, "Judo", "AAA")]
    results = spark.createDataFrame(results, "result_id long, games_year int, discipline string, country_code string")
    listed = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 2**40), (3, -7), (9, 8), (1, None)], "result_id long, athlete_id long")
    competitors.store_athlete_index(results, listed, scratch)
    chosen = {"all": competitors.Selection(), "no code": competitors.Selection(country_codes=[None]),
              "none": competitors.Selection(games_years=[1900]), "old": competitors.Selection(games_years=[2017, None], country_codes=["AAA"])}
    found = {(a, b): (either, both) for a, b, either, both in competitors.competitors_by_selection(spark, scratch, chosen).collect()}
    assert len(found) == 10
    assert found["all", "all"] == (3, 3) and found["no code", "no code"] == (1, 1) and found["none", "none"] == (0, 0)
    assert found["no code", "old"] == (3, 1) and found["all", "none"] == (3, 0)


@pytest.mark.parametrize("by", [["country_code"], ["country_code", "country"]])
def test_medals_per_athlete_follow_any_shared_grain(spark, data_root, by):
    model = RawGames.read(spark, f"{data_root}/odd").model
    totals: dict = {}
    for i, (fact, value) in enumerate(((model.fact_medals, "total_medals"), (model.fact_athlete_counts, "athlete_count"))):
        for r in fact.collect():
            own = totals.setdefault(tuple(r[c] for c in by), [None, None])
            own[i] = own[i] if r[value] is None else (own[i] or 0) + r[value]
    found = {tuple(r)[:len(by)]: tuple(r)[len(by):] for r in measures.medals_per_athlete(model, by).collect()}
    assert found == {k: (m, n, 0.0 if not n else None if m is None else m / n) for k, (m, n) in totals.items()}


def test_large_csv_files_are_split_when_values_hold_no_line_breaks(spark, scratch):
    rows = spark.range(20_000).select("id", F.concat(F.lit('a "quoted", '), F.col("id")).alias("text"))
    export_csv(rows.coalesce(1), scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, split = (read_csv(spark, scratch, rows.schema, multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
