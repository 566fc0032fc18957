"""Table primitives checked against brute force on small or sampled data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from podium.operators import graph, ranking, regression, sampling
from podium.plans.model import RawGames


def test_number_rows_is_a_permutation_independent_of_partitioning(spark):
    rows = [(i % 7, f"k{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, id int")
    results = []
    for parts in (1, 5):
        numbered = ranking.number_rows(df.repartition(parts), [F.col("a").desc(), F.col("b"), F.col("id")], "n")
        results.append(sorted((r.id, r.n) for r in numbered.collect()))
    assert results[0] == results[1]
    assert sorted(n for _, n in results[0]) == list(range(1, 201))
    by_id = dict(results[0])
    expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert [by_id[r[2]] for r in expected] == list(range(1, 201))


def test_rank_with_ties_matches_brute_force(spark):
    values = [5, 3, 5, None, 1, 3, 3, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.r for r in ranking.rank_with_ties(df, F.col("v"), "r").collect()}
    for i, v in enumerate(values):
        if v is None:
            bigger = sum(1 for w in values if w is not None)
        else:
            bigger = sum(1 for w in values if w is not None and w > v)
        assert got[i] == 1 + bigger


def test_seeded_sampling_laws(spark, data_root):
    athletes = RawGames.read(spark, f"{data_root}/sf0.001").model.dim_athlete
    n_in = athletes.count()
    once = sampling.inject_duplicates(athletes, "athlete_id", 100, 42)
    again = sampling.inject_duplicates(athletes.repartition(3), "athlete_id", 100, 42)
    assert once.count() == n_in + 100
    counts = once.groupBy("athlete_id").count()
    assert counts.where("count = 2").count() == 100 and counts.where("count > 2").count() == 0
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
    original = sorted(map(tuple, athletes.collect()))
    assert sorted(map(tuple, once.dropDuplicates(["athlete_id"]).collect())) == original

    blanked = sampling.inject_nulls(athletes, "athlete_id", "birth_year", 50, 42)
    assert blanked.count() == n_in
    assert blanked.where(F.col("birth_year").isNull()).count() == 50
    assert sorted(r.athlete_id for r in blanked.collect()) == [r[0] for r in original]
    other = sampling.inject_nulls(athletes.repartition(5), "athlete_id", "birth_year", 50, 42)
    assert sorted(map(tuple, blanked.collect()), key=str) == sorted(map(tuple, other.collect()), key=str)


def test_components_match_union_find(spark):
    # Made-up nodes: 1-2 share key a, 2-3 share key b, 4 alone, 5-6 share a.
    rows = [(1, "x", None), (2, "x", "p"), (3, None, "p"), (4, "y", "q"), (5, "z", None), (6, "z", "r")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    out = graph.components_by_shared_keys(df, "id", [("ka", F.col("a")), ("kb", F.col("b"))])
    assert {r.id: r.component for r in out.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_only_groups_that_meet_take_part_in_the_search(spark, monkeypatch):
    # Made-up nodes: 100 groups of 10 share key a; only two groups meet by key b.
    df = spark.range(1000).selectExpr("id", "id % 100 AS a", "if(id IN (7, 208, 308), -1, id) AS b")
    searched, search = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda links: searched.append(links.distinct().count()) or search(links))
    out = graph.components_by_shared_keys(df, "id", [("ka", F.col("a")), ("kb", F.col("b"))])
    assert {r.id: r.component for r in out.collect()} == {i: 7 if i % 100 == 8 else i % 100 for i in range(1000)}
    assert searched[0] <= 2


def _brute_force_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(name):
        return None if name is None else " ".join(name.split()).lower()

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            na, nb = norm(a[1]), norm(b[1])
            if na is None or na != nb:
                continue
            same_year = a[2] == b[2]
            same_place = (a[3] is not None and b[3] is not None and a[3].lower() == b[3].lower()
                          and a[4] is not None and b[4] is not None
                          and a[4].strip(" ").lower() == b[4].strip(" ").lower())
            if same_year or same_place:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    clusters = {r[0]: find(r[0]) for r in rows}
    sizes = {}
    for c in clusters.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {i: (c, sizes[c]) for i, c in clusters.items()}


def test_least_squares_matches_numpy(spark):
    x = [1.0, 2.0, 4.0, 7.0, 11.0]
    y = [2.0, 3.0, 7.0, 8.0, 15.0]
    df = spark.createDataFrame(list(zip(x, y)), "x double, y double")
    fit = regression.least_squares(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    pred = np.polyval([slope, intercept], x)
    r2 = 1 - np.sum((np.array(y) - pred) ** 2) / np.sum((np.array(y) - np.mean(y)) ** 2)
    assert abs(fit.slope - slope) < 1e-9 and abs(fit.intercept - intercept) < 1e-9 and abs(fit.r2 - r2) < 1e-9
    flat = regression.least_squares(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double"), "x", "y")
    assert flat.first().slope is None and flat.first().r2 is None


def test_grouped_helpers_and_row_counts(spark):
    from podium.operators import aggregate

    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), (None, 4)], "k string, v int")
    assert {r.k: r.n for r in aggregate.count_by(df, ["k"], "v", "n").collect()} == {"a": 1, "b": 1, None: 1}
    assert aggregate.sum_by(df, [], "v").first().v == 8
    assert {r.k: r.v for r in aggregate.avg_by(df, ["k"], "v").collect()} == {"a": 1.0, "b": 3.0, None: 4.0}
    assert aggregate.drop_null_rows(df, "v").count() == 3
    assert aggregate.project_rename(df, {"v": "value", "k": "key"}).columns == ["value", "key"]
    counts = aggregate.row_counts({"one": df, "two": df.limit(1)}, "raw").collect()
    assert sorted(map(tuple, counts)) == [("raw", "one", 4), ("raw", "two", 1)]


def test_rank_stays_global_under_a_country_filter(spark, data_root):
    from podium.plans import measures

    model = RawGames.read(spark, f"{data_root}/sf0.001").model
    everyone = {r.country: r.country_medal_rank for r in measures.country_medal_rank(model).collect()}
    some = list(everyone)[-3:]
    chosen = {r.country: r.country_medal_rank for r in measures.country_medal_rank(model, some).collect()}
    assert chosen == {c: everyone[c] for c in some}


def test_dedupe_matches_brute_force_on_random_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from podium.operators.dedupe import dedupe_by_key

    words = st.sampled_from(["a", "B", "b", " a", "é", ""]) | st.none()
    years = st.sampled_from([1990.0, 1991.0]) | st.none()
    row = st.tuples(st.integers(1, 4), years, words, words)

    def first_by_preference(rows):
        def order(r):
            return tuple((v is None, v if v is not None else 0 if i == 0 else "") for i, v in enumerate(r[1:]))
        kept = {}
        for r in sorted(rows, key=order):
            kept.setdefault(r[0], r)
        return sorted(kept.values(), key=lambda r: r[0])

    @settings(max_examples=15, deadline=None)
    @given(st.lists(row, min_size=1, max_size=12))
    def check(rows):
        df = spark.createDataFrame(rows, "id int, year double, country string, name string").repartition(3)
        got = sorted(map(tuple, dedupe_by_key(df, ["id"], ["year", "country", "name"]).collect()), key=lambda r: r[0])
        assert got == first_by_preference(rows)

    check()


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    from podium.plans import jobs

    folder = f"{data_root}/odd"
    names = ("clean_athletes", "country_lookup", "fact_athlete_counts", "medal_table", "rejected_athlete_rows")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({n: sorted(map(str, getattr(jobs, n)(spark, folder).collect())) for n in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
