"""Cleaning and modelling rules on small hand-built tables."""

from __future__ import annotations

from podium.plans import analytics, cleaning, dashboard, measures
from podium.plans import model as star
from podium.sources.schemas import RAW_SCHEMAS

NBSP = "\u00a0"


def athletes(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["athletes"])


def medals(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["medals"])


def test_dedupe_keeps_row_with_year_under_any_partitioning(spark):
    rows = [
        (1, "a b", "Male", "AAA", "Alpha", "Judo", None),
        (1, "a b", "Male", "AAA", "Alpha", "Judo", 1991.0),
        (1, "a b", "Male", "AAA", None, "Judo", 1990.0),
        (2, "c d", "Female", "BBB", "Beta", "Judo", None),
    ]
    for parts in (1, 3):
        out = cleaning.clean_athletes(athletes(spark, rows).repartition(parts)).collect()
        assert [(r.athlete_id, r.birth_year, r.country, r.age_at_games) for r in out] == [(1, 1990, "Unknown", 31)]


def test_null_year_survivor_is_dropped_not_replaced(spark):
    rows = [(5, "x", "Male", "AAA", "Alpha", "Judo", None), (5, "x", "Male", "AAA", "Alpha", "Judo", None)]
    assert cleaning.clean_athletes(athletes(spark, rows)).count() == 0


def test_name_and_country_text_rules(spark):
    rows = [
        (1, "  o'brien jean-luc  ", "Male", "AAA", "  ", "Judo", 1990.0),
        (2, f"ÉLODIE mcdonald{NBSP}", "Female", "AAA", f"Alpha{NBSP}", "Judo", 1990.0),
        (3, None, "Male", "AAA", "\tAlpha ", "Judo", 1990.0),
    ]
    out = {r.athlete_id: r for r in cleaning.clean_athletes(athletes(spark, rows)).collect()}
    assert out[1].name == "O'brien Jean-luc"
    assert out[1].country == ""
    assert out[2].name == f"Élodie Mcdonald{NBSP}"
    assert out[2].country == f"Alpha{NBSP}"
    assert out[3].name is None
    assert out[3].country == "\tAlpha"


def test_country_lookup_prefers_common_real_name(spark):
    rows = [
        (1, "a", "Male", "AAA", "Alpha", "Judo", 1990.0),
        (2, "a", "Male", "AAA", None, "Judo", 1990.0),
        (3, "a", "Male", "AAA", None, "Judo", 1990.0),
        (4, "a", "Male", "BBB", None, "Judo", 1990.0),
        (5, "a", "Male", "CCC", None, "Judo", 1990.0),
        (6, "a", "Male", "DDD", "Zeta", "Judo", 1990.0),
        (7, "a", "Male", "DDD", "Eta", "Judo", 1990.0),
        (8, "a", "Male", None, "Theta", "Judo", 1990.0),
    ]
    clean = cleaning.clean_athletes(athletes(spark, rows))
    assert star.dim_country(clean).count() == 7
    lookup = {r.country_code: r.country for r in star.country_lookup(clean).collect()}
    assert lookup == {"AAA": "Alpha", "BBB": "Unknown", "CCC": "Unknown", "DDD": "Eta", None: "Theta"}


def test_relationships_do_not_multiply_rows(spark):
    rows = [
        (1, "a", "Male", "AAA", "Alpha", "Judo", 1990.0),
        (2, "a", "Male", "AAA", None, "Judo", 1990.0),
        (3, "a", "Male", "BBB", None, "Judo", 1990.0),
    ]
    games = star.RawGames({"athletes": athletes(spark, rows), "medals": medals(spark, [
        ("AAA", "Alpha", 1, 0, 0, 1, 1), ("BBB", "Unknown", 1, 0, 0, 1, 2)]),
        "entries_gender": spark.createDataFrame([], RAW_SCHEMAS["entries_gender"])})
    m = games.model
    assert measures.athlete_counts_with_country(m).count() == m.fact_athlete_counts.count()
    assert measures.athletes_with_country(m).count() == 3
    with_code = {r.country: r.dim_country_code for r in measures.medals_with_country(m).collect()}
    assert with_code == {"Alpha": "AAA", "Unknown": None}


def test_three_ranks_and_ties(spark):
    rows = [
        ("KEN", "Kenya", 5, 5, 5, 15, 2),
        ("JAM", "Jamaica", 5, 5, 5, 15, 1),
        ("NED", "Netherlands", 6, 0, 0, 6, 3),
        ("POL", "Poland", 1, 1, 14, 16, 4),
        ("XXX", "Nulland", 1, None, 1, 2, 5),
    ]
    clean = cleaning.clean_medals(medals(spark, rows))
    ranks = {r.country_code: r.rank_recomputed for r in clean.collect()}
    assert ranks == {"NED": 1, "JAM": 2, "KEN": 3, "POL": 4, "XXX": 5}
    cmp = {r.country_code: (r.tied_rank, r.rank_disagrees) for r in analytics.medal_rank_comparison(clean).collect()}
    assert cmp == {"POL": (1, False), "JAM": (2, True), "KEN": (2, True), "NED": (4, True), "XXX": (5, False)}
    top = analytics.top_countries_by_medals(star.fact_medals(clean), k=2).collect()
    assert [r.country for r in top] == ["Poland", "Jamaica"]


def test_medal_efficiency_rounds_half_up_from_exact_quotient(spark):
    fact_medals = spark.createDataFrame([("AAA", "Alpha", 201, 0, 0, 201, 1)],
                                        "country_code string, country string, gold int, silver int, bronze int, "
                                        "total_medals int, medal_rank int")
    counts = spark.createDataFrame([("AAA", "Alpha", "Judo", 400)],
                                   "country_code string, country string, discipline string, athlete_count int")
    out = analytics.medal_efficiency(fact_medals, counts).collect()
    assert out[0].medals_per_athlete == 0.503


def test_zero_participants(spark):
    entries = spark.createDataFrame([("Empty", 0, 0, 0), ("Judo", 3, 1, 4)], RAW_SCHEMAS["entries_gender"])
    games = star.RawGames({
        "athletes": athletes(spark, []), "medals": medals(spark, []), "entries_gender": entries,
    })
    pct = analytics.female_pct_by_discipline(games.model.fact_gender_participation).collect()
    assert [(r.discipline, r.female_pct) for r in pct] == [("Judo", 75.0), ("Empty", None)]
    shares = {r.discipline: r.female_participation for r in dashboard.female_share_by_discipline(games.model).collect()}
    assert shares == {"Judo": 0.75, "Empty": 0.0}


def test_totals_keep_nulls(spark):
    raw = medals(spark, [("AAA", "Alpha", 1, None, 1, 3, 1), ("BBB", "Beta", 1, 1, 1, 4, 2)])
    clean = cleaning.clean_medals(raw).collect()
    assert {r.country_code: r.total_validated for r in clean} == {"AAA": None, "BBB": 3}


def test_discipline_selection_leaves_medals(spark):
    rows = [
        (1, "a", "Female", "AAA", "Alpha", "Judo", 1990.0),
        (2, "b", "Male", "AAA", "Alpha", "Golf", 1980.0),
    ]
    games = star.RawGames({
        "athletes": athletes(spark, rows),
        "medals": medals(spark, [("AAA", "Alpha", 1, 2, 3, 6, 1)]),
        "entries_gender": spark.createDataFrame([("Judo", 2, 2, 4), ("Golf", 0, 5, 5)], RAW_SCHEMAS["entries_gender"]),
    })
    kpis = dashboard.discipline_sliced_kpis(games.model, ["Judo"]).first()
    assert (kpis.total_medals, kpis.total_athletes, kpis.female_participation, kpis.avg_age) == (6, 1, 0.5, 31.0)
    whole = measures.female_participation(games.model).first()
    assert whole.female_participation == 2 / 9
    country = dashboard.country_sliced_kpis(games.model, ["AAA", "ZZZ"]).first()
    assert (country.total_medals, country.total_athletes, country.female_participation) == (6, 2, 2 / 9)


def test_rejected_rows_with_one_hot_id(spark):
    hot = [(9, "x", "Male", "AAA", "Alpha", "Judo", 1990.0)] * 40 + [(9, "x", "Male", "AAA", "Alpha", "Judo", None)] * 5
    rest = [(1, "y", "Male", "AAA", "Alpha", "Judo", None), (2, "z", "Male", "AAA", "Alpha", "Judo", 1999.0)]
    raw = athletes(spark, hot + rest).repartition(4)
    rejected = cleaning.rejected_athlete_rows(raw).collect()
    reasons = [(r.athlete_id, r.reason, r.birth_year) for r in rejected]
    assert reasons.count((9, "duplicate_id", 1990.0)) == 39
    assert reasons.count((9, "duplicate_id", None)) == 5
    assert (1, "missing_birth_year", None) in reasons
    assert len(rejected) + cleaning.clean_athletes(raw).count() == len(hot + rest)
