"""DuckDB SQL stating what each query returns, over the raw tables.

The raw tables are registered as views under their own names (athletes,
coaches, teams, entries_gender, medals, event_results, result_athletes, editions). Every statement is self-contained
and is written from the definitions of the queries, independently of the
Spark plans, so comparing the two checks the plans. DuckDB differs from
Spark in a few places that the statements spell out:

* ``trim(x, ' ')`` strips only U+0020, as Spark's ``trim`` does.
* Title case is built from ``upper`` on the first character of each
  space-separated word and ``lower`` on the rest.
* Rounding half away from zero of a non-negative quotient n / d to k
  decimals is ``((2 * n * 10^k + d) // (2 * d)) / 10^k``, exact in integers.
* Integer sums are cast to BIGINT and ranks to INTEGER.

Queries whose result is an estimate, an open sample or a graph closure are
checked by their own tests instead (see ``tests/``).
"""

from __future__ import annotations

from podium.sources.schemas import RAW_SCHEMAS

# Clean athletes: the preferred raw row per id, then the repairs.
CLEAN_ATHLETES_CTE = """
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY athlete_id
            ORDER BY birth_year ASC NULLS LAST, country ASC NULLS LAST, name ASC NULLS LAST,
                     gender ASC NULLS LAST, country_code ASC NULLS LAST, discipline ASC NULLS LAST
        ) AS rn
        FROM athletes
    ) WHERE rn = 1
),
clean AS (
    SELECT
        athlete_id,
        CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(
            string_split(trim(name, ' '), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') END AS name,
        gender,
        country_code,
        coalesce(trim(country, ' '), 'Unknown') AS country,
        discipline,
        CAST(birth_year AS INTEGER) AS birth_year,
        CAST(2021 - CAST(birth_year AS INTEGER) AS INTEGER) AS age_at_games
    FROM kept
    WHERE birth_year IS NOT NULL
)"""

FACTS_CTE = CLEAN_ATHLETES_CTE + """,
dim_athlete AS (
    SELECT athlete_id, name, gender, country_code, discipline, birth_year, age_at_games FROM clean
),
fact_athlete_counts AS (
    SELECT country_code, country, discipline, CAST(count(athlete_id) AS INTEGER) AS athlete_count
    FROM clean GROUP BY country_code, country, discipline
),
pairs AS (
    SELECT country_code, country, count(*) AS n FROM clean GROUP BY country_code, country
),
lookup AS (
    SELECT d.country_code, coalesce(b.country, 'Unknown') AS country
    FROM (SELECT DISTINCT country_code FROM clean) d
    LEFT JOIN (
        SELECT country_code, country FROM (
            SELECT country_code, country,
                   row_number() OVER (PARTITION BY country_code ORDER BY n DESC, country ASC) AS r
            FROM pairs WHERE country NOT IN ('Unknown', '')
        ) WHERE r = 1
    ) b ON d.country_code IS NOT DISTINCT FROM b.country_code
),
clean_medals AS (
    SELECT country_code, country, gold, silver, bronze, total, rank,
           gold + silver + bronze AS total_validated,
           CAST(row_number() OVER (
               ORDER BY gold DESC NULLS LAST, silver DESC NULLS LAST, bronze DESC NULLS LAST,
                        country_code ASC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS rank_recomputed
    FROM medals
),
fact_medals AS (
    SELECT country_code, country, gold, silver, bronze,
           total_validated AS total_medals, rank_recomputed AS medal_rank
    FROM clean_medals
),
fact_gender_participation AS (
    SELECT discipline, male, female, male + female AS total_participants FROM entries_gender
),
clean_coaches AS (
    SELECT coach_id,
           CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(
               string_split(trim(name, ' '), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') END AS name,
           country_code, country, discipline, coalesce(event, 'Unspecified') AS event
    FROM coaches
),
clean_teams AS (
    SELECT team_id, trim(team_name, ' ') AS team_name, discipline, country_code, country, num_athletes FROM teams
),
dim_country AS (SELECT DISTINCT country_code, country FROM clean),
dim_discipline AS (SELECT DISTINCT discipline AS discipline_name FROM clean)"""


def _with(body: str) -> str:
    return "WITH " + FACTS_CTE.strip() + "\n" + body.strip()


def _half_up(num: str, den: str, digits: int) -> str:
    scale = 10 ** digits
    return f"CAST(((2 * ({num}) * {scale} + ({den})) // (2 * ({den}))) AS DOUBLE) / {scale}"


def _ratio_or_zero(num: str, den: str) -> str:
    return f"CASE WHEN coalesce({den}, 0) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / {den} END"


CLEAN_ATHLETES = _with("SELECT * FROM clean")
CLEAN_COACHES = _with("SELECT * FROM clean_coaches")
CLEAN_TEAMS = _with("SELECT * FROM clean_teams")
CLEAN_ENTRIES_GENDER = "SELECT discipline, female, male, total, male + female AS total_validated FROM entries_gender"
CLEAN_MEDALS = _with("SELECT * FROM clean_medals")
DIM_COUNTRY = _with("SELECT * FROM dim_country")
DIM_DISCIPLINE = _with("SELECT * FROM dim_discipline")
DIM_ATHLETE = _with("SELECT * FROM dim_athlete")
FACT_MEDALS = _with("SELECT * FROM fact_medals")
FACT_GENDER_PARTICIPATION = _with("SELECT * FROM fact_gender_participation")
FACT_ATHLETE_COUNTS = _with("SELECT * FROM fact_athlete_counts")
COUNTRY_LOOKUP = _with("SELECT * FROM lookup")

CURATE_GAMES_MODEL = _with("""
SELECT * FROM (
    SELECT 'raw' AS stage, 'athletes' AS table_name, count(*) AS row_count FROM athletes
    UNION ALL SELECT 'raw', 'coaches', count(*) FROM coaches
    UNION ALL SELECT 'raw', 'teams', count(*) FROM teams
    UNION ALL SELECT 'raw', 'entries_gender', count(*) FROM entries_gender
    UNION ALL SELECT 'raw', 'medals', count(*) FROM medals
    UNION ALL SELECT 'cleaned', 'athletes', count(*) FROM clean
    UNION ALL SELECT 'cleaned', 'coaches', count(*) FROM clean_coaches
    UNION ALL SELECT 'cleaned', 'teams', count(*) FROM clean_teams
    UNION ALL SELECT 'curated', 'dim_country', count(*) FROM dim_country
    UNION ALL SELECT 'curated', 'dim_discipline', count(*) FROM dim_discipline
    UNION ALL SELECT 'curated', 'dim_athlete', count(*) FROM dim_athlete
    UNION ALL SELECT 'curated', 'fact_medals', count(*) FROM fact_medals
    UNION ALL SELECT 'curated', 'fact_gender_participation', count(*) FROM fact_gender_participation
    UNION ALL SELECT 'curated', 'fact_athlete_counts', count(*) FROM fact_athlete_counts
)""")

CSV_EXPORT_ROUNDTRIP = _with("""
SELECT table_name, rows_written, rows_written - lost AS rows_read FROM (
    SELECT 'dim_country' AS table_name, count(*) AS rows_written, 0 AS lost FROM dim_country
    UNION ALL SELECT 'dim_discipline', count(*), count(*) FILTER (WHERE discipline_name IS NULL) FROM dim_discipline
    UNION ALL SELECT 'dim_athlete', count(*), 0 FROM dim_athlete
    UNION ALL SELECT 'fact_medals', count(*), 0 FROM fact_medals
    UNION ALL SELECT 'fact_gender_participation', count(*), 0 FROM fact_gender_participation
    UNION ALL SELECT 'fact_athlete_counts', count(*), 0 FROM fact_athlete_counts
)""")

CLEANING_AUDIT = _with("""
SELECT * FROM (
    SELECT 'athletes' AS table_name, 'raw_rows' AS rule, count(*) AS rows FROM athletes
    UNION ALL SELECT 'athletes', 'duplicate_rows_removed', count(*) - count(DISTINCT athlete_id) FROM athletes
    UNION ALL SELECT 'athletes', 'missing_birth_year_dropped', count(*) FILTER (WHERE birth_year IS NULL) FROM kept
    UNION ALL SELECT 'athletes', 'country_filled_unknown',
        count(*) FILTER (WHERE birth_year IS NOT NULL AND country IS NULL) FROM kept
    UNION ALL SELECT 'athletes', 'clean_rows', count(*) FROM clean
    UNION ALL SELECT 'coaches', 'raw_rows', count(*) FROM coaches
    UNION ALL SELECT 'coaches', 'event_filled_unspecified', count(*) FILTER (WHERE event IS NULL) FROM coaches
    UNION ALL SELECT 'coaches', 'clean_rows', count(*) FROM coaches
    UNION ALL SELECT 'teams', 'raw_rows', count(*) FROM teams
    UNION ALL SELECT 'teams', 'clean_rows', count(*) FROM teams
    UNION ALL SELECT 'entries_gender', 'raw_rows', count(*) FROM entries_gender
    UNION ALL SELECT 'entries_gender', 'clean_rows', count(*) FROM entries_gender
    UNION ALL SELECT 'medals', 'raw_rows', count(*) FROM medals
    UNION ALL SELECT 'medals', 'clean_rows', count(*) FROM medals
)""")

REJECTED_ATHLETE_ROWS = """
SELECT athlete_id, name, gender, country_code, country, discipline, birth_year,
       CASE WHEN rn > 1 THEN 'duplicate_id' ELSE 'missing_birth_year' END AS reason
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY athlete_id
        ORDER BY birth_year ASC NULLS LAST, country ASC NULLS LAST, name ASC NULLS LAST,
                 gender ASC NULLS LAST, country_code ASC NULLS LAST, discipline ASC NULLS LAST
    ) AS rn
    FROM athletes
)
WHERE rn > 1 OR birth_year IS NULL
"""

CHECK_TOTALS = """
SELECT 'entries_gender' AS table_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE (female + male) IS DISTINCT FROM total) AS mismatches,
       count(*) FILTER (WHERE female IS NULL OR male IS NULL) AS null_parts
FROM entries_gender
UNION ALL
SELECT 'medals', count(*),
       count(*) FILTER (WHERE (gold + silver + bronze) IS DISTINCT FROM total),
       count(*) FILTER (WHERE gold IS NULL OR silver IS NULL OR bronze IS NULL)
FROM medals
"""

# The warehouse rules: (table, column, rule, length).
_RULES = [
    ("dim_country", "country_code", "not_null", None), ("dim_country", "country_code", "max_length", 10),
    ("dim_country", "country", "not_null", None), ("dim_country", "country", "max_length", 100),
    ("dim_discipline", "discipline_name", "not_null", None), ("dim_discipline", "discipline_name", "max_length", 100),
    ("dim_athlete", "athlete_id", "not_null", None), ("dim_athlete", "name", "not_null", None),
    ("dim_athlete", "name", "max_length", 150), ("dim_athlete", "gender", "max_length", 10),
    ("dim_athlete", "country_code", "max_length", 10), ("dim_athlete", "discipline", "max_length", 100),
    ("fact_medals", "country_code", "max_length", 10), ("fact_medals", "country", "max_length", 100),
    ("fact_gender_participation", "discipline", "max_length", 100),
    ("fact_athlete_counts", "country_code", "max_length", 10), ("fact_athlete_counts", "country", "max_length", 100),
    ("fact_athlete_counts", "discipline", "max_length", 100),
]


def _rule_select(table: str, column: str, rule: str, n: int | None, empty_is_null: bool = False) -> str:
    if rule == "not_null":
        cond = f"{column} IS NULL" + (f" OR CAST({column} AS VARCHAR) = ''" if empty_is_null else "")
        label = "not_null"
    else:
        cond = f"length({column}) > {n}"
        label = f"max_length_{n}"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{label}' AS rule, "
            f"count(*) FILTER (WHERE {cond}) AS violations FROM {table}")


CHECK_CONSTRAINTS = _with("SELECT * FROM (" + "\nUNION ALL ".join(_rule_select(*r) for r in _RULES) + ")")

LOAD_WAREHOUSE_TABLES = _with("""
SELECT t.table_name,
       CASE WHEN coalesce(v.violations, 0) > 0 THEN 'refused' ELSE 'loaded' END AS status,
       CASE WHEN coalesce(v.violations, 0) > 0 THEN 0 ELSE t.n END AS rows_loaded
FROM (
    SELECT 'dim_country' AS table_name, count(*) AS n FROM dim_country
    UNION ALL SELECT 'dim_discipline', count(*) FILTER (WHERE discipline_name IS NOT NULL) FROM dim_discipline
    UNION ALL SELECT 'dim_athlete', count(*) FROM dim_athlete
    UNION ALL SELECT 'fact_medals', count(*) FROM fact_medals
    UNION ALL SELECT 'fact_gender_participation', count(*) FROM fact_gender_participation
    UNION ALL SELECT 'fact_athlete_counts', count(*) FROM fact_athlete_counts
) t
LEFT JOIN (
    SELECT table_name, sum(violations) AS violations FROM (
""" + "\n        UNION ALL ".join(_rule_select(*r, empty_is_null=True) for r in _RULES) + """
    ) GROUP BY table_name
) v USING (table_name)
""")


def _profile_select(table: str, column: str, position: int, is_text: bool) -> str:
    padded = f"count(*) FILTER (WHERE {column} IS NOT NULL AND trim({column}, ' ') <> {column})" if is_text \
        else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, count(DISTINCT {column}) AS distinct_values, "
            f"{padded} AS padded FROM {table}")


PROFILE_RAW_TABLES = "\nUNION ALL ".join(
    _profile_select(t, f.name, i, f.dataType.simpleString() == "string")
    for t, schema in RAW_SCHEMAS.items() for i, f in enumerate(schema.fields)
)

COUNTRY_MEDAL_RANK_CTE = """,
per_country AS (SELECT country, CAST(sum(total_medals) AS BIGINT) AS total_medals FROM fact_medals GROUP BY country),
country_rank AS (
    SELECT country, total_medals,
           CAST(rank() OVER (ORDER BY coalesce(total_medals, 0) DESC) AS INTEGER) AS country_medal_rank
    FROM per_country
)"""


def _with_rank(body: str) -> str:
    return "WITH " + (FACTS_CTE + COUNTRY_MEDAL_RANK_CTE).strip() + "\n" + body.strip()


COUNTRY_MEDAL_RANK = _with_rank("SELECT * FROM country_rank")

MEDAL_TABLE = _with_rank("""
SELECT m.country, m.gold, m.silver, m.bronze, m.total_medals, m.medal_rank, r.country_medal_rank
FROM fact_medals m LEFT JOIN country_rank r ON m.country IS NOT DISTINCT FROM r.country
""")

GENDER_SPLIT = _with("""
SELECT gender, participants,
       CASE WHEN both_sum = 0 THEN 0.0 ELSE CAST(coalesce(participants, 0) AS DOUBLE) / both_sum END AS share
FROM (
    SELECT 'Male' AS gender, CAST(sum(male) AS BIGINT) AS participants FROM fact_gender_participation
    UNION ALL SELECT 'Female', CAST(sum(female) AS BIGINT) FROM fact_gender_participation
) CROSS JOIN (
    SELECT coalesce(sum(male), 0) + coalesce(sum(female), 0) AS both_sum FROM fact_gender_participation
)
""")

AGE_PROFILE = _with("SELECT discipline, avg(age_at_games) AS avg_age FROM dim_athlete GROUP BY discipline")

COUNTRY_CARD = _with("""
SELECT 'ARV' AS country_code, l.country, m.total_medals, a.total_athletes,
       CASE WHEN coalesce(a.total_athletes, 0) = 0 THEN 0.0
            ELSE CAST(m.total_medals AS DOUBLE) / a.total_athletes END AS medals_per_athlete
FROM (SELECT max(country) AS country FROM lookup WHERE country_code = 'ARV') l
CROSS JOIN (
    SELECT CAST(sum(total_medals) AS BIGINT) AS total_medals FROM fact_medals
    WHERE country IN (SELECT country FROM lookup WHERE country_code = 'ARV' AND country <> 'Unknown')
) m
CROSS JOIN (
    SELECT CAST(sum(athlete_count) AS BIGINT) AS total_athletes FROM fact_athlete_counts WHERE country_code = 'ARV'
) a
""")

COUNTRY_DISCIPLINES = _with("""
SELECT discipline, CAST(sum(athlete_count) AS BIGINT) AS total_athletes
FROM fact_athlete_counts WHERE country_code = 'ARV' GROUP BY discipline
""")

COUNTRY_ROSTER = _with("""
SELECT athlete_id, name, discipline, gender, age_at_games FROM dim_athlete WHERE country_code = 'ARV'
""")

DISCIPLINE_SLICED_KPIS = _with(f"""
SELECT
    (SELECT CAST(sum(total_medals) AS BIGINT) FROM fact_medals) AS total_medals,
    (SELECT CAST(sum(athlete_count) AS BIGINT) FROM fact_athlete_counts
        WHERE discipline IN ('Athletics', 'Swimming')) AS total_athletes,
    (SELECT {_ratio_or_zero('sum(female)', 'sum(total_participants)')} FROM fact_gender_participation
        WHERE discipline IN ('Athletics', 'Swimming')) AS female_participation,
    (SELECT avg(age_at_games) FROM dim_athlete WHERE discipline IN ('Athletics', 'Swimming')) AS avg_age
""")

_SELECTED = "('ARV', 'YOA', 'QZX')"

COUNTRY_SLICED_KPIS = _with(f"""
SELECT total_medals, total_gold, total_athletes,
       {_ratio_or_zero('total_medals', 'total_athletes')} AS medals_per_athlete,
       female_participation
FROM (
    SELECT
        (SELECT CAST(sum(total_medals) AS BIGINT) FROM fact_medals WHERE country IN (
            SELECT country FROM lookup WHERE country_code IN {_SELECTED} AND country <> 'Unknown')) AS total_medals,
        (SELECT CAST(sum(gold) AS BIGINT) FROM fact_medals WHERE country IN (
            SELECT country FROM lookup WHERE country_code IN {_SELECTED} AND country <> 'Unknown')) AS total_gold,
        (SELECT CAST(sum(athlete_count) AS BIGINT) FROM fact_athlete_counts
            WHERE country_code IN {_SELECTED}) AS total_athletes,
        (SELECT {_ratio_or_zero('sum(female)', 'sum(total_participants)')}
            FROM fact_gender_participation) AS female_participation
)
""")

MEDALS_WITH_COUNTRY = _with("""
SELECT m.*, c.dim_country_code
FROM fact_medals m
LEFT JOIN (
    SELECT country, min(country_code) AS dim_country_code FROM lookup
    WHERE country NOT IN ('Unknown', '') GROUP BY country
) c ON m.country = c.country
""")

MEDAL_EFFICIENCY_REGRESSION_CTE = """,
per_code AS (
    SELECT l.country_code, l.country, m.total_medals, a.total_athletes
    FROM lookup l
    LEFT JOIN (SELECT country_code, CAST(sum(athlete_count) AS BIGINT) AS total_athletes
               FROM fact_athlete_counts GROUP BY country_code) a ON l.country_code = a.country_code
    LEFT JOIN (SELECT country, CAST(sum(total_medals) AS BIGINT) AS total_medals
               FROM fact_medals GROUP BY country) m ON l.country <> 'Unknown' AND m.country = l.country
    WHERE l.country_code IS NOT NULL
)"""

MEDALS_PER_ATHLETE_BY_COUNTRY = "WITH " + (FACTS_CTE + MEDAL_EFFICIENCY_REGRESSION_CTE).strip() + f"""
SELECT country_code, country, total_medals, total_athletes,
       {_ratio_or_zero('total_medals', 'total_athletes')} AS medals_per_athlete
FROM per_code
"""

MEDAL_EFFICIENCY_REGRESSION = "WITH " + (FACTS_CTE + MEDAL_EFFICIENCY_REGRESSION_CTE).strip() + """
SELECT count(*) AS countries,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN min(x) < max(x) THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM (
    SELECT CAST(total_athletes AS DOUBLE) AS x, CAST(total_medals AS DOUBLE) AS y
    FROM per_code WHERE total_medals IS NOT NULL AND total_athletes > 0
)
"""

COUNTRY_PROFILE = _with("""
SELECT k.country_code, l.country,
       coalesce(a.athletes, 0) AS athletes, coalesce(c.coaches, 0) AS coaches, coalesce(t.teams, 0) AS teams,
       coalesce(a.disciplines, 0) AS disciplines, a.avg_age, m.total_medals
FROM (
    SELECT country_code FROM dim_athlete UNION SELECT country_code FROM clean_coaches
    UNION SELECT country_code FROM clean_teams UNION SELECT country_code FROM fact_medals
) k
LEFT JOIN (SELECT country_code, count(*) AS athletes, count(DISTINCT discipline) AS disciplines,
                  avg(age_at_games) AS avg_age FROM dim_athlete GROUP BY country_code) a USING (country_code)
LEFT JOIN (SELECT country_code, count(DISTINCT coach_id) AS coaches FROM clean_coaches GROUP BY country_code) c
    USING (country_code)
LEFT JOIN (SELECT country_code, count(DISTINCT team_id) AS teams FROM clean_teams GROUP BY country_code) t
    USING (country_code)
LEFT JOIN (SELECT country_code, CAST(sum(total_medals) AS BIGINT) AS total_medals FROM fact_medals
           GROUP BY country_code) m USING (country_code)
LEFT JOIN lookup l USING (country_code)
WHERE k.country_code IS NOT NULL
""")

COACHES_BY_EVENT = _with("""
SELECT discipline, event, count(*) AS coach_rows, count(DISTINCT coach_id) AS coaches
FROM clean_coaches GROUP BY discipline, event
""")

COACH_ATHLETE_RATIO_BY_COUNTRY = _with("""
SELECT country_code, coalesce(a.athletes, 0) AS athletes, coalesce(c.coaches, 0) AS coaches,
       CASE WHEN coalesce(c.coaches, 0) > 0 THEN CAST(coalesce(a.athletes, 0) AS DOUBLE) / c.coaches END
           AS athletes_per_coach
FROM (SELECT country_code, count(*) AS athletes FROM dim_athlete WHERE country_code IS NOT NULL
      GROUP BY country_code) a
FULL OUTER JOIN (SELECT country_code, count(DISTINCT coach_id) AS coaches FROM clean_coaches
                 WHERE country_code IS NOT NULL GROUP BY country_code) c USING (country_code)
""")

TEAM_ROSTER_RECONCILIATION = _with("""
SELECT coalesce(d.country_code, r.country_code) AS country_code, coalesce(d.discipline, r.discipline) AS discipline,
       coalesce(d.declared, 0) AS declared_athletes, coalesce(r.registered, 0) AS registered_athletes,
       coalesce(d.declared, 0) - coalesce(r.registered, 0) AS difference
FROM (SELECT country_code, discipline, CAST(sum(num_athletes) AS BIGINT) AS declared
      FROM (SELECT DISTINCT * FROM clean_teams) GROUP BY country_code, discipline) d
FULL OUTER JOIN (SELECT country_code, discipline, CAST(sum(athlete_count) AS BIGINT) AS registered
                 FROM fact_athlete_counts GROUP BY country_code, discipline) r
    ON d.country_code IS NOT DISTINCT FROM r.country_code AND d.discipline IS NOT DISTINCT FROM r.discipline
""")

ENTRIES_ROSTER_GENDER_RECONCILIATION = _with("""
SELECT coalesce(e.discipline, r.discipline) AS discipline,
       coalesce(e.f, 0) AS entries_female, coalesce(e.m, 0) AS entries_male,
       coalesce(r.f, 0) AS roster_female, coalesce(r.m, 0) AS roster_male
FROM (SELECT discipline, CAST(sum(female) AS BIGINT) AS f, CAST(sum(male) AS BIGINT) AS m
      FROM (SELECT DISTINCT * FROM entries_gender) GROUP BY discipline) e
FULL OUTER JOIN (
    SELECT discipline,
           count(*) FILTER (WHERE lower(trim(gender, ' ')) = 'female') AS f,
           count(*) FILTER (WHERE lower(trim(gender, ' ')) = 'male') AS m
    FROM dim_athlete GROUP BY discipline
) r ON e.discipline IS NOT DISTINCT FROM r.discipline
""")

GENDER_BALANCE_BY_COUNTRY = _with("""
SELECT country_code, female, male, other,
       CASE WHEN female + male > 0 THEN CAST(female AS DOUBLE) / (female + male) END AS female_share
FROM (
    SELECT country_code,
           count(*) FILTER (WHERE lower(trim(gender, ' ')) = 'female') AS female,
           count(*) FILTER (WHERE lower(trim(gender, ' ')) = 'male') AS male,
           count(*) FILTER (WHERE gender IS NULL OR lower(trim(gender, ' ')) NOT IN ('female', 'male')) AS other
    FROM dim_athlete GROUP BY country_code
)
""")

INGEST_RAW_CSV = """
SELECT 'athletes' AS table_name, count(*) AS rows_read FROM athletes
UNION ALL SELECT 'coaches', count(*) FROM coaches
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'entries_gender', count(*) FROM entries_gender
UNION ALL SELECT 'medals', count(*) FROM medals
"""

MEDALS_BY_COUNTRY = _with(
    "SELECT country, CAST(sum(total_medals) AS BIGINT) AS total_medals FROM fact_medals GROUP BY country"
)

ATHLETES_BY_COUNTRY_CODE = _with("""
SELECT l.country_code, l.country, CAST(a.total_athletes AS BIGINT) AS total_athletes
FROM lookup l
LEFT JOIN (SELECT country_code, sum(athlete_count) AS total_athletes FROM fact_athlete_counts GROUP BY country_code) a
    ON l.country_code IS NOT DISTINCT FROM a.country_code
""")

FEMALE_PARTICIPATION_OVERALL = _with(f"""
SELECT CAST(sum(female) AS BIGINT) AS female, CAST(sum(total_participants) AS BIGINT) AS participants,
       {_ratio_or_zero('sum(female)', 'sum(total_participants)')} AS female_participation
FROM fact_gender_participation
""")

FEMALE_SHARE_BY_DISCIPLINE = _with(f"""
SELECT discipline, {_ratio_or_zero('sum(female)', 'sum(total_participants)')} AS female_participation
FROM fact_gender_participation GROUP BY discipline
ORDER BY female_participation DESC NULLS LAST, discipline ASC
""")

MEDALS_PER_ATHLETE_OVERALL = _with(f"""
SELECT total_medals, total_athletes, {_ratio_or_zero('total_medals', 'total_athletes')} AS medals_per_athlete
FROM (SELECT CAST(sum(total_medals) AS BIGINT) AS total_medals FROM fact_medals)
CROSS JOIN (SELECT CAST(sum(athlete_count) AS BIGINT) AS total_athletes FROM fact_athlete_counts)
""")

KPI_CARDS = _with("""
SELECT CAST(sum(total_medals) AS BIGINT) AS total_medals, CAST(sum(gold) AS BIGINT) AS total_gold,
       (SELECT CAST(sum(athlete_count) AS BIGINT) FROM fact_athlete_counts) AS total_athletes
FROM fact_medals
""")

TOP_MEDAL_BREAKDOWN = _with("""
SELECT country, medal_type, medals FROM (
    SELECT country, CAST(sum(total_medals) AS BIGINT) AS t, CAST(sum(gold) AS BIGINT) AS gold,
           CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(bronze) AS BIGINT) AS bronze
    FROM fact_medals GROUP BY country ORDER BY t DESC NULLS LAST, country ASC LIMIT 10
) UNPIVOT INCLUDE NULLS (medals FOR medal_type IN (gold, silver, bronze))
""")

ATHLETE_COUNTS_WITH_COUNTRY = _with("""
SELECT f.country_code, l.country, f.discipline, f.athlete_count
FROM fact_athlete_counts f LEFT JOIN lookup l ON f.country_code IS NOT DISTINCT FROM l.country_code
""")

ATHLETES_WITH_COUNTRY = _with("""
SELECT a.athlete_id, a.name, a.gender, a.country_code, l.country, a.discipline, a.birth_year, a.age_at_games
FROM dim_athlete a LEFT JOIN lookup l ON a.country_code IS NOT DISTINCT FROM l.country_code
""")

CHECK_RELATIONSHIPS = _with("""
SELECT 'fact_medals.country' AS relationship,
       (SELECT count(*) FROM (SELECT country FROM dim_country GROUP BY country HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM fact_medals m WHERE m.country IS NULL
           OR m.country NOT IN (SELECT country FROM dim_country WHERE country IS NOT NULL)) AS orphan_rows
UNION ALL
SELECT 'fact_athlete_counts.country_code',
       (SELECT count(*) FROM (SELECT country_code FROM dim_country GROUP BY country_code HAVING count(*) > 1)),
       (SELECT count(*) FROM fact_athlete_counts f WHERE f.country_code IS NULL
           OR f.country_code NOT IN (SELECT country_code FROM dim_country WHERE country_code IS NOT NULL))
UNION ALL
SELECT 'dim_athlete.country_code',
       (SELECT count(*) FROM (SELECT country_code FROM dim_country GROUP BY country_code HAVING count(*) > 1)),
       (SELECT count(*) FROM dim_athlete a WHERE a.country_code IS NULL
           OR a.country_code NOT IN (SELECT country_code FROM dim_country WHERE country_code IS NOT NULL))
""")

COUNTRY_NAME_VARIANTS = _with("""
SELECT c.country_code, c.country, count(*) AS athletes
FROM clean c
JOIN (SELECT country_code FROM dim_country GROUP BY country_code HAVING count(*) > 1) v
    ON c.country_code IS NOT DISTINCT FROM v.country_code
GROUP BY c.country_code, c.country
""")

IMPLAUSIBLE_AGES = _with("""
SELECT discipline, count(*) AS athletes,
       count(*) FILTER (WHERE age_at_games < 10) AS too_young,
       count(*) FILTER (WHERE age_at_games > 80) AS too_old
FROM dim_athlete GROUP BY discipline
""")

TOP_COUNTRIES_BY_MEDALS = _with("""
SELECT country, gold, silver, bronze, total_medals, medal_rank FROM fact_medals
ORDER BY total_medals DESC NULLS LAST, country ASC, medal_rank ASC LIMIT 10
""")

FEMALE_PCT_BY_DISCIPLINE = _with("""
SELECT discipline, male, female, total_participants,
       CASE WHEN total_participants = 0 THEN NULL
            ELSE CAST(female AS DOUBLE) / total_participants * 100 END AS female_pct
FROM fact_gender_participation
ORDER BY female_pct DESC NULLS LAST, discipline ASC
""")

_ATHLETES_BY_NAME = """
SELECT country, CAST(sum(athlete_count) AS BIGINT) AS total_athletes FROM fact_athlete_counts GROUP BY country
ORDER BY total_athletes DESC, country ASC"""

TOP_COUNTRIES_BY_ATHLETES = _with(_ATHLETES_BY_NAME + " LIMIT 15")
COUNTRY_ATHLETES_PAGE = _with(_ATHLETES_BY_NAME + " LIMIT 15 OFFSET 15")

DISCIPLINE_POPULARITY = _with("""
SELECT discipline, CAST(sum(athlete_count) AS BIGINT) AS total_athletes FROM fact_athlete_counts
GROUP BY discipline ORDER BY total_athletes DESC, discipline ASC NULLS LAST
""")

AVG_AGE_BY_DISCIPLINE = _with(f"""
SELECT discipline, {_half_up('sum(age_at_games)', 'count(age_at_games)', 1)} AS avg_age
FROM dim_athlete GROUP BY discipline ORDER BY avg_age DESC, discipline ASC NULLS LAST
""")

MEDAL_EFFICIENCY = _with(f"""
SELECT m.country, m.total_medals, a.total_athletes,
       {_half_up('m.total_medals', 'a.total_athletes', 3)} AS medals_per_athlete
FROM fact_medals m
JOIN (SELECT country, CAST(sum(athlete_count) AS BIGINT) AS total_athletes FROM fact_athlete_counts
      GROUP BY country) a ON m.country = a.country
ORDER BY medals_per_athlete DESC NULLS LAST, m.country ASC
""")

UNMATCHED_MEDAL_COUNTRIES = _with("""
SELECT country_code, country, total_medals, medal_rank FROM fact_medals m
WHERE NOT EXISTS (SELECT 1 FROM fact_athlete_counts f WHERE f.country = m.country)
""")

RANK_BY_TOTAL = _with("""
SELECT country_code, country, total_medals,
       CAST(row_number() OVER (ORDER BY total_medals DESC NULLS LAST, country_code ASC, country ASC) AS INTEGER)
           AS total_rank
FROM fact_medals
""")

MEDAL_RANK_COMPARISON = _with("""
SELECT country_code, country, total AS stated_total, rank AS stated_rank,
       total_validated AS total_medals, rank_recomputed AS medal_rank,
       CAST(rank() OVER (ORDER BY total_validated DESC NULLS LAST) AS INTEGER) AS tied_rank,
       rank IS DISTINCT FROM rank_recomputed AS rank_disagrees
FROM clean_medals
""")

# Event results of all editions, one row per result id.
_RESULTS = """
results AS (
    SELECT DISTINCT * REPLACE (CASE lower(trim(medal, ' '))
        WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze' END AS medal)
    FROM event_results
)"""
_MEDAL_COUNTS = """
CAST(count(*) FILTER (medal = 'Gold') AS BIGINT) AS gold, CAST(count(*) FILTER (medal = 'Silver') AS BIGINT) AS silver,
CAST(count(*) FILTER (medal = 'Bronze') AS BIGINT) AS bronze, CAST(count(medal) AS BIGINT) AS total_medals"""
_STANDINGS = f"""WITH {_RESULTS.strip()},
counts AS (
    SELECT games_year, country_code, {_MEDAL_COUNTS} FROM results
    WHERE medal IS NOT NULL AND games_year IS NOT NULL GROUP BY games_year, country_code
),
standings AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY games_year
        ORDER BY gold DESC, silver DESC, bronze DESC, country_code ASC NULLS LAST) AS INTEGER) AS medal_rank
    FROM counts
)"""

LOAD_EVENT_RESULTS = f"WITH {_RESULTS.strip()} SELECT * FROM results"
STREAM_MEDAL_STANDINGS = _STANDINGS + " SELECT * FROM standings"
MEDAL_TABLE_BY_EDITION = _STANDINGS + """
SELECT s.*, b.medal_rank - s.medal_rank AS rank_change
FROM standings s LEFT JOIN standings b
    ON b.country_code IS NOT DISTINCT FROM s.country_code
    AND b.games_year = (SELECT max(e.games_year) FROM standings e WHERE e.games_year < s.games_year)
"""
MEDALS_BY_DISCIPLINE = "WITH " + (FACTS_CTE + "," + _RESULTS).strip() + f"""
SELECT discipline, r.country_code, any_value(l.country) AS country, {_MEDAL_COUNTS}
FROM results r LEFT JOIN lookup l ON l.country_code = r.country_code
WHERE games_year = 2021 AND medal IS NOT NULL GROUP BY discipline, r.country_code
"""
PARTICIPATION_TRENDS = f"""WITH {_RESULTS.strip()},
sums AS (
    SELECT games_year, discipline, count(*) AS entries, CAST(sum(female) AS BIGINT) AS female,
           CAST(sum(female + male) AS BIGINT) AS participants
    FROM results WHERE games_year IS NOT NULL GROUP BY games_year, discipline
),
shares AS (SELECT *, {_ratio_or_zero('female', 'participants')} AS female_participation FROM sums)
SELECT *, female_participation - (
    SELECT arg_max(b.female_participation, b.games_year) FROM shares b
    WHERE b.discipline IS NOT DISTINCT FROM s.discipline AND b.games_year < s.games_year) AS change
FROM shares s
"""

# The athletes of every entry, each once.
_COMPETED = _RESULTS.strip() + """,
competed AS (
    SELECT DISTINCT a.athlete_id, r.* FROM result_athletes a JOIN results r ON r.result_id = a.result_id WHERE a.athlete_id IS NOT NULL
)
"""
MEDAL_STREAKS = f"""WITH {_RESULTS.strip()},
held AS (
    SELECT discipline, games_year, row_number() OVER (PARTITION BY discipline ORDER BY games_year) AS edition
    FROM (SELECT DISTINCT discipline, games_year FROM results WHERE games_year IS NOT NULL)
),
won AS (
    SELECT DISTINCT r.discipline, country_code, r.games_year, edition FROM results r
    JOIN held h ON h.discipline IS NOT DISTINCT FROM r.discipline AND h.games_year = r.games_year WHERE medal IS NOT NULL
),
runs AS (
    SELECT f.discipline, f.country_code, f.games_year AS first_year, t.games_year AS last_year, t.edition - f.edition + 1 AS editions
    FROM won f JOIN won t ON f.discipline IS NOT DISTINCT FROM t.discipline AND f.country_code IS NOT DISTINCT FROM t.country_code
        AND f.edition <= t.edition
    WHERE t.edition - f.edition + 1 = (
        SELECT count(*) FROM won m WHERE m.discipline IS NOT DISTINCT FROM f.discipline
            AND m.country_code IS NOT DISTINCT FROM f.country_code AND m.edition BETWEEN f.edition AND t.edition)
)
SELECT discipline, country_code, editions, first_year, last_year FROM runs
QUALIFY row_number() OVER (PARTITION BY discipline, country_code ORDER BY editions DESC, last_year DESC) = 1
"""
HOST_NATION_MEDALS = f"""WITH {_RESULTS.strip()},
hosts AS (SELECT DISTINCT * FROM editions WHERE host_code IS NOT NULL),
away AS (
    SELECT DISTINCT h.host_code, r.games_year FROM hosts h JOIN results r ON r.country_code = h.host_code
    WHERE r.games_year IS NOT NULL AND (r.games_year, h.host_code) NOT IN (SELECT (games_year, host_code) FROM hosts)
),
counts AS (
    SELECT h.games_year, h.host_code,
        (SELECT count(medal) FROM results r WHERE r.games_year = h.games_year AND r.country_code = h.host_code) AS home_medals,
        (SELECT count(medal) FROM results r WHERE r.games_year = h.games_year) AS home_all,
        (SELECT count(medal) FROM results r JOIN away a ON a.games_year = r.games_year AND a.host_code = h.host_code
         WHERE r.country_code = h.host_code) AS away_medals,
        (SELECT count(medal) FROM results r JOIN away a ON a.games_year = r.games_year AND a.host_code = h.host_code) AS away_all
    FROM hosts h
)
SELECT games_year, host_code, home_medals, home_medals / nullif(home_all, 0)::DOUBLE AS home_share,
       away_medals, away_medals / nullif(away_all, 0)::DOUBLE AS away_share, home_share - away_share AS home_advantage
FROM counts
"""
REPEATED_MEDALLISTS = "WITH " + (FACTS_CTE + "," + _COMPETED).strip() + """
SELECT c.athlete_id, any_value(d.name) AS name, count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (medal = 'Silver') AS silver,
       count(*) FILTER (medal = 'Bronze') AS bronze, count(*) AS total_medals, count(DISTINCT games_year) AS medal_editions,
       min(games_year) AS first_year, max(games_year) AS last_year
FROM competed c LEFT JOIN dim_athlete d ON d.athlete_id = c.athlete_id WHERE medal IS NOT NULL GROUP BY c.athlete_id
"""
GAMES_MEASURE_CUBE = f"""WITH {_COMPETED},
entries AS (
    SELECT games_year, discipline, country_code, GROUPING(games_year, discipline, country_code) AS g, count(*) AS entries,
        count(medal) AS total_medals, count(*) FILTER (medal = 'Gold') AS total_gold,
        CAST(sum(female) AS BIGINT) AS female, CAST(sum(female + male) AS BIGINT) AS participants
    FROM results GROUP BY CUBE (games_year, discipline, country_code)
),
athletes AS (
    SELECT games_year, discipline, country_code, GROUPING(games_year, discipline, country_code) AS g, count(DISTINCT athlete_id) AS athletes
    FROM competed GROUP BY CUBE (games_year, discipline, country_code)
)
SELECT concat_ws(',', CASE WHEN e.g & 4 = 0 THEN 'games_year' END, CASE WHEN e.g & 2 = 0 THEN 'discipline' END,
                 CASE WHEN e.g & 1 = 0 THEN 'country_code' END) AS grain,
    e.games_year, e.discipline, e.country_code, entries, total_medals, total_gold, coalesce(athletes, 0) AS athletes,
    {_ratio_or_zero('total_medals', 'athletes')} AS medals_per_athlete, {_ratio_or_zero('female', 'participants')} AS female_participation
FROM entries e LEFT JOIN athletes a ON a.g = e.g AND a.games_year IS NOT DISTINCT FROM e.games_year
    AND a.discipline IS NOT DISTINCT FROM e.discipline AND a.country_code IS NOT DISTINCT FROM e.country_code
WHERE entries > 0
"""
ATHLETE_RETENTION = f"""WITH {_COMPETED},
seen AS (
    SELECT DISTINCT athlete_id, games_year, min(games_year) OVER (PARTITION BY athlete_id) AS debut_year
    FROM competed WHERE games_year IS NOT NULL
),
debuts AS (SELECT debut_year, count(DISTINCT athlete_id) AS debut_athletes FROM seen GROUP BY debut_year),
held AS (SELECT DISTINCT games_year FROM results WHERE games_year IS NOT NULL)
SELECT d.debut_year, h.games_year, debut_athletes, count(s.athlete_id) AS athletes, count(s.athlete_id) / debut_athletes::DOUBLE AS retention
FROM debuts d JOIN held h ON h.games_year >= d.debut_year
LEFT JOIN seen s ON s.debut_year = d.debut_year AND s.games_year = h.games_year
GROUP BY d.debut_year, h.games_year, debut_athletes
"""
COMPETITORS_BY_SELECTION = f"""WITH {_COMPETED},
chosen AS (
    SELECT 'host' AS name, athlete_id FROM competed WHERE country_code = 'ARV'
    UNION SELECT 'recent', athlete_id FROM competed WHERE games_year IN (2017, 2021)
    UNION SELECT 'water', athlete_id FROM competed WHERE discipline IN ('Swimming', 'Diving', 'Water Polo')
),
names AS (SELECT unnest(['host', 'recent', 'water']) AS name)
SELECT a.name AS selection_a, b.name AS selection_b,
    (SELECT count(DISTINCT athlete_id) FROM chosen WHERE name IN (a.name, b.name)) AS in_either,
    (SELECT count(*) FROM (SELECT athlete_id FROM chosen WHERE name = a.name INTERSECT SELECT athlete_id FROM chosen WHERE name = b.name)) AS in_both
FROM names a JOIN names b ON a.name <= b.name
"""

AGE_BY_COUNTRY_AND_GENDER = _with("""
SELECT country_code, CASE lower(trim(gender, ' ')) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' ELSE 'Other' END AS gender,
       count(*) AS athletes, avg(age_at_games) AS avg_age,
       list_sort(list(age_at_games))[(count(*) + 1) // 2] AS median_age,
       list_sort(list(age_at_games))[(count(*) * 9 + 9) // 10] AS p90_age
FROM dim_athlete GROUP BY ALL
""")

PARTICIPATION_PAGE = _with(f"""
, entries AS (SELECT * FROM fact_gender_participation WHERE discipline IN ('Athletics', 'Swimming')),
sums AS (SELECT coalesce(sum(male), 0) AS m, coalesce(sum(female), 0) AS f FROM entries)
SELECT 'gender_split' AS visual, 'Male' AS label, {_ratio_or_zero('m', '(m + f)')} AS value FROM sums
UNION ALL SELECT 'gender_split', 'Female', {_ratio_or_zero('f', '(m + f)')} FROM sums
UNION ALL SELECT 'female_participation', discipline, {_ratio_or_zero('sum(female)', 'sum(total_participants)')}
FROM entries GROUP BY discipline
UNION ALL SELECT 'average_age', discipline, avg(age_at_games) FROM dim_athlete
WHERE discipline IN ('Athletics', 'Swimming') AND country_code IN {_SELECTED} GROUP BY discipline
""")

DATA_REFRESH_DATE = "SELECT DATE '2021-08-08' AS refresh_date"

# Rows that meet every length and NOT NULL rule, with empty text as NULL.
WAREHOUSE_REPORTS = _with(f"""
, medals_in AS (
    SELECT nullif(country, '') AS country, total_medals, medal_rank FROM fact_medals
    WHERE coalesce(length(country_code), 0) <= 10 AND coalesce(length(country), 0) <= 100
),
entries_in AS (
    SELECT nullif(discipline, '') AS discipline, female, total_participants FROM fact_gender_participation
    WHERE coalesce(length(discipline), 0) <= 100
),
counts_in AS (
    SELECT nullif(country, '') AS country, nullif(discipline, '') AS discipline, athlete_count FROM fact_athlete_counts
    WHERE coalesce(length(country_code), 0) <= 10 AND coalesce(length(country), 0) <= 100 AND coalesce(length(discipline), 0) <= 100
),
athletes_in AS (
    SELECT nullif(discipline, '') AS discipline, age_at_games FROM dim_athlete
    WHERE name != '' AND length(name) <= 150 AND coalesce(length(gender), 0) <= 10
      AND coalesce(length(country_code), 0) <= 10 AND coalesce(length(discipline), 0) <= 100
),
by_name AS (SELECT country, sum(athlete_count) AS n FROM counts_in GROUP BY country)
SELECT 'top_countries_by_medals' AS report, country AS label, CAST(total_medals AS DOUBLE) AS value
FROM (SELECT * FROM medals_in ORDER BY total_medals DESC NULLS LAST, country ASC, medal_rank ASC LIMIT 10)
UNION ALL SELECT 'female_pct_by_discipline', discipline,
    CASE WHEN total_participants != 0 THEN CAST(female AS DOUBLE) / total_participants * 100 END FROM entries_in
UNION ALL SELECT 'top_countries_by_athletes', country, n FROM (SELECT * FROM by_name ORDER BY n DESC, country ASC LIMIT 15)
UNION ALL SELECT 'discipline_popularity', discipline, sum(athlete_count) FROM counts_in GROUP BY discipline
UNION ALL SELECT 'avg_age_by_discipline', discipline, {_half_up('sum(age_at_games)', 'count(age_at_games)', 1)}
FROM athletes_in GROUP BY discipline
UNION ALL SELECT 'medal_efficiency', m.country, {_half_up('total_medals', 'n', 3)}
FROM medals_in m JOIN by_name b ON m.country = b.country
""")

PUBLISH_DASHBOARD_DATASETS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("kpi_cards", KPI_CARDS), ("top_medal_breakdown", TOP_MEDAL_BREAKDOWN),
        ("medals_by_country", MEDALS_BY_COUNTRY), ("medal_table", MEDAL_TABLE), ("gender_split", GENDER_SPLIT),
        ("female_share_by_discipline", FEMALE_SHARE_BY_DISCIPLINE), ("age_profile", AGE_PROFILE),
        ("country_card", COUNTRY_CARD), ("country_disciplines", COUNTRY_DISCIPLINES),
        ("country_roster", COUNTRY_ROSTER),
    ]
)

# Query name -> statement. Jobs that write a table return that table as
# read back, so their statement is the table's own.
EXPECTED_SQL: dict[str, str] = {
    "clean_athletes": CLEAN_ATHLETES,
    "clean_coaches": CLEAN_COACHES,
    "clean_teams": CLEAN_TEAMS,
    "clean_entries_gender": CLEAN_ENTRIES_GENDER,
    "clean_medals": CLEAN_MEDALS,
    "dim_country": DIM_COUNTRY,
    "dim_discipline": DIM_DISCIPLINE,
    "dim_athlete": DIM_ATHLETE,
    "fact_medals": FACT_MEDALS,
    "fact_gender_participation": FACT_GENDER_PARTICIPATION,
    "fact_athlete_counts": FACT_ATHLETE_COUNTS,
    "country_lookup": COUNTRY_LOOKUP,
    "curate_games_model": CURATE_GAMES_MODEL,
    "load_warehouse_tables": LOAD_WAREHOUSE_TABLES,
    "csv_export_roundtrip": CSV_EXPORT_ROUNDTRIP,
    "cleaning_audit": CLEANING_AUDIT,
    "rejected_athlete_rows": REJECTED_ATHLETE_ROWS,
    "check_totals": CHECK_TOTALS,
    "check_constraints": CHECK_CONSTRAINTS,
    "profile_raw_tables": PROFILE_RAW_TABLES,
    "medal_table": MEDAL_TABLE,
    "gender_split": GENDER_SPLIT,
    "age_profile": AGE_PROFILE,
    "country_card": COUNTRY_CARD,
    "country_disciplines": COUNTRY_DISCIPLINES,
    "country_roster": COUNTRY_ROSTER,
    "discipline_sliced_kpis": DISCIPLINE_SLICED_KPIS,
    "country_sliced_kpis": COUNTRY_SLICED_KPIS,
    "medals_with_country": MEDALS_WITH_COUNTRY,
    "publish_dashboard_datasets": PUBLISH_DASHBOARD_DATASETS,
    "medal_efficiency_regression": MEDAL_EFFICIENCY_REGRESSION,
    "country_profile": COUNTRY_PROFILE,
    "coaches_by_event": COACHES_BY_EVENT,
    "coach_athlete_ratio_by_country": COACH_ATHLETE_RATIO_BY_COUNTRY,
    "team_roster_reconciliation": TEAM_ROSTER_RECONCILIATION,
    "entries_roster_gender_reconciliation": ENTRIES_ROSTER_GENDER_RECONCILIATION,
    "gender_balance_by_country": GENDER_BALANCE_BY_COUNTRY,
    "ingest_raw_csv": INGEST_RAW_CSV,
    "medals_by_country": MEDALS_BY_COUNTRY,
    "athletes_by_country_code": ATHLETES_BY_COUNTRY_CODE,
    "female_participation_overall": FEMALE_PARTICIPATION_OVERALL,
    "female_share_by_discipline": FEMALE_SHARE_BY_DISCIPLINE,
    "medals_per_athlete_by_country": MEDALS_PER_ATHLETE_BY_COUNTRY,
    "medals_per_athlete_overall": MEDALS_PER_ATHLETE_OVERALL,
    "country_medal_rank": COUNTRY_MEDAL_RANK,
    "kpi_cards": KPI_CARDS,
    "top_medal_breakdown": TOP_MEDAL_BREAKDOWN,
    "athlete_counts_with_country": ATHLETE_COUNTS_WITH_COUNTRY,
    "athletes_with_country": ATHLETES_WITH_COUNTRY,
    "check_relationships": CHECK_RELATIONSHIPS,
    "country_name_variants": COUNTRY_NAME_VARIANTS,
    "implausible_ages": IMPLAUSIBLE_AGES,
    "partitioned_athlete_table": DIM_ATHLETE,
    "merge_athlete_batches": DIM_ATHLETE,
    "stream_athlete_ingest": DIM_ATHLETE,
    "stream_athlete_counts": FACT_ATHLETE_COUNTS,
    "top_countries_by_medals": TOP_COUNTRIES_BY_MEDALS,
    "female_pct_by_discipline": FEMALE_PCT_BY_DISCIPLINE,
    "top_countries_by_athletes": TOP_COUNTRIES_BY_ATHLETES,
    "country_athletes_page": COUNTRY_ATHLETES_PAGE,
    "discipline_popularity": DISCIPLINE_POPULARITY,
    "avg_age_by_discipline": AVG_AGE_BY_DISCIPLINE,
    "medal_efficiency": MEDAL_EFFICIENCY,
    "unmatched_medal_countries": UNMATCHED_MEDAL_COUNTRIES,
    "rank_by_total": RANK_BY_TOTAL,
    "medal_rank_comparison": MEDAL_RANK_COMPARISON,
    "warehouse_reports": WAREHOUSE_REPORTS,
    "data_refresh_date": DATA_REFRESH_DATE,
    "participation_page": PARTICIPATION_PAGE,
    "age_by_country_and_gender": AGE_BY_COUNTRY_AND_GENDER,
    "load_event_results": LOAD_EVENT_RESULTS,
    "medal_table_by_edition": MEDAL_TABLE_BY_EDITION,
    "medals_by_discipline": MEDALS_BY_DISCIPLINE,
    "participation_trends": PARTICIPATION_TRENDS,
    "stream_medal_standings": STREAM_MEDAL_STANDINGS,
    "medal_streaks": MEDAL_STREAKS,
    "host_nation_medals": HOST_NATION_MEDALS,
    "repeated_medallists": REPEATED_MEDALLISTS,
    "games_measure_cube": GAMES_MEASURE_CUBE,
    "athlete_retention": ATHLETE_RETENTION,
    "competitors_by_selection": COMPETITORS_BY_SELECTION,
}
