"""Declared schemas of the raw and curated tables, and warehouse rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw tables as the registration and results exports deliver them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "athletes": T.StructType([
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("discipline", T.StringType()),
        T.StructField("birth_year", T.DoubleType()),
    ]),
    "coaches": T.StructType([
        T.StructField("coach_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("discipline", T.StringType()),
        T.StructField("event", T.StringType()),
    ]),
    "teams": T.StructType([
        T.StructField("team_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("discipline", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("num_athletes", T.IntegerType()),
    ]),
    "entries_gender": T.StructType([
        T.StructField("discipline", T.StringType()),
        T.StructField("female", T.IntegerType()),
        T.StructField("male", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
    ]),
    "medals": T.StructType([
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gold", T.IntegerType()),
        T.StructField("silver", T.IntegerType()),
        T.StructField("bronze", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
    ]),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# One row per entry at an event, over all editions of the games.
EVENT_RESULTS = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("games_year", T.IntegerType()),
    T.StructField("discipline", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("female", T.IntegerType()),
    T.StructField("male", T.IntegerType()),
    T.StructField("medal", T.StringType()),
])

# The athletes of each entry, and the host of each edition.
RESULT_ATHLETES = T.StructType([T.StructField("result_id", T.LongType()), T.StructField("athlete_id", T.LongType())])
EDITIONS = T.StructType([T.StructField("games_year", T.IntegerType()), T.StructField("host_code", T.StringType())])

# Every table a raw folder may hold; the star schema needs only RAW_SCHEMAS.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    **RAW_SCHEMAS, "event_results": EVENT_RESULTS, "result_athletes": RESULT_ATHLETES, "editions": EDITIONS,
}


@dataclass(frozen=True)
class Column:
    """One warehouse column: Spark type, declared text length, NOT NULL."""

    name: str
    dtype: T.DataType
    max_length: int | None = None
    not_null: bool = False

    def ddl(self) -> str:
        if self.max_length is not None:
            type_sql = f"VARCHAR({self.max_length})"
        else:
            type_sql = self.dtype.simpleString().upper()
        return f"{self.name} {type_sql}" + (" NOT NULL" if self.not_null else "")


_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()

# The six star-schema tables in load order, with the column order, text
# lengths and NOT NULL rules of the warehouse definitions.
CURATED_COLUMNS: dict[str, tuple[Column, ...]] = {
    "dim_country": (
        Column("country_code", _S, 10, True),
        Column("country", _S, 100, True),
    ),
    "dim_discipline": (
        Column("discipline_name", _S, 100, True),
    ),
    "dim_athlete": (
        Column("athlete_id", _L, None, True),
        Column("name", _S, 150, True),
        Column("gender", _S, 10),
        Column("country_code", _S, 10),
        Column("discipline", _S, 100),
        Column("birth_year", _I),
        Column("age_at_games", _I),
    ),
    "fact_medals": (
        Column("country_code", _S, 10),
        Column("country", _S, 100),
        Column("gold", _I),
        Column("silver", _I),
        Column("bronze", _I),
        Column("total_medals", _I),
        Column("medal_rank", _I),
    ),
    "fact_gender_participation": (
        Column("discipline", _S, 100),
        Column("male", _I),
        Column("female", _I),
        Column("total_participants", _I),
    ),
    "fact_athlete_counts": (
        Column("country_code", _S, 10),
        Column("country", _S, 100),
        Column("discipline", _S, 100),
        Column("athlete_count", _I),
    ),
}

CURATED_TABLES = tuple(CURATED_COLUMNS)


def curated_schema(table: str) -> T.StructType:
    """Spark schema of a curated table (every field nullable, as read back)."""
    return T.StructType([T.StructField(c.name, c.dtype) for c in CURATED_COLUMNS[table]])
