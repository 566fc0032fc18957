"""The scheduled refresh gives the same layers however deliveries are cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalized
from podium.plans import refresh
from podium.plans.expected_sql import EXPECTED_SQL
from podium.sources.raw import read_raw_tables
from podium.sources.schemas import CURATED_COLUMNS, RAW_SCHEMAS


def deliver(raw, folder, number, of):
    for table, df in raw.items():
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(of)) == number).write.mode("overwrite").parquet(f"{folder}/{table}/delivery={number}")


def test_layers_equal_a_full_build_for_any_split(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/odd"
    raw, con = read_raw_tables(spark, folder), duck(folder)
    in_turn, at_once = f"{scratch}/in_turn", f"{scratch}/at_once"
    for number in (2, 0, 1):
        deliver(raw, f"{scratch}/drops", number, 3)
        if number == 0:  # this run stops after it has written most of its tables
            with monkeypatch.context() as stopped:
                stopped.setattr(refresh, "_publish", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    refresh.refresh(spark, f"{scratch}/drops", in_turn)
            assert refresh.last_run(spark, in_turn) == 1
        assert refresh.refresh(spark, f"{scratch}/drops", in_turn) == [number]
    deliver(raw, f"{scratch}/drops", 0, 3)  # arrives again
    assert refresh.refresh(spark, f"{scratch}/drops", in_turn) == []
    deliver(raw, f"{scratch}/whole", 0, 1)
    refresh.refresh(spark, f"{scratch}/whole", at_once)

    counts = sorted(map(tuple, refresh.layer_counts(spark, in_turn).collect()))
    assert len(counts) == 22 and counts == sorted(map(tuple, refresh.layer_counts(spark, at_once).collect()))
    for table in RAW_SCHEMAS:
        expected = normalized(con.execute(EXPECTED_SQL[f"clean_{table}"]).fetchall())
        assert normalized(map(tuple, refresh.read_layer(spark, in_turn, "cleaned", table).collect())) == expected
    for table in CURATED_COLUMNS:
        expected = normalized(con.execute(EXPECTED_SQL[table]).fetchall())
        held = refresh.read_layer(spark, in_turn, "quarantined", table).drop("broken_rules")
        assert normalized(map(tuple, refresh.read_layer(spark, in_turn, "published", table).unionByName(held).collect())) == expected


def test_rows_that_break_rules_are_held_back_with_them(spark, scratch):
    rows = [(1, "Ann", "Female", "AAA", "Alpha", "Judo", 1990.0), (2, None, "Female", "A" * 11, "Alpha", "Judo", 1990.0)]
    names = RAW_SCHEMAS["athletes"].fieldNames()
    made = spark.createDataFrame(rows, names).select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["athletes"]])
    made.write.parquet(f"{scratch}/drops/athletes/delivery=7")  # the other tables are missing
    assert refresh.refresh(spark, f"{scratch}/drops", f"{scratch}/store") == [7]
    held = refresh.read_layer(spark, f"{scratch}/store", "quarantined", "dim_athlete").collect()
    assert [(r.athlete_id, r.broken_rules) for r in held] == [(2, ["name not_null", "country_code max_length_10"])]
    assert [r.athlete_id for r in refresh.read_layer(spark, f"{scratch}/store", "published", "dim_athlete").collect()] == [1]


def test_empty_store_has_all_tables(spark, scratch):
    assert refresh.refresh(spark, f"{scratch}/none", f"{scratch}/store") == []
    assert [r.row_count for r in refresh.layer_counts(spark, f"{scratch}/store").collect()] == [0] * 22
