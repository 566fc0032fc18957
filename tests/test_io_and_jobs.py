"""Sources, sinks, jobs that write, incremental loads and streaming."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalized
from podium.plans import checks, pipeline
from podium.plans.expected_sql import EXPECTED_SQL
from podium.plans.incremental import (
    compact_store, current_counts, merge_batch, merge_batches, publish_dimension, read_batches, target_dim_athlete,
    update_counts,
)
from podium.plans.model import RawGames, load_model
from podium.sources.csv import export_csv, read_csv
from podium.sources.raw import SchemaMismatch, conform, read_raw_tables
from podium.sources.schemas import RAW_SCHEMAS, curated_schema
from podium.streaming.athletes import run_athlete_ingest, stream_id


def test_csv_keeps_commas_and_quotes(spark, scratch):
    rows = [(1, 'Doe, "Jr."', "Male", "AAA", "Judo", 1990, 31)]
    df = spark.createDataFrame(rows, curated_schema("dim_athlete"))
    export_csv(df, f"{scratch}/a")
    back = read_csv(spark, f"{scratch}/a", curated_schema("dim_athlete"))
    assert back.first().name == 'Doe, "Jr."'


def test_csv_header_and_values_are_checked(spark, scratch):
    swapped = spark.createDataFrame([("Judo", 1, 2, 3)], "discipline string, male int, female int, total int")
    swapped.write.option("header", "true").csv(f"{scratch}/swapped")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/swapped", RAW_SCHEMAS["entries_gender"]).collect()
    spark.createDataFrame([("Judo", "x", "2", "3")], "discipline string, female string, male string, total string") \
        .write.option("header", "true").csv(f"{scratch}/bad")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad", RAW_SCHEMAS["entries_gender"]).collect()


def test_raw_tables_are_checked_against_declared_types(spark):
    wrong = spark.createDataFrame([(1, "x")], "athlete_id string, name string")
    with pytest.raises(SchemaMismatch):
        conform(wrong, "athletes")


def test_warehouse_refuses_and_appends(spark, scratch):
    good = spark.createDataFrame([("AAA", "Alpha", "Judo", 2)], curated_schema("fact_athlete_counts"))
    export_csv(good, f"{scratch}/csv/fact_athlete_counts")
    long_code = spark.createDataFrame([("AAAAAAAAAAA", "Alpha")], curated_schema("dim_country"))
    export_csv(long_code, f"{scratch}/csv/dim_country")
    pipeline.create_tables(spark, "wh_test", f"{scratch}/tables")
    assert pipeline.load_csv_into(spark, "wh_test", "dim_country", f"{scratch}/csv/dim_country") == ("refused", 0)
    assert spark.table("wh_test.dim_country").count() == 0
    for _ in range(2):
        pipeline.load_csv_into(spark, "wh_test", "fact_athlete_counts", f"{scratch}/csv/fact_athlete_counts")
    assert spark.table("wh_test.fact_athlete_counts").count() == 2
    pipeline.load_csv_into(spark, "wh_test", "fact_athlete_counts", f"{scratch}/csv/fact_athlete_counts", overwrite=True)
    assert spark.table("wh_test.fact_athlete_counts").count() == 1


def test_check_constraints_counts_each_rule(spark):
    athlete = spark.createDataFrame(
        [(1, None, "Male", "AAAAAAAAAAA", "Judo", 1990, 31), (2, "x" * 151, "Male", "AAA", "Judo", 1990, 31)],
        curated_schema("dim_athlete"),
    )
    empty = {t: spark.createDataFrame([], curated_schema(t)) for t in checks.CURATED_COLUMNS}
    empty["dim_athlete"] = athlete
    found = {(r.table_name, r.column_name, r.rule): r.violations for r in checks.check_constraints(empty).collect()}
    assert len(found) == 18
    assert found[("dim_athlete", "name", "not_null")] == 1
    assert found[("dim_athlete", "name", "max_length_150")] == 1
    assert found[("dim_athlete", "country_code", "max_length_10")] == 1
    assert sum(found.values()) == 3


def test_curation_rerun_gives_same_tables(spark, data_root, scratch):
    raw_dir = f"{data_root}/odd"
    first = sorted(map(tuple, pipeline.curate_games_model(spark, raw_dir, f"{scratch}/out").collect()))
    dim1 = sorted(map(tuple, spark.read.parquet(f"{scratch}/out/dim_athlete").collect()))
    second = sorted(map(tuple, pipeline.curate_games_model(spark, raw_dir, f"{scratch}/out").collect()))
    dim2 = sorted(map(tuple, spark.read.parquet(f"{scratch}/out/dim_athlete").collect()))
    assert first == second and dim1 == dim2
    counts = {(s, t): n for s, t, n in first}
    assert counts[("curated", "dim_athlete")] == counts[("cleaned", "athletes")]
    assert len(first) == 14
    assert os.path.isdir(f"{scratch}/out/csv/fact_medals")


def test_partitioned_table_reads_back_whole(spark, data_root, scratch):
    athletes = RawGames.read(spark, f"{data_root}/odd").model.dim_athlete
    back = pipeline.partitioned_athlete_table(athletes, f"{scratch}/p")
    assert normalized(map(tuple, back.collect())) == normalized(map(tuple, athletes.collect()))
    folders = set(os.listdir(f"{scratch}/p"))
    assert "country_code=ARV" in folders
    if athletes.where(F.col("country_code").isNull()).limit(1).count():
        assert "country_code=__HIVE_DEFAULT_PARTITION__" in folders


def test_merge_is_order_free_and_idempotent(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    raw = read_raw_tables(spark, folder)["athletes"]
    bucket = F.pmod(F.xxhash64(*RAW_SCHEMAS["athletes"].fieldNames()), F.lit(3))
    batches = [raw.where(bucket == i) for i in range(3)]
    expected = normalized(duck(folder).execute(EXPECTED_SQL["dim_athlete"]).fetchall())

    merge_batches(spark, f"{scratch}/t1", batches)
    assert normalized(map(tuple, target_dim_athlete(spark, f"{scratch}/t1").collect())) == expected

    merge_batches(spark, f"{scratch}/t2", list(reversed(batches)) + batches[:1])
    assert normalized(map(tuple, target_dim_athlete(spark, f"{scratch}/t2").collect())) == expected

    # The same batch under the same name replaces itself.
    for _ in range(2):
        merge_batch(spark, f"{scratch}/t3", batches[0], "drop", 0)
    merge_batches(spark, f"{scratch}/t3", batches[1:])
    assert normalized(map(tuple, target_dim_athlete(spark, f"{scratch}/t3").collect())) == expected
    for _ in range(2):  # replaced, not added to
        stored = publish_dimension(spark, f"{scratch}/t3", f"{scratch}/dimension")
        assert normalized(map(tuple, stored.collect())) == expected
    compact_store(spark, f"{scratch}/t3", f"{scratch}/t4")
    assert normalized(map(tuple, target_dim_athlete(spark, f"{scratch}/t4").collect())) == expected
    assert read_batches(spark, f"{scratch}/t4", RAW_SCHEMAS["athletes"]).count() == batches[0].unionAll(batches[1]).unionAll(batches[2]) \
        .select("athlete_id").distinct().count()


def test_streams_and_batches_share_a_target(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    raw = read_raw_tables(spark, folder)["athletes"]
    bucket = F.pmod(F.xxhash64(*RAW_SCHEMAS["athletes"].fieldNames()), F.lit(3))
    target, counts = f"{scratch}/target", f"{scratch}/counts"
    merge_batches(spark, target, [raw.where(bucket == 0)])
    for i in (1, 2):  # two streams, each with a checkpoint of its own
        raw.where(bucket == i).repartition(2).write.parquet(f"{scratch}/drops{i}")
        run_athlete_ingest(spark, f"{scratch}/drops{i}", target, f"{scratch}/checkpoint{i}", counts=counts, batch_bytes=1)
    # A stop between the target's write and the counts' repeats both.
    source = stream_id(spark, f"{scratch}/checkpoint2")
    last = max(r["batch"] for r in read_batches(spark, target, RAW_SCHEMAS["athletes"]).where(F.col("source") == source).select("batch").distinct().collect())
    update_counts(spark, target, counts, source, last)
    con = duck(folder)
    assert normalized(map(tuple, target_dim_athlete(spark, target).collect())) == normalized(con.execute(EXPECTED_SQL["dim_athlete"]).fetchall())
    assert normalized(map(tuple, current_counts(spark, counts).collect())) == normalized(con.execute(EXPECTED_SQL["fact_athlete_counts"]).fetchall())


def test_csv_checks_see_every_header_and_value(spark, scratch):
    schema = "a int, b string"
    rows = [(1, 'two\nlines, "quoted"'), (2, None)]
    export_csv(spark.createDataFrame(rows, schema), f"{scratch}/good")
    struct = spark.createDataFrame([], schema).schema
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/good", struct).collect())) == rows
    for name, header in (("case", "A,b"), ("order", "b,a")):
        os.makedirs(f"{scratch}/{name}")
        for file, line in (("1.csv", "a,b"), ("2.csv", header)):
            with open(f"{scratch}/{name}/{file}", "w") as f:
                f.write(f"{line}\n1,x\n")
        with pytest.raises(ValueError, match="header"):
            read_csv(spark, f"{scratch}/{name}", struct)
    spark.createDataFrame([("x", "y")], "a string, b string").write.option("header", "true").csv(f"{scratch}/text")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        pipeline._count_parsed(read_csv(spark, f"{scratch}/text", struct), "text")


def test_partition_codes_come_back_as_they_were(spark, scratch):
    rows = [(i, "n", "Male", code, "Judo", 1990, 31) for i, code in enumerate(["", None, "ARV", "%", "%x", " "])]
    table = spark.createDataFrame(rows, curated_schema("dim_athlete"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        back = pipeline.partitioned_athlete_table(table, f"{scratch}/p")
        assert sorted(map(tuple, back.collect())) == rows
        assert pipeline.partitioned_athlete_table(table.limit(1), f"{scratch}/p").count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_stream_resumes_after_restart(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    raw = read_raw_tables(spark, folder)["athletes"]
    bucket = F.pmod(F.xxhash64(*RAW_SCHEMAS["athletes"].fieldNames()), F.lit(4))
    src, work = f"{scratch}/drops", f"{scratch}/work"
    raw.where(bucket < 2).repartition(2).write.parquet(f"{src}/part1")
    run = dict(target=f"{work}/target", checkpoint=f"{work}/checkpoint", counts=f"{work}/counts")
    run_athlete_ingest(spark, f"{src}/*", **run)
    raw.where(bucket >= 2).repartition(2).write.parquet(f"{src}/part2")
    run_athlete_ingest(spark, f"{src}/*", **run)
    run_athlete_ingest(spark, f"{src}/*", **run)
    con = duck(folder)
    assert normalized(map(tuple, target_dim_athlete(spark, run["target"]).collect())) == \
        normalized(con.execute(EXPECTED_SQL["dim_athlete"]).fetchall())
    assert normalized(map(tuple, current_counts(spark, run["counts"]).collect())) == \
        normalized(con.execute(EXPECTED_SQL["fact_athlete_counts"]).fetchall())


def test_empty_inputs_give_empty_tables_with_schemas(spark, scratch):
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/raw/{table}.parquet")
    counts = pipeline.curate_games_model(spark, f"{scratch}/raw", f"{scratch}/out").collect()
    assert len(counts) == 14 and all(r.row_count == 0 for r in counts)
    model = load_model(spark, folder=f"{scratch}/out")
    for table in checks.CURATED_COLUMNS:
        stored = getattr(model, table)
        assert stored.count() == 0
        assert stored.columns == curated_schema(table).fieldNames()
