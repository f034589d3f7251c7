"""Streaming jobs: arrival in shuffled chunks, a stop and restart, and a repeated arrival."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq

from plume import config
from plume.operators import upsert
from plume.plans import model_sql, register_sql, report
from plume.session import state_folder
from plume.streaming import impact_stream, model_incremental, register_latest, versions

from .compare import assert_same_rows, compare_query
from .conftest import data_dir, duck


def _chunks(table, pieces: int, seed: int = 7):
    shuffled = table.take(__import__("numpy").random.default_rng(seed).permutation(table.num_rows))
    size = -(-table.num_rows // pieces)
    return [shuffled.slice(i * size, size) for i in range(pieces)]


def _land(folder, name, table):
    pq.write_table(table, str(folder / name))


def test_register_stream_survives_restart_and_repeats(spark, tmp_path):
    folder = data_dir("sf0.01")
    register = pq.read_table(f"{folder}/discharge_register.parquet")
    chunks = _chunks(register, 4)
    source = tmp_path / "arrivals"
    source.mkdir()
    for i in (2, 0):
        _land(source, f"part-{i}.parquet", chunks[i])
    register_latest.register_stream_latest(spark, folder, source=str(source)).count()
    for i in (3, 1):
        _land(source, f"part-{i}.parquet", chunks[i])
    _land(source, "part-0-again.parquet", chunks[0])
    result = register_latest.register_stream_latest(spark, folder, source=str(source))
    compare_query(result, duck(folder), register_sql.REGISTER_UPSERT)


def test_model_stream_counts_each_file_once(spark, tmp_path):
    folder = data_dir("sf0.01")
    lines = pq.read_table(f"{folder}/channel_files.parquet")
    paths = sorted(set(lines.column("path").to_pylist()))
    source = tmp_path / "model_files"
    source.mkdir()
    halves = [paths[: len(paths) // 2], paths[len(paths) // 2 :]]
    first = lines.filter(pc.is_in(lines.column("path"), value_set=__import__("pyarrow").array(halves[0])))
    second = lines.filter(pc.is_in(lines.column("path"), value_set=__import__("pyarrow").array(halves[1])))
    _land(source, "a.parquet", first)
    model_incremental.model_output_incremental(spark, folder, source=str(source)).count()
    _land(source, "b.parquet", second)
    _land(source, "a-again.parquet", first)
    result = model_incremental.model_output_incremental(spark, folder, source=str(source))
    compare_query(result, duck(folder), model_sql.MODEL_LOADS)


def test_model_stream_adds_to_sums_without_reading_earlier_lines(spark, tmp_path):
    """Lines in random order over three batches, most data lines before their header; then all files again."""
    folder = data_dir("sf0.01")
    lines = pq.read_table(f"{folder}/channel_files.parquet")
    headers = lines.filter(pc.match_substring(lines.column("line"), "flo_out"))
    rest = _chunks(lines.filter(pc.invert(pc.match_substring(lines.column("line"), "flo_out"))), 2)
    source = tmp_path / "model_lines"
    source.mkdir()
    for name, part in (("a", rest[0]), ("b", headers), ("c", rest[1])):
        _land(source, f"{name}.parquet", part)
        result = model_incremental.model_output_incremental(spark, folder, source=str(source))
        if name == "a":
            assert result.count() == 0
    compare_query(result, duck(folder), model_sql.MODEL_LOADS)
    state = state_folder(
        spark, "model_output_incremental", str(source), folder, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT, config.MODEL_ROOT
    )
    assert versions.read_buckets(spark, f"{state}/waiting", model_incremental.WAITING_SCHEMA).count() == 0
    _land(source, "again.parquet", lines)
    result = model_incremental.model_output_incremental(spark, folder, source=str(source))
    compare_query(result, duck(folder), model_sql.MODEL_LOADS)


def test_impact_stream_equals_report_on_latest_register(spark, tmp_path):
    folder = data_dir("sf0.01")
    register = pq.read_table(f"{folder}/discharge_register.parquet")
    chunks = _chunks(register, 3, seed=11)
    source = tmp_path / "register"
    source.mkdir()
    _land(source, "p1.parquet", chunks[1])
    impact_stream.impact_report_stream(spark, folder, source=str(source)).count()
    _land(source, "p0.parquet", chunks[0])
    _land(source, "p2.parquet", chunks[2])
    streamed = impact_stream.impact_report_stream(spark, folder, source=str(source))
    batch = report.impact_report_current(spark, folder)
    assert_same_rows(
        [tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()], streamed.columns, ("prc",)
    )


def test_impact_stream_follows_a_longest_period_that_is_withdrawn(spark, tmp_path):
    from pyspark.sql import functions as F

    folder = data_dir("sf0.001")
    register = pq.read_table(f"{folder}/discharge_register.parquet")
    source = tmp_path / "register"
    source.mkdir()
    _land(source, "a.parquet", register)
    # A made-up record of ten years, which scales down every load, and its later correction to zero.
    row = spark.read.parquet(f"{folder}/discharge_register.parquet").filter(
        "register_year = 2023 and pollutant_name = 'BDS7' and coordinates is not null"
    ).orderBy("outlet_code", "period").limit(1).withColumn("period", F.lit("2014-01-01 - 2023-12-31"))
    for name, concentration, day in (("b", "5", "2030-01-01"), ("c", "0", "2030-01-02")):
        made_up = row.withColumns({"avg_concentration": F.lit(concentration), "submitted_at": F.lit(day).cast("timestamp")})
        _land(source, f"{name}.parquet", made_up.toArrow().cast(register.schema))
        streamed = impact_stream.impact_report_stream(spark, folder, source=str(source))
        batch = report.build_impact_report(spark, folder, register=upsert.latest_rows(spark.read.parquet(str(source))))
        assert_same_rows(
            [tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()], streamed.columns, ("prc",)
        )


def test_impact_stream_rewrites_only_changed_outlets(spark, tmp_path):
    import pyarrow.compute as pc
    from pyspark.sql import functions as F

    from plume.plans import register as register_plans
    from plume.session import state_folder
    from plume.streaming import versions

    folder = data_dir("sf0.01")
    register = pq.read_table(f"{folder}/discharge_register.parquet")
    per_code = (
        register_plans.prorated_load(spark, folder)
        .groupBy("outlet_code")
        .agg(F.max("time_dif").alias("days"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("days").isNotNull())
        .orderBy(F.col("rows").desc(), "outlet_code")
        .collect()
    )
    longest = max(r["days"] for r in per_code)
    late = [r["outlet_code"] for r in per_code if r["days"] < longest][:2]
    codes = register.column("outlet_code")
    first = register.filter(pc.invert(pc.is_in(codes, value_set=__import__("pyarrow").array(late))))
    source = tmp_path / "register"
    source.mkdir()
    _land(source, "a.parquet", first)
    impact_stream.impact_report_stream(spark, folder, source=str(source)).count()
    for i, code in enumerate(late):
        _land(source, f"b{i}.parquet", register.filter(pc.equal(codes, code)))
    _land(source, "a-again.parquet", first)
    streamed = impact_stream.impact_report_stream(spark, folder, source=str(source), max_files_per_trigger=1)

    batch = report.impact_report_current(spark, folder)
    assert_same_rows(
        [tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()], streamed.columns, ("prc",)
    )
    root = state_folder(spark, "impact_report_stream", str(source), folder) + "/report"
    commits = versions.bucket_commits(spark, root)
    written = {r["version"]: r["n"] for r in commits.groupBy("version").agg(F.count_distinct("bucket").alias("n")).collect()}
    # The first batch writes every bucket it has outlets in; the two single-outlet batches that
    # follow leave the longest period as it is, so each rewrites only its outlet's bucket.
    assert written[1] > 2
    assert written[2] == 1 and written[3] == 1


def test_register_upsert_table_is_order_free_and_rerun_safe(spark, tmp_path):
    folder = data_dir("odd")
    register = pq.read_table(f"{folder}/discharge_register.parquet")
    chunks = _chunks(register, 3, seed=5)
    table = str(tmp_path / "current_register")
    for i in (2, 0, 1):
        register_latest.upsert_register(spark, spark.createDataFrame(chunks[i].to_pandas()), table)
    first = sorted(map(tuple, register_latest.read_register_table(spark, table).collect()), key=repr)
    register_latest.upsert_register(spark, spark.createDataFrame(chunks[0].to_pandas()), table)
    again = register_latest.read_register_table(spark, table)
    assert sorted(map(tuple, again.collect()), key=repr) == first
    compare_query(again, duck(folder), register_sql.REGISTER_UPSERT)


def test_model_stream_upserts_only_the_arriving_setup(spark, tmp_path):
    import pyarrow as pa
    from pyspark.sql import functions as F

    folder = data_dir("sf0.01")
    lines = pq.read_table(f"{folder}/channel_files.parquet")
    wanted = model_incremental.expected_paths(spark, folder, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT, config.MODEL_ROOT)
    present = sorted(set(lines.column("path").to_pylist()) & {r["path"] for r in wanted.collect()})
    last = present[-1]
    source = tmp_path / "model_files"
    source.mkdir()
    _land(source, "a.parquet", lines.filter(pc.invert(pc.equal(lines.column("path"), last))))
    model_incremental.model_output_incremental(spark, folder, source=str(source)).count()
    _land(source, "b.parquet", lines.filter(pc.equal(lines.column("path"), pa.scalar(last))))
    result = model_incremental.model_output_incremental(spark, folder, source=str(source))
    compare_query(result, duck(folder), model_sql.MODEL_LOADS)

    state = state_folder(
        spark, "model_output_incremental", str(source), folder, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT, config.MODEL_ROOT
    )
    commits = versions.bucket_commits(spark, f"{state}/model_loads")
    written = {r["version"]: r["n"] for r in commits.groupBy("version").agg(F.count_distinct("bucket").alias("n")).collect()}
    # The first batch writes the buckets of many setups; the second brings one setup's file only.
    assert written[1] > 1 and written[max(written)] == 1
