"""Size-checked broadcasting, the fail option for records without a point, and the ingest job."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from plume.operators import joins
from plume.plans import jobs, register
from plume.plans import located as located_plans

from .conftest import data_dir, duck


def _is_broadcast(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_side_size_counts_rows_and_bytes(spark):
    # 16 bytes per row, 8 for the bigint, the text's UTF-8 length and 8 for the double.
    df = spark.createDataFrame([(1, "ab", None), (2, "ą", 3.0), (3, None, 1.0)], "a bigint, b string, `c.d` double")
    assert joins.side_size(df) == (3, 3 * 32 + 2 + 2)
    assert joins.side_size(df.filter("a > 5")) == (0, 0)


def test_bounded_broadcasts_only_within_both_limits(spark):
    df = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "a bigint, b string")
    assert _is_broadcast(joins.bounded(df, store=False))
    assert not _is_broadcast(joins.bounded(df, store=False, max_rows=99))
    assert not _is_broadcast(joins.bounded(df, store=False, max_bytes=100 * 34 - 1))
    assert _is_broadcast(joins.bounded(df, store=False, max_bytes=100 * 34))


def test_records_without_point_quarantine_or_fail(spark):
    folder = data_dir("odd")
    rejects = register.discharge_rejects(spark, folder).count()
    assert rejects > 0
    kept = register.discharge_loads(spark, folder).count()
    assert kept == register.discharge_loads(spark, folder, on_invalid="quarantine").count()
    with pytest.raises(PySparkException, match="has no usable point"):
        register.discharge_loads(spark, folder, on_invalid="fail").collect()
    with pytest.raises(PySparkException, match="has no usable point"):
        register.outlet_points(spark, folder, on_invalid="fail").collect()
    with pytest.raises(ValueError):
        register.discharge_loads(spark, folder, on_invalid="ignore")


def test_register_ingest_job_splits_valid_and_rejected_rows(spark, tmp_path):
    folder = data_dir("odd")
    counts = jobs.run_register_ingest(spark, folder, str(tmp_path))
    total, valid = duck(folder).sql("SELECT count(*) FROM discharge_register").fetchall()[0][0], counts["register_typed"]
    assert valid + counts["register_quarantine"] == total
    quarantined = pq.read_table(str(tmp_path / "register_quarantine")).column("reason").to_pylist()
    assert quarantined and all(r is not None for r in quarantined)
    typed = spark.read.parquet(str(tmp_path / "register_typed"))
    assert "reason" not in typed.columns and typed.count() == valid


def _records(spark, folder, rules):
    from plume.operators import discharges
    from plume.sources import tables as src

    return discharges.discharge_records(src.register(spark, folder), 2023, rules=rules)


def test_default_rules_reproduce_the_study():
    from plume import config

    rules = config.STUDY_RULES
    assert (rules.load_divisor, rules.proration, rules.match) == (1000.0, "longest_period", "code")
    assert (rules.nh4_factor, rules.bod7_factor) == (1.287, 1.2)
    with pytest.raises(ValueError):
        config.StudyRules(proration="monthly")
    with pytest.raises(ValueError):
        config.StudyRules(match="nearest")


@pytest.mark.parametrize("proration,divisor", [("none", 1.0), ("calendar_year", 1000.0)])
def test_proration_rules(spark, proration, divisor):
    import math

    from plume import config

    rows = _records(spark, data_dir("sf0.01"), config.StudyRules(proration=proration, load_divisor=divisor)).collect()
    assert rows
    for r in rows:
        # Without proration the period does not enter the load; with it a missing period gives no load.
        if r["wastewater_volume"] is None or (proration != "none" and r["time_dif"] is None):
            assert r["load"] is None
            continue
        full = r["wastewater_volume"] * r["avg_concentration"] / divisor
        # 2023 has 365 days; a record as long as the reference period keeps its full load.
        share = 1.0 if proration == "none" or r["time_dif"] == 365 else r["time_dif"] / 365.0
        assert math.isclose(r["load"], share * full, rel_tol=1e-12, abs_tol=1e-12)


def test_match_by_code_and_location_keeps_one_lowest_placement(spark):
    from pyspark.sql import functions as F

    from plume import config
    from plume.plans import located

    folder = data_dir("sf0.01")
    by_code = located.located_records(spark, folder, 2023)
    by_place = located.located_records(spark, folder, 2023, rules=config.StudyRules(match="code_and_location"))
    records = located.year_discharges(spark, folder, 2023)
    placed = located.placed_matches(spark, folder, records)
    # Brute force: each record's own location, its placements, the lowest catchment id.
    lowest = placed.groupBy("code", "x", "y").agg(F.min("cach_id").alias("cach_id"))
    expected = records.join(lowest, ["code", "x", "y"]).select("code", "pollutant_name", "load", "cach_id")
    got = by_place.select("code", "pollutant_name", "load", "cach_id")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert by_place.count() <= by_code.count()


def test_model_factors(spark):
    from pyspark.sql import functions as F

    from plume import config
    from plume.plans import model

    folder = data_dir("sf0.01")
    plain = model.model_loads(spark, folder, rules=config.StudyRules(nh4_factor=1.0, bod7_factor=1.0))
    long = model.model_loads_long(spark, folder).filter(F.col("var_name").isin("nh3_out", "cbod_out"))
    names = {"nh3_out": "Amonio azotas (NH4-N)", "cbod_out": "BDS7"}
    want = {
        (r["subbasin"], r["setup_name"], r["unit"], names[r["var_name"]]): r["load_kg_y"] for r in long.collect()
    }
    got = plain.filter(F.col("pollutant_name").isin(*names.values())).collect()
    assert len(got) == len(want)
    for r in got:
        assert r["load_kg_y"] == want[(r["subbasin"], r["setup_name"], r["gridcode"], r["pollutant_name"])]


def test_impact_job_writes_report_and_review_tables_once(spark, tmp_path):
    from plume.sources import report_csv

    folder = data_dir("odd")
    out = str(tmp_path / "job")
    counts = jobs.run_impact_job(spark, folder, out)
    assert counts["report_rows"] == register_report_rows(spark, folder)
    assert counts["register_quarantine"] > 0 and counts["unlocated_records"] > 0
    assert counts["conflicting_overrides"] == located_plans.conflicting_overrides(spark, folder).count() > 0
    back = report_csv.read_report_csv(spark, f"{out}/point_source_loads")
    assert back.count() == counts["report_rows"]
    # A second run into the same folder fails instead of replacing what is there.
    with pytest.raises(PySparkException):
        jobs.run_impact_job(spark, folder, out)



def register_report_rows(spark, folder) -> int:
    from plume.plans import report

    return report.impact_report(spark, folder).count()


def test_report_csv_splits_into_parts_with_headers(spark, tmp_path):
    import csv
    import glob

    from plume import config
    from plume.plans import report
    from plume.sources import report_csv

    from .compare import assert_same_rows

    folder = data_dir("sf0.01")
    rows = report.impact_report(spark, folder)
    target = str(tmp_path / "parts")
    report_csv.write_report_csv(rows, target, files=3)
    files = sorted(glob.glob(f"{target}/part-*.csv"))
    assert len(files) == 3
    for name in files:
        with open(name, encoding="utf-8", newline="") as handle:
            assert tuple(next(csv.reader(handle))) == config.REPORT_LABELS
    back = report_csv.read_report_csv(spark, target)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in rows.collect()], back.columns)
