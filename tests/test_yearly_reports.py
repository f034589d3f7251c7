"""The reports of all years from files to CSV, against a report built for each year alone."""

from __future__ import annotations

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plume import config
from plume.plans import file_job, located, report
from plume.sources import report_csv
from plume.sources import tables as src

from .compare import assert_same_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def study_files(spark, tmp_path_factory):
    """Register CSVs of two years and the chosen model output as files, without one expected model file."""
    tables, folder = data_dir("odd"), tmp_path_factory.mktemp("study")
    register = src.register(spark, tables).filter("register_year >= 2022")
    headers = [F.col(name).alias(header) for header, name in config.REGISTER_CSV_HEADERS]
    for year in (2022, 2023):
        rows = register.filter(F.col("register_year") == year).select(*headers)
        options = {"header": True, "sep": ";", "escape": '"', "nullValue": "NA", "emptyValue": '""'}
        spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        rows.write.options(**options, **spaces).csv(str(folder / "register" / f"{year}.csv"))
    files: dict[str, list[str]] = {}
    for row in pq.read_table(f"{tables}/channel_files.parquet").to_pylist():
        files.setdefault(row["path"], []).append(row["line"])
    wanted = sorted(p for p in files if f"/{config.DEFAULT_SCENARIO}/channel_sd_{config.DEFAULT_VARIANT}." in p)
    for path in files.keys() - wanted[:1]:
        target = Path(f"{folder}/model{path}")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(files[path]) + "\n", encoding="utf-8", newline="")
    return tables, folder, register, wanted[0]


def test_all_years_equal_reports_of_single_years(spark, study_files, caplog):
    tables, folder, register, absent = study_files
    with caplog.at_level(logging.WARNING, logger="plume"):
        result = file_job.report_from_files(
            spark, tables, str(folder / "register"), str(folder / "model"), str(folder / "out")
        )
    rows = result.collect()
    lines = src.channel_lines(spark, tables).filter(F.col("path") != absent)
    loads = report.model_plans.model_loads(spark, tables, lines=lines).checkpoint()
    columns = list(config.REPORT_COLUMNS)
    for year in (2022, 2023):
        alone = report.build_impact_report(spark, tables, year=year, register=register, model=loads).collect()
        of_year = [tuple(r)[1:] for r in rows if r["register_year"] == year]
        assert of_year
        assert_same_rows(of_year, [tuple(r) for r in alone], columns, ("prc",))
        written = report_csv.read_report_csv(spark, str(folder / "out" / "point_source_loads" / str(year)))
        assert written.count() == len(of_year)
    missing = spark.read.parquet(str(folder / "out" / "missing_model_files")).collect()
    setup = tuple(absent.split("/")[-4:-2])
    assert setup in {(r["subbasin"], r["setup_name"]) for r in missing} or setup[0] == "Prieglius"
    assert len([m for m in caplog.messages if "No model output" in m]) == len(missing)
    assert spark.read.parquet(str(folder / "out" / "register_quarantine")).count() > 0


def test_all_years_keep_to_the_record_s_own_location(spark):
    tables = data_dir("odd")
    rules = config.StudyRules(match="code_and_location")
    register = src.register(spark, tables)
    together = located.located_years(spark, tables, register, rules).filter("register_year = 2023").drop("register_year")
    alone = located.located_records(spark, tables, 2023, rules=rules)
    assert_same_rows([tuple(r) for r in together.collect()], [tuple(r) for r in alone.collect()], together.columns)
