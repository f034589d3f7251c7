"""The report from the files a study starts with: yearly register CSVs and a tree of model output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.operators import discharges
from plume.plans import model, report
from plume.session import checkpoint_root
from plume.sources import report_csv
from plume.sources.model_text import read_model_files
from plume.sources.register_csv import read_register_folder, register_files

log = logging.getLogger("plume")


def report_from_files(
    spark: SparkSession,
    tables: str,
    register_folder: str,
    model_folder: str,
    out: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
) -> DataFrame:
    """The impact report of every year that has a register file, with the year in `register_year`.

    Catchments, segments and overrides come from `tables`. Every year has its own longest period and outlet
    locations, but all years are located and matched together.
    These folders are written under `out` and must not exist yet:

    - `point_source_loads/{year}/`: the year's report as a CSV with the presentation headers
    - `missing_model_files/`: expected model files that are absent (also logged one per line)
    - `register_quarantine/`: register rows that fail a check, with the reason
    """
    checkpoint_root(spark)
    register = read_register_folder(spark, register_folder).checkpoint()
    lines = read_model_files(spark, model_folder, scenario, variant)
    loads = model.model_loads(spark, tables, scenario, variant, lines=lines).checkpoint()

    missing = f"{out}/missing_model_files"
    model.missing_model_files(spark, tables, scenario, variant, lines=lines).write.parquet(missing)
    for row in spark.read.parquet(missing).toLocalIterator():
        log.warning("No model output for setup %s/%s", row["subbasin"], row["setup_name"])
    checked = discharges.rejection_reason(discharges.typed_register(register))
    checked.filter("reason is not null").write.parquet(f"{out}/register_quarantine")

    reports = report.build_yearly_reports(spark, tables, register, loads).checkpoint()
    for year in register_files(spark, register_folder):
        of_year = reports.filter(F.col("register_year") == year).drop("register_year")
        report_csv.write_report_csv(of_year, f"{out}/point_source_loads/{year}")
    return reports
