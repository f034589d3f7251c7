"""The study's batch job: the impact report and every side output a data team reviews with it."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.operators import discharges
from plume.plans import located, model, register, report
from plume.sources import report_csv
from plume.sources import tables as src

log = logging.getLogger("plume")


def run_impact_job(
    spark: SparkSession,
    tables: str,
    out: str,
    year: int = config.DEFAULT_YEAR,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    on_invalid: str = "quarantine",
    rules: config.StudyRules = config.STUDY_RULES,
) -> dict[str, int]:
    """Write the labelled report CSV and its review tables under `out`; return row counts.

    The tables below must not exist yet under `out`; nothing already there is replaced.

    With `on_invalid` set to `fail`, a kept register record without a usable outlet point stops
    the job instead of going to `unlocated_records/`.

    - `point_source_loads/`: the report as one UTF-8 CSV with the presentation headers
    - `missing_model_files/`: expected model files that are absent (also logged one per line)
    - `register_quarantine/`: register rows of the year that fail a check, with the reason
    - `register_typed/`: the year's valid register rows, typed
    - `unlocated_records/`: kept records without a usable location
    - `conflicting_overrides/`: override codes with conflicting rows, which are not applied
    - `damaged_model_lines/`, `files_without_header/`: model lines and files left out
    - `invalid_catchments/`: polygons that do not parse or have a bad ring
    """
    counts: dict[str, int] = {}
    impact = report.build_impact_report(
        spark, tables, year=year, scenario=scenario, variant=variant, on_invalid=on_invalid, rules=rules
    )
    report_csv.write_report_csv(impact, f"{out}/point_source_loads")

    missing = model.missing_model_files(spark, tables, scenario, variant)
    missing.write.mode("errorifexists").parquet(f"{out}/missing_model_files")
    stored_missing = spark.read.parquet(f"{out}/missing_model_files")
    for row in stored_missing.toLocalIterator():
        if row["path"] is None:
            log.warning("No file path for setup %s/%s: a name part is missing", row["subbasin"], row["setup_name"])
        else:
            log.warning("File %s doesn't exist", row["path"])
    counts["missing_model_files"] = stored_missing.count()

    typed = discharges.rejection_reason(
        discharges.typed_register(src.register(spark, tables).filter(F.col("register_year") == F.lit(year)))
    )
    typed.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/register_quarantine")
    typed.filter(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{out}/register_typed")
    register.discharge_rejects(spark, tables, year).write.mode("errorifexists").parquet(f"{out}/unlocated_records")

    conflicts = located.conflicting_overrides(spark, tables)
    conflicts.write.mode("errorifexists").parquet(f"{out}/conflicting_overrides")
    for row in spark.read.parquet(f"{out}/conflicting_overrides").toLocalIterator():
        log.warning("Override rows for outlet %s conflict and are not applied", row["code"])

    model.damaged_model_lines(spark, tables).write.mode("errorifexists").parquet(f"{out}/damaged_model_lines")
    model.files_without_header(spark, tables).write.mode("errorifexists").parquet(f"{out}/files_without_header")
    located.invalid_catchments(spark, tables).write.mode("errorifexists").parquet(f"{out}/invalid_catchments")

    for name in ("register_quarantine", "unlocated_records", "conflicting_overrides", "damaged_model_lines", "invalid_catchments"):
        counts[name] = spark.read.parquet(f"{out}/{name}").count()
    counts["report_rows"] = report_csv.read_report_csv(spark, f"{out}/point_source_loads").count()
    return counts


def run_register_ingest(spark: SparkSession, tables: str, out: str) -> dict[str, int]:
    """Type and check every register row of all years; write valid and rejected rows apart.

    The two tables must not exist yet under `out`.

    - `register_typed/`: rows that pass every check, typed, partitioned by register year
    - `register_quarantine/`: rows that fail a check, typed as far as they parse, with `reason`
    """
    checked = register.register_ingest(spark, tables)
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").partitionBy(
        "register_year"
    ).parquet(f"{out}/register_typed")
    checked.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/register_quarantine")
    return {
        "register_typed": spark.read.parquet(f"{out}/register_typed").count(),
        "register_quarantine": spark.read.parquet(f"{out}/register_quarantine").count(),
    }
