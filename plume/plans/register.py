"""Register queries: typing, validation, harmonisation, filtering and prorated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.functions import parsing, pollutants
from plume.operators import discharges
from plume.sources import tables as src


def split_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Outlet coordinate text split at single spaces into numeric x and y, for every register row."""
    raw = src.register(spark, tables)
    return raw.select(
        "outlet_code",
        "coordinates",
        parsing.coordinate_x(F.col("coordinates")).alias("x"),
        parsing.coordinate_y(F.col("coordinates")).alias("y"),
    )


def split_period(spark: SparkSession, tables: str) -> DataFrame:
    """Period text split at ' - ' into start and end dates and the inclusive day count."""
    raw = src.register(spark, tables)
    start = parsing.period_start(F.col("period"))
    end = parsing.period_end(F.col("period"))
    return raw.select("outlet_code", "period", start.alias("start"), end.alias("end")).withColumn(
        "time_dif", parsing.period_days(F.col("start"), F.col("end"))
    )


def parse_decimal_comma(spark: SparkSession, tables: str) -> DataFrame:
    """Volume and concentration texts with decimal commas converted to numbers."""
    raw = src.register(spark, tables)
    return raw.select(
        "outlet_code",
        parsing.decimal_comma_number(F.col("wastewater_volume")).alias("wastewater_volume"),
        parsing.decimal_comma_number(F.col("avg_concentration")).alias("avg_concentration"),
    )


def harmonize_pollutants(spark: SparkSession, tables: str) -> DataFrame:
    """Ion concentrations converted to element basis and ion aliases renamed, for every row."""
    raw = src.register(spark, tables)
    concentration = parsing.decimal_comma_number(F.col("avg_concentration"))
    return raw.select(
        "outlet_code",
        F.col("pollutant_name").alias("raw_name"),
        pollutants.canonical_pollutant(F.col("pollutant_name")).alias("pollutant_name"),
        pollutants.element_basis_concentration(F.col("pollutant_name"), concentration).alias("avg_concentration"),
    )


def filter_pollutants(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Rows of one register year naming a studied pollutant with a positive concentration."""
    raw = src.register(spark, tables).filter(F.col("register_year") == F.lit(year))
    kept = discharges.keep_studied(discharges.typed_register(raw))
    return kept.select(F.col("code").alias("outlet_code"), "pollutant_name", "avg_concentration", "period")


def longest_period(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Longest period in days among one year's kept rows, and how many rows were kept."""
    raw = src.register(spark, tables).filter(F.col("register_year") == F.lit(year))
    kept = discharges.keep_studied(discharges.typed_register(raw))
    return kept.agg(F.max("time_dif").alias("max_days"), F.count(F.lit(1)).alias("kept_rows"))


def prorated_load(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Load of every kept row, prorated by its period relative to the year's longest period."""
    records = discharges.discharge_records(src.register(spark, tables), year)
    return records.select(
        F.col("code").alias("outlet_code"), "pollutant_name", "time_dif", "wastewater_volume", "avg_concentration", "load"
    )


def discharge_loads(
    spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR, on_invalid: str = "quarantine"
) -> DataFrame:
    """Typed discharge records of one register year with element-basis concentration and prorated load.

    Records without a usable outlet location are left out (`discharge_rejects` lists them), or
    stop the job when `on_invalid` is `fail`.
    """
    records = discharges.discharge_records(src.register(spark, tables), year)
    return discharges.located(records, on_invalid).select(*discharges.DISCHARGE_COLUMNS)


def discharge_rejects(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Kept records of one year set aside because they have no usable location, with the reason."""
    records = discharges.discharge_records(src.register(spark, tables), year)
    return discharges.unlocated(records).select("code", "name", "coordinates", "period", "pollutant_name", "load", "reason")


def register_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Every register row typed, with the first reason it would be rejected (null when valid)."""
    typed = discharges.rejection_reason(discharges.typed_register(src.register(spark, tables)))
    return typed.select(
        "code",
        "register_year",
        "submitted_at",
        "x",
        "y",
        "wastewater_volume",
        "start",
        "end",
        "pollutant_name",
        F.col("raw_concentration").alias("avg_concentration"),
        "reason",
    )


def outlet_points(
    spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR, on_invalid: str = "quarantine"
) -> DataFrame:
    """Distinct outlet locations of one year's kept records as planar points with record counts.

    `valid` is false where the location does not parse; such records are quarantined downstream
    (`discharge_rejects`). With `on_invalid` set to `fail`, such a record stops the job instead.
    """
    raw = src.register(spark, tables).filter(F.col("register_year") == F.lit(year))
    kept = discharges.require_points(discharges.keep_studied(discharges.typed_register(raw)), on_invalid)
    return (
        kept.groupBy("code", "x", "y")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "code",
            "x",
            "y",
            F.lit(config.SRID).alias("srid"),
            (F.col("x").isNotNull() & F.col("y").isNotNull()).alias("valid"),
            "records",
        )
    )
