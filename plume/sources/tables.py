"""Parquet tables of the study, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTER = "discharge_register"
CATCHMENTS = "catchments"
SEGMENTS = "river_segments"
CHANNEL_FILES = "channel_files"
OVERRIDES = "outlet_overrides"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than the cluster has.

    A table stored as a single row group scans as one task; parsing it would then run on one
    core. Large multi-file inputs already have enough splits and pass through untouched.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def register(spark: SparkSession, root: str) -> DataFrame:
    """Raw discharge register rows, all text kept as text, with register_year and submitted_at."""
    return read_table(spark, root, REGISTER)


def catchments(spark: SparkSession, root: str) -> DataFrame:
    """Catchment polygons as WKT with their model setup and channel."""
    return read_table(spark, root, CATCHMENTS)


def segments(spark: SparkSession, root: str) -> DataFrame:
    """River reach attributes: the catchment id and cadastre, river and lake codes."""
    return read_table(spark, root, SEGMENTS).select("id", "kadastroid", "wbriver_co", "wlake_wb")


def channel_lines(spark: SparkSession, root: str, scenario: str | None = None, variant: str | None = None) -> DataFrame:
    """Model output text as (path, line) rows, of one scenario and variant when they are given.

    The filter on the path belongs to the scan, so lines of other files are never moved.
    """
    lines = read_table(spark, root, CHANNEL_FILES).select("path", "line")
    if scenario is not None and variant is not None:
        lines = lines.filter(F.col("path").endswith(f"/{scenario}/channel_sd_{variant}.txt"))
    return spread(lines)


def overrides(spark: SparkSession, root: str) -> DataFrame:
    """Manual catchment corrections per outlet code."""
    return read_table(spark, root, OVERRIDES).select("outlet_code", "cach_id", "subbasin", "setup_name", "gridcode")
