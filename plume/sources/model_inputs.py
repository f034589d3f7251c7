"""Input files of the watershed model: point-source series, apart for each model setup."""

from __future__ import annotations

from pyspark.sql import DataFrame

SETUP = ("subbasin", "setup_name")
SERIES_ORDER = ("gridcode", "code", "calendar_year", "month")


def write_point_inputs(series: DataFrame, path: str) -> None:
    """Write monthly series as CSV files below `path`/subbasin=.../setup_name=..., which must not exist yet.

    Lines are in order of channel, outlet and month. A setup with many lines has several files, whose names follow
    the same order, so no task writes a large setup alone. Missing values are empty.
    """
    ordered = series.repartitionByRange(*SETUP, *SERIES_ORDER).sortWithinPartitions(*SETUP, *SERIES_ORDER)
    ordered.write.mode("errorifexists").partitionBy(*SETUP).option("header", True).csv(path)
