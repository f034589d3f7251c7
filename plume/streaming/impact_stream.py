"""Keep the impact report current while register submissions stream in.

Every micro-batch first merges the new submissions into the current register (latest row per
record, bucketed by outlet code), then rewrites the report rows whose inputs changed. The
report is bucketed by outlet code like the register, and an outlet's report rows depend only on
that outlet's records, its placement and the static tables, so only the buckets the batch
touched are rebuilt. One input can change every row of the year: the longest reporting period,
which prorates every load. The job therefore keeps the longest period of every bucket, measures it
again for the buckets a batch touched, and rebuilds all buckets only when the longest of all moves.
A replaced record can so make the period shorter again without a scan of the whole register.
The static model loads are computed once per state folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume import config
from plume.operators import discharges, upsert
from plume.plans import model as model_plans
from plume.plans.report import build_impact_report
from plume.session import state_folder
from plume.sources import tables as src
from plume.streaming import versions
from plume.streaming.register_latest import start_register_stream

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("pollutant_name", T.StringType()),
        T.StructField("load", T.DoubleType()),
        T.StructField("cach_id", T.LongType()),
        T.StructField("subbasin", T.StringType()),
        T.StructField("setup_name", T.StringType()),
        T.StructField("gridcode", T.LongType()),
        T.StructField("load_kg_y", T.DoubleType()),
        T.StructField("prc", T.DoubleType()),
        T.StructField("kadastroid", T.StringType()),
        T.StructField("wbriver_co", T.StringType()),
        T.StructField("wlake_wb", T.StringType()),
    ]
)
LONGEST_SCHEMA = T.StructType([T.StructField("register_year", T.IntegerType()), T.StructField("max_days", T.IntegerType())])
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("pollutant_name", T.StringType()),
        T.StructField("subbasin", T.StringType()),
        T.StructField("setup_name", T.StringType()),
        T.StructField("gridcode", T.LongType()),
        T.StructField("load_kg_y", T.DoubleType()),
    ]
)


def bucket_longest(register: DataFrame, year: int, buckets: int) -> DataFrame:
    """(bucket, register_year, max_days): the longest kept period of the year among the outlets of each bucket."""
    kept = discharges.keep_studied(discharges.typed_register(register.filter(F.col("register_year") == F.lit(year))))
    keyed = kept.withColumn("bucket", versions.bucket_of(["code"], buckets))
    return keyed.groupBy("bucket", "register_year").agg(F.max("time_dif").alias("max_days"))


def year_longest(spark: SparkSession, longest_root: str, version: int) -> list[tuple[int, int]]:
    """The longest period of all buckets as (register_year, max_days), as of a version; one row at most reaches the driver."""
    stored = versions.read_buckets(spark, longest_root, LONGEST_SCHEMA, at_most=version)
    return [tuple(row) for row in stored.groupBy("register_year").agg(F.max("max_days")).collect()]


def static_model_loads(spark: SparkSession, tables: str, state: str, scenario: str, variant: str) -> DataFrame:
    """Model loads of the static model tables, written once under the state folder and reused."""
    root = f"{state}/model_loads"
    if versions.committed_version(spark, root) is None:
        versions.write_version(model_plans.model_loads(spark, tables, scenario, variant), root, 1)
    return versions.read_version(spark, root, MODEL_SCHEMA)


def impact_report_stream(
    spark: SparkSession,
    tables: str,
    source: str | None = None,
    year: int = config.DEFAULT_YEAR,
    max_files_per_trigger: int | None = None,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    buckets: int = config.STREAM_BUCKETS,
) -> DataFrame:
    """Stream the register up to what has arrived and return the maintained impact report.

    The other tables are read as static inputs from `tables`.
    """
    path = source or src.table_path(tables, src.REGISTER)
    state = state_folder(spark, "impact_report_stream", os.path.abspath(path) if "://" not in path else path, tables)
    report_root, longest_root = f"{state}/report", f"{state}/longest"
    model = static_model_loads(spark, tables, state, scenario, variant)

    def rebuild(register_root: str, version: int, touched: list[int]) -> None:
        if not touched:
            return
        changed = versions.read_buckets(spark, register_root, upsert.REGISTER_SCHEMA, at_most=version, buckets=touched)
        versions.write_buckets(bucket_longest(changed, year, buckets), longest_root, version, touched, buckets)
        longest = year_longest(spark, longest_root, version)
        moved = longest != year_longest(spark, longest_root, version - 1)
        rebuilt = list(range(buckets)) if moved else touched
        records = versions.read_buckets(spark, register_root, upsert.REGISTER_SCHEMA, at_most=version, buckets=rebuilt)
        longest_df = spark.createDataFrame(longest, LONGEST_SCHEMA)
        rows = build_impact_report(spark, tables, year=year, register=records, longest=longest_df, model=model)
        keyed = rows.withColumn("bucket", versions.bucket_of(["code"], buckets))
        versions.write_buckets(keyed, report_root, version, rebuilt, buckets)

    start_register_stream(
        spark, path, state, on_register=rebuild, max_files_per_trigger=max_files_per_trigger, buckets=buckets
    ).awaitTermination()
    return versions.read_buckets(spark, report_root, REPORT_SCHEMA)
