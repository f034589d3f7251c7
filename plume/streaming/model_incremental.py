"""Incremental model-load build over model output lines as they arrive.

Means are kept as sums and counts for every file and channel, so a batch adds the values of its own lines and
reads no line of an earlier one. The lines of a file may arrive in any order and over many batches. Those that
come before their file's header wait aside, and the batch that brings the header adds them. All state is
bucketed by setup, and a batch rewrites only the buckets that it touches. A batch replayed after a
restart starts from the state before it and so counts once. A whole file that arrives again doubles its sums
and counts, which leaves its means unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume import config
from plume.operators import channels, model_output
from plume.operators.joins import bounded
from plume.session import state_folder
from plume.sources import tables as src
from plume.streaming import versions
from plume.streaming.impact_stream import MODEL_SCHEMA
from plume.streaming.register_latest import touched_buckets
from plume.streaming.sources import parquet_stream

def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_MEASURES = config.CHANNEL_MEASURES
WAITING_SCHEMA = _schema(path=T.StringType(), line=T.StringType())
HEADERS_SCHEMA = _schema(
    path=T.StringType(),
    header_lines=T.LongType(),
    conflicting=T.BooleanType(),
    width=T.IntegerType(),
    **{f"pos_{name}": T.IntegerType() for name in ("unit", "yr", *_MEASURES)},
)
SUMS_SCHEMA = _schema(
    path=T.StringType(),
    unit=T.LongType(),
    **{
        name: kind
        for m in _MEASURES
        for name, kind in ((f"sum_{m}", T.DecimalType(38, 18)), (f"rest_{m}", T.DoubleType()), (f"count_{m}", T.LongType()))
    },
    years=T.LongType(),
)
SETUP_BUCKET_KEY = list(channels.SETUP_KEYS)


def with_setup(df: DataFrame, buckets: int) -> DataFrame:
    """Rows of files (path) with the file's setup and its bucket."""
    tagged = df.select("*", *model_output.path_fields(F.col("path"))[:2])
    return tagged.withColumn("bucket", versions.bucket_of(SETUP_BUCKET_KEY, buckets))


def expected_paths(spark: SparkSession, tables: str, scenario: str, variant: str, root: str) -> DataFrame:
    """The output file path of every setup the catchments name, for one scenario and variant."""
    setups = src.catchments(spark, tables).select(*channels.SETUP_KEYS).distinct()
    paths = setups.select(model_output.model_file_path(F.col("subbasin"), F.col("setup_name"), scenario, variant, root).alias("path"))
    return paths.filter(F.col("path").isNotNull())


def model_output_incremental(
    spark: SparkSession,
    tables: str,
    source: str | None = None,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    root: str = config.MODEL_ROOT,
    max_files_per_trigger: int | None = None,
    buckets: int = config.STREAM_BUCKETS,
) -> DataFrame:
    """Process newly arrived model lines and return the model loads of the catchment setups."""
    path = source or src.table_path(tables, src.CHANNEL_FILES)
    origin = os.path.abspath(path) if "://" not in path else path
    root_folder = state_folder(spark, "model_output_incremental", origin, tables, scenario, variant, root)
    wanted_paths = expected_paths(spark, tables, scenario, variant, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        arrived = batch.select("path", "line").join(bounded(wanted_paths, store=False), "path", "left_semi").checkpoint()
        touched = touched_buckets(with_setup(arrived, buckets))
        if not touched:
            return

        def before(name: str, schema: T.StructType) -> DataFrame:
            return versions.read_buckets(spark, f"{root_folder}/{name}", schema, at_most=batch_id, buckets=touched)

        def write(name: str, rows: DataFrame) -> None:
            versions.write_buckets(rows, f"{root_folder}/{name}", version, touched, buckets)

        found = model_output.file_headers(model_output.tokenized(arrived))
        headers = model_output.merged_headers(before("headers", HEADERS_SCHEMA).unionByName(found)).checkpoint()
        lines = arrived.unionByName(before("waiting", WAITING_SCHEMA))
        rows = model_output.channel_rows(model_output.classified_lines(lines, headers=headers))
        added = channels.channel_sums(rows, ["path", "unit"]).unionByName(before("sums", SUMS_SCHEMA))
        sums = channels.added_sums(added, ["path", "unit"]).checkpoint()
        write("waiting", with_setup(lines.join(headers, "path", "left_anti"), buckets).drop(*SETUP_BUCKET_KEY))
        write("headers", with_setup(headers, buckets).drop(*SETUP_BUCKET_KEY))
        write("sums", with_setup(sums, buckets).drop(*SETUP_BUCKET_KEY))
        # A file whose headers came to disagree has sums, but no loads.
        usable = with_setup(sums.join(model_output.usable_headers(headers), "path", "left_semi"), buckets)
        means = channels.means_of_sums(usable, [*SETUP_BUCKET_KEY, "unit"])
        loads = channels.pollutant_table(means, channels.SETUP_KEYS)
        write("model_loads", loads.withColumn("bucket", versions.bucket_of(SETUP_BUCKET_KEY, buckets)))

    stream = parquet_stream(spark, path, max_files_per_trigger).select("path", "line")
    (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return versions.read_buckets(spark, f"{root_folder}/model_loads", MODEL_SCHEMA)
