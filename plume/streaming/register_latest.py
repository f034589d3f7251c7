"""Streaming register ingest that keeps the latest submission of every record.

The current register is a bucketed table (see `versions`), bucketed by a hash of the outlet code.
Each micro-batch reads the committed rows of only the buckets its rows fall in, reduces them
together with the batch to the latest row per (outlet, period, pollutant) and writes those
buckets as a new version. The reduction is a maximum, so batch order, batch sizes and replays
after a restart do not change the result; late rows, however late, replace older submissions.
Bucketing by outlet keeps all records of an outlet together, which lets the streaming report
rebuild just the outlets a batch changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.operators import upsert
from plume.session import state_folder
from plume.sources import tables as src
from plume.streaming import versions
from plume.streaming.sources import parquet_stream

BUCKET_KEY = ["outlet_code"]


def touched_buckets(keyed: DataFrame) -> list[int]:
    """Buckets holding rows of `keyed`; at most the table's bucket count reaches the driver."""
    return sorted(row["bucket"] for row in keyed.select("bucket").distinct().collect())


def merge_batch(
    spark: SparkSession, batch: DataFrame, table_root: str, version: int, buckets: int = config.STREAM_BUCKETS
) -> list[int]:
    """Write `version` of the register: `batch` merged into the buckets it touches. Returns those buckets."""
    typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in upsert.REGISTER_SCHEMA.fields])
    keyed = typed.withColumn("bucket", versions.bucket_of(BUCKET_KEY, buckets))
    touched = touched_buckets(keyed)
    if not touched:
        return []
    previous = versions.read_buckets(spark, table_root, upsert.REGISTER_SCHEMA, at_most=version - 1, buckets=touched)
    merged = upsert.latest_rows(previous.unionByName(keyed.drop("bucket")))
    versions.write_buckets(
        merged.withColumn("bucket", versions.bucket_of(BUCKET_KEY, buckets)), table_root, version, touched, buckets
    )
    return touched


def read_register_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The rows of a persistent current register table."""
    return versions.read_buckets(spark, table_root, upsert.REGISTER_SCHEMA)


def upsert_register(spark: SparkSession, batch: DataFrame, table_root: str) -> None:
    """Merge a batch of register rows into the persistent current register (batch use).

    Only the buckets the batch touches are rewritten. Rerunning with the same rows, or merging
    batches in another order, leaves the table's content the same.
    """
    found = versions.bucket_versions(spark, table_root)
    version = 1 + max((v for v, _ in found.values()), default=0)
    merge_batch(spark, batch, table_root, version)


def start_register_stream(
    spark: SparkSession,
    source: str,
    state: str,
    on_register=None,
    max_files_per_trigger: int | None = None,
    buckets: int = config.STREAM_BUCKETS,
):
    """Start the stream; batch `batch_id` writes register version `batch_id + 1`.

    `on_register(table_root, version, touched)` lets a caller derive further tables from each new
    version; `touched` lists the buckets (outlets) the batch changed.
    """
    table_root = f"{state}/register"

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = merge_batch(spark, batch, table_root, batch_id + 1, buckets)
        if on_register is not None:
            on_register(table_root, batch_id + 1, touched)

    stream = parquet_stream(spark, source, max_files_per_trigger).select(*upsert.REGISTER_COLUMNS)
    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_register(spark: SparkSession, state: str, at_most: int | None = None) -> DataFrame:
    """The current register of a stream's state folder, as of version `at_most` when given."""
    return versions.read_buckets(spark, f"{state}/register", upsert.REGISTER_SCHEMA, at_most=at_most)


def register_stream_latest(spark: SparkSession, tables: str, source: str | None = None) -> DataFrame:
    """Consume the register as a stream up to what has arrived, and return the current register.

    Progress is kept under the shared checkpoint folder, keyed by the source, so a later call
    resumes where the last one stopped and only reads newly arrived files.
    """
    path = source or src.table_path(tables, src.REGISTER)
    state = state_folder(spark, "register_stream_latest", os.path.abspath(path) if "://" not in path else path)
    start_register_stream(spark, path, state).awaitTermination()
    return current_register(spark, state)

