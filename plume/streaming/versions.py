"""Idempotent table versions for streaming upserts, on plain Parquet files.

Each micro-batch writes a complete new version of a table under
`{root}/data/version={v}/attempt={id}` and then appends one row to the commit log
`{root}/commits`. Readers take the highest committed version. A batch replayed after a stop
writes a fresh attempt of the same version with the same content, so nothing is ever
overwritten or deleted, and a half-written attempt is never read because it has no commit row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume.operators.joins import bounded

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType())]
)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/commits")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise


def committed_version(spark: SparkSession, root: str, at_most: int | None = None) -> tuple[int, str] | None:
    """The highest committed (version, attempt), optionally not above `at_most`."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    if at_most is not None:
        commits = commits.filter(F.col("version") <= at_most)
    row = commits.orderBy(F.col("version").desc(), F.col("attempt")).first()
    return None if row is None else (row["version"], row["attempt"])


def read_version(spark: SparkSession, root: str, schema: T.StructType, at_most: int | None = None) -> DataFrame:
    """Rows of the highest committed version (not above `at_most`); an empty table when none exists."""
    found = committed_version(spark, root, at_most)
    if found is None:
        return spark.createDataFrame([], schema)
    version, attempt = found
    return spark.read.schema(schema).parquet(f"{root}/data/version={version}/attempt={attempt}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write `df` as `version` and commit it. Safe to repeat: a repeat adds an identical attempt."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/data/version={version}/attempt={attempt}")
    spark = df.sparkSession
    spark.createDataFrame([(int(version), attempt)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/commits"
    )


# Bucketed tables: a table split into a fixed number of buckets by a hash of its key columns,
# where a version rewrites only the buckets it touches. Layout:
#   {root}/data/version={v}/attempt={id}/bucket={b}/part-*.parquet
#   {root}/bucket_commits: one row (version, attempt, bucket, buckets) per bucket a version wrote
# A reader takes, for every bucket, the highest committed version and the least attempt of it.
# So a micro-batch costs what its own buckets hold, not what the whole table holds.

_BUCKET_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)


def bucket_of(columns: list[str], buckets: int) -> Column:
    """The bucket of a row: a hash of the key columns modulo the table's bucket count."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def bucket_commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log of a bucketed table: one row per (version, attempt, bucket) written; None before any."""
    try:
        return spark.read.schema(_BUCKET_COMMIT_SCHEMA).parquet(f"{root}/bucket_commits")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise


def bucket_versions(spark: SparkSession, root: str, at_most: int | None = None) -> dict[int, tuple[int, str]]:
    """For every bucket written so far: its highest committed (version, attempt), optionally not above `at_most`.

    One row per bucket reaches the driver, a number fixed by the table's bucket count.
    """
    commits = bucket_commits(spark, root)
    if commits is None:
        return {}
    if at_most is not None:
        commits = commits.filter(F.col("version") <= at_most)
    latest = commits.groupBy("bucket").agg(F.max("version").alias("version"))
    chosen = commits.join(latest, ["bucket", "version"])
    rows = chosen.groupBy("bucket", "version").agg(F.min("attempt").alias("attempt")).collect()
    return {row["bucket"]: (row["version"], row["attempt"]) for row in rows}


def read_buckets(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    at_most: int | None = None,
    buckets: list[int] | None = None,
) -> DataFrame:
    """Rows of the latest committed version of each bucket (only `buckets`, when given).

    The choice of bucket folders is a partition filter, so the scan lists and reads nothing else.
    """
    chosen = bucket_versions(spark, root, at_most)
    if buckets is not None:
        wanted = set(buckets)
        chosen = {b: v for b, v in chosen.items() if b in wanted}
    if not chosen:
        return spark.createDataFrame([], schema)
    stored = T.StructType(
        [*schema.fields, T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType()), T.StructField("bucket", T.IntegerType())]
    )
    folders = [f"{attempt}/{bucket}" for bucket, (_, attempt) in chosen.items()]
    table = spark.read.schema(stored).parquet(f"{root}/data")
    picked = table.filter(F.concat_ws("/", F.col("attempt"), F.col("bucket").cast("string")).isin(folders))
    return picked.select(*schema.fieldNames())


def write_buckets(df: DataFrame, root: str, version: int, touched: list[int], buckets: int) -> None:
    """Write `df` (with a `bucket` column) as `version` of the buckets in `touched`, then commit them.

    A touched bucket left with no rows is committed too, so its older rows stop being read.
    Safe to repeat: a repeat adds an identical attempt, and readers take the least attempt.
    """
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").partitionBy("bucket").parquet(f"{root}/data/version={version}/attempt={attempt}")
    spark = df.sparkSession
    rows = [(int(version), attempt, int(b), int(buckets)) for b in sorted(set(touched))]
    spark.createDataFrame(rows, _BUCKET_COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/bucket_commits")


# Append logs: each version adds rows and never replaces earlier ones. Layout:
#   {root}/data/version={v}/attempt={id}/part-*.parquet, committed in {root}/commits as above.
# A reader takes every committed version up to a bound, one attempt (the least) of each.


def read_appended(
    spark: SparkSession, root: str, schema: T.StructType, at_most: int | None = None, at_least: int | None = None
) -> DataFrame:
    """All rows appended by committed versions (from `at_least` to `at_most`), each version read once.

    Versions are written with `write_version`; in an append log each adds rows instead of
    replacing the table.
    """
    commits = _commits(spark, root)
    if commits is None:
        return spark.createDataFrame([], schema)
    if at_most is not None:
        commits = commits.filter(F.col("version") <= at_most)
    if at_least is not None:
        commits = commits.filter(F.col("version") >= at_least)
    attempts = commits.groupBy("version").agg(F.min("attempt").alias("attempt")).select("attempt")
    stored = T.StructType([*schema.fields, T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType())])
    table = spark.read.schema(stored).parquet(f"{root}/data")
    # One row per committed version, broadcast under a checked bound; with a broadcast, dynamic
    # partition pruning turns the semi-join into a folder filter.
    return table.join(bounded(attempts, store=False), "attempt", "left_semi").select(*schema.fieldNames())
