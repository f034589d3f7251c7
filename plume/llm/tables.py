"""Readers and storage steps shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plume.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows of `df` written once to the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor does not recompute them and a table
    used twice is computed once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
