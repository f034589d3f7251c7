"""Trends of yearly loads: where their rows are added up."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from plume.plans import model

from .conftest import data_dir


def test_all_years_of_a_channel_are_in_one_partition(spark):
    """So a trend is added up where its years lie, and no task holds single years of all channels."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yearly = model.channel_yearly_loads(spark, data_dir("sf0.001"))
        rows = yearly.select("subbasin", "setup_name", "gridcode", "yr", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    years, partitions = defaultdict(set), defaultdict(set)
    for *channel, year, partition in rows:
        years[tuple(channel)].add(year)
        partitions[tuple(channel)].add(partition)
    assert max(map(len, years.values())) > 1
    assert max(map(len, partitions.values())) == 1
