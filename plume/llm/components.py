"""Connected components of a table of links, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), the component being its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones (the "large-star, small-star" method). The links turn into
    stars around the smallest nodes in a number of steps that grows with the logarithm of the size.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .filter("node <> low")
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        edges = _attach(both, larger=True)
        edges = stored(_attach(edges, larger=False))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)


def _attach(edges: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour on one side of a node to the smallest node of its neighbourhood."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    joined = edges.join(smallest, "node")
    if larger:
        moved = joined.filter("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(
            smallest.select("node", F.col("least").alias("low"))
        )
    return moved.filter("node <> low").distinct()
