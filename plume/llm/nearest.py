"""Exact top-k search by inner product, with an index of distances to pivots.

Every vector belongs to its nearest pivot and to a ring of distances around it. A query first searches
the ring it lies in. The k-th best score found there bounds how far a better vector can be from the query,
and by the triangle inequality that vector's distance to any pivot differs from the query's by no more
than that. Only rings within these limits are searched, so no better vector is missed.

Pivots come from a bounded sample. They affect the speed and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.tables import read_table, stored

PIVOTS = 48
PIVOT_SAMPLE = 3_000
RING_WIDTH = 32.0

# Vectors and queries that are compared in one step.
VECTORS_PER_BLOCK = 4_000
QUERIES_PER_BLOCK = 4_000


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Integer vectors as rows of doubles; shorter ones are filled with zeros."""
    matrix = np.zeros((len(vectors), size))
    for row, vector in enumerate(vectors):
        matrix[row, : len(vector)] = vector
    return matrix


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Pivots far from each other, from a sample of about 3,000 vectors."""
    total = vectors.count()
    share = min(1.0, PIVOT_SAMPLE / max(1, total))
    rows = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").collect()
    if not rows:
        rows = vectors.select("vector").take(1)
    if not rows:
        return np.zeros((0, 0))
    sample = _matrix(pd.Series([r["vector"] for r in rows]), max(len(r["vector"]) for r in rows))
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def index_vectors(vectors: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """`vectors` (vec_id, vector) with pivot, ring and squared norm."""
    padded = np.zeros((len(pivots), size))
    padded[:, : pivots.shape[1]] = pivots[:, :size]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch["vector"], size)
            distances = _distances(rows, padded)
            nearest = distances.argmin(axis=1)
            ring = np.floor(distances[np.arange(len(rows)), nearest] / RING_WIDTH).astype(np.int64)
            yield batch.assign(pivot=nearest, ring=ring, norm2=(rows**2).sum(axis=1))

    return vectors.mapInPandas(assign, "vec_id long, vector array<long>, pivot int, ring long, norm2 double")


def _search(visits: DataFrame, blocks: DataFrame, k: int, size: int) -> DataFrame:
    """The k best of each visited block for every query: (query_id, vec_id, score)."""

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("vec_id")
            ids = vectors["vec_id"].to_numpy()
            asked, rows = _matrix(queries["vector"], size), _matrix(vectors["vector"], size)
            # Doubles hold the products exactly below 2**53; larger values are multiplied as integers.
            if np.abs(asked).max() * np.abs(rows).max() * size >= 2**53:
                asked, rows = asked.astype(np.int64), rows.astype(np.int64)
            for at in range(0, len(asked), 256):
                own = queries["query_id"].to_numpy()[at : at + 256]
                scores = (asked[at : at + 256] @ rows.T).astype(np.int64)
                scores[own[:, None] == ids] = np.iinfo(np.int64).min
                for query, line in zip(own, scores):
                    if len(line) > k:
                        least = np.partition(line, -k)[-k]
                        places = np.flatnonzero(line >= least)
                        places = places[np.lexsort((ids[places], -line[places]))][:k]
                    else:
                        places = np.arange(len(line))
                    found.extend((query, ids[p], line[p]) for p in places if ids[p] != query)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["pivot", "ring", "part", "query_part"]
    visits = visits.toDF(*visits.columns)  # both sides stem from the same index
    return visits.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query in order, ties going to the smaller vec_id."""
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id")))
    best = found.groupBy("query_id").agg(F.slice(ordered, 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.order")).alias("score")
    )


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for every query: (query_id, rank, vec_id, score).

    `vectors` holds (vec_id, vector) with integer components, and `queries` (vec_id) names those to
    search for; a query never finds itself. Fewer than k others give fewer rows. Vectors of differing
    lengths are compared as if filled with zeros. vec_id must be unique.
    """
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    pivots = choose_pivots(vectors)
    if not len(pivots) or not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    indexed = stored(index_vectors(vectors, pivots, size))
    asked = indexed.join(queries.select("vec_id"), "vec_id", "left_semi")
    query_parts = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    # One row per pivot and ring: a number bounded by the pivots and the spread of the vectors.
    rings = indexed.groupBy("pivot", "ring").agg(F.count(F.lit(1)).alias("n"), F.max("norm2").alias("most2"))
    rings = stored(rings.withColumn("parts", F.ceil(F.col("n") / VECTORS_PER_BLOCK)))
    blocks = (
        indexed.join(F.broadcast(rings.select("pivot", "ring", "parts")), ["pivot", "ring"])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
        .select("pivot", "ring", "part", "query_part", "vec_id", "vector")
    )

    def visiting(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
            "pivot", "ring", F.col("part").cast("long"), "query_part", "query_id", "vector"
        )

    own = asked.withColumnRenamed("vec_id", "query_id").withColumn(
        "query_part", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int")
    )
    home = own.join(F.broadcast(rings.select("pivot", "ring", "parts")), ["pivot", "ring"])
    first = stored(_best(_search(visiting(home), blocks, k, size), k))
    bound = first.filter(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    further = _rings_in_reach(own.join(bound, "query_id", "left"), rings.collect(), pivots, size)
    rest = _search(visiting(further), blocks, k, size)
    return _best(first.select("query_id", "vec_id", "score").unionByName(rest), k)


def _rings_in_reach(queries: DataFrame, rings: list, pivots: np.ndarray, size: int) -> DataFrame:
    """For every query the rings, other than its own, that may hold a score of at least `bound`.

    For a score s of vectors q and x, |q - x|^2 = |q|^2 + |x|^2 - 2s.
    """
    place = pd.DataFrame([(r["pivot"], r["ring"], r["parts"], r["most2"]) for r in rings], columns=["pivot", "ring", "parts", "most2"])
    padded = np.zeros((len(pivots), size))
    padded[:, : pivots.shape[1]] = pivots[:, :size]
    low = place["ring"].to_numpy() * RING_WIDTH

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.iloc[at : at + 500]
                distances = _distances(_matrix(batch["vector"], size), padded)[:, place["pivot"]]
                most = batch["norm2"].to_numpy()[:, None] + place["most2"].to_numpy() - 2 * batch["bound"].to_numpy(float)[:, None]
                apart = np.maximum(np.maximum(low - distances, distances - low - RING_WIDTH), 0)
                # A small slack covers rounding; without a bound every ring is searched.
                near = np.isnan(most) | (apart**2 <= most * (1 + 1e-9) + 1e-3)
                home = (batch["pivot"].to_numpy()[:, None] == place["pivot"].to_numpy()) & (
                    batch["ring"].to_numpy()[:, None] == place["ring"].to_numpy()
                )
                query, ring = np.nonzero(near & ~home)
                yield pd.concat(
                    [
                        batch[["query_id", "vector", "query_part"]].iloc[query].reset_index(drop=True),
                        place[["pivot", "ring", "parts"]].iloc[ring].reset_index(drop=True),
                    ],
                    axis=1,
                )

    schema = "query_id long, vector array<long>, query_part int, pivot int, ring long, parts long"
    return queries.select("query_id", "vector", "query_part", "pivot", "ring", "norm2", "bound").mapInPandas(reach, schema)


def quantized(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with every component x as floor(256 x).

    Null vectors and those with null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings most similar to every fiftieth one."""
    vectors = quantized(read_table(spark, folder, "embeddings"))
    return nearest_by_product(vectors, vectors.filter("vec_id % 50 = 0"))
