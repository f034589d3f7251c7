"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles. Documents with equal sets form a class, and only one
document of each class goes on. Its 128 hash minima serve twice: groups of four are bands, and
documents that share a band are candidates; the two lowest bits of every minimum make up a sketch of
32 bytes, whose agreement, corrected for chance, estimates the similarity of a candidate pair. Pairs
that pass the estimate are confirmed on their full sets. Two texts with a similarity of 0.75 share a
band with a probability above 0.99999.

A band value that many documents share is not expanded into all pairs. Its documents are compared with
one of them, the hub, and what that leaves open is settled with longer sketches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume.llm.components import connected_components
from plume.llm.tables import read_table, stored
from plume.operators.joins import bounded

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
MINIMA = 128
BAND_ROWS = 4
BITS = 2

# Buckets of up to this many texts are compared pair by pair.
SMALL_BUCKET = 12

# Estimates have a standard error of about 0.045 near the threshold; five of them leave no link out.
LEAST_ESTIMATE = SIMILAR_PERCENT / 100 - 5 * 0.045

# Texts of large buckets get a second, longer sketch; its standard error is 0.0165 near the threshold.
LONG_MINIMA = 1024
LEAST_LONG_ESTIMATE = SIMILAR_PERCENT / 100 - 4.5 * 0.0165
TEXTS_PER_BLOCK = 2_000

_RNG = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = _RNG.integers(1, 2**63, MINIMA, dtype=np.uint64) | np.uint64(1)
_LONG_FACTORS = _RNG.integers(1, 2**63, LONG_MINIMA, dtype=np.uint64) | np.uint64(1)


_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


@lru_cache(maxsize=None)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** bits powers of the hash's base and of its inverse."""
    both = []
    for base in (_BASE, _INVERSE):
        factors = np.full(1 << bits, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text with fewer
    than five words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    powers, inverse = _powers(max(16, len(data).bit_length()))
    # A shingle is a byte range, whose polynomial hash is a difference of two running sums.
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[data] * powers[: len(data)])])
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    if len(words) > SHINGLE_WORDS:
        starts, ends = starts[: 1 - SHINGLE_WORDS], ends[SHINGLE_WORDS - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    # Dividing by the power at the range's start gives equal ranges equal hashes at any place.
    return np.unique(_mixed((sums[ends] - sums[starts]) * inverse[starts]))


def hash_minima(hashes: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set; there is one for each factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 2048):
        np.minimum(least, np.multiply.outer(factors, hashes[at : at + 2048]).min(axis=1), out=least)
    return _mixed(least)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of four minima; keys of different bands differ."""
    bands = minima.reshape(-1, BAND_ROWS)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * _BASE
    for row in range(BAND_ROWS):
        keys = _mixed(keys * np.uint64(31) + bands[:, row])
    return keys.view(np.int64)


def packed_sketch(minima: np.ndarray) -> np.ndarray:
    """The low bits of all minima in 64-bit words, one bit plane after the other."""
    planes = [np.packbits(((minima >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)) for bit in range(BITS)]
    return np.concatenate(planes).view(np.int64)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two sketches from the minima whose low bits all agree, less chance agreement."""
    words = MINIMA // 64
    disagree = None
    for word in range(words):
        differ = None
        for bit in range(BITS):
            xor = F.col(a)[bit * words + word].bitwiseXOR(F.col(b)[bit * words + word])
            differ = xor if differ is None else differ.bitwiseOR(xor)
        count = F.bit_count(differ)
        disagree = count if disagree is None else disagree + count
    chance = 1 / 2**BITS
    return ((1 - disagree / F.lit(MINIMA)) - chance) / (1 - chance)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_digest, sketch, bands); a text without words has a null digest."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = shingle_hashes(text)
                if not len(hashes):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                minima = hash_minima(hashes)
                digest = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(hashes), digest, packed_sketch(minima), band_keys(minima)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_digest", "sketch", "bands"])

    schema = "doc_id long, n_shingles long, set_digest binary, sketch array<long>, bands array<long>"
    return docs.select("doc_id", "text").mapInPandas(sign, schema)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_hashes(text).view(np.int64) for text in texts], dtype=object)


@F.pandas_udf(T.BinaryType())
def _long_sketch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: packed_sketch(hash_minima(shingle_hashes(text), _LONG_FACTORS)).tobytes())


def _similar_sketches(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Of distinct pairs (a, b), those whose sizes and sketches allow a link."""
    own = classes.select("doc_id", "n_shingles", "sketch")
    return (
        pairs.join(own.toDF("a", "n_a", "sketch_a"), "a")
        .join(own.toDF("b", "n_b", "sketch_b"), "b")
        .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR_PERCENT)
        .filter(estimated_similarity("sketch_a", "sketch_b") >= LEAST_ESTIMATE)
        .select("a", "b")
    )


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Of distinct pairs (a, b), those that are similar by their full shingle sets."""
    pairs = stored(pairs)
    needed = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = docs.select("doc_id", "text").join(bounded(needed), "doc_id", "left_semi")
    sets = stored(texts.select("doc_id", _shingles("text").alias("shingles")))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .filter(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * SIMILAR_PERCENT)
        .select("a", "b")
    )


def _pairs_within(members: DataFrame) -> DataFrame:
    """All pairs of texts that share a small bucket."""
    left = members.select("bucket", F.col("doc_id").alias("a"))
    right = members.select("bucket", F.col("doc_id").alias("b"))
    return left.join(right, "bucket").filter("a < b").select("a", "b")


def _pairs_with_hub(members: DataFrame) -> DataFrame:
    """In every large bucket, pairs of its hub with all others.

    The hub is the member whose buckets are the fullest overall. In a group of copies edited from one
    text, that is the text itself, which resembles every copy more than they resemble each other.
    """
    weights = members.groupBy("doc_id").agg(F.sum("n_members").alias("weight"))
    weighted = members.join(weights, "doc_id")
    hubs = weighted.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("order"))).alias("top"))
    joined = members.join(hubs.select("bucket", (-F.col("top.order")).alias("hub")), "bucket").filter("doc_id <> hub")
    return joined.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))


def _pairs_across(members: DataFrame, component: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Likely links in large buckets that pairs with the hub did not reveal.

    Only buckets whose members still lie in several components matter. Their texts get a sketch eight times
    as long, whose estimate is sharp enough to leave few pairs. Sketches are compared block by block, so a
    task holds two blocks however large the bucket is. A likely link between components comes out once, in
    the first bucket that its texts share; if that one is small, the pair was compared before.
    """
    labelled = members.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    spread = labelled.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    unsettled = stored(labelled.join(spread.filter("lo <> hi").select("bucket"), "bucket"))
    needed = unsettled.select("doc_id").distinct()
    sketches = stored(
        docs.select("doc_id", "text").join(bounded(needed), "doc_id", "left_semi").select("doc_id", _long_sketch("text").alias("sketch"))
    )
    blocks = F.ceil(F.col("n_members") / TEXTS_PER_BLOCK)
    placed = (
        unsettled.join(sketches, "doc_id")
        .join(classes.select("doc_id", "bands"), "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("bucket", "low", "high", "block", "doc_id", "component", "sketch", "bands")
    )
    return placed.groupBy("bucket", "low", "high").applyInPandas(_likely_links, "a long, b long")


def _likely_links(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of two blocks (or of one) that lie in different components and look similar."""
    ids, component = group["doc_id"].to_numpy(), group["component"].to_numpy()
    planes = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint64).reshape(len(group), BITS, -1)
    bands, bucket = np.stack(group["bands"]), group["bucket"].iat[0]
    first = np.flatnonzero(group["block"] == group["low"])
    second = np.flatnonzero(group["block"] == group["high"])
    chance = 1 / 2**BITS
    most = (1 - (LEAST_LONG_ESTIMATE * (1 - chance) + chance)) * LONG_MINIMA
    found = []
    for at in first:
        other = second[component[second] != component[at]]
        if group["low"].iat[0] == group["high"].iat[0]:
            other = other[other > at]
        differ = np.bitwise_or.reduce(planes[other] ^ planes[at], axis=1)
        near = other[np.bitwise_count(differ).sum(axis=1) <= most]
        near = near[bands[at][(bands[near] == bands[at]).argmax(axis=1)] == bucket]
        found.append(np.column_stack([np.minimum(ids[near], ids[at]), np.maximum(ids[near], ids[at])]))
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64), columns=["a", "b"])


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if their shingle sets have a similarity of at least 0.75, and
    component_id is the smallest doc_id that links lead to. Null texts and texts without words have
    no shingles and are linked with nothing. Repeated rows of a document count once.
    """
    signed = stored(signatures(docs.select("doc_id", "text")))
    classes = stored(
        signed.filter("set_digest is not null")
        .groupBy("set_digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "bands")).alias("first"))
        .select("set_digest", "first.*")
    )
    entries = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_members")).filter("n_members > 1")
    members = stored(entries.join(shared, "bucket"))
    small = members.filter(F.col("n_members") <= SMALL_BUCKET)
    large = members.filter(F.col("n_members") > SMALL_BUCKET)
    pairs = _pairs_within(small).union(_pairs_with_hub(large)).distinct()
    links = stored(_confirmed(_similar_sketches(pairs, classes), docs))
    component = stored(connected_components(links))
    if not large.isEmpty():
        more = stored(_confirmed(_pairs_across(large, component, classes, docs), docs))
        if not more.isEmpty():
            component = stored(connected_components(links.union(more)))
    of_class = classes.select("set_digest", F.col("doc_id").alias("node")).join(component, "node", "left")
    of_class = of_class.select("set_digest", F.coalesce("component", "node").alias("component_id"))
    return signed.join(of_class, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group, and whether it is the one that stays."""
    groups = similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
