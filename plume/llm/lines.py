"""Reversible line deduplication over a growing set of documents.

A line's key is the line without surrounding white space and with A-Z in lower case. A key of at
least ten characters that several documents hold stays only in the document with the smallest id.

The state is three tables. `postings` has a row for every document and key. `references` counts
the documents of every key and names the first one; it is exact. `filters` holds a cuckoo filter for
each shard of the keys. A new batch asks the filters which of its keys may be known already, and
only those are looked up in `references`. Since the postings are kept, deleting documents gives
their lines back to the next document that holds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.cuckoo import CuckooFilter
from plume.llm.tables import read_table, stored

MIN_CHARACTERS = 10
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Keys of one shard of the filters at first; a shard is built and probed in one task.
KEYS_PER_SHARD = 50_000

# Batches in which a whole table is indexed.
BATCHES = 2


@dataclass(frozen=True)
class LineIndex:
    """State of the deduplication: see the module's description."""

    postings: DataFrame
    references: DataFrame
    filters: DataFrame
    shards: int


def line_keys(text: str | None) -> list[bytes | None]:
    """The 128-bit key of every line of a text; None for lines too short to be compared."""
    keys: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip(WHITE_SPACE).lower()
        long_enough = len(line) >= MIN_CHARACTERS and len(line.decode("utf-8", "replace")) >= MIN_CHARACTERS
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long_enough else None)
    return keys


def line_postings(docs: DataFrame) -> DataFrame:
    """One row for each document and distinct line key: (doc_id, line_key)."""

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, key) for i, text in zip(batch["doc_id"], batch["text"]) for key in set(line_keys(text)) if key]
            yield pd.DataFrame(rows, columns=["doc_id", "line_key"])

    return docs.select("doc_id", "text").mapInPandas(keys_of, "doc_id long, line_key binary")


def count_references(postings: DataFrame) -> DataFrame:
    """Exact number of documents and the first document of every key."""
    return postings.groupBy("line_key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc"))


def _with_shard(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64("line_key"), F.lit(shards)))


def build_filters(references: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter for each shard of the keys: (shard, buckets, fingerprints)."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(list(group["line_key"]))
        row = (int(group["shard"].iloc[0]), made.buckets, made.table.tobytes())
        return pd.DataFrame([row], columns=["shard", "buckets", "fingerprints"])

    keys = _with_shard(references.select("line_key"), shards)
    return keys.groupBy("shard").applyInPandas(build, "shard long, buckets long, fingerprints binary")


def index_lines(docs: DataFrame, batches: int = BATCHES) -> LineIndex:
    """The state for a whole table, whose documents are added in several batches of about equal size.

    Every batch after the first looks up its keys through the filters, as documents that arrive later do.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    index = first_index(docs.filter(batch == 0))
    for number in range(1, batches):
        index = add_documents(index, docs.filter(batch == number))
    return index


def first_index(docs: DataFrame) -> LineIndex:
    """The state for a first set of documents."""
    postings = stored(line_postings(docs))
    references = stored(count_references(postings))
    shards = max(1, -(-references.count() // KEYS_PER_SHARD))
    return LineIndex(postings, references, stored(build_filters(references, shards)), shards)


def known_keys(keys: DataFrame, index: LineIndex) -> DataFrame:
    """Of distinct keys, those the filters may hold; all others are certainly new."""

    def probe(group: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        if group.empty or kept.empty:
            return pd.DataFrame({"line_key": []}, dtype=object)
        held = CuckooFilter(int(kept["buckets"].iloc[0]), kept["fingerprints"].iloc[0]).holds(list(group["line_key"]))
        return group.loc[held, ["line_key"]]

    sharded = _with_shard(keys.select("line_key"), index.shards)
    return sharded.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(probe, "line_key binary")


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The state after documents with new ids arrive.

    Keys the filters do not know get their counts from the batch alone. Only the others are joined
    with the exact counts.
    """
    arrived = stored(line_postings(docs))
    counted = stored(count_references(arrived))
    seen = stored(known_keys(counted, index))
    old = stored(index.references.join(seen, "line_key", "left_semi"))
    merged = (
        counted.unionByName(old)
        .groupBy("line_key")
        .agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))
    )
    references = stored(index.references.join(seen, "line_key", "left_anti").unionByName(merged))
    fresh = counted.join(old, "line_key", "left_anti")
    filters = stored(_change_filters(index, fresh, added=True))
    return LineIndex(stored(index.postings.unionByName(arrived)), references, filters, index.shards)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The state after the documents named in `doc_ids` (doc_id) are deleted.

    A key whose first document goes is given to the next document that holds it; a key without
    documents leaves the counts and its filter.
    """
    gone = doc_ids.select("doc_id").distinct()
    postings = stored(index.postings.join(gone, "doc_id", "left_anti"))
    touched = stored(index.postings.join(gone, "doc_id", "left_semi").select("line_key").distinct())
    recounted = count_references(postings.join(touched, "line_key", "left_semi"))
    references = stored(index.references.join(touched, "line_key", "left_anti").unionByName(recounted))
    vanished = touched.join(references, "line_key", "left_anti")
    return LineIndex(postings, references, stored(_change_filters(index, vanished, added=False)), index.shards)


def _change_filters(index: LineIndex, keys: DataFrame, added: bool) -> DataFrame:
    """Filters with distinct keys added or discarded; a filter that is full is doubled from its shard's keys."""

    def change(kept: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        keys = list(group["line_key"])
        shard = int((group if kept.empty else kept)["shard"].iloc[0])
        if kept.empty:
            now = CuckooFilter.of(keys)
        else:
            now = CuckooFilter(int(kept["buckets"].iloc[0]), kept["fingerprints"].iloc[0])
            if not added:
                now.discard(keys)
            elif not now.add(keys):
                return pd.DataFrame([(shard, 0, b"")], columns=["shard", "buckets", "fingerprints"])
        return pd.DataFrame([(shard, now.buckets, now.table.tobytes())], columns=["shard", "buckets", "fingerprints"])

    changed = stored(
        index.filters.groupBy("shard")
        .cogroup(_with_shard(keys.select("line_key"), index.shards).groupBy("shard"))
        .applyInPandas(change, "shard long, buckets long, fingerprints binary")
    )
    full = changed.filter("buckets = 0").select("shard")
    every = _with_shard(index.references.select("line_key").unionByName(keys.select("line_key")), index.shards)
    rebuilt = build_filters(every.join(full, "shard", "left_semi").select("line_key").distinct(), index.shards)
    return changed.filter("buckets > 0").unionByName(rebuilt)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """`docs` without the lines whose key an earlier document holds.

    Adds n_lines (before dropping) and n_dropped, replacing columns of those names. A null text counts
    as one empty line and stays null. Documents must be in the index; repeated rows of a document are
    treated alike, and an empty table gives an empty table.
    """
    repeated = index.references.filter("n_docs > 1")
    dropped = (
        index.postings.join(repeated, "line_key")
        .filter(F.col("doc_id") != F.col("first_doc"))
        .groupBy("doc_id")
        .agg(F.collect_set("line_key").alias("__dropped_keys"))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, keys):
            if gone is None or not len(gone):
                rows.append((text, (text or "").count("\n") + 1, 0))
                continue
            gone = set(gone)
            lines = text.split("\n")
            kept = [line for line, key in zip(lines, line_keys(text)) if key not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rewritten = (
        docs.select(*(F.col(f"`{c}`") for c in columns))
        .join(dropped, "doc_id", "left")
        .withColumn("__rewritten", rewrite("text", "__dropped_keys"))
    )
    return rewritten.select(
        *(F.col("__rewritten.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in columns),
        F.col("__rewritten.n_lines").alias("n_lines"),
        F.col("__rewritten.n_dropped").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the remaining text of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, index_lines(docs))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
