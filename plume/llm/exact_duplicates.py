"""Exact deduplication of texts that differ in white space at most.

Rows are grouped by a 128-bit hash of the text without white space, so only hashes move between
executors. The texts of repeated hashes are then compared themselves: rows whose hash is equal by
chance stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.tables import read_table, stored
from plume.operators.joins import bounded

WHITE_SPACE = " \t\n\x0b\x0c\r"


def content(text: str = "text") -> Column:
    """The text without any white space; a null text is empty."""
    bare = F.coalesce(F.col(text), F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return bare


def content_hash(bare: Column) -> Column:
    """128 bits of a text."""
    return F.unhex(F.md5(bare.cast("binary")))


def hashed_rows(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """The hash, length and digest of every text: (doc_id, hash, n_characters, text_sha256)."""
    bare = content()
    return docs.select(
        "doc_id",
        hash_of(bare).alias("hash"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_characters"),
        F.sha2(bare.cast("binary"), 256).alias("text_sha256"),
    )


def colliding_hashes(docs: DataFrame, repeated: DataFrame, hash_of=content_hash) -> DataFrame:
    """Of the `repeated` hashes, those that different texts share.

    Each task first drops its own copies of a text, so a text with very many copies moves once per task.
    """
    bare = docs.select(content().alias("bare"))
    texts = bare.withColumn("hash", hash_of(F.col("bare"))).join(repeated, "hash", "left_semi").distinct()
    return texts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")


def exact_groups(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """The group of equal texts of every row: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical without white space. Of each group the row with the most
    characters stays, and of those the smallest doc_id (a null doc_id comes first). Null and empty texts
    are equal. Rows that repeat a doc_id and its text count each and share one decision. Other columns of
    `docs` are not used, and an empty table gives an empty table.
    """
    docs = docs.select("doc_id", "text")
    hashed = stored(hashed_rows(docs, hash_of))
    repeated = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    collisions = stored(colliding_hashes(docs, bounded(repeated), hash_of))
    if not collisions.isEmpty():
        # Texts that share a hash are told apart by adding the text itself to it.
        longer = lambda bare: F.concat(hash_of(bare), bare.cast("binary"))
        shared = docs.join(collisions, hash_of(content()) == F.col("hash"), "left_semi")
        hashed = stored(hashed.join(collisions, "hash", "left_anti").unionByName(hashed_rows(shared, longer)))
    best = F.min(F.struct((-F.col("n_characters")).alias("shorter"), F.col("doc_id").alias("keep_id")))
    groups = (
        hashed.groupBy("hash")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select("hash", "group_size", "best.keep_id")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashed.join(bounded(groups), "hash", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of equal texts; rows without a doc_id stay."""
    dropped = exact_groups(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts, and the decision, for every document."""
    return exact_groups(read_table(spark, folder, "documents"))
