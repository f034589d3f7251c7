"""A training corpus from raw documents, in five stages.

Every stage takes the documents its predecessor kept. `run` writes each stage's result to the shared
checkpoint folder and reads it again, so that a stage starts from stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.decontamination import is_contaminated, scan_documents
from plume.llm.lines import drop_repeated_lines, index_lines
from plume.llm.near_duplicates import similar_groups
from plume.llm.packing import pack_documents
from plume.llm.tables import read_table
from plume.llm.toxicity import fit_toxicity, toxicity_score
from plume.session import checkpoint_root


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.withColumn("__score", toxicity_score(model)).filter("__score < 0.5").drop("__score")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier document holds; n_chars follows the text."""
    kept = drop_repeated_lines(docs, index_lines(docs))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return docs.join(similar_groups(docs).filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    scanned = scan_documents(docs, read_table(spark, folder, "benchmark"))
    return scanned.filter(~is_contaminated()).drop("__scan")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
