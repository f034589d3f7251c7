"""Report export: one comma-separated UTF-8 CSV with presentation headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.session import checkpoint_root


def label_report(report: DataFrame, labels=config.REPORT_LABELS, columns=config.REPORT_COLUMNS) -> DataFrame:
    """Rename the report's working columns to the presentation labels, in order."""
    return report.select(*[F.col(c).alias(label) for c, label in zip(columns, labels)])


def write_report_csv(report: DataFrame, path: str, files: int = 1) -> None:
    """Write the labelled report as `files` CSV files under `path`, which must not exist yet.

    Fields with a comma, quote or line break are quoted, nulls are written as NA and spaces are kept;
    every file starts with the header. The report is checkpointed to shared storage first, so only
    the writing itself is bound to as many tasks as there are files.
    """
    checkpoint_root(report.sparkSession)
    labelled = label_report(report).checkpoint(eager=True)
    # Merging partitions needs no shuffle; spreading fewer partitions over more files does.
    current = labelled.rdd.getNumPartitions()
    parts = labelled.coalesce(files) if current >= files else labelled.repartition(files)
    (
        parts.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back with working names and types."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    types = {"code": "bigint", "load": "double", "cach_id": "bigint", "gridcode": "bigint", "load_kg_y": "double", "prc": "double"}
    return raw.select(
        *[
            (F.col(f"`{label}`").cast(types[c]) if c in types else F.col(f"`{label}`")).alias(c)
            for c, label in zip(config.REPORT_COLUMNS, config.REPORT_LABELS)
        ]
    )
