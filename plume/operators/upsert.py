"""Register history operators: latest submission per record, duplicates and corrections.

A register record is identified by (outlet_code, period, pollutant_name) as raw text. The latest
submission wins; among rows submitted at the same instant the greatest concentration text wins,
and the remaining columns break any further tie, so the choice never depends on row order.
Taking the maximum is associative and commutative, which makes merges order-free and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ("outlet_code", "period", "pollutant_name")
REGISTER_COLUMNS = (
    "outlet_code",
    "operator_name",
    "coordinates",
    "wastewater_volume",
    "period",
    "pollutant_name",
    "avg_concentration",
    "register_year",
    "submitted_at",
)
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("outlet_code", T.LongType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("wastewater_volume", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("pollutant_name", T.StringType()),
        T.StructField("avg_concentration", T.StringType()),
        T.StructField("register_year", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)
# Order of preference among the rows of one record: latest submission, then greatest concentration text.
_PREFERENCE = ("submitted_at", "avg_concentration", "operator_name", "coordinates", "wastewater_volume", "register_year")


def latest_rows(register: DataFrame) -> DataFrame:
    """One row per record: its latest submission. Exact repeats collapse; partial aggregation
    on each partition means a record with many submissions never crowds one task."""
    best = register.groupBy(*RECORD_KEY).agg(F.max(F.struct(*_PREFERENCE)).alias("best"))
    return best.select(*[F.col(c) if c in RECORD_KEY else F.col(f"best.{c}").alias(c) for c in REGISTER_COLUMNS])


def exact_duplicates(register: DataFrame) -> DataFrame:
    """Rows loaded more than once, identical in every column (nulls equal), with their copy count."""
    counted = register.groupBy(*REGISTER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2)


def corrections(register: DataFrame) -> DataFrame:
    """Records with two or more distinct rows: first and latest submission with their concentration text.

    At each submission time the greatest concentration text stands for that time, so ties between
    rows submitted at the same instant resolve the same way every run. No join is needed, so
    records with null key parts are kept.
    """
    distinct = register.select(*REGISTER_COLUMNS).distinct()
    per_time = distinct.groupBy(*RECORD_KEY, "submitted_at").agg(
        F.count(F.lit(1)).alias("rows"), F.max("avg_concentration").alias("concentration")
    )
    grouped = per_time.groupBy(*RECORD_KEY).agg(
        F.sum("rows").alias("versions"),
        F.min(F.struct("submitted_at", "concentration")).alias("first"),
        F.max(F.struct("submitted_at", "concentration")).alias("last"),
    )
    return grouped.filter(F.col("versions") >= 2).select(
        *RECORD_KEY,
        F.col("versions").cast("bigint").alias("versions"),
        F.col("first.submitted_at").alias("first_at"),
        F.col("last.submitted_at").alias("last_at"),
        F.col("first.concentration").alias("first_concentration"),
        F.col("last.concentration").alias("last_concentration"),
    )
