"""Report operators: attach modelled loads and segment codes, and compute each record's share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.functions import loads
from plume.operators.joins import bounded

MODEL_KEYS = ("pollutant_name", "subbasin", "setup_name", "gridcode")


def attach_model_loads(located: DataFrame, model: DataFrame) -> DataFrame:
    """Left-match each located record to its channel's modelled load; nulls match nulls.

    The model table is unique on its keys, so the row count does not change. It is one row per
    channel and pollutant, broadcast under a checked bound.
    """
    side = bounded(model.select(*[F.col(k).alias(f"m_{k}") for k in MODEL_KEYS], "load_kg_y"))
    condition = None
    for key in MODEL_KEYS:
        term = located[key].eqNullSafe(side[f"m_{key}"])
        condition = term if condition is None else condition & term
    return located.join(side, condition, "left").select(*located.columns, "load_kg_y")


def with_share(matched: DataFrame) -> DataFrame:
    """Add `prc`, the record's percentage of its channel's modelled load, rounded to 3 decimals."""
    return matched.withColumn("prc", loads.impact_share(F.col("load"), F.col("load_kg_y")))


def attach_segments(records: DataFrame, segments: DataFrame) -> DataFrame:
    """Left-match records to river segments on cach_id = id; each matching segment gives a row."""
    side = bounded(segments.select(F.col("id").alias("seg_id"), "kadastroid", "wbriver_co", "wlake_wb"), store=False)
    joined = records.join(side, records["cach_id"].eqNullSafe(side["seg_id"]), "left")
    return joined.drop("seg_id")

