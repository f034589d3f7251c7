"""Point sources as the watershed model reads them: monthly loads per outlet and channel."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.functions import loads
from plume.operators import discharges, upsert
from plume.operators.joins import bounded
from plume.plans import located
from plume.plans.report import CHANNEL
from plume.session import state_folder
from plume.sources import model_inputs
from plume.sources import tables as src

# Cubic metres in the register's unit of volume.
M3_PER_VOLUME = 1000.0


def _not_negative(value: Column) -> Column:
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def monthly_series(records: DataFrame, channels: DataFrame) -> DataFrame:
    """Loads and water of discharge records, spread evenly over their days and summed by calendar month.

    `channels` names the channels of every (register_year, code); a record counts once in each. Records without a
    load, or that end before they start, are left out. Records of equal periods are added up before they are spread,
    so the rows to spread do not grow with the pollutants that an outlet reports.
    """
    usable = records.filter(F.col("load").isNotNull() & (F.col("end") >= F.col("start")))
    variables = [variable for variable, _ in config.MODEL_VARIABLE_POLLUTANTS]
    water = loads.prorated_load(F.col("wastewater_volume"), F.lit(M3_PER_VOLUME), F.col("time_dif"), F.col("max_days"), 1.0)
    periods = usable.groupBy("register_year", "code", "start", "end").agg(
        # Every pollutant's record repeats the volume of the same water.
        F.max(water).alias("water_m3"),
        *[F.sum(F.when(F.col("pollutant_name") == name, F.col("load"))).alias(v) for v, name in config.MODEL_VARIABLE_POLLUTANTS],
    )
    months = F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
    spread = periods.join(channels, ["register_year", "code"]).withColumn("first", F.explode(months))
    days = F.datediff(F.least("end", F.last_day("first")), F.greatest("start", "first")) + 1
    share = days / (F.datediff("end", "start") + 1)
    return spread.groupBy("code", *CHANNEL, F.year("first").alias("calendar_year"), F.month("first").alias("month")).agg(
        *[F.sum(F.col(c) * share).alias(c) for c in ("water_m3", *variables)]
    )


def model_variables(series: DataFrame) -> DataFrame:
    """Register pollutants turned into the model's own variables, the reverse of what its output is read with.

    Organic nitrogen and sediment phosphorus are what the totals leave. They are null where a term is, and never negative.
    """
    terms = series.withColumns({"nh3": F.col("nh4_out") / config.NH4_FACTOR, "cbod": F.col("bod7_out") / config.BOD7_FACTOR})
    return terms.select(
        "code",
        *CHANNEL,
        "calendar_year",
        "month",
        "water_m3",
        F.col("solp_out").alias("solp"),
        F.col("no3_out").alias("no3"),
        F.col("no2_out").alias("no2"),
        "nh3",
        "cbod",
        _not_negative(F.col("ntot_out") - F.col("nh3") - F.col("no3_out") - F.col("no2_out")).alias("orgn"),
        _not_negative(F.col("ptot_out") - F.col("solp_out")).alias("sedp"),
    )


def model_point_inputs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Monthly point-source input series of every outlet and channel, also written as one folder of files per model setup.

    The latest submission of every record counts, and each register year has its own longest period and outlet
    locations. The files go to `out`, which must not exist yet, or to a new folder under the shared checkpoint folder.
    """
    current = upsert.latest_rows(src.register(spark, tables))
    records = discharges.located(discharges.discharge_records(current, None))
    channels = located.placed_years(spark, tables, records).select("register_year", "code", *CHANNEL).distinct()
    series = model_variables(monthly_series(records, bounded(channels))).checkpoint(eager=True)
    target = out or f"{state_folder(spark, 'model_point_inputs', os.path.abspath(tables))}/{uuid.uuid4().hex}/inputs"
    model_inputs.write_point_inputs(series, target)
    return series
