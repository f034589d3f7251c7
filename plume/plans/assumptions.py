"""How much the report depends on the readings of its doubtful rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume import config
from plume.functions import loads, pollutants
from plume.operators import report, spatial
from plume.operators.joins import bounded
from plume.operators.medians import exact_medians
from plume.plans import located, model

# Days of a year in the reading that prorates by the calendar.
CALENDAR_DAYS = 365.0

# Shares above 100 by no more than this, relatively, count as 100.
SHARE_TOLERANCE = 1e-9


def _readings() -> Column:
    """Every reading of a located record with its modelled load, as an array of (reading, load, model_load, counts)."""
    volume, concentration, days = F.col("wastewater_volume"), F.col("avg_concentration"), F.col("time_dif")
    load, river = F.col("load"), F.col("load_kg_y")
    full = loads.discharge_load(volume, concentration)
    undivided = loads.prorated_load(volume, concentration, days, F.col("max_days"), divisor=1.0)
    is_ammonium = F.col("pollutant_name") == pollutants.model_variable_pollutant(F.lit("nh4_out"))
    ammonia = F.when(is_ammonium, river / config.NH4_FACTOR).otherwise(river)
    every = F.lit(True)
    readings = {
        "reference": (load, river, every),
        "undivided": (undivided, river, every),
        "unprorated": (full, river, every),
        "calendar": (days / CALENDAR_DAYS * full, river, every),
        "ammonium": (load, ammonia, every),
        "one_place": (load, river, F.col("own_place")),
    }
    return F.array(
        *[
            F.struct(F.lit(name).alias("reading"), own.alias("load"), modelled.alias("model_load"), counts.alias("counts"))
            for name, (own, modelled, counts) in readings.items()
        ]
    )


def report_assumptions(
    spark: SparkSession,
    tables: str,
    year: int = config.DEFAULT_YEAR,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
) -> DataFrame:
    """Loads and shares of the report per pollutant under other readings of its rules, to judge which is plausible.

    - `reference`: the report as it is
    - `undivided`: volume times concentration is not divided by 1000
    - `unprorated`: loads are not scaled by the length of their period
    - `calendar`: loads are scaled by the share of 365 days, not of the longest period
    - `ammonium`: the model's ammonia is taken for ammonium without a factor
    - `one_place`: a record counts at its own location only, in the catchment with the lowest id

    The records are placed and joined to the model once, and every row then gives its value in each reading.
    """
    records = located.year_discharges(spark, tables, year)
    by_id = Window.partitionBy("code", "x", "y").orderBy("cach_id", "subbasin", "setup_name", "gridcode")
    places = located.placed_matches(spark, tables, records).select(
        "code",
        F.col("x").alias("place_x"),
        F.col("y").alias("place_y"),
        *spatial.CATCHMENT_FIELDS,
        (F.row_number().over(by_id) == 1).alias("lowest"),
    )
    own_place = (F.col("x") == F.col("place_x")) & (F.col("y") == F.col("place_y")) & F.col("lowest")
    placed = records.join(bounded(places), "code").withColumn("own_place", own_place)
    matched = report.attach_model_loads(placed, model.model_loads(spark, tables, scenario, variant))
    read = matched.select("pollutant_name", F.inline(_readings())).filter("counts")
    share = F.when(F.col("model_load") != 0, F.lit(100.0) * F.col("load") / F.col("model_load"))
    rows = read.select("reading", "pollutant_name", "load", share.alias("share")).checkpoint(eager=True)

    keys = ("reading", "pollutant_name")
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("load").alias("load"),
        F.count("share").alias("shares"),
        F.count_if(F.col("share") > 100 * (1 + SHARE_TOLERANCE)).alias("above_100"),
    )
    medians = exact_medians(rows, keys, "share").select(*keys, F.col("median").alias("median_share"))
    return totals.join(medians, list(keys), "left").select(*keys, "records", "load", "shares", "median_share", "above_100")
