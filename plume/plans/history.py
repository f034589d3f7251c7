"""Register history queries: current register, duplicates, corrections and year-over-year views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.functions import pollutants
from plume.operators import discharges, upsert
from plume.operators.medians import exact_medians
from plume.sources import tables as src


def register_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The current register: the latest submission of every (outlet, period, pollutant) record."""
    return upsert.latest_rows(src.register(spark, tables))


def register_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Register rows loaded more than once, identical in every column, with their copy count."""
    return upsert.exact_duplicates(src.register(spark, tables))


def register_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Records resubmitted with different content: version count, first and latest submission."""
    return upsert.corrections(src.register(spark, tables))


def register_year_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Records, outlets and discharged load per register year and pollutant, each year prorated on its own."""
    records = discharges.located(discharges.discharge_records(src.register(spark, tables), None))
    return records.groupBy("register_year", "pollutant_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("code").alias("outlets"),
        F.sum("load").alias("total_load"),
        F.count_if(F.col("load").isNull()).alias("null_loads"),
    )


def outlet_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each outlet's discharged load per pollutant and register year."""
    records = discharges.located(discharges.discharge_records(src.register(spark, tables), None))
    return records.groupBy("code", "pollutant_name", "register_year").agg(
        F.sum("load").alias("load"), F.count(F.lit(1)).alias("records")
    )


def outlet_location_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Outlet codes reported at two or more distinct parsed locations, over all register years."""
    typed = discharges.typed_register(src.register(spark, tables)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    per_code = typed.groupBy(F.col("code").alias("outlet_code")).agg(
        F.count_distinct(F.col("x"), F.col("y")).alias("locations"), F.count(F.lit(1)).alias("rows")
    )
    return per_code.filter(F.col("locations") >= 2)


def distinct_outlets_approx(spark: SparkSession, tables: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct reporting outlets per register year and raw pollutant name, with exact row counts.

    HyperLogLog++ sketches merge across partitions, so no outlet list is ever gathered in one place.
    """
    raw = src.register(spark, tables)
    return raw.groupBy("register_year", "pollutant_name").agg(
        F.approx_count_distinct("outlet_code", relative_error).alias("outlets"), F.count(F.lit(1)).alias("rows")
    )


def pollutant_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Raw pollutant names that match a studied name or ion alias only after folding case, spaces and look-alikes.

    Names are counted first, so the folding runs once per distinct name rather than once per row.
    """
    known = list(config.STUDIED_POLLUTANTS) + [alias for alias, *_ in config.ION_ALIASES]
    names = src.register(spark, tables).groupBy(F.col("pollutant_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    targets = spark.createDataFrame([(n,) for n in known], "target string").withColumn(
        "folded", pollutants.fold_name(F.col("target"))
    )
    candidates = names.filter(~F.col("raw_name").isin(known)).withColumn("folded", pollutants.fold_name(F.col("raw_name")))
    return candidates.join(F.broadcast(targets), "folded").select("raw_name", "target", F.col("rows").cast("bigint"))


# Ratios this close to a limit, relatively, are not beyond it.
RATIO_TOLERANCE = 1e-9


def suspect_discharges(spark: SparkSession, tables: str, factor: float = 100.0, least_records: int = 3) -> DataFrame:
    """Current records whose amount is over `factor` times, or under 1 / `factor` of, what their outlet usually reports.

    Wrong units and misplaced decimal commas look like that. An amount is volume times concentration. It is compared
    with the median of all years for the same outlet and pollutant, where there are at least `least_records` records.
    """
    current = discharges.keep_studied(discharges.typed_register(upsert.latest_rows(src.register(spark, tables))))
    amounts = current.filter(F.col("wastewater_volume") > 0).withColumn(
        "amount", F.col("wastewater_volume") * F.col("avg_concentration")
    )
    usual = exact_medians(amounts, ("code", "pollutant_name"), "amount").filter(F.col("n") >= least_records)
    compared = amounts.join(usual, ["code", "pollutant_name"]).withColumn("ratio", F.col("amount") / F.col("median"))
    high, low = factor * (1 + RATIO_TOLERANCE), (1 - RATIO_TOLERANCE) / factor
    return compared.filter((F.col("ratio") > high) | (F.col("ratio") < low)).select(
        "code",
        "period",
        F.col("raw_name").alias("reported_name"),
        "pollutant_name",
        "register_year",
        "wastewater_volume",
        "avg_concentration",
        F.col("median").alias("typical_amount"),
        "ratio",
    )
