"""Checks of the register behind the report: coverage of the year, lost rows and changes after publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume import config
from plume.functions import pollutants
from plume.operators import discharges, report, upsert
from plume.operators.joins import bounded
from plume.plans import located, model
from plume.sources import tables as src

# Loads that differ by less than this share are the same; sums depend on the order of their rows.
SAME_LOAD = 1e-9


def period_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Days of each calendar year that an outlet reported once, repeatedly or not at all, per pollutant.

    The latest submission of every record counts. Periods become a change of depth at their first day and
    after their last one, so a record of many years costs one row a year and not one a day.
    """
    kept = discharges.keep_studied(discharges.typed_register(upsert.latest_rows(src.register(spark, tables))))
    years = kept.filter(F.col("end") >= F.col("start")).select(
        "code", "pollutant_name", "start", "end", F.explode(F.sequence(F.year("start"), F.year("end"))).alias("calendar_year")
    )
    new_year = F.make_date("calendar_year", F.lit(1), F.lit(1))
    first = F.greatest(F.datediff("start", new_year), F.lit(0))
    after = F.least(F.datediff("end", new_year) + 1, discharges.year_days(F.col("calendar_year")))
    keys = ["code", "pollutant_name", "calendar_year"]

    def change(day: Column, by: int) -> Column:
        return F.struct(day.alias("day"), F.lit(by).alias("by"))

    changes = years.select(*keys, F.inline(F.array(change(first, 1), change(after, -1))))
    # At most one row for each day of the year is left for a key.
    daily = changes.groupBy(*keys, "day").agg(F.sum("by").alias("by"), F.count_if(F.col("by") > 0).alias("opened"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    spans = daily.withColumn("depth", F.sum("by").over(in_order)).withColumn("days", F.lead("day").over(in_order) - F.col("day"))

    def days_of(depth: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("depth") >= depth, F.col("days"))), F.lit(0)).cast("bigint")

    counted = spans.groupBy(*keys).agg(
        F.sum("opened").alias("periods"), days_of(1).alias("covered_days"), days_of(2).alias("repeated_days")
    )
    return counted.withColumn("missing_days", discharges.year_days(F.col("calendar_year")) - F.col("covered_days"))


def register_accounting(spark: SparkSession, tables: str) -> DataFrame:
    """How many register rows of each year reached a share in the report, and where the others were lost.

    Every row has the first outcome that applies: `unlisted_pollutant`, `not_positive` (concentration),
    `no_location`, `outside_catchments`, `no_load`, `share`, `zero_model_load`, `no_model_file` or
    `no_model_value`. All years are handled together, each with its own longest period and outlets.
    """
    register = src.register(spark, tables)
    listed = F.coalesce(pollutants.is_studied(F.col("pollutant_name")), F.lit(False))
    dropped = discharges.typed_register(register).filter(~(listed & F.coalesce(F.col("avg_concentration") > 0, F.lit(False))))
    early = dropped.select("register_year", "code", F.when(listed, "not_positive").otherwise("unlisted_pollutant").alias("outcome"))

    kept = discharges.discharge_records(register, None)
    records = discharges.located(kept)
    matches = located.placed_matches(spark, tables, records)
    sites = records.select("register_year", "code", "x", "y").distinct().join(matches, ["code", "x", "y"])
    channels = sites.select("register_year", "code", "subbasin", "setup_name", "gridcode").distinct()
    reported = records.select("register_year", "code", "pollutant_name").distinct().join(channels, ["register_year", "code"])
    with_loads = report.attach_model_loads(reported, model.model_loads(spark, tables))
    files = model.model_manifest(spark, tables).filter("present").select("subbasin", "setup_name", "present").distinct()
    found = with_loads.join(files, ["subbasin", "setup_name"], "left").groupBy("register_year", "code", "pollutant_name").agg(
        F.max(F.coalesce(F.col("load_kg_y") != 0, F.lit(False))).alias("has_share"),
        F.max(F.coalesce(F.col("load_kg_y") == 0, F.lit(False))).alias("has_zero"),
        F.max(F.coalesce("present", F.lit(False))).alias("has_file"),
    )
    outcome = (
        F.when(F.col("x").isNull() | F.col("y").isNull(), "no_location")
        .when(F.col("has_share").isNull(), "outside_catchments")
        .when(F.col("load").isNull(), "no_load")
        .when(F.col("has_share"), "share")
        .when(F.col("has_zero"), "zero_model_load")
        .when(~F.col("has_file"), "no_model_file")
        .otherwise("no_model_value")
    )
    late = kept.join(bounded(found), ["register_year", "code", "pollutant_name"], "left")
    every = early.unionByName(late.select("register_year", "code", outcome.alias("outcome")))
    return every.groupBy("register_year", "outcome").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("code").alias("outlets"))


def report_revisions(
    spark: SparkSession, tables: str, cutoff: str = "2024-05-01 00:00:00", year: int = config.DEFAULT_YEAR
) -> DataFrame:
    """Loads and shares that changed through register rows submitted at or after `cutoff`.

    Both registers hold the latest submission of each record, the old one as it was at the cutoff. Loads are
    summed per outlet, pollutant and channel. Groups are `added`, `withdrawn` or `changed`; equal ones
    give no row.
    """
    register = src.register(spark, tables)
    loads = bounded(model.model_loads(spark, tables))
    keys = ["code", "pollutant_name", "subbasin", "setup_name", "gridcode"]

    def totals(rows: DataFrame, side: str) -> DataFrame:
        records = located.located_records(spark, tables, year, upsert.latest_rows(rows))
        return records.groupBy(*keys).agg(F.sum("load").alias("load")).withColumn("side", F.lit(side))

    both = totals(register.filter(F.col("submitted_at") < F.lit(cutoff).cast("timestamp")), "old").unionByName(totals(register, "new"))

    def of(side: str) -> tuple[Column, Column]:
        own = F.col("side") == side
        return F.max(F.when(own, F.col("load"))).alias(f"{side}_load"), F.max(own).alias(f"in_{side}")

    old, new = F.col("old_load"), F.col("new_load")
    differ = F.coalesce(F.abs(old - new) > SAME_LOAD * F.greatest(F.abs(old), F.abs(new)), old.isNull() != new.isNull())
    status = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "withdrawn").when(differ, "changed")
    changed = both.groupBy(*keys).agg(*of("old"), *of("new")).withColumn("status", status).filter("status is not null")

    def share(load: str) -> Column:
        return F.when(F.col("load_kg_y") != 0, F.lit(100.0) * F.col(load) / F.col("load_kg_y")).alias(load.replace("load", "share"))

    return report.attach_model_loads(changed, loads).select(
        *keys, "status", "old_load", "new_load", share("old_load"), share("new_load")
    )
