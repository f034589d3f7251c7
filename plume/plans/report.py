"""The impact report and the analyses built on it."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume import config
from plume.functions import loads
from plume.operators import report, spatial, upsert
from plume.operators.joins import bounded
from plume.plans import located as located_plans
from plume.plans import model as model_plans
from plume.session import state_folder
from plume.sources import map_layer, report_csv
from plume.sources import tables as src

# What names a channel of the watershed model.
CHANNEL = ("subbasin", "setup_name", "gridcode")

# Shares this close, relative to the largest, count as equal.
EQUAL_SHARES = 1e-9


def _matched(
    spark,
    tables,
    year,
    scenario,
    variant,
    register=None,
    on_invalid="quarantine",
    longest=None,
    model=None,
    rules=config.STUDY_RULES,
) -> DataFrame:
    located = located_plans.located_records(spark, tables, year, register, on_invalid, longest, rules)
    loads = model if model is not None else model_plans.model_loads(spark, tables, scenario, variant, rules=rules)
    return report.attach_model_loads(located, loads)


def build_impact_report(
    spark: SparkSession,
    tables: str,
    year: int = config.DEFAULT_YEAR,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    register: DataFrame | None = None,
    on_invalid: str = "quarantine",
    longest: DataFrame | None = None,
    model: DataFrame | None = None,
    rules: config.StudyRules = config.STUDY_RULES,
) -> DataFrame:
    """Located records with their channel's modelled load, percentage share and segment codes.

    `register` replaces the raw register table, for example with its latest submissions;
    `longest` gives the year's longest period when `register` holds only part of the year;
    `model` supplies already computed model loads (the rows of `model_loads`); `rules` holds the
    study's rules (see `config.StudyRules`).
    """
    shared = report.with_share(
        _matched(spark, tables, year, scenario, variant, register, on_invalid, longest, model, rules)
    )
    with_codes = report.attach_segments(shared, src.segments(spark, tables))
    return with_codes.select(*config.REPORT_COLUMNS)


def build_yearly_reports(
    spark: SparkSession, tables: str, register: DataFrame, model: DataFrame, rules: config.StudyRules = config.STUDY_RULES
) -> DataFrame:
    """The impact report of every year in `register`, in one plan, with the year in `register_year`."""
    located = located_plans.located_years(spark, tables, register, rules)
    shared = report.with_share(report.attach_model_loads(located, model))
    return report.attach_segments(shared, src.segments(spark, tables)).select("register_year", *config.REPORT_COLUMNS)


def impact_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each located discharge record's share of the modelled load in its channel, with segment codes."""
    return build_impact_report(spark, tables)


def impact_report_annual_average(spark: SparkSession, tables: str) -> DataFrame:
    """The impact report against the model's annual-average output files."""
    return build_impact_report(spark, tables, variant=config.ANNUAL_AVERAGE_VARIANT)


def impact_report_current(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """The impact report from the latest submission of each register record."""
    current = upsert.latest_rows(src.register(spark, tables))
    return build_impact_report(spark, tables, year=year, register=current)


def attach_model_loads(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Located records with their channel's modelled load; the row count is unchanged."""
    matched = _matched(spark, tables, year, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT)
    return matched.select("code", "pollutant_name", "load", "cach_id", "subbasin", "setup_name", "gridcode", "load_kg_y")


def impact_share(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Percentage of the channel's modelled load that each located record represents."""
    shared = report.with_share(_matched(spark, tables, year, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT))
    return shared.select("code", "pollutant_name", "cach_id", "load", "load_kg_y", "prc")


def attach_segments(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Located shares with the cadastre, river and lake codes of each catchment's segments."""
    shared = report.with_share(_matched(spark, tables, year, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT))
    joined = report.attach_segments(shared, src.segments(spark, tables))
    return joined.select("code", "pollutant_name", "cach_id", "prc", "kadastroid", "wbriver_co", "wlake_wb")


def report_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the impact report as a labelled CSV and return the rows read back from it.

    The CSV goes to `out`, which must not exist yet, or to a new folder for this export under
    the shared checkpoint folder.
    """
    target = out or f"{state_folder(spark, 'report_export', os.path.abspath(tables))}/{uuid.uuid4().hex}/point_source_loads"
    report_csv.write_report_csv(impact_report(spark, tables), target)
    return report_csv.read_report_csv(spark, target)


def channel_point_source_totals(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Summed located point-source load per channel and pollutant against the channel's modelled load."""
    return channel_totals(_matched(spark, tables, year, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT))


def channel_totals(matched: DataFrame) -> DataFrame:
    """`channel_point_source_totals` of located records with their modelled load."""
    totals = matched.groupBy(*CHANNEL, "pollutant_name").agg(
        F.sum("load").alias("point_load"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("code").alias("outlets"),
        F.first("load_kg_y", ignorenulls=True).alias("load_kg_y"),
    )
    share = F.when(F.col("load_kg_y") != 0, F.try_divide(F.lit(100.0) * F.col("point_load"), F.col("load_kg_y")))
    return totals.withColumn("share", share)


def low_flow_impact(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Concentration that point sources alone cause in each channel in its driest model year.

    `source_mg_l` dilutes the channel's located load in that year's flow and `river_mg_l` the channel's own modelled
    load. Channels without a modelled flow keep their row, with nulls.
    """
    totals = channel_point_source_totals(spark, tables, year).select(*CHANNEL, "pollutant_name", "point_load")
    dry = bounded(model_plans.driest_year_loads(spark, tables))
    return totals.join(dry, [*CHANNEL, "pollutant_name"], "left").select(
        *CHANNEL,
        "pollutant_name",
        "point_load",
        "dry_year",
        "dry_flow",
        loads.load_to_concentration(F.col("point_load"), F.col("dry_flow")).alias("source_mg_l"),
        loads.load_to_concentration(F.col("load_kg_y"), F.col("dry_flow")).alias("river_mg_l"),
    )


def channel_impact_map(spark: SparkSession, tables: str, out: str | None = None, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Every catchment with its channel's outlets and largest point-source share, also written as a map layer.

    The layer goes to `out`, which must not exist yet, or to a new folder under the shared checkpoint folder.
    Catchments whose polygon is invalid are in the result but not in the layer. Of pollutants with equal shares
    (to one part in 10^9) the first name is taken.
    """
    matched = _matched(spark, tables, year, config.DEFAULT_SCENARIO, config.DEFAULT_VARIANT)
    matched = matched.select("code", *CHANNEL, "pollutant_name", "load", "load_kg_y").checkpoint(eager=True)
    # One entry for each studied pollutant at most.
    shares = channel_totals(matched).filter(F.col("share").isNotNull()).groupBy(*CHANNEL).agg(
        F.max("share").alias("top_share"), F.collect_list(F.struct("share", "pollutant_name")).alias("shares")
    )
    equal = F.filter("shares", lambda s: s["share"] >= F.col("top_share") - F.abs("top_share") * EQUAL_SHARES)
    top = shares.select(*CHANNEL, "top_share", F.array_min(F.transform(equal, lambda s: s["pollutant_name"])).alias("top_pollutant"))
    outlets = matched.groupBy(*CHANNEL).agg(F.countDistinct("code").alias("outlets"))

    catchments = src.catchments(spark, tables)
    for side in (outlets, top):
        named = bounded(side.select(*(F.col(c).alias(f"of_{c}") for c in CHANNEL), *side.columns[len(CHANNEL) :]))
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in CHANNEL]
        catchments = catchments.join(named, same, "left").drop(*(f"of_{c}" for c in CHANNEL))
    result = catchments.select(
        "cach_id", *CHANNEL, F.coalesce("outlets", F.lit(0)).cast("long").alias("outlets"), "top_share", "top_pollutant", "wkt"
    ).checkpoint(eager=True)
    valid = spatial.catchment_geometry(result).filter("valid").select("cach_id")
    target = out or f"{state_folder(spark, 'channel_impact_map', os.path.abspath(tables))}/{uuid.uuid4().hex}/layer"
    map_layer.write_map_layer(result.join(valid, "cach_id", "left_semi"), target, "channel_impact")
    return result


def top_outlets_by_share(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k records with the largest share of their channel's modelled load, per pollutant.

    Each partition keeps its own top k per pollutant before the shuffle, so the final ranking
    sees at most k rows per pollutant from each partition, however many records one pollutant has.
    """
    rows = impact_report(spark, tables).filter(F.col("prc").isNotNull())
    order = [F.col("prc").desc(), F.col("code").asc(), F.col("cach_id").asc()]
    columns = ["pollutant_name", "code", "name", "cach_id", "load", "load_kg_y", "prc"]
    candidates = rows.select(*columns, F.spark_partition_id().alias("part")).withColumn(
        "local_rank", F.row_number().over(Window.partitionBy("part", "pollutant_name").orderBy(*order))
    ).filter(F.col("local_rank") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("pollutant_name").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "pollutant_name", F.col("rank").cast("int").alias("rank"), "code", "name", "cach_id", "load", "load_kg_y", "prc"
    )


def share_exceedances(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose load exceeds their channel's modelled load, or meets a zero modelled load."""
    rows = impact_report(spark, tables)
    zero_model = F.coalesce((F.col("load_kg_y") == 0) & (F.col("load") > 0), F.lit(False))
    return rows.filter((F.col("prc") > 100) | zero_model).select(
        "code", "pollutant_name", "cach_id", "load", "load_kg_y", "prc", zero_model.alias("zero_model")
    )


def water_body_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Located load and modelled load summed per river or lake water body and pollutant."""
    rows = impact_report(spark, tables).withColumn("water_body", F.coalesce("wbriver_co", "wlake_wb"))
    return rows.groupBy("water_body", "pollutant_name").agg(
        F.sum("load").alias("load"),
        F.sum("load_kg_y").alias("model_load"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("cach_id").alias("catchments"),
    )


def share_quantiles_approx(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of the shares per pollutant, from mergeable sketches."""
    rows = impact_report(spark, tables).filter(F.col("prc").isNotNull())
    quantiles = F.percentile_approx("prc", [0.25, 0.5, 0.75, 0.95], accuracy)
    grouped = rows.groupBy("pollutant_name").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
    return grouped.select(
        "pollutant_name",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p95"),
    )
