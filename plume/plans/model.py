"""Model-side queries: parse the watershed model's channel files and average them per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plume import config
from plume.functions import loads
from plume.operators import channels, model_output
from plume.operators.joins import bounded
from plume.sources import tables as src

PATH_KEYS = ("subbasin", "setup_name", "scenario", "variant")


def _all_rows(spark: SparkSession, tables: str) -> DataFrame:
    lines = src.channel_lines(spark, tables)
    rows = model_output.channel_rows(model_output.classified_lines(lines))
    return rows.select(*model_output.path_fields(F.col("path")), *[c for c in rows.columns if c != "path"])


def model_output_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every data line of every model output file as a typed row tagged with its setup, scenario and variant."""
    return _all_rows(spark, tables).select(*PATH_KEYS, "unit", "yr", *config.CHANNEL_MEASURES)


def damaged_model_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that start with a number but do not have their header's token count, with their path."""
    classified = model_output.classified_lines(src.channel_lines(spark, tables))
    return classified.filter(F.col("kind") == "damaged").select("path", "line")


def files_without_header(spark: SparkSession, tables: str) -> DataFrame:
    """Model output files that give no rows because they lack a usable header."""
    return model_output.files_without_header(src.channel_lines(spark, tables))


def tag_setup(spark: SparkSession, tables: str) -> DataFrame:
    """Subbasin, setup, scenario and variant of each distinct model output path, with its line count."""
    counts = src.channel_lines(spark, tables).groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("path", *model_output.path_fields(F.col("path")), "lines")


def channel_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of the eight channel measures per setup, scenario, variant and channel over all files."""
    return channels.channel_means(_all_rows(spark, tables), [*PATH_KEYS, "unit"])


def nutrient_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total N, total P, BOD7 and ammonium derived from the channel means."""
    wide = channels.with_nutrient_totals(channel_means(spark, tables))
    return wide.select(*PATH_KEYS, "unit", "ntot_out", "ptot_out", "bod7_out", "nh4_out")


def unpivot_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Averaged and derived channel loads in long form, one row per variable, nulls kept."""
    wide = channels.with_nutrient_totals(channel_means(spark, tables))
    return channels.unpivot_loads(wide, [*PATH_KEYS, "unit", "flo_out"])


def load_to_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Mean concentration in mg/L implied by each long-form load and its channel's mean flow."""
    long = unpivot_measures(spark, tables)
    return long.select(
        *PATH_KEYS, "unit", "var_name", loads.load_to_concentration(F.col("load_kg_y"), F.col("flo_out")).alias("conc_mg_l")
    )


def variable_to_pollutant(spark: SparkSession, tables: str) -> DataFrame:
    """Long-form loads of the seven variables that stand for a register pollutant."""
    mapped = channels.pollutant_loads(unpivot_measures(spark, tables))
    return mapped.select(*PATH_KEYS, F.col("unit").alias("gridcode"), "pollutant_name", "load_kg_y")


def distinct_setups(spark: SparkSession, tables: str) -> DataFrame:
    """Model setups named by the catchment table, with how many catchments each has."""
    return src.catchments(spark, tables).groupBy(*channels.SETUP_KEYS).agg(F.count(F.lit(1)).alias("catchments"))


def _manifest(spark: SparkSession, tables: str, scenario: str, variant: str, root: str) -> DataFrame:
    setups = src.catchments(spark, tables).select(*channels.SETUP_KEYS).distinct()
    return setups.withColumn(
        "path", model_output.model_file_path(F.col("subbasin"), F.col("setup_name"), scenario, variant, root)
    )


def model_manifest(
    spark: SparkSession,
    tables: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    root: str = config.MODEL_ROOT,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Expected model output path of every setup named by the catchments, and whether it exists.

    `lines` (path, line) replaces the table of model output.
    """
    manifest = _manifest(spark, tables, scenario, variant, root)
    present = (src.channel_lines(spark, tables) if lines is None else lines).select("path").distinct().withColumn("present", F.lit(True))
    return manifest.join(present, "path", "left").select(
        "subbasin", "setup_name", "path", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def missing_model_files(
    spark: SparkSession,
    tables: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    ignore: str = config.IGNORED_MISSING_PATTERN,
    root: str = config.MODEL_ROOT,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Setups whose expected output file is absent, leaving out those whose path or subbasin has the ignore text."""
    manifest = model_manifest(spark, tables, scenario, variant, root, lines)
    ignored = F.coalesce(F.col("path").contains(ignore), F.lit(False)) | F.coalesce(F.col("subbasin").contains(ignore), F.lit(False))
    return manifest.filter(~F.col("present") & ~ignored).select("subbasin", "setup_name", "path")


def _setup_lines(
    spark: SparkSession, tables: str, scenario: str, variant: str, root: str, lines: DataFrame | None = None
) -> DataFrame:
    """Lines of the files the catchment setups name, tagged with the setup from the manifest.

    The manifest is one row per setup, so it is broadcast under a checked bound and the
    lines are filtered to the wanted files before any parsing.
    """
    manifest = bounded(_manifest(spark, tables, scenario, variant, root).filter(F.col("path").isNotNull()), store=False)
    lines = src.channel_lines(spark, tables, scenario, variant) if lines is None else lines
    return lines.join(manifest, "path")


def setup_rows(
    spark: SparkSession,
    tables: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    root: str = config.MODEL_ROOT,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Typed data rows of the output files of the catchment setups, for one scenario and variant."""
    classified = model_output.classified_lines(_setup_lines(spark, tables, scenario, variant, root, lines))
    return model_output.channel_rows(classified, keep=channels.SETUP_KEYS)


def _setup_means(spark, tables, scenario, variant, root, lines=None) -> DataFrame:
    return channels.channel_means(setup_rows(spark, tables, scenario, variant, root, lines), [*channels.SETUP_KEYS, "unit"])


def model_loads(
    spark: SparkSession,
    tables: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    root: str = config.MODEL_ROOT,
    rules: config.StudyRules = config.STUDY_RULES,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Mean modelled load per setup, channel and studied pollutant for one scenario and variant.

    `lines` (path, line) replaces the table of model output.
    """
    means = _setup_means(spark, tables, scenario, variant, root, lines)
    return channels.pollutant_table(means, channels.SETUP_KEYS, rules)


def model_loads_long(
    spark: SparkSession,
    tables: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    root: str = config.MODEL_ROOT,
) -> DataFrame:
    """All eleven averaged and derived variables per setup and channel, with the implied concentration."""
    wide = channels.with_nutrient_totals(_setup_means(spark, tables, scenario, variant, root))
    long = channels.unpivot_loads(wide, [*channels.SETUP_KEYS, "unit", "flo_out"])
    return long.select(
        *channels.SETUP_KEYS,
        "unit",
        "flo_out",
        "var_name",
        "load_kg_y",
        loads.load_to_concentration(F.col("load_kg_y"), F.col("flo_out")).alias("conc_mg_l"),
    )


def available_model_files(
    spark: SparkSession,
    tables: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
    root: str = config.MODEL_ROOT,
) -> DataFrame:
    """Output files of the catchment setups that exist, with their data and damaged line counts."""
    classified = model_output.classified_lines(_setup_lines(spark, tables, scenario, variant, root))
    counts = classified.groupBy("path").agg(
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("kind") == "damaged").alias("damaged_lines"),
    )
    present = model_manifest(spark, tables, scenario, variant, root).filter("present")
    return present.join(counts, "path", "left").select(
        "subbasin",
        "setup_name",
        "path",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("damaged_lines"), F.lit(0)).cast("bigint").alias("damaged_lines"),
    )


def setup_load_summary(
    spark: SparkSession,
    tables: str,
    scenario: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
) -> DataFrame:
    """Total modelled load per setup and pollutant, summed over the setup's channels."""
    return (
        model_loads(spark, tables, scenario, variant)
        .groupBy("subbasin", "setup_name", "pollutant_name")
        .agg(
            F.sum("load_kg_y").alias("total_load"),
            F.count(F.lit(1)).alias("channels"),
            F.count_if(F.col("load_kg_y").isNull()).alias("null_channels"),
        )
    )


def scenario_comparison(
    spark: SparkSession,
    tables: str,
    base: str = config.BASE_SCENARIO,
    target: str = config.DEFAULT_SCENARIO,
    variant: str = config.DEFAULT_VARIANT,
) -> DataFrame:
    """Change in mean modelled load per channel and pollutant from a base to a target scenario."""
    keys = ["subbasin", "setup_name", "gridcode", "pollutant_name"]
    base_loads = model_loads(spark, tables, base, variant).withColumnRenamed("load_kg_y", "base_load")
    target_loads = model_loads(spark, tables, target, variant).withColumnRenamed("load_kg_y", "target_load")
    both = base_loads.join(target_loads, keys, "full")
    return both.select(
        *keys,
        "base_load",
        "target_load",
        (F.col("target_load") - F.col("base_load")).alias("change"),
        loads.ratio(F.col("target_load"), F.col("base_load")).alias("ratio"),
    )


def variant_consistency(spark: SparkSession, tables: str, scenario: str = config.DEFAULT_SCENARIO) -> DataFrame:
    """Yearly-file means against the model's own annual-average values, per channel and measure."""
    keys = ["subbasin", "setup_name", "unit"]
    means = channel_means(spark, tables).filter(F.col("scenario") == F.lit(scenario))

    def long(variant: str, value: str) -> DataFrame:
        wide = means.filter(F.col("variant") == F.lit(variant)).select(*keys, *config.CHANNEL_MEASURES)
        return wide.unpivot(keys, list(config.CHANNEL_MEASURES), "measure", value)

    joined = long(config.DEFAULT_VARIANT, "yr_mean").join(long(config.ANNUAL_AVERAGE_VARIANT, "aa_value"), [*keys, "measure"])
    return joined.select(
        *keys,
        "measure",
        "yr_mean",
        "aa_value",
        loads.ratio(F.col("aa_value") - F.col("yr_mean"), F.col("yr_mean")).alias("rel_diff"),
    )


# Tasks for each part that the model output is read in. Spark bounds the parts, so this bounds what a task holds.
TASKS_PER_PART = 8


def _rows_by_channel(spark: SparkSession, tables: str, scenario: str) -> DataFrame:
    """Typed rows of a scenario's yearly files, with all rows of a channel in one partition.

    Most channels have a single row a year, so adding up by year before dealing them out would only cost memory.
    """
    rows = _all_rows(spark, tables).filter(
        (F.col("scenario") == F.lit(scenario)) & (F.col("variant") == F.lit(config.DEFAULT_VARIANT))
    )
    parts = src.channel_lines(spark, tables).rdd.getNumPartitions()
    return rows.repartition(max(parts, 1) * TASKS_PER_PART, "subbasin", "setup_name", "unit")


def channel_yearly_loads(spark: SparkSession, tables: str, scenario: str = config.DEFAULT_SCENARIO) -> DataFrame:
    """Modelled load per channel, model year and pollutant from the yearly files, before averaging."""
    rows = _rows_by_channel(spark, tables, scenario)
    means = channels.channel_means(rows, ["subbasin", "setup_name", "unit", "yr"])
    table = channels.pollutant_table(means, ["subbasin", "setup_name", "yr"])
    return table.select("subbasin", "setup_name", "gridcode", "yr", "pollutant_name", "load_kg_y")


# Flows this close to a channel's lowest, relatively, count as equally low.
EQUAL_FLOWS = 1e-9


def driest_year_loads(spark: SparkSession, tables: str, scenario: str = config.DEFAULT_SCENARIO) -> DataFrame:
    """Modelled load per channel and pollutant in the model year with the channel's lowest mean flow.

    Columns subbasin, setup_name, gridcode, pollutant_name, load_kg_y, dry_year and dry_flow. Of equally dry years the
    first is taken; channels without any flow are left out.
    """
    rows = _rows_by_channel(spark, tables, scenario)
    channel = ["subbasin", "setup_name", "unit"]
    yearly = channels.channel_means(rows.filter(F.col("yr").isNotNull()), [*channel, "yr"]).filter(F.col("flo_out").isNotNull())
    # A channel has one row for each model year here.
    lowest = F.min("flo_out").over(Window.partitionBy(*channel))
    dry = yearly.withColumn("lowest", lowest).filter(F.col("flo_out") <= F.col("lowest") + F.abs("lowest") * EQUAL_FLOWS)
    means = [*config.CHANNEL_MEASURES, "yr"]
    first = dry.groupBy(*channel).agg(F.min_by(F.struct(*means), "yr").alias("m")).select(*channel, "m.*")
    keys = ["subbasin", "setup_name", "dry_year", "dry_flow"]
    named = first.withColumnRenamed("yr", "dry_year").withColumn("dry_flow", F.col("flo_out"))
    return channels.pollutant_table(named, keys)


def channel_load_trend(spark: SparkSession, tables: str, scenario: str = config.DEFAULT_SCENARIO, at_year: int = 2020) -> DataFrame:
    """Least-squares trend of yearly modelled load per channel and pollutant, and its value at a year."""
    yearly = channel_yearly_loads(spark, tables, scenario).filter(F.col("load_kg_y").isNotNull())
    keys = ["subbasin", "setup_name", "gridcode", "pollutant_name"]
    fitted = yearly.groupBy(*keys).agg(
        F.regr_slope("load_kg_y", "yr").alias("slope"),
        F.avg("load_kg_y").alias("mean_load"),
        F.avg("yr").alias("mean_year"),
        F.count(F.lit(1)).alias("years"),
        F.min("yr").alias("first_year"),
        F.max("yr").alias("last_year"),
    )
    return fitted.filter(F.col("first_year") < F.col("last_year")).select(
        *keys,
        "slope",
        (F.col("mean_load") + F.col("slope") * (F.lit(float(at_year)) - F.col("mean_year"))).alias("intercept_2020"),
        "years",
    )


def model_file_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per model output file: header, data and damaged line counts, missing and overflowed values."""
    lines = src.channel_lines(spark, tables)
    tokens = model_output.tokenized(lines)
    per_path = tokens.groupBy("path").agg(F.count_if("is_header").alias("headers"))
    classified = model_output.token_flags(model_output.classified_lines(lines))
    data = F.col("kind") == "data"
    stats = classified.groupBy("path").agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(F.col("kind") == "damaged").alias("damaged_lines"),
        F.sum(F.when(data, F.col("nan_values"))).alias("nan_values"),
        F.sum(F.when(data, F.col("overflow_values"))).alias("overflow_values"),
        F.countDistinct(F.when(data, model_output.token_at("unit").try_cast("bigint"))).alias("channels"),
        F.countDistinct(F.when(data, model_output.token_at("yr").try_cast("int"))).alias("years"),
    )
    zero = F.lit(0).cast("bigint")
    return per_path.join(stats, "path", "left").select(
        "path",
        F.col("headers").cast("bigint").alias("headers"),
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("data_lines", "damaged_lines", "nan_values", "overflow_values", "channels", "years")],
    )
