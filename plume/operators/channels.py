"""Channel aggregation: per-channel means, derived loads, long form and pollutant mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume import config
from plume.functions import loads, pollutants

SETUP_KEYS = ("subbasin", "setup_name")


# Values of this size, and zero, are summed as decimals with 18 places: their sums are exact, so they do not
# depend on the order of rows, and ten billion of them still fit.
EXACT_SIZES = (1e-9, 1e10)
EXACT_VALUE = "decimal(28,18)"


def channel_means(rows: DataFrame, keys: Sequence[str], measures=config.CHANNEL_MEASURES) -> DataFrame:
    """Unweighted mean of each measure over a group's data lines, skipping missing values.

    `years` counts the group's data lines, repeats included. Spark aggregates partially on each
    partition before the shuffle, so a setup holding many lines does not overload one task.
    The means are the same to the last bit in whatever order the lines come (see `EXACT_SIZES`).
    """
    return means_of_sums(channel_sums(rows, keys, measures), keys, measures)


def channel_sums(rows: DataFrame, keys: Sequence[str], measures=config.CHANNEL_MEASURES) -> DataFrame:
    """What the means of `channel_means` are made of: sums and a count of values for each measure, and `years`.

    `sum_` is the exact sum of the values within `EXACT_SIZES`, `rest_` the floating-point sum of the others.
    """
    sums = []
    for m in measures:
        exact = (F.col(m) == 0) | F.abs(m).between(*EXACT_SIZES)
        sums += [
            F.sum(F.when(exact, F.col(m).cast(EXACT_VALUE))).alias(f"sum_{m}"),
            F.sum(F.when(~exact, F.col(m))).alias(f"rest_{m}"),
            F.count(m).alias(f"count_{m}"),
        ]
    return rows.groupBy(*keys).agg(*sums, F.count(F.lit(1)).alias("years"))


def added_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial sums of the same groups added up."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in keys])


def means_of_sums(sums: DataFrame, keys: Sequence[str], measures=config.CHANNEL_MEASURES) -> DataFrame:
    """The rows of `channel_means` from complete sums."""

    def mean(m: str) -> Column:
        total = F.coalesce(F.col(f"sum_{m}").cast("double"), F.lit(0.0)) + F.coalesce(f"rest_{m}", F.lit(0.0))
        return F.try_divide(total, F.col(f"count_{m}")).alias(m)

    return sums.select(*keys, *[mean(m) for m in measures], "years")


def with_nutrient_totals(means: DataFrame, rules: config.StudyRules = config.STUDY_RULES) -> DataFrame:
    """Add total N and P (sums of means), BOD7 and ammonium."""
    return means.withColumns(
        {
            "ntot_out": loads.total_nitrogen(F.col("orgn_out"), F.col("nh3_out"), F.col("no3_out"), F.col("no2_out")),
            "ptot_out": loads.total_phosphorus(F.col("sedp_out"), F.col("solp_out")),
            "bod7_out": loads.bod7(F.col("cbod_out"), rules.bod7_factor),
            "nh4_out": loads.ammonium(F.col("nh3_out"), rules.nh4_factor),
        }
    )


def unpivot_loads(wide: DataFrame, ids: Sequence[str], variables=config.LONG_VARIABLES) -> DataFrame:
    """Wide loads to (var_name, load_kg_y) rows; null values stay as rows."""
    return wide.unpivot(list(ids), list(variables), "var_name", "load_kg_y")


def pollutant_loads(long: DataFrame) -> DataFrame:
    """Long loads mapped to register pollutants; variables without a pollutant are dropped."""
    return long.withColumn("pollutant_name", pollutants.model_variable_pollutant(F.col("var_name"))).filter(
        F.col("pollutant_name").isNotNull()
    )


def pollutant_table(
    means: DataFrame, keys: Sequence[str], rules: config.StudyRules = config.STUDY_RULES
) -> DataFrame:
    """From channel means to one row per key, unit and studied pollutant, with `gridcode` for the unit."""
    long = unpivot_loads(with_nutrient_totals(means, rules), [*keys, "unit", "flo_out"])
    mapped = pollutant_loads(long)
    return mapped.select(
        "pollutant_name", *keys, F.col("unit").alias("gridcode"), "load_kg_y"
    )
