"""Discharge register operators: typing, pollutant harmonisation, filtering and prorated loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume import config
from plume.functions import loads, parsing, pollutants

REASONS = ("bad_coordinates", "bad_period", "bad_concentration", "unlisted_pollutant")


def typed_register(raw: DataFrame) -> DataFrame:
    """Type every register row; fields that do not parse become null.

    Adds x, y, volume, start, end, time_dif, the raw and canonical pollutant names, the parsed
    concentration (`raw_concentration`) and the element-basis concentration (`avg_concentration`).
    """
    concentration = parsing.decimal_comma_number(F.col("avg_concentration"))
    return raw.select(
        F.col("outlet_code").alias("code"),
        F.col("operator_name").alias("name"),
        "coordinates",
        "period",
        "register_year",
        *([c for c in ("submitted_at",) if c in raw.columns]),
        parsing.coordinate_x(F.col("coordinates")).alias("x"),
        parsing.coordinate_y(F.col("coordinates")).alias("y"),
        parsing.decimal_comma_number(F.col("wastewater_volume")).alias("wastewater_volume"),
        parsing.period_start(F.col("period")).alias("start"),
        parsing.period_end(F.col("period")).alias("end"),
        F.col("pollutant_name").alias("raw_name"),
        pollutants.canonical_pollutant(F.col("pollutant_name")).alias("pollutant_name"),
        concentration.alias("raw_concentration"),
        pollutants.element_basis_concentration(F.col("pollutant_name"), concentration).alias("avg_concentration"),
    ).withColumn("time_dif", parsing.period_days(F.col("start"), F.col("end")))


def rejection_reason(typed: DataFrame) -> DataFrame:
    """Add `reason`: the first failed check among coordinates, period, concentration and pollutant."""
    reason = (
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("bad_coordinates"))
        .when(F.col("start").isNull() | F.col("end").isNull(), F.lit("bad_period"))
        .when(F.coalesce(F.col("raw_concentration") <= 0, F.lit(True)), F.lit("bad_concentration"))
        .when(~F.coalesce(pollutants.is_studied(F.col("pollutant_name")), F.lit(False)), F.lit("unlisted_pollutant"))
    )
    return typed.withColumn("reason", reason)


def keep_studied(typed: DataFrame, studied=config.STUDIED_POLLUTANTS) -> DataFrame:
    """Keep rows of the studied pollutants (exact names, after renaming) with concentration above 0."""
    return typed.filter(pollutants.is_studied(F.col("pollutant_name"), studied) & (F.col("avg_concentration") > 0))


def longest_periods(kept: DataFrame) -> DataFrame:
    """(register_year, max_days): the longest period among the kept rows of each register year."""
    return kept.groupBy("register_year").agg(F.max("time_dif").alias("max_days"))


def with_longest_period(kept: DataFrame, longest: DataFrame | None = None) -> DataFrame:
    """Add `max_days`, the longest period among the kept rows of the same register year.

    `longest` supplies the per-year maxima when `kept` is only part of a year, as when a stream
    rebuilds the records of some outlets. The maxima are one row per register year, a
    calendar-bounded table, so it is broadcast; no window collects a whole year into one task.
    """
    maxima = longest if longest is not None else longest_periods(kept)
    return kept.join(F.broadcast(maxima.select("register_year", "max_days")), "register_year", "left")


def year_days(year: Column) -> Column:
    """Number of days in a calendar year (365 or 366)."""
    return F.datediff(F.make_date(year + F.lit(1), F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))


def with_prorated_load(
    kept: DataFrame,
    divisor: float = config.LOAD_DIVISOR,
    longest: DataFrame | None = None,
    proration: str = "longest_period",
) -> DataFrame:
    """Add `max_days` and `load`, the record's load prorated by its period length.

    `proration` picks the reference length (see `config.StudyRules`): the longest kept period of
    the register year (the study's rule), the days of that calendar year, or none at all.
    """
    volume, concentration = F.col("wastewater_volume"), F.col("avg_concentration")
    if proration == "none":
        return kept.withColumn("max_days", F.lit(None).cast("int")).withColumn(
            "load", loads.discharge_load(volume, concentration, divisor)
        )
    if proration == "calendar_year":
        measured = kept.withColumn("max_days", year_days(F.col("register_year")))
        return measured.withColumn(
            "load", loads.prorated_load(volume, concentration, F.col("time_dif"), F.col("max_days"), divisor)
        )
    return with_longest_period(kept, longest).withColumn(
        "load",
        loads.prorated_load(
            F.col("wastewater_volume"), F.col("avg_concentration"), F.col("time_dif"), F.col("max_days"), divisor
        ),
    )


# What to do with a kept record that has no usable outlet point.
ON_INVALID = ("quarantine", "fail")


def _no_point() -> Column:
    return F.col("x").isNull() | F.col("y").isNull()


def require_points(records: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """With `fail`, stop the job on the first record without a usable point; otherwise pass through.

    The check is a filter that raises inside the tasks, so it runs where the rows are and the
    optimizer cannot prune it away.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, not {on_invalid!r}")
    if on_invalid == "quarantine":
        return records
    message = F.concat(
        F.lit("outlet "),
        F.coalesce(F.col("code").cast("string"), F.lit("null")),
        F.lit(" has no usable point: "),
        F.coalesce(F.col("coordinates"), F.lit("null")),
    )
    return records.filter(F.coalesce(F.when(_no_point(), F.raise_error(message)), F.lit(True)))


def located(records: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """Records that have a usable outlet point.

    With `quarantine` the others are left out (`unlocated` lists them); with `fail` any such
    record stops the job.
    """
    return require_points(records, on_invalid).filter(~_no_point())


def unlocated(records: DataFrame) -> DataFrame:
    """Kept records lacking a usable outlet point, tagged with the reason they are set aside."""
    return records.filter(_no_point()).withColumn("reason", F.lit("bad_coordinates"))


DISCHARGE_COLUMNS = (
    "code",
    "name",
    "x",
    "y",
    "wastewater_volume",
    "start",
    "end",
    "pollutant_name",
    "avg_concentration",
    "time_dif",
    "load",
)


def discharge_records(
    raw: DataFrame, year: int | None, longest: DataFrame | None = None, rules: config.StudyRules = config.STUDY_RULES
) -> DataFrame:
    """Kept, typed register rows of one year (or all years when `year` is None) with their loads.

    Rows without a usable location are still present here; `located` and `unlocated` split them.
    `longest` optionally gives the per-year longest periods (see `with_longest_period`).
    """
    if year is not None:
        raw = raw.filter(F.col("register_year") == F.lit(year))
    return with_prorated_load(keep_studied(typed_register(raw)), rules.load_divisor, longest, rules.proration)
