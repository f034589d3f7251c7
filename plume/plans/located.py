"""Located discharge queries: outlets placed in catchments, overrides applied, records attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume import config
from plume.operators import discharges, nearest_border, overlaps, spatial
from plume.operators.joins import bounded
from plume.sources import tables as src

LOCATED_COLUMNS = ("code", "name", "pollutant_name", "load", "cach_id", "subbasin", "setup_name", "gridcode")


def year_discharges(
    spark: SparkSession,
    tables: str,
    year: int,
    register: DataFrame | None = None,
    on_invalid: str = "quarantine",
    longest: DataFrame | None = None,
    rules: config.StudyRules = config.STUDY_RULES,
) -> DataFrame:
    """Discharge records of one year that have a usable location (the rows of `discharge_loads`).

    `register` replaces the raw register table; `longest` gives the year's longest period when
    `register` holds only some of the year's rows.
    """
    raw = register if register is not None else src.register(spark, tables)
    return discharges.located(discharges.discharge_records(raw, year, longest, rules), on_invalid)


def outlet_matches(spark: SparkSession, tables: str, records: DataFrame) -> DataFrame:
    """Every distinct (code, x, y) of the records with each catchment containing it (left join)."""
    points = records.select("code", "x", "y").distinct()
    return spatial.locate_points(points, src.catchments(spark, tables))


def placed_matches(spark: SparkSession, tables: str, records: DataFrame) -> DataFrame:
    """Outlet matches after overrides, without the matches that stay unplaced (null subbasin)."""
    matched = spatial.apply_overrides(outlet_matches(spark, tables, records), src.overrides(spark, tables))
    return matched.filter(F.col("subbasin").isNotNull())


def attach_matches(records: DataFrame, placed: DataFrame, match: str = "code") -> DataFrame:
    """Every record joined with the placed matches of its outlet.

    With `match` = `code` (the study's rule) a record takes every placed match of its code; with
    `code_and_location` only the matches of its own location, of which the one with the lowest
    catchment id. The placed matches are one row per outlet location and catchment, a table far
    smaller than the records; it is broadcast under a checked bound, so a code holding a large
    share of the records does not load one shuffle partition.
    """
    if match == "code_and_location":
        lowest = placed.groupBy("code", "x", "y").agg(F.min(F.struct(*spatial.CATCHMENT_FIELDS)).alias("m"))
        sides = bounded(lowest.select("code", "x", "y", *[F.col(f"m.{c}").alias(c) for c in spatial.CATCHMENT_FIELDS]))
        return records.join(sides, ["code", "x", "y"]).select(*LOCATED_COLUMNS)
    sides = bounded(placed.select("code", *spatial.CATCHMENT_FIELDS))
    return records.join(sides, "code").select(*LOCATED_COLUMNS)


def located_records(
    spark: SparkSession,
    tables: str,
    year: int,
    register: DataFrame | None = None,
    on_invalid: str = "quarantine",
    longest: DataFrame | None = None,
    rules: config.StudyRules = config.STUDY_RULES,
) -> DataFrame:
    """Records of the year joined to the placed catchment matches of their outlet (see `attach_matches`)."""
    records = year_discharges(spark, tables, year, register, on_invalid, longest, rules)
    return attach_matches(records, placed_matches(spark, tables, records), rules.match)


def placed_years(spark: SparkSession, tables: str, records: DataFrame) -> DataFrame:
    """`placed_matches` of the records of several years, repeated for every year that reported the location."""
    locations = records.select("register_year", "code", "x", "y").distinct()
    return locations.join(placed_matches(spark, tables, records), ["code", "x", "y"])


def located_years(
    spark: SparkSession, tables: str, register: DataFrame, rules: config.StudyRules = config.STUDY_RULES
) -> DataFrame:
    """`located_records` of every register year in one plan, with the year in `register_year`.

    The outlet locations of all years are placed in one join. A record takes the matches of the locations that
    its outlet reported in the same year, so every year comes out as if it were reported alone.
    """
    records = discharges.located(discharges.discharge_records(register, None, rules=rules))
    placed = placed_years(spark, tables, records)
    keys = ["register_year", "code"]
    if rules.match == "code_and_location":
        keys += ["x", "y"]
        lowest = placed.groupBy(*keys).agg(F.min(F.struct(*spatial.CATCHMENT_FIELDS)).alias("m"))
        placed = lowest.select(*keys, "m.*")
    return records.join(bounded(placed.select(*keys, *spatial.CATCHMENT_FIELDS)), keys).select("register_year", *LOCATED_COLUMNS)


def outlet_catchments(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Point-in-polygon match of each distinct outlet location to all catchments containing it."""
    return outlet_matches(spark, tables, year_discharges(spark, tables, year))


def apply_overrides(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Outlet matches with the manual override table applied to codes with one distinct override."""
    matches = outlet_catchments(spark, tables, year)
    return spatial.apply_overrides(matches, src.overrides(spark, tables))


def conflicting_overrides(spark: SparkSession, tables: str) -> DataFrame:
    """Override codes with conflicting rows, which are therefore not applied."""
    return spatial.conflicting_overrides(src.overrides(spark, tables))


def outlet_assignment(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Final catchment and channel of each placed outlet; identical rows count once."""
    placed = placed_matches(spark, tables, year_discharges(spark, tables, year))
    return placed.select("code", *spatial.CATCHMENT_FIELDS).distinct()


def located_loads(
    spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR, on_invalid: str = "quarantine"
) -> DataFrame:
    """Every discharge record of the year with its outlet's catchment and model channel.

    Records pair with every placed match of their code, so an outlet at two locations or on a
    shared border multiplies its records, as the study's report does. Records without a usable
    point are left out, or stop the job when `on_invalid` is `fail`.
    """
    return located_records(spark, tables, year, on_invalid=on_invalid)


def attach_basins(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Discharge records joined by outlet code alone to their outlets' catchment assignments."""
    return located_records(spark, tables, year)


def unlocated_outlets(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Outlets whose records are left out of the report because no catchment holds them."""
    records = year_discharges(spark, tables, year)
    placed = placed_matches(spark, tables, records).select("code").distinct()
    per_code = records.groupBy("code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.col("x"), F.col("y")).alias("locations"),
    )
    return per_code.join(placed, "code", "left_anti")


def override_suggestions(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """The nearest catchment of every outlet location that lies in none, as a candidate for the override table.

    Only catchments that the report can use count: with a valid polygon and a subbasin. Outlets with a usable
    override are left out. `distance_m` is the distance to the catchment's border and `records` the number of
    the location's discharge records.
    """
    catchments = src.catchments(spark, tables).filter(F.col("subbasin").isNotNull())
    overridden = spatial.override_rows(src.overrides(spark, tables)).select("code")
    records = year_discharges(spark, tables, year).join(bounded(overridden, store=False), "code", "left_anti")
    points = records.groupBy("code", "x", "y").agg(F.count(F.lit(1)).alias("records"))
    edges, polygons = spatial.stored_polygons(catchments)
    outside = spatial.match_points(points, edges, polygons).filter(F.col("cach_id").isNull())
    outside = outside.select("code", "x", "y").join(points, ["code", "x", "y"]).checkpoint(eager=True)
    usable = polygons.filter("valid").select(*spatial.CATCHMENT_FIELDS)
    nearest = nearest_border.nearest_borders(outside, edges.join(usable.select("cach_id"), "cach_id", "left_semi"), spatial.typical_cell_size(polygons))
    return (
        nearest.join(bounded(usable, store=False), "cach_id")
        .join(outside, ["code", "x", "y"])
        .select("code", "x", "y", *spatial.CATCHMENT_FIELDS, "distance_m", "records")
    )


def border_outlets(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Outlet locations inside more than one catchment (on shared borders or corners)."""
    matches = outlet_catchments(spark, tables, year).filter(F.col("cach_id").isNotNull())
    grouped = matches.groupBy("code", "x", "y").agg(
        F.count(F.lit(1)).alias("matches"), F.array_sort(F.collect_list("cach_id")).alias("cach_ids")
    )
    return grouped.filter(F.col("matches") >= 2)


def catchment_geometry(spark: SparkSession, tables: str) -> DataFrame:
    """Each catchment's parts, holes, vertices, bounding box and planar area, with a validity flag."""
    geometry = spatial.catchment_geometry(src.catchments(spark, tables))
    return geometry.select(
        *spatial.CATCHMENT_FIELDS,
        F.col("part_count").alias("parts"),
        "holes",
        "vertices",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
        "area",
        "valid",
    )


def invalid_catchments(spark: SparkSession, tables: str) -> DataFrame:
    """Catchments whose polygon text does not parse or has a bad ring, kept aside for review."""
    geometry = spatial.catchment_geometry(src.catchments(spark, tables))
    return geometry.filter(~F.col("valid")).select(*spatial.CATCHMENT_FIELDS, "wkt")


def setup_area_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Catchment count, total area in km2 and distinct channels per model setup."""
    geometry = catchment_geometry(spark, tables).filter("valid")
    return geometry.groupBy("subbasin", "setup_name").agg(
        F.count(F.lit(1)).alias("catchments"),
        (F.sum("area") / F.lit(1_000_000.0)).alias("area_km2"),
        F.countDistinct("gridcode").alias("channels"),
    )


def segment_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """River segment rows keyed by catchment, with how often the id repeats and whether it exists."""
    segments = src.segments(spark, tables)
    copies = segments.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    known = src.catchments(spark, tables).select(F.col("cach_id").alias("id")).distinct().withColumn("in_catchments", F.lit(True))
    return (
        segments.join(copies, "id")
        .join(known, "id", "left")
        .select(
            F.col("id").alias("cach_id"),
            "kadastroid",
            "wbriver_co",
            "wlake_wb",
            "copies",
            F.coalesce(F.col("in_catchments"), F.lit(False)).alias("in_catchments"),
        )
    )


def catchment_discharge_summary(spark: SparkSession, tables: str, year: int = config.DEFAULT_YEAR) -> DataFrame:
    """Outlets, records and located discharged load per catchment and pollutant."""
    located = located_loads(spark, tables, year)
    return located.groupBy("cach_id", "pollutant_name").agg(
        F.countDistinct("code").alias("outlets"),
        F.count(F.lit(1)).alias("records"),
        F.sum("load").alias("load"),
    )


def catchment_overlaps(spark: SparkSession, tables: str, min_area: float = 1.0) -> DataFrame:
    """Pairs of valid catchments whose polygons share more than `min_area` square metres, with the shared area."""
    return overlaps.overlap_areas(src.catchments(spark, tables), min_area)
