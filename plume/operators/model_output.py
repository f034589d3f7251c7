"""Watershed-model output text: file paths, headers and typed channel rows.

Each model output file is a title line, a header line of column names, a units line and then
whitespace-separated data lines. The tables hold the files as (path, line) rows in no order, so
lines are classified by content: the header of a file is found once per path and joined back to
its lines to give every name a position. Column order may differ between files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume import config
from plume.functions import parsing
from plume.operators.joins import bounded

# Integer columns a data line must carry besides the measures.
_KEY_COLUMNS = ("unit", "yr")


def path_fields(path: Column) -> list[Column]:
    """Subbasin, setup, scenario and variant from `.../{subbasin}/{setup}/{scenario}/channel_sd_{variant}.txt`."""
    segments = F.split(path, "/")
    variant = F.regexp_extract(F.try_element_at(segments, F.lit(-1)), r"^channel_sd_(.*)\.txt$", 1)
    return [
        F.try_element_at(segments, F.lit(-4)).alias("subbasin"),
        F.try_element_at(segments, F.lit(-3)).alias("setup_name"),
        F.try_element_at(segments, F.lit(-2)).alias("scenario"),
        F.when(variant != "", variant).alias("variant"),
    ]


def model_file_path(subbasin: Column, setup_name: Column, scenario: str, variant: str, root: str = config.MODEL_ROOT) -> Column:
    """Expected path of a setup's output file; null when a part is null."""
    return F.concat(
        F.lit(root), subbasin, F.lit("/"), setup_name, F.lit("/"), F.lit(scenario), F.lit(f"/channel_sd_{variant}.txt")
    )


def _is_header(line: Column, tokens: Column, measures=config.CHANNEL_MEASURES) -> Column:
    # Plain substring tests first: they reject data lines before any tokenizing, and the
    # conjunction short-circuits. The token tests then make the match exact.
    condition = line.contains("unit")
    for name in measures:
        condition = condition & line.contains(name)
    condition = condition & F.array_contains(tokens, "unit")
    for name in measures:
        condition = condition & F.array_contains(tokens, name)
    return condition


def tokenized(lines: DataFrame) -> DataFrame:
    """Add the line's whitespace tokens and whether it is a header line."""
    tokens = parsing.whitespace_tokens(F.col("line"))
    return lines.withColumn("tokens", tokens).withColumn("is_header", _is_header(F.col("line"), tokens))


def file_headers(tokens: DataFrame, measures=config.CHANNEL_MEASURES) -> DataFrame:
    """One row per path that has a header: the header's width and the position of every name.

    Repeated headers count once when they agree on the width and on every position that is read.
    Otherwise the path is marked `conflicting`. It then yields no data rows, and neither does a file
    whose header has no `yr`.
    """
    positions = [F.array_position("tokens", name).cast("int").alias(f"pos_{name}") for name in (*_KEY_COLUMNS, *measures)]
    headers = (
        tokens.filter("is_header")
        .select("path", F.struct(F.size("tokens").alias("width"), *positions).alias("layout"))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("header_lines"),
            F.min("layout").alias("layout"),
            F.max("layout").alias("other"),
        )
    )
    return headers.select("path", "header_lines", (F.col("layout") != F.col("other")).alias("conflicting"), "layout.*")


def merged_headers(headers: DataFrame) -> DataFrame:
    """Rows of `file_headers` made from different lines of the same files, put together by the same rule."""
    layout = F.struct(*[c for c in headers.columns if c not in ("path", "header_lines", "conflicting")])
    merged = headers.groupBy("path").agg(
        F.sum("header_lines").alias("header_lines"),
        F.max("conflicting").alias("conflicting"),
        F.min(layout).alias("layout"),
        F.max(layout).alias("other"),
    )
    conflicting = (F.col("conflicting") | (F.col("layout") != F.col("other"))).alias("conflicting")
    return merged.select("path", "header_lines", conflicting, "layout.*")


def usable_headers(headers: DataFrame) -> DataFrame:
    """Headers of the files that give data rows."""
    return headers.filter(~F.col("conflicting") & (F.col("pos_yr") > 0))


def classified_lines(lines: DataFrame, measures=config.CHANNEL_MEASURES, headers: DataFrame | None = None) -> DataFrame:
    """Lines of files with a usable header, with `kind` one of header, data, damaged or other.

    `headers` (rows of `file_headers`) serve when the files' headers are not among `lines`.

    A data line has as many tokens as its header and integers under unit and yr; a line that
    starts with a number but has another token count is damaged.
    """
    tokens = tokenized(lines)
    usable = bounded(usable_headers(file_headers(tokens, measures) if headers is None else headers))
    joined = tokens.join(usable, "path")
    size = F.size("tokens")

    def token(position: Column) -> Column:
        return F.when(position > 0, F.get(F.col("tokens"), position - 1))

    unit_ok = token(F.col("pos_unit")).rlike(parsing.INTEGER)
    yr_ok = F.coalesce(token(F.col("pos_yr")).rlike(parsing.INTEGER), F.lit(False))
    first_is_number = F.coalesce(F.get(F.col("tokens"), 0).rlike(parsing.MODEL_NUMBER), F.lit(False))
    kind = (
        F.when(F.col("is_header"), F.lit("header"))
        .when((size == F.col("width")) & F.coalesce(unit_ok, F.lit(False)) & yr_ok, F.lit("data"))
        .when(first_is_number & (size != F.col("width")), F.lit("damaged"))
        .otherwise(F.lit("other"))
    )
    return joined.withColumn("kind", kind)


def token_at(name: str) -> Column:
    """The token under header column `name`, null when the header lacks it."""
    position = F.col(f"pos_{name}")
    return F.when(position > 0, F.get(F.col("tokens"), position - 1))


def channel_rows(classified: DataFrame, keep=("path",), measures=config.CHANNEL_MEASURES) -> DataFrame:
    """Typed data rows: the `keep` columns, unit, yr and each measure taken by its header position.

    NaN, asterisk overflows and other non-numbers become null; E notation is read as a number.
    """
    token = token_at
    return classified.filter(F.col("kind") == "data").select(
        *keep,
        token("unit").try_cast("bigint").alias("unit"),
        token("yr").try_cast("int").alias("yr"),
        *[parsing.model_number(token(m)).alias(m) for m in measures],
    )


def token_flags(classified: DataFrame, measures=config.CHANNEL_MEASURES) -> DataFrame:
    """Per data line: how many of the measures are NaN and how many are all asterisks."""
    token = token_at
    nan = sum((F.coalesce(token(m) == "NaN", F.lit(False)).cast("int") for m in measures), F.lit(0))
    stars = sum((F.coalesce(token(m).rlike(r"^\*+$"), F.lit(False)).cast("int") for m in measures), F.lit(0))
    return classified.withColumn("nan_values", nan).withColumn("overflow_values", stars)


def files_without_header(lines: DataFrame, measures=config.CHANNEL_MEASURES) -> DataFrame:
    """Paths with no header line, with header lines that disagree, or without a year column, and why."""
    tokens = tokenized(lines)
    headers = file_headers(tokens, measures)
    paths = lines.select("path").distinct()
    missing = paths.join(headers.select("path"), "path", "left_anti").withColumn("problem", F.lit("no_header"))
    conflicting = headers.filter("conflicting").select("path", F.lit("conflicting_headers").alias("problem"))
    undated = headers.filter(~F.col("conflicting") & (F.col("pos_yr") == 0)).select("path", F.lit("no_year_column").alias("problem"))
    return missing.unionByName(conflicting).unionByName(undated)
