"""Typing of register text: numbers, decimal commas, coordinates and reporting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `\z` ends a pattern at the very end of the text; `$` would also accept a line break there.

# A plain decimal number: optional sign, digits with an optional dot part, no exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A number as written by the model: plain decimal with an optional exponent (E notation).
MODEL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer token.
INTEGER = r"^[+-]?[0-9]+\z"

# Year-month-day with one kind of separator, one- or two-digit month and day.
YMD_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z|^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def plain_number(text: Column) -> Column:
    """Text to double when it is a plain decimal number, otherwise null (never an error)."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def decimal_comma_number(text: Column) -> Column:
    """Replace every comma by a dot, then convert as a plain decimal number."""
    return plain_number(F.translate(text, ",", "."))


def model_number(token: Column) -> Column:
    """A model output value: a number, possibly in E notation; NaN, asterisks and text give null."""
    return F.when(token.rlike(MODEL_NUMBER), token.try_cast("double"))


def piece(text: Column, separator_regex: str, index: int) -> Column:
    """Piece `index` (0-based) of `text` split at `separator_regex`; null when absent."""
    return F.get(F.split(text, separator_regex), index)


def coordinate_x(coordinates: Column) -> Column:
    """First piece of the coordinate text split at single spaces, as a plain number."""
    return plain_number(piece(coordinates, " ", 0))


def coordinate_y(coordinates: Column) -> Column:
    """Second piece of the coordinate text split at single spaces, as a plain number."""
    return plain_number(piece(coordinates, " ", 1))


def ymd_date(text: Column) -> Column:
    """Year-month-day text with '-' or '/' separators to a date; not a real calendar day gives null."""
    return F.when(
        text.rlike(YMD_DATE),
        F.try_to_date(F.translate(text, "/", "-"), "yyyy-M-d"),
    )


def period_start(period: Column) -> Column:
    """Start date: piece 1 of the period split at ' - '."""
    return ymd_date(piece(period, " - ", 0))


def period_end(period: Column) -> Column:
    """End date: piece 2 of the period split at ' - '."""
    return ymd_date(piece(period, " - ", 1))


def period_days(start: Column, end: Column) -> Column:
    """Inclusive length of a period in days; reversed periods give zero or negative values."""
    return (F.datediff(end, start) + F.lit(1)).cast("int")


def whitespace_tokens(line: Column) -> Column:
    """Tokens of a text line split at runs of white space, ignoring leading and trailing space.

    Splitting at runs of white space leaves an empty piece only at either end, where the line
    starts or ends with white space; removing empty pieces drops exactly those. This avoids a
    trimming regex, which costs more than the split itself on space-padded lines.
    """
    return F.array_remove(F.split(line, r"\s+"), "")
