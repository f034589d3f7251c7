"""Pollutant naming rules: ion-to-element conversion, canonical names and model variable mapping."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plume import config


def element_basis_concentration(
    name: Column, concentration: Column, aliases: Iterable[tuple] = config.ION_ALIASES
) -> Column:
    """Concentration converted to N or P mass for the ion aliases; other names pass through.

    The factor is applied as concentration * numerator / denominator, in that order, so that the
    doubles are the same as when the rule is written out by hand.
    """
    result = None
    for alias, _canonical, numerator, denominator in aliases:
        converted = concentration * F.lit(float(numerator)) / F.lit(float(denominator))
        result = F.when(name == alias, converted) if result is None else result.when(name == alias, converted)
    return concentration if result is None else result.otherwise(concentration)


def canonical_pollutant(name: Column, aliases: Iterable[tuple] = config.ION_ALIASES) -> Column:
    """Rename the ion aliases to their element-basis pollutant; every other name passes through."""
    result = None
    for alias, canonical, _numerator, _denominator in aliases:
        result = F.when(name == alias, F.lit(canonical)) if result is None else result.when(name == alias, F.lit(canonical))
    return name if result is None else result.otherwise(name)


def is_studied(name: Column, pollutants: Iterable[str] = config.STUDIED_POLLUTANTS) -> Column:
    """True when the (canonical) name is exactly one of the studied pollutants."""
    return name.isin(list(pollutants))


def model_variable_pollutant(
    var_name: Column, mapping: Iterable[tuple] = config.MODEL_VARIABLE_POLLUTANTS
) -> Column:
    """Register pollutant a model variable stands for; null for variables without one."""
    result = None
    for variable, pollutant in mapping:
        result = F.when(var_name == variable, F.lit(pollutant)) if result is None else result.when(var_name == variable, F.lit(pollutant))
    return result


@F.pandas_udf(T.StringType())
def _compatibility_normalised(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFKC", n))


def fold_name(name: Column) -> Column:
    """Compare-friendly form of a name: compatibility normalisation, lower case, single spaces.

    Spark has no Unicode normalisation function, so that one step is an Arrow-batched pandas
    UDF; callers apply it to distinct names, not to every register row.
    """
    normalised = F.lower(_compatibility_normalised(name))
    return F.trim(F.regexp_replace(normalised, r"\s+", " "))
