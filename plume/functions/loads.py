"""Load arithmetic: prorated discharge loads, model-side derived loads, concentrations and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plume import config


def discharge_load(volume: Column, concentration: Column, divisor: float = config.LOAD_DIVISOR) -> Column:
    """Load of one record: volume * concentration / divisor."""
    return volume * concentration / F.lit(float(divisor))


def prorated_load(
    volume: Column,
    concentration: Column,
    days: Column,
    max_days: Column,
    divisor: float = config.LOAD_DIVISOR,
) -> Column:
    """Load scaled by the record's share of the longest period.

    Records as long as the longest period keep volume * concentration / divisor; others get
    (days / max_days) * volume * concentration / divisor. Null when an input is null.
    """
    full = discharge_load(volume, concentration, divisor)
    ratio = F.try_divide(days.cast("double"), max_days.cast("double"))
    scaled = ratio * volume * concentration / F.lit(float(divisor))
    return F.when(days == max_days, full).otherwise(scaled)


def total_nitrogen(orgn: Column, nh3: Column, no3: Column, no2: Column) -> Column:
    """Total N as a sum of mean loads; null when a term is null."""
    return orgn + nh3 + no3 + no2


def total_phosphorus(sedp: Column, solp: Column) -> Column:
    """Total P as a sum of mean loads; null when a term is null."""
    return sedp + solp


def bod7(cbod: Column, factor: float = config.BOD7_FACTOR) -> Column:
    """Seven-day biochemical oxygen demand from carbonaceous oxygen demand."""
    return cbod * F.lit(float(factor))


def ammonium(nh3: Column, factor: float = config.NH4_FACTOR) -> Column:
    """Ammonium load from the model's ammonia load."""
    return nh3 * F.lit(float(factor))


def load_to_concentration(load_kg_y: Column, flow_m3_s: Column) -> Column:
    """Mean concentration in mg/L from a yearly load in kg and a mean flow in m3/s.

    (load * 1e6) / (flow * 31536000 * 1000); null when the flow is 0 or null, never infinite.
    """
    denominator = flow_m3_s * F.lit(config.SECONDS_PER_YEAR) * F.lit(1000.0)
    return F.when(flow_m3_s != 0, F.try_divide(load_kg_y * F.lit(1e6), denominator))


def impact_share(load: Column, model_load: Column, digits: int = 3) -> Column:
    """Percentage 100 * load / model_load rounded half to even on the binary value.

    Null when either side is null or the model load is zero; not capped at 100.
    """
    scale = float(10**digits)
    share = F.try_divide(F.lit(100.0) * load, model_load)
    return F.when(model_load != 0, F.rint(share * F.lit(scale)) / F.lit(scale))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is zero or either side is null."""
    return F.when(denominator != 0, F.try_divide(numerator, denominator))
