"""Monthly input series for the model, against plain Python that spreads every record day by day."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest

from plume import config
from plume.operators import upsert
from plume.plans import located, point_inputs
from plume.plans.report import CHANNEL
from plume.sources import tables as src

from .conftest import data_dir

VARIABLE = {name: variable for variable, name in config.MODEL_VARIABLE_POLLUTANTS}


def _daily_series(spark, folder):
    """{(code, *channel, year, month): {variable: load}} from each year's records on their own."""
    current = upsert.latest_rows(src.register(spark, folder)).cache()
    amounts = defaultdict(lambda: defaultdict(float))
    for (year,) in current.select("register_year").distinct().collect():
        records = located.year_discharges(spark, folder, year, current)
        channels = defaultdict(set)
        for row in located.placed_matches(spark, folder, records).collect():
            channels[row["code"]].add(tuple(row[c] for c in CHANNEL))
        water = {}
        for r in records.collect():
            if r["load"] is None or r["end"] < r["start"]:
                continue
            days = [r["start"] + datetime.timedelta(n) for n in range((r["end"] - r["start"]).days + 1)]
            volume = 1000 * r["wastewater_volume"] * r["time_dif"] / r["max_days"]
            period = r["code"], r["start"], r["end"]
            water[period] = max(volume, water.get(period, volume))
            for channel in channels[r["code"]]:
                for day in days:
                    amounts[(r["code"], *channel, day.year, day.month)][VARIABLE[r["pollutant_name"]]] += r["load"] / len(days)
        for (code, start, end), volume in water.items():
            length = (end - start).days + 1
            for channel in channels[code]:
                for day in (start + datetime.timedelta(n) for n in range(length)):
                    amounts[(code, *channel, day.year, day.month)]["water"] += volume / length
    return amounts


def _key(row):
    return tuple(map(str, row[:6]))


def _numbers(row):
    """The row's values, with one that cannot occur in place of null."""
    return [-1.0 if value is None else value for value in row[6:]]


def _left(total, *parts):
    return None if total is None or None in parts else max(0.0, total - sum(parts))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_series_equal_spreading_day_by_day(spark, tmp_path, name):
    folder = data_dir(name)
    result = point_inputs.model_point_inputs(spark, folder, str(tmp_path / "inputs"))
    expected = []
    for key, month in _daily_series(spark, folder).items():
        solp, no3, no2, nh4, ntot, ptot, bod7 = (
            month.get(v) for v in ("solp_out", "no3_out", "no2_out", "nh4_out", "ntot_out", "ptot_out", "bod7_out")
        )
        nh3 = None if nh4 is None else nh4 / 1.287
        cbod = None if bod7 is None else bod7 / 1.2
        expected.append((*key, month["water"], solp, no3, no2, nh3, cbod, _left(ntot, nh3, no3, no2), _left(ptot, solp)))
    rows = [tuple(r) for r in result.collect()]
    assert rows
    for got, want in zip(sorted(rows, key=_key), sorted(expected, key=_key), strict=True):
        assert got[:6] == want[:6]
        assert _numbers(got) == pytest.approx(_numbers(want), rel=1e-6, abs=1e-6)

    written = spark.read.option("header", True).csv(str(tmp_path / "inputs"))
    assert written.count() == len(rows)
    setups = {(r["subbasin"], r["setup_name"]) for r in result.select("subbasin", "setup_name").distinct().collect()}
    assert {(r[0], r[1]) for r in written.select("subbasin", "setup_name").distinct().collect()} == setups
