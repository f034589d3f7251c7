"""Concentrations in each channel's driest year, against plain Python over the parsed model rows."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from plume import config
from plume.plans import model, report

from .conftest import data_dir


def _concentration(load, flow):
    return None if load is None or not flow else load * 1e6 / (flow * 365 * 24 * 3600 * 1000)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_driest_years_equal_comparing_all_years(spark, name):
    folder = data_dir(name)
    flows = defaultdict(lambda: defaultdict(list))
    parsed = model.model_output_rows(spark, folder).filter(f"scenario = '{config.DEFAULT_SCENARIO}' and variant = '{config.DEFAULT_VARIANT}'")
    for r in parsed.collect():
        if r["flo_out"] is not None:
            flows[r["subbasin"], r["setup_name"], r["unit"]][r["yr"]].append(r["flo_out"])
    river = {tuple(r[:5]): r["load_kg_y"] for r in model.channel_yearly_loads(spark, folder).collect()}
    totals = report.channel_point_source_totals(spark, folder).collect()
    rows = {(*r[:3], r["pollutant_name"]): r for r in report.low_flow_impact(spark, folder).collect()}
    assert len(rows) == len(totals) and any(r["source_mg_l"] for r in rows.values())
    for total in totals:
        channel = total["subbasin"], total["setup_name"], total["gridcode"]
        row = rows[(*channel, total["pollutant_name"])]
        means = {year: statistics.fmean(values) for year, values in flows[channel].items()}
        if not means:
            assert tuple(row[5:]) == (None,) * 4
            continue
        lowest = min(means.values())
        year = min(y for y, flow in means.items() if flow <= lowest + abs(lowest) * 1e-9)
        assert row["dry_year"] == year and row["dry_flow"] == pytest.approx(means[year])
        assert row["source_mg_l"] == pytest.approx(_concentration(total["point_load"], means[year]))
        assert row["river_mg_l"] == pytest.approx(_concentration(river[(*channel, year, total["pollutant_name"])], means[year]))
