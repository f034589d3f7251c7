"""Discharge records far out of line with their outlet's other records, and the exact medians behind them."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from plume.operators import discharges, upsert
from plume.operators.medians import exact_medians
from plume.plans import history
from plume.sources import tables as src

from .conftest import data_dir


def test_medians_equal_sorting_every_group(spark):
    # Made-up values: ties, one value only, even and odd counts, very large, small and negative numbers, one hot group.
    rng = random.Random(1)
    rows = [("one", 5.0), ("two", 1.0), ("two", 1e9), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0), ("ties", 7.0)]
    rows += [("hot", rng.choice([rng.random(), 1e-12, 3.0, rng.random() * 1e6])) for _ in range(5001)]
    rows += [(f"g{rng.randrange(40)}", round(rng.random() * 9 + 1, 1)) for _ in range(400)]
    rows += [("signs", v) for v in (-3e5, -2.0, -2.5, 0.0, -0.5, 1e-9, 4.0, 0.0)]
    rows += [("below", v) for v in (-1e-9, -3.0, -700.0, -2.9)]
    odd = [("one", None), (None, 1.0)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    found = exact_medians(spark.createDataFrame(rows + odd, "k string, v0 double"), ("k",), "v0").collect()
    assert {r["k"]: (r["n"], r["median"]) for r in found} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


@pytest.mark.parametrize("name,factor", [("odd", 100.0), ("sf0.01", 100.0), ("sf0.01", 3.0)])
def test_suspects_equal_comparing_each_record(spark, name, factor):
    folder = data_dir(name)
    latest = upsert.latest_rows(src.register(spark, folder))
    groups = defaultdict(list)
    for r in discharges.keep_studied(discharges.typed_register(latest)).collect():
        if r["wastewater_volume"] and r["wastewater_volume"] > 0 and r["code"] is not None:
            amount = r["wastewater_volume"] * r["avg_concentration"]
            groups[r["code"], r["pollutant_name"]].append((amount, r["period"], r["raw_name"]))
    wanted = {}
    for (code, _), members in groups.items():
        usual = statistics.median(m[0] for m in members)
        for amount, period, reported in members if len(members) >= 3 else []:
            ratio = amount / usual
            if ratio > factor * (1 + 1e-9) or ratio < (1 - 1e-9) / factor:
                wanted[code, period, reported] = (usual, ratio)
    rows = history.suspect_discharges(spark, folder, factor).collect()
    found = {(r["code"], r["period"], r["reported_name"]): (r["typical_amount"], r["ratio"]) for r in rows}
    assert len(rows) == len(found) and found.keys() == wanted.keys()
    assert factor > 3 or found
    for key, pair in found.items():
        assert pair == pytest.approx(wanted[key], rel=1e-12)
