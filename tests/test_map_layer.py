"""The map layer of catchments: its rows, and files that a map tool can read."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import pytest

from plume.plans import located, report
from plume.sources import map_layer

from .conftest import data_dir


def _collections(folder):
    return [json.loads(p.read_text(encoding="utf-8")) for p in Path(folder).glob("part-*")]


@pytest.mark.parametrize("per_file", [2, 100])
def test_layer_files_parse_and_name_their_coordinate_system(spark, tmp_path, per_file):
    # Made-up polygons, with numbers that are written in ways JSON does not allow.
    rows = [
        (1, 'Ąžuolas "A"', "POLYGON((0 0, +4. 0, 4 4e0, 0 4, 0 0),(1 1,2 1,2 2,.5 2,1 1))"),
        (2, None, "MULTIPOLYGON(((0 0,1 0,1 1,0 0)), ((5 5,6 5,6 6,5 5)))"),
        (3, "c", "polygon ((500000.25 6100000,500001 6100000,500001 6100001,500000.25 6100000))"),
    ]
    polygons = spark.createDataFrame(rows, "cach_id long, name string, wkt string")
    map_layer.write_map_layer(polygons, f"{tmp_path}/layer", "areas", per_file=per_file)
    files = _collections(f"{tmp_path}/layer")
    assert all(f["type"] == "FeatureCollection" and f["crs"]["properties"]["name"].endswith("EPSG::3346") for f in files)
    features = {x["properties"]["cach_id"]: x for f in files for x in f["features"]}
    assert {i: x["properties"]["name"] for i, x in features.items()} == {1: 'Ąžuolas "A"', 2: None, 3: "c"}
    shapes = {i: x["geometry"]["coordinates"] for i, x in features.items()}
    assert shapes[1] == [[[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [0.5, 2], [1, 1]]]]
    assert shapes[2] == [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]
    assert shapes[3][0][0][0] == [500000.25, 6100000]


def test_empty_layer_is_an_empty_collection(spark, tmp_path):
    map_layer.write_map_layer(spark.createDataFrame([], "cach_id long, wkt string"), f"{tmp_path}/layer", "none")
    assert [f["features"] for f in _collections(f"{tmp_path}/layer")] == [[]]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_every_catchment_shows_its_channels_largest_share(spark, tmp_path, name):
    folder = data_dir(name)
    rows = report.channel_impact_map(spark, folder, out=f"{tmp_path}/layer").collect()
    outlets, shares = defaultdict(set), defaultdict(list)
    for r in located.located_loads(spark, folder).collect():
        outlets[r["subbasin"], r["setup_name"], r["gridcode"]].add(r["code"])
    for r in report.channel_point_source_totals(spark, folder).collect():
        if r["share"] is not None:
            shares[r["subbasin"], r["setup_name"], r["gridcode"]].append((r["share"], r["pollutant_name"]))
    texts = {r["cach_id"]: r["wkt"] for r in spark.read.parquet(f"{folder}/catchments.parquet").collect()}
    assert {r["cach_id"]: r["wkt"] for r in rows} == texts and len(rows) == len(texts)
    for r in rows:
        channel = r["subbasin"], r["setup_name"], r["gridcode"]
        assert r["outlets"] == len(outlets[channel])
        if shares[channel]:
            top = max(shares[channel])[0]
            assert r["top_share"] == pytest.approx(top)
            assert r["top_pollutant"] == min(n for s, n in shares[channel] if s >= top * (1 - 1e-9))
        else:
            assert r["top_share"] is None and r["top_pollutant"] is None
    drawn = {x["properties"]["cach_id"] for f in _collections(f"{tmp_path}/layer") for x in f["features"]}
    invalid = {r["cach_id"] for r in located.invalid_catchments(spark, folder).collect()}
    assert drawn == set(texts) - invalid
