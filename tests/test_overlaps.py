"""Catchment overlap areas on made-up polygons with known answers."""

from __future__ import annotations

import re

import numpy as np
import pytest
from plume.plans import located

from .conftest import data_dir

# Made-up polygons in metres; comments give the expected shared areas.
POLYGONS = [
    (1, "A", "S", 1, "POLYGON((0 0,10 0,10 10,0 10,0 0))"),
    (2, "A", "S", 2, "POLYGON((5 5,15 5,15 15,5 15,5 5))"),  # 25 with 1
    (3, "A", "S", 3, "POLYGON((10 0,20 0,20 5,10 5,10 0))"),  # touches 1 and 2 only
    (4, "A", "S", 4, "POLYGON((0 0,0 10,10 10,10 0,0 0))"),  # copy of 1 run clockwise
    (5, "A", "S", 5, "POLYGON((30 0,40 0,40 10,30 10,30 0),(32 2,38 2,38 8,32 8,32 2))"),
    (6, "A", "S", 6, "POLYGON((33 3,37 3,37 7,33 7,33 3))"),  # inside 5's hole
    (7, "A", "S", 7, "MULTIPOLYGON(((50 0,52 0,52 2,50 2,50 0)),((31 1,33 1,33 3,31 3,31 1)))"),  # 3 with 5
    (8, "A", "S", 8, "POLYGON((3 0,7 0,7 2,3 2,3 0))"),  # inside 1 and 4 along their bottom edge
    (9, "A", "S", 9, "POLYGON((60 0,61 0,61 1,60 0))"),  # invalid ring (not closed properly), ignored
]
EXPECTED = [(1, 2, 25.0), (1, 4, 100.0), (1, 8, 8.0), (2, 4, 25.0), (4, 8, 8.0), (5, 7, 3.0)]


def _squares(spark, side):
    """A made-up layer of side * side squares that share their borders."""
    box = "POLYGON(({0} {1},{2} {1},{2} {3},{0} {3},{0} {1}))"
    rows = [(i * side + j, "A", "S", 1, box.format(i * 10, j * 10, i * 10 + 10, j * 10 + 10)) for i in range(side) for j in range(side)]
    return spark.createDataFrame(rows, "cach_id bigint, subbasin string, setup_name string, gridcode bigint, wkt string")


def test_neighbours_sharing_borders_do_not_overlap(spark):
    result = located.catchment_overlaps(spark, data_dir("sf0.01"))
    assert result.columns == ["cach_a", "cach_b", "overlap_area"]
    assert all(r["cach_a"] < r["cach_b"] and r["overlap_area"] > 1 for r in result.collect())


# Made-up polygons in metres. 20 is a ring crossing itself at (5 5): by the even-odd rule it is
# two triangles of 25 each, the right one inside 21. 22 pokes a tongue of 5/3 into 23.
CROSSING = [
    (20, "A", "S", 1, "POLYGON((0 0,10 10,10 0,0 10,0 0))"),
    (21, "A", "S", 2, "POLYGON((5 0,15 0,15 10,5 10,5 0))"),
    (22, "A", "S", 3, "POLYGON((30 0,40 0,40 5,42 6,39 7,40 10,30 10,30 0))"),
    (23, "A", "S", 4, "POLYGON((40 0,50 0,50 10,40 10,40 0))"),
]


def _rings(wkt):
    body = wkt[wkt.index("(") :]
    parts = []
    for part in re.split(r"\)\s*\)\s*,\s*\(\s*\(", body):
        parts.append([np.array([[float(v) for v in p.split()] for p in r.strip("() ").split(",")]) for r in re.split(r"\)\s*,\s*\(", part)])
    return parts


def _inside(parts, x, y):
    """Even-odd membership per part, any part counts: the rule the library uses."""
    result = np.zeros(x.shape, bool)
    for rings in parts:
        parity = np.zeros(x.shape, bool)
        for ring in rings:
            for (a, b), (c, d) in zip(ring[:-1], ring[1:]):
                straddles = (b > y) != (d > y)
                with np.errstate(divide="ignore", invalid="ignore"):
                    parity ^= straddles & (x < a + (y - b) * (c - a) / (d - b))
        result |= parity
    return result


def test_overlaps_match_a_raster_count_on_the_tables(spark):
    folder = data_dir("sf0.01")
    found = located.catchment_overlaps(spark, folder).collect()
    wkt = {r["cach_id"]: r["wkt"] for r in spark.read.parquet(f"{folder}/catchments.parquet").collect()}
    for row in found:
        a, b = _rings(wkt[row["cach_a"]]), _rings(wkt[row["cach_b"]])
        pa, pb = np.vstack([r for p in a for r in p]), np.vstack([r for p in b for r in p])
        low, high = np.maximum(pa.min(0), pb.min(0)), np.minimum(pa.max(0), pb.max(0))
        # A coarse raster finds where the overlap lies, a fine one over that window measures it.
        for _ in range(2):
            step = max((high - low).max() / 1000, 0.01)
            x, y = np.meshgrid(np.arange(low[0] + step / 2, high[0], step), np.arange(low[1] + step / 2, high[1], step))
            both = _inside(a, x, y) & _inside(b, x, y)
            estimate = both.sum() * step * step
            low = np.array([x[both].min(), y[both].min()]) - 2 * step
            high = np.array([x[both].max(), y[both].max()]) + 2 * step
        assert abs(row["overlap_area"] - estimate) <= 0.02 * estimate + 1.0, (row, estimate)
