"""A small hand-built study area run end to end, and properties of the spatial join.

All rows below are made up for the test: outlets, catchments and model output lines.
"""

from __future__ import annotations

import datetime
import re

import pytest

from plume.operators import spatial
from plume.plans import report

ROOT = "/data/lt_setups/Watersheds/"
SCENARIO = "v_dec_tbl_PAIC9"

REGISTER = [
    (1001, "Ąžuolas", "500500 6100500", "1000", "2023-01-01 - 2023-12-31", "BDS7", "12"),
    (1001, "Ąžuolas", "500500 6100500", "1000", "2023-01-01 - 2023-12-31", "Amonis (NH4)", "18"),
    (1001, "Ąžuolas", "500500 6100500", "1000", "2023-01-01 - 2023-12-31", "Nitratai (NO3)", "62"),
    (1001, "Ąžuolas", "500500 6100500", "1000", "2023-01-01 - 2023-12-31", "Nitritai (NO2)", "4,6"),
    (1001, "Ąžuolas", "500500 6100500", "1000", "2023-01-01 - 2023-12-31", "Fosfatai (PO4)", "9,5"),
    (1002, "Short period", "500200 6100200", "500,0", "2023-01-01 - 2023-03-14", "Bendrasis azotas", "41"),
    (1003, "Shared border", "501000 6100500", "1000", "2023-01-01 - 2023-12-31", "Bendrasis azotas", "8,2"),
    (1004, "In the hole", "501500 6100500", "1000", "2023-01-01 - 2023-12-31", "BDS7", "5"),
    (1005, "Zero model load", "501200 6100200", "1000", "2023-01-01 - 2023-12-31", "Bendrasis fosforas", "1"),
    (1006, 'UAB "No file", Ltd', "522500 6100500", "1000", "2023-01-01 - 2023-12-31", "BDS7", "2"),
    (1007, "Unlisted", "500500 6100500", "1000", "2022-01-01 - 2023-12-31", "Chloridai", "7"),
    (1008, "Zero", "500500 6100500", "1000", "2023-01-01 - 2023-12-31", "BDS7", "0"),
    (1009, "Below limit", "500500 6100500", "1000", "2023-01-01 - 2023-12-31", "BDS7", "<0,05"),
    (1010, "Two places", "500100 6100100", "1000", "2023-01-01 - 2023-12-31", "BDS7", "6"),
    (1010, "Two places", "500900 6100900", "1000", "2023-01-01 - 2023-12-31", "Bendrasis fosforas", "2"),
    (1011, "No volume", "500500 6100500", "", "2023-01-01 - 2023-12-31", "BDS7", "4"),
    (1850002, "Override", "400000 6000000", "1000", "2023-01-01 - 2023-12-31", "BDS7", "3"),
]

CATCHMENTS = [
    (101, "Alpha", "A1", 1, "POLYGON((500000 6100000,501000 6100000,501000 6101000,500000 6101000,500000 6100000))"),
    (
        102,
        "Alpha",
        "A1",
        2,
        "POLYGON((501000 6100000,502000 6100000,502000 6101000,501000 6101000,501000 6100000),"
        "(501400 6100400,501600 6100400,501600 6100600,501400 6100600,501400 6100400))",
    ),
    (21492, "Merkys", "Salcia", 10, "POLYGON((510000 6100000,512000 6100000,510000 6102000,510000 6100000))"),
    (
        301,
        "Beta",
        "B1",
        1,
        "MULTIPOLYGON(((520000 6100000,521000 6100000,521000 6101000,520000 6101000,520000 6100000)),"
        "((522000 6100000,523000 6100000,523000 6101000,522000 6101000,522000 6100000)))",
    ),
    (401, "Prieglius", "P1", 1, "POLYGON((530000 6100000,531000 6100000,531000 6101000,530000 6101000,530000 6100000))"),
]

SEGMENTS = [(101, "K101", "R101", None), (102, "K102", None, "L102"), (21492, "K21492", "R21492", None)]

ALPHA = [
    " demo   model output",
    " jday   yr unit name flo_out sedp_out solp_out orgn_out nh3_out no3_out no2_out cbod_out",
    "                       m^3/s      kgP      kgP      kgN     kgN     kgN     kgN       kg",
    "  365 2021    1 cha1       1       10       20      100      50     400      10  0.5E+03",
    "  365 2022    1 cha1       3       30       40      300     150     600      30     1500",
    "  365 2021    2 cha2       0        0        0       10      10      40      10      100",
    "  365 2022    2 cha2       0        0        0      NaN      30      60      30      100",
]
SALCIA = [
    " demo   model output",
    " jday   yr unit  name cbod_out flo_out sedp_out solp_out orgn_out nh3_out no3_out no2_out",
    "                            kg   m^3/s      kgP      kgP      kgN     kgN     kgN     kgN",
    "  365 2021   10 cha10      250       1        5        5       10      10      10      10",
]

# code, pollutant, load, cach_id, model load, share
EXPECTED = [
    (1001, "BDS7", 12.0, 101, 1200.0, 1.0),
    (1001, "Amonio azotas (NH4-N)", 14.0, 101, 128.7, 10.878),
    (1001, "Nitratinis azotas (NO3-N)", 14.0, 101, 500.0, 2.8),
    (1001, "Nitritinis azotas (NO2-N)", 1.4, 101, 20.0, 7.0),
    (1001, "Fosfatinis fosforas (PO4-P)", 3.1, 101, 30.0, 10.333),
    (1002, "Bendrasis azotas", 4.1, 101, 820.0, 0.5),
    (1003, "Bendrasis azotas", 8.2, 101, 820.0, 1.0),
    (1003, "Bendrasis azotas", 8.2, 102, 100.0, 8.2),
    (1005, "Bendrasis fosforas", 1.0, 102, 0.0, None),
    (1006, "BDS7", 2.0, 301, None, None),
    (1010, "BDS7", 6.0, 101, 1200.0, 0.5),
    (1010, "BDS7", 6.0, 101, 1200.0, 0.5),
    (1010, "Bendrasis fosforas", 2.0, 101, 50.0, 4.0),
    (1010, "Bendrasis fosforas", 2.0, 101, 50.0, 4.0),
    (1011, "BDS7", None, 101, 1200.0, None),
    (1850002, "BDS7", 3.0, 21492, 300.0, 1.0),
]


@pytest.fixture(scope="module")
def area(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("area")
    submitted = datetime.datetime(2024, 2, 1, 12, 0, 0)
    spark.createDataFrame(
        [(*r, 2023, submitted) for r in REGISTER],
        "outlet_code bigint, operator_name string, coordinates string, wastewater_volume string, period string, "
        "pollutant_name string, avg_concentration string, register_year int, submitted_at timestamp",
    ).write.parquet(str(folder / "discharge_register.parquet"))
    spark.createDataFrame(
        CATCHMENTS, "cach_id bigint, subbasin string, setup_name string, gridcode bigint, wkt string"
    ).write.parquet(str(folder / "catchments.parquet"))
    spark.createDataFrame(SEGMENTS, "id bigint, kadastroid string, wbriver_co string, wlake_wb string").write.parquet(
        str(folder / "river_segments.parquet")
    )
    files = [(f"{ROOT}Alpha/A1/{SCENARIO}/channel_sd_yr.txt", line) for line in ALPHA] + [
        (f"{ROOT}Merkys/Salcia/{SCENARIO}/channel_sd_yr.txt", line) for line in SALCIA
    ]
    spark.createDataFrame(files, "path string, line string").write.parquet(str(folder / "channel_files.parquet"))
    spark.createDataFrame(
        [(1850002, 21492, "Merkys", "Salcia", 10)],
        "outlet_code bigint, cach_id bigint, subbasin string, setup_name string, gridcode bigint",
    ).write.parquet(str(folder / "outlet_overrides.parquet"))
    return str(folder)


def test_report_matches_hand_computed_rows(spark, area):
    rows = report.impact_report(spark, area).select("code", "pollutant_name", "load", "cach_id", "load_kg_y", "prc")
    got = sorted((tuple(r) for r in rows.collect()), key=repr)
    want = sorted(EXPECTED, key=repr)
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=lambda r: (r[0], r[1], r[3], r[2] or 0)), sorted(want, key=lambda r: (r[0], r[1], r[3], r[2] or 0))):
        assert g[:2] == w[:2] and g[3] == w[3], (g, w)
        for a, b in ((g[2], w[2]), (g[4], w[4]), (g[5], w[5])):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)) + (0.0011 if b and b < 100 else 0)


def test_segments_and_missing_file(spark, area):
    rows = {(r["code"], r["cach_id"]): r for r in report.impact_report(spark, area).collect()}
    assert rows[(1001, 101)]["kadastroid"] == "K101" and rows[(1001, 101)]["wlake_wb"] is None
    assert rows[(1003, 102)]["wlake_wb"] == "L102"
    assert rows[(1006, 301)]["kadastroid"] is None and rows[(1006, 301)]["load_kg_y"] is None


def _points(spark):
    coordinates = [(r[0], *map(float, r[2].split())) for r in REGISTER]
    return spark.createDataFrame(sorted(set(coordinates)), "code bigint, x double, y double")


def _matches(df):
    return sorted((r["code"], r["x"], r["y"], r["cach_id"]) for r in df.collect())


@pytest.mark.parametrize("cell_size", [150.0, 700.0, 5000.0])
def test_join_does_not_depend_on_cell_size(spark, area, cell_size):
    catchments = spark.read.parquet(f"{area}/catchments.parquet")
    baseline = _matches(spatial.locate_points(_points(spark), catchments))
    assert _matches(spatial.locate_points(_points(spark), catchments, cell_size)) == baseline
    located = {(c, cid) for c, _, _, cid in baseline}
    assert (1003, 101) in located and (1003, 102) in located
    assert (1004, None) in located
    assert (1006, 301) in located


def test_wide_polygon_covers_few_cells(spark):
    # Made-up catchments: many small squares and one that is as wide as all of them together.
    squares = [(i, 0, 1000 * i, 1000) for i in range(300)] + [(300, 0, 0, 300_000)]
    shapes = [
        (i, "A", "S", i, f"POLYGON(({x} {y},{x + w} {y},{x + w} {y + w},{x} {y + w},{x} {y}))") for i, y, x, w in squares
    ]
    catchments = spark.createDataFrame(shapes, "cach_id long, subbasin string, setup_name string, gridcode long, wkt string")
    edges, polygons = spatial.stored_polygons(catchments)
    layered = polygons.withColumn("layer", spatial.grid_layer(spatial.extent(polygons)))
    copies = spatial.edge_cells(edges, layered).groupBy("cach_id").count().agg({"count": "max"}).first()[0]
    assert copies <= 40
    points = spark.createDataFrame([(1, 5_500.0, 500.0), (2, 7_000.0, 200_000.0), (3, -1.0, 0.0)], "code long, x double, y double")
    found = sorted((r["code"], -1 if r["cach_id"] is None else r["cach_id"]) for r in spatial.locate_points(points, catchments).collect())
    assert found == [(1, 5), (1, 300), (2, 300), (3, -1)]


def test_join_does_not_depend_on_ring_direction(spark, area):
    catchments = spark.read.parquet(f"{area}/catchments.parquet")

    def reverse_rings(wkt: str) -> str:
        return re.sub(r"\(([^()]+)\)", lambda m: "(" + ",".join(reversed(m.group(1).split(","))) + ")", wkt)

    reversed_rows = [(c, s, n, g, reverse_rings(w)) for c, s, n, g, w in CATCHMENTS]
    flipped = spark.createDataFrame(reversed_rows, catchments.schema)
    assert _matches(spatial.locate_points(_points(spark), flipped)) == _matches(
        spatial.locate_points(_points(spark), catchments)
    )


def test_geometry_measures(spark, area):
    geometry = spatial.catchment_geometry(spark.read.parquet(f"{area}/catchments.parquet"))
    rows = {r["cach_id"]: r for r in geometry.collect()}
    assert rows[101]["area"] == 1_000_000.0 and rows[101]["holes"] == 0 and rows[101]["vertices"] == 5
    assert rows[102]["area"] == 1_000_000.0 - 40_000.0 and rows[102]["holes"] == 1 and rows[102]["vertices"] == 10
    assert rows[301]["part_count"] == 2 and rows[301]["area"] == 2_000_000.0
    assert rows[21492]["area"] == 2_000_000.0
    assert all(r["valid"] for r in rows.values())


def test_invalid_polygons_are_flagged(spark):
    bad = spark.createDataFrame(
        [
            (1, "A", "S", 1, "POLYGON((0 0,1 0,1 1,0 0))"),
            (2, "A", "S", 2, "POLYGON((0 0,1 0,1 1,0 1))"),
            (3, "A", "S", 3, "POLYGON((0 0,1 0,1 x,0 1,0 0))"),
            (4, "A", "S", 4, "not a polygon"),
            (5, "A", "S", 5, "POLYGON((0 0,1 0,1 1,0 1,0 0))"),
        ],
        "cach_id bigint, subbasin string, setup_name string, gridcode bigint, wkt string",
    )
    rows = {r["cach_id"]: r for r in spatial.catchment_geometry(bad).collect()}
    assert [rows[i]["valid"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert rows[5]["valid"] and rows[5]["area"] == 1.0
    assert rows[2]["area"] is None
