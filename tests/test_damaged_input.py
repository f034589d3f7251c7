"""Hand-written rows for inputs that are easy to get wrong; all of them are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plume import config
from plume.functions import parsing
from plume.operators import discharges, model_output
from plume.plans import model
from plume.sources import report_csv, tables
from plume.streaming import model_incremental

from .conftest import data_dir

HEADER = ["jday", "yr", "unit", *config.CHANNEL_MEASURES]


def test_numbers_do_not_end_with_a_line_break(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1,5",), ("1,5\n",)], "t string")
    assert [r[0] for r in rows.select(parsing.decimal_comma_number(F.col("t"))).collect()] == [12.0, None, 1.5, None]


def test_every_rejection_reason(spark):
    good = dict(outlet_code=1, operator_name="a", coordinates="1 2", wastewater_volume="1", period="2023-01-01 - 2023-12-31",
                pollutant_name="BDS7", avg_concentration="2,5", register_year=2023)
    changes = [{}, {"coordinates": "1"}, {"period": "2023"}, {"avg_concentration": "0"}, {"pollutant_name": "Varis"}, {"pollutant_name": None}]
    rows = spark.createDataFrame([good | change for change in changes], ", ".join(
        f"{k} {'long' if k == 'outlet_code' else 'int' if k == 'register_year' else 'string'}" for k in good))
    reasons = [r["reason"] for r in discharges.rejection_reason(discharges.typed_register(rows)).collect()]
    assert reasons == [None, "bad_coordinates", "bad_period", "bad_concentration", "unlisted_pollutant", "unlisted_pollutant"]


def test_headers_that_agree_on_what_is_read_keep_their_file(spark):
    data = " ".join(["1", "2020", "7", *["1.5"] * len(config.CHANNEL_MEASURES)])
    lines = [
        ("same", " ".join(HEADER)), ("same", " ".join(["day", *HEADER[1:]])), ("same", data),
        ("differ", " ".join(HEADER)), ("differ", " ".join(reversed(HEADER))), ("differ", data),
        ("undated", " ".join(h for h in HEADER if h != "yr")), ("undated", data.replace("2020 ", "")),
        ("bare", data),
    ]
    table = spark.createDataFrame(lines, "path string, line string")
    rows = model_output.channel_rows(model_output.classified_lines(table)).collect()
    assert [(r["path"], r["unit"], r["yr"]) for r in rows] == [("same", 7, 2020)]
    problems = {r["path"]: r["problem"] for r in model_output.files_without_header(table).collect()}
    assert problems == {"differ": "conflicting_headers", "undated": "no_year_column", "bare": "no_header"}


def test_path_filter_comes_before_any_shuffle(spark):
    lines = tables.channel_lines(spark, data_dir("sf0.001"), "v_dec_tbl_PAIC9", "yr")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "EndsWith(path" in plan.replace("StringEndsWith", "EndsWith") and plan.rindex("Exchange") < plan.index("Filter")


def test_names_with_line_breaks_survive_the_export(spark, tmp_path):
    names = ['a\nb, "c"; d', " plain ", "x,\r\ny"]
    types = {"code": "long", "load": "double", "cach_id": "long", "gridcode": "long", "load_kg_y": "double", "prc": "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in config.REPORT_COLUMNS)
    rows = [tuple(name if c == "name" else 1.0 if types.get(c) == "double" else 1 if c in types else "t" for c in config.REPORT_COLUMNS) for name in names]
    report_csv.write_report_csv(spark.createDataFrame(rows, schema), str(tmp_path / "report"))
    back = report_csv.read_report_csv(spark, str(tmp_path / "report")).collect()
    assert sorted(r["name"] for r in back) == sorted(names)


def test_lines_of_a_file_may_arrive_in_any_order(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/channel_files.parquet").select("path", "line").toPandas()
    order = list(range(len(lines)))
    random.Random(1).shuffle(order)
    source = tmp_path / "arrivals"
    source.mkdir()
    for number, part in enumerate((order[: len(order) // 2], order[len(order) // 2 :])):
        lines.iloc[part].to_parquet(source / f"{number}.parquet")
        found = model_incremental.model_output_incremental(spark, folder, source=str(source))
    key = lambda r: tuple(r[c] for c in ("subbasin", "setup_name", "gridcode", "pollutant_name"))
    expected = {key(r): r["load_kg_y"] for r in model.model_loads(spark, folder).collect()}
    loads = {key(r): r["load_kg_y"] for r in found.collect()}
    assert loads.keys() == expected.keys()
    assert all(loads[k] == pytest.approx(expected[k]) for k in expected)
