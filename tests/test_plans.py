"""Physical plans of the main queries: built-in expressions, no pairwise joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from plume.plans import located, model, register, report

from .conftest import data_dir

QUERIES = {
    "discharge_loads": register.discharge_loads,
    "located_loads": located.located_loads,
    "outlet_catchments": located.outlet_catchments,
    "catchment_geometry": located.catchment_geometry,
    "model_loads": model.model_loads,
    "model_output_rows": model.model_output_rows,
    "impact_report": report.impact_report,
}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_python_rows_pairwise_joins_or_single_partition(spark, capsys, name):
    plan = _plan(QUERIES[name](spark, data_dir("sf0.001")), capsys)
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in plan, (name, operator)
    assert "SinglePartition" not in plan, name


def test_register_year_filter_reaches_the_scan(spark, capsys):
    plan = _plan(register.discharge_loads(spark, data_dir("sf0.001")), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and all("EqualTo(register_year,2023)" in p for p in pushed)


def test_model_scan_reads_only_path_and_line(spark, capsys):
    plan = _plan(model.model_output_rows(spark, data_dir("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all(s == "struct<path:string,line:string>" for s in schemas)
