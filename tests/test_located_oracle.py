"""Located-discharge and report queries against DuckDB statements with a brute-force spatial test."""

from __future__ import annotations

import pytest

from plume.plans import located, report
from plume.plans import located_sql, report_sql

from .compare import compare_query
from .conftest import data_dir, duck

CASES = [
    ("catchment_geometry", located.catchment_geometry, located_sql.CATCHMENT_GEOMETRY, ()),
    ("setup_area_summary", located.setup_area_summary, located_sql.SETUP_AREA_SUMMARY, ()),
    ("outlet_catchments", located.outlet_catchments, located_sql.OUTLET_CATCHMENTS, ()),
    ("apply_overrides", located.apply_overrides, located_sql.APPLY_OVERRIDES, ()),
    ("outlet_assignment", located.outlet_assignment, located_sql.OUTLET_ASSIGNMENT, ()),
    ("located_loads", located.located_loads, located_sql.LOCATED_LOADS, ()),
    ("attach_basins", located.attach_basins, located_sql.ATTACH_BASINS, ()),
    ("unlocated_outlets", located.unlocated_outlets, located_sql.UNLOCATED_OUTLETS, ()),
    ("override_suggestions", located.override_suggestions, located_sql.OVERRIDE_SUGGESTIONS, ()),
    ("border_outlets", located.border_outlets, located_sql.BORDER_OUTLETS, ()),
    ("catchment_discharge_summary", located.catchment_discharge_summary, located_sql.CATCHMENT_DISCHARGE_SUMMARY, ()),
    ("segment_lookup", located.segment_lookup, located_sql.SEGMENT_LOOKUP, ()),
    ("impact_report", report.impact_report, report_sql.IMPACT_REPORT, ("prc",)),
    ("impact_report_annual_average", report.impact_report_annual_average, report_sql.IMPACT_REPORT_ANNUAL_AVERAGE, ("prc",)),
    ("impact_report_current", report.impact_report_current, report_sql.IMPACT_REPORT_CURRENT, ("prc",)),
    ("attach_model_loads", report.attach_model_loads, report_sql.ATTACH_MODEL_LOADS, ()),
    ("impact_share", report.impact_share, report_sql.IMPACT_SHARE, ("prc",)),
    ("attach_segments", report.attach_segments, report_sql.ATTACH_SEGMENTS, ("prc",)),
    ("channel_point_source_totals", report.channel_point_source_totals, report_sql.CHANNEL_POINT_SOURCE_TOTALS, ()),
    ("share_exceedances", report.share_exceedances, report_sql.SHARE_EXCEEDANCES, ("prc",)),
    ("water_body_impact", report.water_body_impact, report_sql.WATER_BODY_IMPACT, ()),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,statement,loose", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, dataset, name, query, statement, loose):
    folder = data_dir(dataset)
    compare_query(query(spark, folder), duck(folder), statement, tolerance_columns=loose)


def test_report_is_the_same_when_no_side_is_broadcast(spark, monkeypatch):
    """Above the broadcast limits every join shuffles both sides; the result must not change."""
    from plume import config

    monkeypatch.setattr(config, "BROADCAST_MAX_ROWS", -1)
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key in settings:
            spark.conf.set(key, "-1")
        folder = data_dir("odd")
        result = report.impact_report(spark, folder)
        plan = result._jdf.queryExecution().executedPlan().toString()
        # Only the per-year longest periods, one row per register year, stay broadcast.
        joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
        assert all("register_year" in line for line in joins), joins
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        compare_query(result, duck(folder), report_sql.IMPACT_REPORT, ("prc",))
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
