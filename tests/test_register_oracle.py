"""Register queries against DuckDB statements of the same results, on normal and odd tables."""

from __future__ import annotations

import pytest

from plume.plans import history, register
from plume.plans import register_sql as sql

from .compare import compare_query
from .conftest import data_dir, duck

CASES = [
    ("split_coordinates", register.split_coordinates, sql.SPLIT_COORDINATES),
    ("split_period", register.split_period, sql.SPLIT_PERIOD),
    ("parse_decimal_comma", register.parse_decimal_comma, sql.PARSE_DECIMAL_COMMA),
    ("harmonize_pollutants", register.harmonize_pollutants, sql.HARMONIZE_POLLUTANTS),
    ("filter_pollutants", register.filter_pollutants, sql.FILTER_POLLUTANTS),
    ("longest_period", register.longest_period, sql.LONGEST_PERIOD),
    ("prorated_load", register.prorated_load, sql.PRORATED_LOAD),
    ("discharge_loads", register.discharge_loads, sql.DISCHARGE_LOADS),
    ("register_ingest", register.register_ingest, sql.REGISTER_INGEST),
    ("outlet_points", register.outlet_points, sql.OUTLET_POINTS),
    ("register_year_summary", history.register_year_summary, sql.REGISTER_YEAR_SUMMARY),
    ("outlet_history", history.outlet_history, sql.OUTLET_HISTORY),
    ("outlet_location_conflicts", history.outlet_location_conflicts, sql.OUTLET_LOCATION_CONFLICTS),
    ("register_upsert", history.register_upsert, sql.REGISTER_UPSERT),
    ("register_exact_duplicates", history.register_exact_duplicates, sql.REGISTER_EXACT_DUPLICATES),
    ("register_corrections", history.register_corrections, sql.REGISTER_CORRECTIONS),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, dataset, name, query, statement):
    folder = data_dir(dataset)
    compare_query(query(spark, folder), duck(folder), statement)
