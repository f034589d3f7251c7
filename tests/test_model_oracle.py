"""Model-side queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from plume.plans import model
from plume.plans import model_sql as sql

from .compare import compare_query
from .conftest import data_dir, duck

CASES = [
    ("model_output_rows", model.model_output_rows, sql.MODEL_OUTPUT_ROWS),
    ("tag_setup", model.tag_setup, sql.TAG_SETUP),
    ("channel_means", model.channel_means, sql.CHANNEL_MEANS),
    ("nutrient_totals", model.nutrient_totals, sql.NUTRIENT_TOTALS),
    ("unpivot_measures", model.unpivot_measures, sql.UNPIVOT_MEASURES),
    ("load_to_concentration", model.load_to_concentration, sql.LOAD_TO_CONCENTRATION),
    ("variable_to_pollutant", model.variable_to_pollutant, sql.VARIABLE_TO_POLLUTANT),
    ("distinct_setups", model.distinct_setups, sql.DISTINCT_SETUPS),
    ("model_manifest", model.model_manifest, sql.MODEL_MANIFEST),
    ("missing_model_files", model.missing_model_files, sql.MISSING_MODEL_FILES),
    ("available_model_files", model.available_model_files, sql.AVAILABLE_MODEL_FILES),
    ("model_loads", model.model_loads, sql.MODEL_LOADS),
    ("model_loads_long", model.model_loads_long, sql.MODEL_LOADS_LONG),
    ("setup_load_summary", model.setup_load_summary, sql.SETUP_LOAD_SUMMARY),
    ("scenario_comparison", model.scenario_comparison, sql.SCENARIO_COMPARISON),
    ("variant_consistency", model.variant_consistency, sql.VARIANT_CONSISTENCY),
    ("channel_yearly_loads", model.channel_yearly_loads, sql.CHANNEL_YEARLY_LOADS),
    ("model_file_quality", model.model_file_quality, sql.MODEL_FILE_QUALITY),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, dataset, name, query, statement):
    folder = data_dir(dataset)
    compare_query(query(spark, folder), duck(folder), statement)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_channel_load_trend(spark, dataset):
    folder = data_dir(dataset)
    compare_query(model.channel_load_trend(spark, folder), duck(folder), sql.CHANNEL_LOAD_TREND)
