"""Checks of the register behind the report: coverage, lost rows and changes after publication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plume.plans import located, register, revisions, revisions_sql
from plume.sources import tables as src
from plume.sources.register_csv import read_register_folder

from .compare import compare_query
from .conftest import data_dir, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_coverage_matches_counting_every_day(spark, dataset):
    folder = data_dir(dataset)
    compare_query(revisions.period_coverage(spark, folder), duck(folder), revisions_sql.PERIOD_COVERAGE)


def test_every_register_row_has_one_outcome(spark):
    folder = data_dir("odd")
    rows = revisions.register_accounting(spark, folder).collect()
    totals = src.register(spark, folder).groupBy("register_year").count().collect()
    assert {r["register_year"]: r["count"] for r in totals} == {
        year: sum(r["rows"] for r in rows if r["register_year"] == year) for year in {r["register_year"] for r in rows}
    }
    of_2023 = {r["outcome"]: r["rows"] for r in rows if r["register_year"] == 2023}
    assert of_2023["no_location"] == register.discharge_rejects(spark, folder).count()
    kept = sum(n for outcome, n in of_2023.items() if outcome not in ("unlisted_pollutant", "not_positive"))
    assert kept == register.filter_pollutants(spark, folder).count()
    outside = register.discharge_loads(spark, folder).join(located.outlet_assignment(spark, folder), "code", "left_anti")
    assert of_2023["outside_catchments"] == outside.count()


def test_revisions_before_and_after_all_submissions(spark):
    folder = data_dir("sf0.01")
    assert revisions.report_revisions(spark, folder, cutoff="2999-01-01 00:00:00").isEmpty()
    added = revisions.report_revisions(spark, folder, cutoff="1900-01-01 00:00:00")
    assert [tuple(r) for r in added.select("status", F.col("old_load").isNull()).distinct().collect()] == [("added", True)]


def test_register_csv_columns_are_found_by_header(spark, tmp_path):
    from plume import config

    headers = [header for header, _ in config.REGISTER_CSV_HEADERS]
    # Made-up register rows.
    first = ["1", '" ""A"";\nB "', "1 2", "1,5", "", "BDS7", "NA"]
    (tmp_path / "2022.csv").write_text(";".join(headers) + "\n" + ";".join(first) + "\n", encoding="utf-8")
    second = ["x", "3", "C", "", "2,0", "p", "BDS7", "4"]
    (tmp_path / "2023.csv").write_text(
        ";".join([*headers[::-1], "more"]) + "\n" + ";".join([*second[1:][::-1], second[0]]) + "\n", encoding="utf-8"
    )
    rows = {r["register_year"]: tuple(r)[:-1] for r in read_register_folder(spark, str(tmp_path)).collect()}
    assert rows == {2022: (1, ' "A";\nB ', "1 2", "1,5", "", "BDS7", None), 2023: (3, "C", "", "2,0", "p", "BDS7", "4")}

    (tmp_path / "2024.csv").write_text(";".join(headers[1:]) + "\n", encoding="utf-8")
    with pytest.raises(ValueError, match="2024.csv lacks the column Išleistuvo kodas"):
        read_register_folder(spark, str(tmp_path))
