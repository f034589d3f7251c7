"""Queries whose results SQL does not state exactly, checked against brute force or bounds."""

from __future__ import annotations

import csv
import glob
import os
import unicodedata

import pyarrow.parquet as pq

from plume import config
from plume.plans import history, report, report_sql

from .compare import assert_same_rows
from .conftest import data_dir, duck


def test_top_outlets_by_share_matches_full_ranking(spark):
    folder = data_dir("sf0.01")
    result = report.top_outlets_by_share(spark, folder)
    expected = duck(folder).sql(report_sql.TOP_OUTLETS_BY_SHARE)
    columns = result.columns
    got = sorted(tuple(r) for r in result.select("pollutant_name", "rank", "prc").collect())
    want = sorted(tuple(r) for r in expected.select("pollutant_name", "rank", "prc").fetchall())
    assert len(got) == len(want)
    for (p1, r1, v1), (p2, r2, v2) in zip(got, want):
        assert (p1, r1) == (p2, r2) and abs(v1 - v2) <= 0.0011
    assert "rank" in columns


def test_share_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    shares = duck(folder).sql(
        "WITH " + report_sql.IMPACT_CTE + " SELECT pollutant_name, prc FROM impact WHERE prc IS NOT NULL"
    ).fetchall()
    by_pollutant: dict[str, list[float]] = {}
    for name, value in shares:
        by_pollutant.setdefault(name, []).append(value)
    rows = report.share_quantiles_approx(spark, folder).collect()
    assert {r["pollutant_name"] for r in rows} == set(by_pollutant)
    for row in rows:
        values = sorted(by_pollutant[row["pollutant_name"]])
        n = len(values)
        assert row["n"] == n
        for q, column in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = row[column]
            low = sum(1 for x in values if x < v - 0.0011)
            high = sum(1 for x in values if x <= v + 0.0011)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1, (column, v, low, high, target)


def test_distinct_outlets_within_five_percent(spark):
    folder = data_dir("sf0.1")
    exact = duck(folder).sql(
        "SELECT register_year, pollutant_name, count(DISTINCT outlet_code), count(*) FROM discharge_register GROUP BY ALL"
    ).fetchall()
    truth = {(y, p): (d, n) for y, p, d, n in exact}
    rows = history.distinct_outlets_approx(spark, folder).collect()
    assert len(rows) == len(truth)
    for r in rows:
        distinct, count = truth[(r["register_year"], r["pollutant_name"])]
        assert r["rows"] == count
        assert abs(r["outlets"] - distinct) <= 0.05 * distinct


def _fold(name: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", name).lower().split())


def test_pollutant_name_variants_match_python_folding(spark):
    for dataset in ("sf0.01", "odd"):
        folder = data_dir(dataset)
        names = pq.read_table(f"{folder}/discharge_register.parquet").column("pollutant_name").to_pylist()
        known = list(config.STUDIED_POLLUTANTS) + [a for a, *_ in config.ION_ALIASES]
        folded = {_fold(k): k for k in known}
        counts: dict[str, int] = {}
        for n in names:
            if n is not None:
                counts[n] = counts.get(n, 0) + 1
        expected = [(n, folded[_fold(n)], c) for n, c in counts.items() if n not in known and _fold(n) in folded]
        result = history.pollutant_name_variants(spark, folder)
        assert_same_rows([tuple(r) for r in result.collect()], expected, result.columns)


def test_report_export_writes_labelled_csv(spark, tmp_path):
    folder = data_dir("sf0.01")
    target = str(tmp_path / "report")
    back = report.report_export(spark, folder, out=target)
    files = glob.glob(os.path.join(target, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as handle:
        header = next(csv.reader(handle))
    assert tuple(header) == config.REPORT_LABELS
    direct = report.impact_report(spark, folder)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in direct.collect()], back.columns)
