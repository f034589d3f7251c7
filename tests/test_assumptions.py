"""Other readings of the report's rules, against a whole report made under each rule."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from plume.config import StudyRules
from plume.plans import assumptions, report

from .conftest import data_dir

RULES = {
    "reference": StudyRules(),
    "undivided": StudyRules(load_divisor=1.0),
    "unprorated": StudyRules(proration="none"),
    "calendar": StudyRules(proration="calendar_year"),
    "ammonium": StudyRules(nh4_factor=1.0),
    "one_place": StudyRules(match="code_and_location"),
}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_readings_equal_reports_under_their_rules(spark, name):
    folder = data_dir(name)
    found = {(r["reading"], r["pollutant_name"]): tuple(r)[2:] for r in assumptions.report_assumptions(spark, folder).collect()}
    expected = {}
    for reading, rules in RULES.items():
        rows = defaultdict(list)
        # Segments can repeat records, so the report is taken before they are attached.
        matched = report._matched(spark, folder, 2023, "v_dec_tbl_PAIC9", "yr", rules=rules)
        for r in matched.select("pollutant_name", "load", "load_kg_y").collect():
            rows[r["pollutant_name"]].append((r["load"], r["load_kg_y"]))
        for pollutant, pairs in rows.items():
            loads = [load for load, _ in pairs if load is not None]
            shares = [100 * load / river for load, river in pairs if load is not None and river]
            expected[reading, pollutant] = (
                len(pairs),
                sum(loads) if loads else None,
                len(shares),
                statistics.median(shares) if shares else None,
                sum(share > 100 * (1 + 1e-9) for share in shares),
            )
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9), key
