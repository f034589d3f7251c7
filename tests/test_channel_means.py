"""Means of model output: the same to the last bit in any order of lines."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from plume.operators import channels


def test_means_do_not_depend_on_the_order_of_rows(spark):
    chance = random.Random(5)
    values = [chance.uniform(-1, 1) * 10 ** chance.randint(-6, 8) for _ in range(3000)] + [0.0, None]
    means = set()
    for parts in (1, 3, 8):
        chance.shuffle(values)
        rows = spark.createDataFrame([(1, v) for v in values], "unit long, m double").repartition(parts)
        (row,) = channels.channel_means(rows, ["unit"], ["m"]).collect()
        means.add(row["m"])
        assert row["years"] == 3002
    (mean,) = means
    exact = sum(Fraction(v) for v in values if v is not None) / 3001
    assert mean == pytest.approx(float(exact), rel=1e-12)


def test_means_of_very_small_very_large_and_missing_values(spark):
    rows = [(1, 2e-12), (1, 4e-12), (2, 3e30), (2, 1.0), (3, None), (4, 0.0)]
    means = channels.channel_means(spark.createDataFrame(rows, "unit long, m double"), ["unit"], ["m"])
    found = {r["unit"]: r["m"] for r in means.collect()}
    assert found == {1: pytest.approx(3e-12), 2: pytest.approx(1.5e30), 3: None, 4: 0.0}
