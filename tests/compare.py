"""Order-free comparison of query results with a tolerance on doubles."""

from __future__ import annotations

import datetime
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _normal(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "__float__") and type(value).__name__ == "Decimal":
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "%.8g" % v))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, columns, tolerance_columns=()):
    """Compare two row lists as multisets; doubles within tolerance, `tolerance_columns` within 0.0011."""
    left = sorted((tuple(_normal(v) for v in r) for r in actual), key=_key)
    right = sorted((tuple(_normal(v) for v in r) for r in expected), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    loose = {columns.index(c) for c in tolerance_columns}
    for a, b in zip(left, right):
        for i, (x, y) in enumerate(zip(a, b)):
            if i in loose and x is not None and y is not None:
                assert abs(x - y) <= 0.0011, f"column {columns[i]}: {x} != {y} in {a} vs {b}"
            else:
                assert _same(x, y), f"column {columns[i]}: {x!r} != {y!r} in\n{a}\nvs\n{b}"


def compare_query(spark_df, con, sql, tolerance_columns=()):
    """Run a Spark query and its DuckDB statement and compare the results column by column."""
    columns = spark_df.columns
    actual = [tuple(r) for r in spark_df.collect()]
    expected_rel = con.sql(sql)
    expected = [tuple(r) for r in expected_rel.select(*[f'"{c}"' for c in columns]).fetchall()]
    assert_same_rows(actual, expected, columns, tolerance_columns)
