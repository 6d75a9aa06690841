"""Comparing Spark results with expected rows, numbers within a tolerance."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(_norm(x))) for x in row)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual, expected, key_cols=None, rel=1e-9):
    """Rows (sequences) equal as bags, numbers within ``rel``.

    Rows are paired after sorting on ``key_cols`` (indexes) or on all
    columns, with floats rounded for the sort only.
    """
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def sort_key(row):
        cols = row if key_cols is None else [row[i] for i in key_cols]
        return _key(cols)

    for a, e in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        assert close(a, e, rel), f"row {a} != expected {e}"
