"""Order-insensitive comparison of Spark results with expected rows."""

import math
from decimal import Decimal


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, digits=6):
    a = normalize([tuple(r) for r in actual], digits)
    e = normalize([tuple(r) for r in expected], digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"row {x} != expected {y}"
