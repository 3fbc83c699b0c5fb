"""Comparison of result rows as multisets, with a tolerance on floats."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Rows equal as multisets; floats equal within the tolerance."""
    got = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"{g} != {w}"
