"""Compare a Spark result with expected rows, tolerating float rounding."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(got, expected, rel: float = 1e-9, exact: bool = False):
    """Rows equal as multisets; floats within ``rel`` unless ``exact``."""
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b), (a, b)
        ok = all((x == y) if exact else _close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"row differs:\n got      {a}\n expected {b}"
