"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row, key_idx):
    out = []
    for i in key_idx:
        v = _norm(row[i])
        out.append((1, "") if v is None else (0, str(v) if isinstance(v, (str, dt.date)) else v))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, want, key: list[int], rel=1e-9, abs_=1e-9) -> None:
    """``got`` and ``want`` are lists of tuples; rows are matched after sorting by ``key``."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: _sort_key(r, key))
    w = sorted(want, key=lambda r: _sort_key(r, key))
    for rg, rw in zip(g, w):
        assert len(rg) == len(rw)
        for a, b in zip(rg, rw):
            assert same_value(a, b, rel, abs_), f"{rg} != {rw}"
