"""Comparing a Spark result with an expected table, as multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (2, f"{float(v):.9e}")
    if isinstance(v, float):
        return (2, f"{v + 0.0:.9e}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return (3, pd.Timestamp(v).isoformat())
    return (4, str(v))


def _plain(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if hasattr(x, "item") and not isinstance(x, (pd.Timestamp, dt.datetime)):
        x = x.item()
    if isinstance(x, float) and math.isnan(x):
        return None
    return x


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_plain(x) for x in rec))
    return sorted(out, key=lambda r: tuple(_norm(x) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (pd.Timestamp, dt.datetime)) or isinstance(b, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    ra, rb = _rows(actual), _rows(expected)
    for x, y in zip(ra, rb):
        assert all(_close(a, b, rel) for a, b in zip(x, y)), (x, y)
