"""Order-free comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], (list, np.ndarray)):
            value = dict(zip(value["key"], value["value"]))
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    if pd.isna(value) if not isinstance(value, (str, bytes)) else False:
        return None
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in frame[columns].itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), f"{label}: columns {list(actual.columns)} != {columns}"
    got = sorted(rows_of(actual, columns), key=_sort_key)
    want = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{label}: row differs\n got  {g}\n want {w}"
