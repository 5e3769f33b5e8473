"""Order-insensitive comparison of result frames from Spark and DuckDB.

Values are brought to one canonical text form: numbers (exact decimals,
floats, integers) by value to six decimals, dates and timestamps in ISO form
(timestamps in UTC), NULL-like values as one marker.
"""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pandas as pd

NULL = "<NULL>"


def canon(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return NULL
    if isinstance(v, float) and np.isnan(v):
        return NULL
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (decimal.Decimal, float, np.floating, int, np.integer)):
        return repr(round(float(v), 6))
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        out[col] = out[col].astype(object).map(canon)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same columns in the same order and the same multiset of rows."""
    assert list(got.columns) == list(expected.columns)
    a, b = canonical(got), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = a.ne(b).any(axis=1)
    assert not diff.any(), f"first differences:\n{a[diff].head(5)}\n{b[diff].head(5)}"
