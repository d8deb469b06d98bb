"""Compare a job's result with its DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from feedlens.plans import reference_sql

TABLES = ("feed_actions", "message_actions", "ab_tests")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            out[c] = s.map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
    return out


def _cell_key(v) -> str:
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return "~null"
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return str(int(v))
    if isinstance(v, float):
        return f"{v:.6g}"
    return str(v)


def _sort_key(df: pd.DataFrame) -> pd.Series:
    parts = [df[c].astype(object).map(_cell_key) for c in df.columns]
    key = parts[0]
    for p in parts[1:]:
        key = key + "\x1f" + p
    return key


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = _normalise(actual)
    e = _normalise(expected)
    cols = list(a.columns)
    a = a.assign(_k=_sort_key(a)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    e = e.assign(_k=_sort_key(e)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            xn = x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA
            yn = y is None or (isinstance(y, float) and math.isnan(y)) or y is pd.NA
            if xn or yn:
                assert xn and yn, (c, i, x, y)
            elif isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)


def assert_matches_sql(df, folder: str, name: str, **tol) -> None:
    """The Spark result equals the DuckDB statement ``name`` (as a multiset of rows)."""
    actual = df.toPandas()
    expected = duckdb_result(folder, reference_sql(name))
    expected = expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected
    assert_frames_match(actual, expected, **tol)
