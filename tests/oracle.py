"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sensor_messages", "sensor_readings", "lake_readings", "sensor_aggregates", "aggregate_updates"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    return normalise(duck(tables_dir).execute(sql).fetchdf())


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            s = s.astype("datetime64[us]")
            out[c] = pd.Series([None if pd.isna(x) else pd.Timestamp(x) for x in s], dtype=object)
        else:
            out[c] = pd.Series([_norm_value(x) for x in s.tolist()], dtype=object)
    return out


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    cols = df.columns
    out = pd.DataFrame(index=range(len(rows)))
    for i, c in enumerate(cols):
        vals = []
        for x in (r[i] for r in rows):
            vals.append(_norm_value(x))
        out[c] = pd.Series(vals, dtype=object)
    return out


def _sort_key(row, float_cols):
    key = []
    for i, v in enumerate(row):
        if v is None:
            key.append((0, ""))
        elif i in float_cols:
            key.append((1, round(float(v), 6)))
        else:
            key.append((1, repr(v) if isinstance(v, (tuple, bytes)) else v))
    return key


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Multiset equality of two frames; doubles compare with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    float_cols = {
        i
        for i, c in enumerate(actual.columns)
        if any(isinstance(v, float) for v in actual[c]) or any(isinstance(v, float) for v in expected[c])
    }
    a_rows = sorted((tuple(r) for r in actual.itertuples(index=False)), key=lambda r: _sort_key(r, float_cols))
    e_rows = sorted((tuple(r) for r in expected.itertuples(index=False)), key=lambda r: _sort_key(r, float_cols))
    for ra, re_ in zip(a_rows, e_rows):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if i in float_cols and x is not None and y is not None:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (actual.columns[i], ra, re_)


def assert_matches_sql(df, tables_dir: str, sql: str, **tol):
    assert_same_rows(spark_frame(df), run_sql(tables_dir, sql), **tol)
