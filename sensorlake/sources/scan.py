"""Parallel time-sliced scans of the raw readings table.

A database table is read over JDBC as ``slices`` disjoint time ranges, one
task per range, instead of through one connection.  The first range is open
below (and takes rows with a NULL time) and the last is open above, so every
row is read exactly once whatever the number of slices or the bounds.  The
same slicing over a Parquet table becomes ``slices`` pushed-down range scans
unioned together, which is what the JDBC reader does with explicit
predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timebuckets import ts_lit, utc


def slice_bounds(lower: dt.datetime, upper: dt.datetime, slices: int) -> list[dt.datetime]:
    """``slices - 1`` inner boundaries splitting ``[lower, upper)`` evenly."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    step = (upper - lower) / slices
    return [lower + step * i for i in range(1, slices)]


def _sql_ts(value: dt.datetime) -> str:
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def slice_predicates(time_col: str, bounds: list[dt.datetime]) -> list[str]:
    """SQL predicates covering every row once: (-inf, b1), [b1, b2), ..., [bn, +inf)."""
    if not bounds:
        return ["1 = 1"]
    preds = [f"({time_col} < TIMESTAMP '{_sql_ts(bounds[0])}' OR {time_col} IS NULL)"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"({time_col} >= TIMESTAMP '{_sql_ts(lo)}' AND {time_col} < TIMESTAMP '{_sql_ts(hi)}')")
    preds.append(f"({time_col} >= TIMESTAMP '{_sql_ts(bounds[-1])}')")
    return preds


def jdbc_time_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    lower,
    upper,
    slices: int = 8,
    time_col: str = "time",
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a JDBC table as ``slices`` time ranges in parallel."""
    lower = utc(lower) if isinstance(lower, str) else lower
    upper = utc(upper) if isinstance(upper, str) else upper
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=slice_predicates(time_col, slice_bounds(lower, upper, slices)), properties=props)


def time_sliced(df: DataFrame, lower, upper, slices: int = 8, time_col: str = "time") -> DataFrame:
    """The same slicing over any DataFrame source: a union of pushed-down range filters."""
    lower = utc(lower) if isinstance(lower, str) else lower
    upper = utc(upper) if isinstance(upper, str) else upper
    bounds = slice_bounds(lower, upper, slices)
    t = F.col(time_col)
    if not bounds:
        return df
    parts = [df.where((t < ts_lit(bounds[0])) | t.isNull())]
    for lo, hi in zip(bounds, bounds[1:]):
        parts.append(df.where((t >= ts_lit(lo)) & (t < ts_lit(hi))))
    parts.append(df.where(t >= ts_lit(bounds[-1])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
