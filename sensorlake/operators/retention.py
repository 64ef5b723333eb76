"""Time chunks and retention, as a time-series store lays out and expires data.

Chunks are ``[k x chunk, (k+1) x chunk)`` counted from 1970-01-01 00:00 UTC
(7 days by default).  Chunk-mode retention keeps every row of a chunk whose
end lies after ``as_of - interval``, so rows somewhat older than the cutoff
survive until their whole chunk expires; exact mode keeps rows at or after
the cutoff.  ``as_of`` is always a parameter, never the wall clock, so a
rerun gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timebuckets import MICROS_PER_DAY, chunk_start, ts_lit, utc


def retention_cutoff(as_of, interval_days: int = 90) -> dt.datetime:
    as_of = utc(as_of) if isinstance(as_of, str) else as_of
    return as_of - dt.timedelta(days=interval_days)


def chunk_end(time_col: str, chunk_days: int = 7) -> F.Column:
    return F.timestamp_micros(F.unix_micros(chunk_start(time_col, chunk_days)) + F.lit(chunk_days * MICROS_PER_DAY))


def with_chunk(df: DataFrame, time_col: str = "time", chunk_days: int = 7, name: str = "chunk_start") -> DataFrame:
    return df.withColumn(name, chunk_start(time_col, chunk_days))


def retain_chunks(df: DataFrame, as_of, interval_days: int = 90, time_col: str = "time", chunk_days: int = 7) -> DataFrame:
    """Rows of every chunk that ends after the cutoff (whole chunks expire)."""
    cutoff = ts_lit(retention_cutoff(as_of, interval_days))
    return df.where(chunk_end(time_col, chunk_days) > cutoff)


def retain_exact(df: DataFrame, as_of, interval_days: int = 90, time_col: str = "time") -> DataFrame:
    """Rows at or after ``as_of - interval``."""
    return df.where(F.col(time_col) >= ts_lit(retention_cutoff(as_of, interval_days)))


def expired_chunk_starts(as_of, interval_days: int = 90, chunk_days: int = 7) -> dt.datetime:
    """Chunks starting before the returned instant have ended at or before the cutoff."""
    cutoff = retention_cutoff(as_of, interval_days)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    width = dt.timedelta(days=chunk_days)
    # The first chunk that still reaches past the cutoff.
    k = (cutoff - epoch) // width
    first_kept = epoch + k * width
    if first_kept + width <= cutoff:
        first_kept += width
    return first_kept
