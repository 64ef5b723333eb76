"""Epoch-aligned time buckets as exact integer arithmetic on microseconds.

All jobs run with the session time zone set to UTC (see ``ensure_utc``), so
dates and hour truncation are UTC calendar values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ensure_utc(spark: SparkSession) -> None:
    """Make the session clock UTC: dates, hours and literals are read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(c: str | Column, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of width ``step_micros`` holding timestamp ``c``."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def floor_seconds(c: str | Column, seconds: int) -> Column:
    return floor_micros(c, seconds * MICROS_PER_SECOND)


def chunk_start(c: str | Column, chunk_days: int = 7) -> Column:
    """Start of the ``chunk_days``-wide chunk counted from 1970-01-01 00:00 UTC."""
    return floor_micros(c, chunk_days * MICROS_PER_DAY)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp (UTC session)."""
    return F.to_date(_col(c))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def utc(text: str) -> dt.datetime:
    """An ISO date-time text read as a UTC instant, for use in ``F.lit``."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal; text is read as UTC."""
    if isinstance(value, str):
        value = utc(value)
    return F.lit(value)
