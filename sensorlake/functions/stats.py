"""Aggregate expressions for per-series statistics.

``series_stats`` is the statistic set every window and table job stores:
mean, minimum and maximum of the non-null values and the row count (null
values included).  With ``zero_seeded=True`` the minimum and maximum start
from 0.0 and an empty mean is 0.0, which reproduces the original streaming
aggregator, whose accumulator began at ``(0.0, 0.0, 0.0, 0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_stats(value: str = "sensor_val", zero_seeded: bool = False, count_type: str = "int") -> list[Column]:
    v = F.col(value)
    if zero_seeded:
        average = F.coalesce(F.avg(v), F.lit(0.0))
        minimum = F.least(F.min(v), F.lit(0.0))
        maximum = F.greatest(F.max(v), F.lit(0.0))
    else:
        average, minimum, maximum = F.avg(v), F.min(v), F.max(v)
    return [
        average.alias("average_val"),
        minimum.alias("min_val"),
        maximum.alias("max_val"),
        F.count(F.lit(1)).cast(count_type).alias("count"),
    ]


def partial_state(value: str = "sensor_val") -> list[Column]:
    """Mergeable partial state: sum and count of non-null values, extremes, rows."""
    v = F.col(value)
    return [
        F.sum(v).alias("val_sum"),
        F.count(v).alias("val_count"),
        F.min(v).alias("val_min"),
        F.max(v).alias("val_max"),
        F.count(F.lit(1)).alias("rows"),
    ]


def merge_state() -> list[Column]:
    """Combine partial states produced by ``partial_state``."""
    return [
        F.sum("val_sum").alias("val_sum"),
        F.sum("val_count").alias("val_count"),
        F.min("val_min").alias("val_min"),
        F.max("val_max").alias("val_max"),
        F.sum("rows").alias("rows"),
    ]


def finish_state(zero_seeded: bool = False) -> list[Column]:
    """Statistic columns from a merged partial state; the mean is sum / non-null count."""
    average = F.try_divide(F.col("val_sum"), F.when(F.col("val_count") > 0, F.col("val_count")))
    minimum, maximum = F.col("val_min"), F.col("val_max")
    if zero_seeded:
        average = F.coalesce(average, F.lit(0.0))
        minimum = F.least(minimum, F.lit(0.0))
        maximum = F.greatest(maximum, F.lit(0.0))
    return [
        average.alias("average_val"),
        minimum.alias("min_val"),
        maximum.alias("max_val"),
        F.col("rows").cast("int").alias("count"),
    ]
