"""Approximate distinct counts and quantiles with mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) both combine partial sketches map-side, so a
series or minute holding a large share of the rows is summarised in every
task before the shuffle instead of being gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timebuckets import floor_seconds, utc_date

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def value_quantiles(readings: DataFrame, keys: list[str], quantiles=(0.5, 0.95, 0.99), names=("p50", "p95", "p99")) -> DataFrame:
    v = F.col("sensor_val")
    sketch = F.percentile_approx(v, list(quantiles), QUANTILE_ACCURACY)
    out = readings.groupBy(*keys).agg(F.count(v).alias("n"), sketch.alias("_q")).where(F.col("n") > 0)
    return out.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def active_devices_per_minute(readings: DataFrame) -> DataFrame:
    return readings.groupBy(floor_seconds("time", 60).alias("minute")).agg(
        F.approx_count_distinct("device_id", DISTINCT_RSD).alias("devices"),
        F.count(F.lit(1)).alias("readings"),
    )


def distinct_series_per_day(decoded: DataFrame) -> DataFrame:
    """Per UTC date of event time: approximate distinct (device_id, sensor_type) and exact records."""
    rows = decoded.where(F.col("device_id").isNotNull() & F.col("sensor_type").isNotNull() & F.col("time").isNotNull())
    return rows.groupBy(utc_date("time").alias("date")).agg(
        F.approx_count_distinct(F.struct("device_id", "sensor_type"), DISTINCT_RSD).alias("series"),
        F.count(F.lit(1)).alias("records"),
    )


def sliding_percentile(readings: DataFrame, quantile: float = 0.95, length_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    """Approximate ``quantile`` of each (device_id, sensor_type) in every sliding window."""
    windows = readings.select(
        F.window("time", f"{length_seconds} seconds", f"{slide_seconds} seconds").start.alias("window_start"),
        "device_id",
        "sensor_type",
        "sensor_val",
    )
    v = F.col("sensor_val")
    out = windows.groupBy("window_start", "device_id", "sensor_type").agg(
        F.count(v).alias("n"), F.percentile_approx(v, quantile, QUANTILE_ACCURACY).alias("p95")
    )
    return out.where(F.col("n") > 0)
