"""Gaps between consecutive readings of a series, without gathering a series in one task.

The time before each distinct reading time of a series comes from day slices
(``with_running_max``), so one busy series is spread over many tasks.  The typical
interval is the series' median gap from a quantile sketch, which combines map-side,
and gaps longer than ``factor`` times it are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timebuckets import MICROS_PER_DAY, MICROS_PER_HOUR, floor_micros, seconds_between
from sensorlake.operators.runs import with_running_max
from sensorlake.operators.sketches import QUANTILE_ACCURACY
from sensorlake.schemas import READING_COLUMNS

SERIES_KEY = ["device_id", "sensor_type"]


def consecutive_gaps(readings: DataFrame, slice_micros: int = MICROS_PER_DAY) -> DataFrame:
    """One row per pair of consecutive distinct times of a series: start, end, seconds."""
    times = readings.select(*SERIES_KEY, "time").where(F.col("time").isNotNull()).distinct()
    paired = with_running_max(times, SERIES_KEY, ["time"], "gap_start", F.col("time"), before=True, slice_micros=slice_micros)
    return paired.where("gap_start IS NOT NULL").select(
        *SERIES_KEY, "gap_start", F.col("time").alias("gap_end"), seconds_between("time", "gap_start").alias("gap_seconds")
    )


def long_gaps(readings: DataFrame, factor: float = 5.0) -> DataFrame:
    """Gaps longer than ``factor`` times the series' median gap."""
    gaps = consecutive_gaps(readings)
    medians = gaps.groupBy(*SERIES_KEY).agg(
        F.percentile_approx("gap_seconds", 0.5, QUANTILE_ACCURACY).alias("median_interval_s")
    )
    return (
        gaps.join(medians, SERIES_KEY)
        .where(F.col("gap_seconds") > F.lit(factor) * F.col("median_interval_s"))
        .select(*SERIES_KEY, "gap_start", "gap_end", "gap_seconds", "median_interval_s")
    )


def hourly_gapfilled(readings: DataFrame) -> DataFrame:
    """One row per series and hour from its first to its last hour with a value.

    Spellings of a sensor that differ in case or surrounding white space are one series.  An
    hour without values repeats the mean of the last one that has any.  The rows of a gap are
    made from its two ends, so no calendar is joined and only hourly means are shuffled.
    """
    values = readings.select(*READING_COLUMNS).where("sensor_val IS NOT NULL").distinct()
    series = ["device_id", F.lower(F.btrim("sensor_type", F.lit(" \t\r\n"))).alias("sensor_type")]
    hourly = values.groupBy(*series, floor_micros("time", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("sensor_val").alias("average_val")
    )
    following = F.lead("hour").over(Window.partitionBy(*SERIES_KEY).orderBy("hour"))
    until = F.coalesce(following - F.expr("INTERVAL 1 HOUR"), F.col("hour"))
    hours = F.explode(F.sequence("hour", "_until", F.expr("INTERVAL 1 HOUR")))
    filled = F.col("_hour") != F.col("hour")
    return hourly.withColumn("_until", until).withColumn("_hour", hours).select(
        *SERIES_KEY, F.col("_hour").alias("hour"), F.when(filled, 0).otherwise(F.col("readings")).alias("readings"), "average_val", filled.alias("filled")
    )
