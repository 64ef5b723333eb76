"""Whole-table statistics and latest-value lookups per series or device.

All lookups are single aggregations with map-side partial combining (``max``
of a struct picks the newest row and breaks ties in the same pass), so a hot
device that holds a large share of the rows is reduced on the map side
instead of landing whole in one task.  Top-k reports plan as
``TakeOrderedAndProject``: each task keeps its own k best rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.stats import series_stats
from sensorlake.functions.timebuckets import MICROS_PER_HOUR, floor_micros, seconds_between, ts_lit, utc_date
from sensorlake.schemas import AGGREGATE_COLUMNS, READING_COLUMNS, SERIES


def sensor_stats(readings: DataFrame, zero_seeded: bool = False) -> DataFrame:
    """Mean, extremes and row count per series over the whole table."""
    return readings.groupBy(*SERIES).agg(*series_stats(zero_seeded=zero_seeded))


def daily_device_stats(readings: DataFrame) -> DataFrame:
    """Per UTC day and series; rows identical in all six columns count once."""
    distinct_rows = readings.select(*READING_COLUMNS).dropDuplicates()
    v = F.col("sensor_val")
    return distinct_rows.groupBy(utc_date("time").alias("date"), *SERIES).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(v.isNull()).alias("null_vals"),
        F.avg(v).alias("average_val"),
        F.min(v).alias("min_val"),
        F.max(v).alias("max_val"),
    )


def range_stats(readings: DataFrame, device_id: int, start, end) -> DataFrame:
    """Per sensor of one device over ``[start, end)``; the filter reaches the scan."""
    v = F.col("sensor_val")
    rows = readings.where(
        (F.col("device_id") == F.lit(device_id)) & (F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end))
    )
    return rows.groupBy("sensor_type").agg(
        F.avg(v).alias("average_val"),
        F.min(v).alias("min_val"),
        F.max(v).alias("max_val"),
        F.count(F.lit(1)).alias("count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def _ranked(top: DataFrame, order: list) -> DataFrame:
    # ``top`` is already cut to k rows; numbering them is a k-row window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_readings(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest readings, ranked 1..n."""
    order = [
        F.col("time").desc(),
        F.col("device_id").asc(),
        F.col("sensor_type").asc(),
        F.col("sensor_val").asc_nulls_last(),
        F.col("device_type").asc_nulls_first(),
        F.col("location").asc_nulls_first(),
    ]
    top = readings.select(*READING_COLUMNS).orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", *READING_COLUMNS)


def latest_aggregates(aggs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest stored statistics rows of either window type, ranked 1..n."""
    order = [
        F.col("window_start").desc(),
        F.col("window_type").asc(),
        F.col("device_id").asc(),
        F.col("device_type").asc(),
        F.col("sensor_type").asc(),
        F.col("count").desc(),
        F.col("average_val").asc_nulls_last(),
        F.col("min_val").asc_nulls_first(),
        F.col("max_val").asc_nulls_first(),
    ]
    top = aggs.select(*AGGREGATE_COLUMNS).orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", *AGGREGATE_COLUMNS)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """A quick look at ``n`` stored rows, in no set order."""
    return df.limit(n)


def latest_value_per_series(readings: DataFrame) -> DataFrame:
    """Newest non-null value per (device_id, sensor_type); the larger value wins a tie."""
    newest = F.max(F.struct("time", "sensor_val"))
    return (
        readings.where(F.col("sensor_val").isNotNull())
        .groupBy("device_id", "sensor_type")
        .agg(newest.alias("_m"), F.count(F.lit(1)).alias("readings"))
        .select("device_id", "sensor_type", F.col("_m.time").alias("last_time"), F.col("_m.sensor_val").alias("sensor_val"), "readings")
    )


def latest_round_per_device(readings: DataFrame) -> DataFrame:
    """Per device: time of its newest reading and the sensors that reported then.

    First one row per (device, time) holding the sorted sensor set of that
    round, then the newest round per device; both steps combine map-side.
    """
    rounds = readings.groupBy("device_id", "time").agg(
        F.array_sort(F.collect_set("sensor_type")).alias("sensors"),
        F.count_if(F.col("sensor_val").isNull()).alias("null_vals"),
    )
    newest = rounds.groupBy("device_id").agg(F.max(F.struct("time", "sensors", "null_vals")).alias("_m"))
    return newest.select(
        "device_id",
        F.col("_m.time").alias("last_time"),
        F.col("_m.sensors").alias("sensors"),
        F.col("_m.null_vals").alias("null_vals"),
    )


def latest_aggregate_per_series(aggs: DataFrame) -> DataFrame:
    """Newest stored row per (window_type, series): greatest window_start, then
    largest count, then smallest mean (NULL last)."""
    keys = ["window_type", *SERIES]
    best = F.max(
        F.struct(
            "window_start",
            "count",
            (-F.col("average_val")).alias("neg_average"),
            "min_val",
            "max_val",
            "average_val",
        )
    )
    return aggs.groupBy(*keys).agg(best.alias("_m")).select(
        *keys,
        F.col("_m.window_start").alias("window_start"),
        F.col("_m.average_val").alias("average_val"),
        F.col("_m.min_val").alias("min_val"),
        F.col("_m.max_val").alias("max_val"),
        F.col("_m.count").alias("count"),
    )


def silent_devices(readings: DataFrame, as_of, quiet_hours: int = 24) -> DataFrame:
    """Devices whose newest reading at or before ``as_of`` is older than ``quiet_hours``."""
    as_of_col = ts_lit(as_of)
    last = (
        readings.where(F.col("time") <= as_of_col)
        .groupBy("device_id")
        .agg(F.max("time").alias("last_time"))
    )
    cutoff = F.timestamp_micros(F.unix_micros(as_of_col) - F.lit(quiet_hours * MICROS_PER_HOUR))
    return last.where(F.col("last_time") < cutoff).select(
        "device_id", "last_time", (seconds_between(as_of_col, "last_time") / F.lit(3600.0)).alias("silent_hours")
    )


def hourly_rollup(aggs: DataFrame, window_type: str = "tumbling") -> DataFrame:
    """Roll stored one-minute rows up to hours; identical rows count once.

    The hourly mean is the count-weighted mean of the minute means, over rows
    that have one.
    """
    rows = aggs.where(F.col("window_type") == F.lit(window_type)).select(*AGGREGATE_COLUMNS).dropDuplicates()
    has_avg = F.col("average_val").isNotNull()
    return rows.groupBy(floor_micros("window_start", MICROS_PER_HOUR).alias("hour"), *SERIES).agg(
        F.try_divide(
            F.sum(F.when(has_avg, F.col("average_val") * F.col("count"))),
            F.sum(F.when(has_avg, F.col("count"))),
        ).alias("average_val"),
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
        F.sum("count").cast("bigint").alias("count"),
    )


MINUTES_PER_DAY = 1440


def device_uptime(readings: DataFrame) -> DataFrame:
    """Per device and UTC day: minutes with a reading, their share of the day, longest silence.

    The active minutes of one device-day are at most 1,440, so the sorted set
    of minute indexes is a bounded array; the longest run of silent minutes
    (counting from midnight to the first reading and from the last to the
    next midnight) is read from the gaps between its neighbours.
    """
    minute_of_day = (F.hour("time") * 60 + F.minute("time")).cast("int")
    per_minute = readings.select("device_id", utc_date("time").alias("date"), minute_of_day.alias("m")).distinct()
    days = per_minute.groupBy("device_id", "date").agg(F.array_sort(F.collect_list("m")).alias("_m"))
    bounded = F.concat(F.array(F.lit(-1)), F.col("_m"), F.array(F.lit(MINUTES_PER_DAY)))
    gaps = F.transform(F.slice(bounded, 2, MINUTES_PER_DAY + 1), lambda x, i: x - F.element_at(bounded, i + 1) - 1)
    return days.select(
        "device_id",
        "date",
        F.size("_m").cast("bigint").alias("active_minutes"),
        (F.size("_m") / F.lit(float(MINUTES_PER_DAY))).alias("uptime_share"),
        F.array_max(gaps).cast("int").alias("longest_gap_minutes"),
    )


def drift(readings: DataFrame, since, min_days: int = 7) -> DataFrame:
    """Per (device_id, sensor_type): least-squares slope of daily means from ``since`` on.

    Daily means are one row per series and day; the regression is a single
    aggregation of sums over them, so no series is gathered in one place.
    """
    v = F.col("sensor_val")
    daily = (
        readings.where(v.isNotNull() & (F.col("time") >= ts_lit(since)))
        .groupBy("device_id", "sensor_type", utc_date("time").alias("date"))
        .agg(F.avg(v).alias("mean"))
        .withColumn("day", F.datediff("date", F.lit("1970-01-01").cast("date")).cast("double"))
    )
    fitted = daily.groupBy("device_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("mean", "day").alias("slope_per_day"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return fitted.where(F.col("days") >= min_days)


def seasonality(rows: DataFrame) -> DataFrame:
    """Mean of each series by UTC hour of day next to the mean of all its values; repeated rows count once."""
    key = ["device_id", "sensor_type"]
    values = rows.where(F.col("sensor_val").isNotNull()).distinct()
    hours = values.groupBy(*key, F.hour("time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("sensor_val").alias("_sum")
    )
    # Series means come from the hourly sums, of which a series has 24 at most.
    means = hours.groupBy(*key).agg((F.sum("_sum") / F.sum("readings")).alias("series_mean"))
    hour_mean = F.col("_sum") / F.col("readings")
    return hours.join(means, key).select(
        *key, "hour_of_day", "readings", hour_mean.alias("hour_mean"), "series_mean", (hour_mean - F.col("series_mean")).alias("difference")
    )
