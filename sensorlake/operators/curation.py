"""Clean stored readings: one canonical row per reading, with one spelling for each label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timebuckets import utc_date
from sensorlake.schemas import READING_COLUMNS, READING_KEY


def tidy(text: str | Column) -> Column:
    """Text without spaces, tabs and line breaks at its ends, inner runs of them as one space."""
    return F.regexp_replace(F.btrim(text, F.lit(" \t\r\n")), r"[ \t\r\n]+", " ")


def with_clean_labels(readings: DataFrame) -> DataFrame:
    """``readings`` with tidy, lower-case sensor types and the most frequent spelling of each location.

    Of equally frequent spellings the smallest is taken.  Counting spellings reduces the
    readings to one row per location before anything is joined.
    """
    rows = readings.withColumns({"sensor_type": F.lower(tidy("sensor_type")), "location": tidy("location")})
    counts = rows.where("location IS NOT NULL").groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    best = counts.groupBy(F.lower("location").alias("_label")).agg(F.min(F.struct(-F.col("rows"), "location")).alias("_best"))
    spelled = rows.join(best, F.lower("location") == F.col("_label"), "left")
    return spelled.withColumn("location", F.col("_best.location")).drop("_label", "_best")


def curated(readings: DataFrame) -> DataFrame:
    """One row per reading, the number of its stored ``copies``, and whether their values are in ``conflict``.

    Of rows that differ the one with the greatest value is kept, then by device type and location.
    """
    kept = F.max(F.struct("sensor_val", "device_type", "location")).alias("_kept")
    value, rows = F.col("sensor_val"), F.count(F.lit(1))
    some_null = (F.count(value) > 0) & (F.count(value) < rows)
    conflict = F.coalesce(F.min(value) < F.max(value), F.lit(False)) | some_null
    found = with_clean_labels(readings.select(*READING_COLUMNS)).groupBy(*READING_KEY).agg(kept, rows.alias("copies"), conflict.alias("conflict"))
    return found.select(
        "time", "device_id", "_kept.device_type", "sensor_type", "_kept.sensor_val", "_kept.location", "copies", "conflict", utc_date("time").alias("date")
    )


def conflicting_rows(readings: DataFrame, curated_rows: DataFrame) -> DataFrame:
    """All stored rows, as they are, of readings that are in conflict."""
    keys = curated_rows.where("conflict").select("time", "device_id", F.col("sensor_type").alias("_clean"))
    rows = readings.select(*READING_COLUMNS, F.lower(tidy("sensor_type")).alias("_clean"))
    return rows.join(keys, ["time", "device_id", "_clean"], "left_semi").select(*READING_COLUMNS)
