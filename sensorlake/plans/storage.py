"""Storage jobs: time-chunked layout, retention, parallel scans and lake exports.

Jobs that write place their tables under the session's shared checkpoint
folder (a fresh path per run) and return what the written table holds, read
back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.timebuckets import floor_micros, MICROS_PER_HOUR, ts_lit, utc_date
from sensorlake.operators import retention, series
from sensorlake.schemas import AGGREGATE_COLUMNS, AGGREGATE_SCHEMA, READING_COLUMNS, READING_SCHEMA
from sensorlake.session import table_path, work_path
from sensorlake.sinks.chunked import ChunkedTable
from sensorlake.sinks.lake import (
    ExportVerificationError,
    compare_checksums,
    configure_storage,
    path_reachable,
    row_diff,
    write_partitioned,
)
from sensorlake.sources.scan import time_sliced
from sensorlake.sources.tables import aggregates, lake_readings, readings

log = logging.getLogger(__name__)

AS_OF = "2025-06-01T00:00:00"
RANGE = ("2025-04-01T00:00:00", "2025-04-15T00:00:00")
DEVICE_RANGE = (7, "2025-03-01T00:00:00", "2025-05-01T00:00:00")
SNAPSHOT_PERIOD = ("2025-03-02T00:00:00", "2025-05-31T00:00:00")
SCAN_BOUNDS = ("2025-02-01T00:00:00", "2025-06-01T00:00:00")

CHUNK_US = 7 * 86400 * 1000000

TIME_PARTITIONED_TABLE_SQL = f"""
SELECT *, to_timestamp(epoch_us(time) // {CHUNK_US} * {CHUNK_US // 1000000}) AS chunk_start FROM sensor_readings
"""

TIME_RANGE_READ_SQL = """
SELECT * FROM sensor_readings
WHERE time >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-04-15 00:00:00+00'
"""

RETENTION_CHUNK_MODE_SQL = f"""
SELECT * FROM sensor_readings
WHERE (epoch_us(time) // {CHUNK_US} + 1) * {CHUNK_US} > epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00')
"""

RETENTION_EXACT_MODE_SQL = """
SELECT * FROM sensor_readings WHERE time >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
"""

AGGREGATES_RETENTION_SQL = f"""
SELECT * FROM sensor_aggregates
WHERE (epoch_us(window_start) // {CHUNK_US} + 1) * {CHUNK_US} > epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00')
"""

RAW_TABLE_SCAN_SQL = "SELECT * FROM sensor_readings"

NIGHTLY_LAKE_EXPORT_SQL = "SELECT *, CAST(time AS DATE) AS date FROM sensor_readings"

AGGREGATES_LAKE_EXPORT_SQL = "SELECT *, CAST(window_start AS DATE) AS date FROM sensor_aggregates"

LAKE_SNAPSHOT_WRITE_SQL = "SELECT *, date_trunc('hour', time) AS hour FROM lake_readings"

LAKE_INCREMENTAL_EXPORT_SQL = """
WITH src AS (SELECT *, CAST(time AS DATE) AS date FROM sensor_readings
             WHERE time >= TIMESTAMPTZ '2025-03-03 00:00:00+00')
SELECT * FROM src
UNION ALL
SELECT *, CAST(time AS DATE) AS date FROM lake_readings
WHERE CAST(time AS DATE) NOT IN (SELECT DISTINCT date FROM src)
"""

VERIFY_EXPORT_SQL = """
WITH s AS (SELECT CAST(time AS DATE) AS date, time, device_id, device_type, sensor_type, sensor_val, location,
                  count(*) AS c FROM sensor_readings GROUP BY ALL),
     l AS (SELECT CAST(time AS DATE) AS date, time, device_id, device_type, sensor_type, sensor_val, location,
                  count(*) AS c FROM lake_readings GROUP BY ALL),
     j AS (SELECT coalesce(s.date, l.date) AS date, coalesce(s.c, 0) AS sc, coalesce(l.c, 0) AS lc
           FROM s FULL JOIN l ON s.date = l.date AND s.time = l.time
             AND s.device_id IS NOT DISTINCT FROM l.device_id AND s.device_type IS NOT DISTINCT FROM l.device_type
             AND s.sensor_type IS NOT DISTINCT FROM l.sensor_type AND s.sensor_val IS NOT DISTINCT FROM l.sensor_val
             AND s.location IS NOT DISTINCT FROM l.location)
SELECT date, sum(sc) :: BIGINT AS source_rows, sum(lc) :: BIGINT AS lake_rows,
       CASE WHEN sum(lc) = 0 THEN 'missing_in_lake'
            WHEN sum(sc) = 0 THEN 'missing_in_source'
            WHEN sum(sc) <> sum(lc) THEN 'count_mismatch'
            WHEN bool_or(sc <> lc) THEN 'content_mismatch'
            ELSE 'ok' END AS status
FROM j GROUP BY date
"""

EXPORT_DIFF_ROWS_SQL = """
WITH s AS (SELECT time, device_id, device_type, sensor_type, sensor_val, location, 1 AS sign FROM sensor_readings
           WHERE time >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-31 00:00:00+00'
           UNION ALL
           SELECT time, device_id, device_type, sensor_type, sensor_val, location, -1 FROM lake_readings
           WHERE time >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-31 00:00:00+00'),
     n AS (SELECT time, device_id, device_type, sensor_type, sensor_val, location, sum(sign) AS net FROM s GROUP BY ALL)
SELECT time, device_id, device_type, sensor_type, sensor_val, location,
       CASE WHEN net > 0 THEN 'source_only' ELSE 'lake_only' END AS side, CAST(abs(net) AS BIGINT) AS copies
FROM n WHERE net <> 0
"""

DEVICE_RANGE_STATS_SQL = """
SELECT sensor_type, avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       count(*) AS "count", min(time) AS first_time, max(time) AS last_time
FROM sensor_readings
WHERE device_id = 7 AND time >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-01 00:00:00+00'
GROUP BY sensor_type
"""


def _chunked(spark: SparkSession, tables_dir: str, stored: str | None = None) -> ChunkedTable:
    """The chunked readings table at ``stored``, or a new one made from the raw table."""
    if stored:
        return ChunkedTable(spark, stored, READING_SCHEMA)
    table = ChunkedTable(spark, work_path(spark, "chunked_readings"), READING_SCHEMA)
    return table.write(readings(spark, tables_dir).select(*READING_COLUMNS))


def time_partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw table in 7-day chunks and return it as stored, with chunk_start."""
    return _chunked(spark, tables_dir).read()


def time_range_read(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Rows of [2025-04-01, 2025-04-15) read from the chunked table, overlapping chunks only."""
    table = _chunked(spark, tables_dir, stored)
    return table.read_range(*RANGE).select(*READING_COLUMNS)


def device_range_stats(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Per-sensor statistics of device 7 over [2025-03-01, 2025-05-01), from overlapping chunks only."""
    device, start, end = DEVICE_RANGE
    table = _chunked(spark, tables_dir, stored)
    return series.range_stats(table.read_range(start, end), device, start, end)


def retention_chunk_mode(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Expire raw readings a whole 7-day chunk at a time (90 days before 2025-06-01)."""
    table = _chunked(spark, tables_dir, stored)
    dropped = table.expire(AS_OF, 90)
    log.info("expired %d chunks", len(dropped))
    return table.read().select(*READING_COLUMNS)


def retention_exact_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw table without rows older than exactly 90 days before 2025-06-01."""
    target = work_path(spark, "retained_readings")
    retention.retain_exact(readings(spark, tables_dir).select(*READING_COLUMNS), AS_OF, 90).write.parquet(target)
    return spark.read.schema(READING_SCHEMA).parquet(target)


def aggregates_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expire stored statistics in whole 7-day chunks of window_start."""
    table = ChunkedTable(spark, work_path(spark, "chunked_aggregates"), AGGREGATE_SCHEMA, time_col="window_start")
    table.write(aggregates(spark, tables_dir).select(*AGGREGATE_COLUMNS))
    table.expire(AS_OF, 90)
    return table.read().select(*AGGREGATE_COLUMNS)


def raw_table_scan(spark: SparkSession, tables_dir: str, slices: int = 8) -> DataFrame:
    """The whole raw table read as ``slices`` parallel time ranges."""
    return time_sliced(readings(spark, tables_dir).select(*READING_COLUMNS), *SCAN_BOUNDS, slices=slices)


# -- lake export ---------------------------------------------------------------


def export_readings(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    fmt: str = "parquet",
    verify: bool = True,
) -> DataFrame:
    """Copy ``source`` to ``target`` partitioned by UTC date, then verify per date.

    Raises ``ExportVerificationError`` when any date differs in count or checksum.
    """
    rows = source.select(*READING_COLUMNS)
    log.info("extract preview:\n%s", "\n".join(str(r) for r in series.preview(rows, 20).collect()))
    write_partitioned(rows.withColumn("date", utc_date("time")), target, "date", fmt=fmt)
    copy = spark.read.format(fmt).load(target)
    if verify:
        report = compare_checksums(rows, copy.select(*READING_COLUMNS), utc_date("time"), READING_COLUMNS, "date")
        bad = report.where(F.col("status") != F.lit("ok")).limit(20).collect()
        if bad:
            raise ExportVerificationError(f"lake copy differs from source on {len(bad)}+ dates: {bad}")
    return copy.select(*READING_COLUMNS, "date")


def nightly_lake_export(spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Nightly job: check paths, overwrite the lake copy partitioned by date, verify counts and checksums per date.

    Files are scanned in parallel as they are; ``submit.py export`` reads a database in time slices.
    """
    source_path = table_path(tables_dir, "sensor_readings")
    target = target or work_path(spark, "lake_readings")
    if not path_reachable(spark, source_path) or not path_reachable(spark, target, must_exist=False):
        raise ExportVerificationError(f"source {source_path} or lake location {target} is not reachable")
    return export_readings(spark, readings(spark, tables_dir), target, fmt=fmt)


def aggregates_lake_export(spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Overwrite the lake copy of the aggregates table partitioned by date of window_start, verified."""
    target = target or work_path(spark, "lake_aggregates")
    rows = aggregates(spark, tables_dir).select(*AGGREGATE_COLUMNS)
    write_partitioned(rows.withColumn("date", utc_date("window_start")), target, "date", fmt=fmt)
    copy = spark.read.format(fmt).load(target)
    report = compare_checksums(rows, copy.select(*AGGREGATE_COLUMNS), utc_date("window_start"), AGGREGATE_COLUMNS, "date")
    bad = report.where(F.col("status") != F.lit("ok")).limit(20).collect()
    if bad:
        raise ExportVerificationError(f"aggregates copy differs on {bad}")
    return copy.select(*AGGREGATE_COLUMNS, "date")


def lake_snapshot_write(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    partition_expr=None,
    partition_name: str = "hour",
    storage_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write the lake readings to ``target`` partitioned by an expression of time (default: UTC hour)."""
    configure_storage(spark, storage_options)
    target = target or work_path(spark, "lake_snapshot")
    part = partition_expr if partition_expr is not None else floor_micros("time", MICROS_PER_HOUR)
    rows = lake_readings(spark, tables_dir).select(*READING_COLUMNS).withColumn(partition_name, part)
    write_partitioned(rows, target, partition_name, fmt=fmt)
    schema = T.StructType([*READING_SCHEMA.fields, T.StructField(partition_name, rows.schema[partition_name].dataType)])
    return spark.read.format(fmt).schema(schema).load(target)


def lake_incremental_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace only the lake dates covered by the retained source rows.

    The lake table (here: a copy of ``lake_readings`` laid out by date) keeps
    every date the new data does not cover, so dates already expired at the
    source survive in the lake.
    """
    target = target or work_path(spark, "lake_incremental")
    lake = lake_readings(spark, tables_dir).select(*READING_COLUMNS).withColumn("date", utc_date("time"))
    write_partitioned(lake, target, "date")
    retained = retention.retain_exact(readings(spark, tables_dir).select(*READING_COLUMNS), AS_OF, 90)
    write_partitioned(retained.withColumn("date", utc_date("time")), target, "date", dynamic=True)
    return spark.read.load(target).select(*READING_COLUMNS, "date")


def verify_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: row counts of the raw table and its lake copy, and whether their contents agree."""
    return compare_checksums(
        readings(spark, tables_dir).select(*READING_COLUMNS),
        lake_readings(spark, tables_dir).select(*READING_COLUMNS),
        utc_date("time"),
        READING_COLUMNS,
        "date",
    )


def export_diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows by which the lake copy differs from the source within the snapshot period."""
    start, end = SNAPSHOT_PERIOD
    t = F.col("time")

    def period(df: DataFrame) -> DataFrame:
        return df.select(*READING_COLUMNS).where((t >= ts_lit(start)) & (t < ts_lit(end)))

    return row_diff(period(readings(spark, tables_dir)), period(lake_readings(spark, tables_dir)), READING_COLUMNS)
