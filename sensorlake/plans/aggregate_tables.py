"""Jobs that maintain the stored aggregates table: upserts, appends, backfills.

The aggregates table is a ``KeyedTable`` (insert-or-update on the
five-column key) or an ``AppendTable`` (insert only), created in the shared
folder from the stored ``sensor_aggregates`` rows; each job returns the
table as it stands afterwards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timebuckets import floor_seconds
from sensorlake.operators.messages import first_arrival_per_key, strict_readings
from sensorlake.operators.windows import deal_by_hour, dealt_sliding_stats, sliding_stats
from sensorlake.plans.topic_reports import DECODED_MESSAGES_CTE
from sensorlake.schemas import AGGREGATE_COLUMNS, READING_COLUMNS, SERIES
from sensorlake.session import work_path
from sensorlake.sinks.console import print_rows
from sensorlake.sinks.keyed import AppendTable, KeyedTable
from sensorlake.sources.tables import aggregate_updates, aggregates, messages, read_table, readings

log = logging.getLogger(__name__)

_KEY_MATCH = """a.window_start = c.window_start AND a.window_type = c.window_type AND a.device_id = c.device_id
                    AND a.device_type IS NOT DISTINCT FROM c.device_type AND a.sensor_type = c.sensor_type"""

UPSERT_AGGREGATES_SQL = f"""
WITH c AS (
  SELECT * EXCLUDE (batch_id) FROM aggregate_updates
  QUALIFY row_number() OVER (PARTITION BY window_start, window_type, device_id, device_type, sensor_type
                             ORDER BY batch_id DESC) = 1)
SELECT * FROM sensor_aggregates a WHERE NOT EXISTS (SELECT 1 FROM c WHERE {_KEY_MATCH})
UNION ALL
SELECT * FROM c
"""

APPEND_CLOSED_WINDOWS_SQL = """
SELECT * FROM sensor_aggregates
UNION ALL
SELECT * EXCLUDE (batch_id) FROM (SELECT DISTINCT * FROM aggregate_updates)
"""

_SLIDING_FROM = """
SELECT to_timestamp((epoch_us(time) // 10000000 - k) * 10) AS window_start, 'sliding' AS window_type,
       device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       CAST(count(*) AS INTEGER) AS "count"
FROM {source}, range(6) AS t(k) GROUP BY ALL
"""

HISTORY_BACKFILL_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
firsts AS (
  SELECT * FROM decoded WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY time, device_id, sensor_type ORDER BY "timestamp", "partition", "offset") = 1),
c AS ({_SLIDING_FROM.format(source="firsts")})
SELECT * FROM sensor_aggregates a WHERE NOT EXISTS (SELECT 1 FROM c WHERE {_KEY_MATCH})
UNION ALL
SELECT * FROM c
"""

AGGREGATE_BACKFILL_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM sensor_readings WHERE device_type IS NOT NULL),
c AS ({_SLIDING_FROM.format(source="src")})
SELECT * FROM sensor_aggregates a WHERE NOT EXISTS (SELECT 1 FROM c WHERE {_KEY_MATCH})
UNION ALL
SELECT * FROM c
"""

AGGREGATE_RECONCILIATION_SQL = """
WITH s AS (
  SELECT window_start, device_id, device_type, sensor_type, max("count") AS stored_count
  FROM sensor_aggregates WHERE window_type = 'tumbling' GROUP BY ALL),
r AS (
  SELECT s.window_start, device_id, device_type, sensor_type, count(*) AS n
  FROM s JOIN sensor_readings USING (device_id, device_type, sensor_type)
  WHERE time >= s.window_start AND time < s.window_start + INTERVAL 60 SECONDS GROUP BY ALL)
SELECT window_start, device_id, device_type, sensor_type, stored_count,
       coalesce(n, 0) AS raw_count, coalesce(n, 0) - stored_count AS diff
FROM s LEFT JOIN r USING (window_start, device_id, device_type, sensor_type)
"""

FAN_OUT_WINDOW_STATS_SQL = """
SELECT to_timestamp((epoch_us(time) // 10000000 - k) * 10) AS window_start,
       'sliding' AS window_type, device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       CAST(count(*) AS INTEGER) AS "count"
FROM sensor_readings, range(6) AS t(k)
WHERE device_id IS NOT NULL
GROUP BY ALL
"""


def stored_keyed_table(spark: SparkSession, tables_dir: str, name: str = "aggregates") -> KeyedTable:
    """A keyed copy of the stored aggregates table in the shared folder."""
    return KeyedTable(spark, work_path(spark, name)).create(aggregates(spark, tables_dir))


def upsert_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the upsert micro-batches to the aggregates table; replays change nothing."""
    table = stored_keyed_table(spark, tables_dir)
    table.upsert(aggregate_updates(spark, tables_dir), writer="updates")
    return table.read()


def append_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each window row of the update batches once; committed batches are skipped."""
    table = AppendTable(spark, work_path(spark, "aggregates_append"))
    table.create(aggregates(spark, tables_dir).select(*AGGREGATE_COLUMNS))
    table.append(aggregate_updates(spark, tables_dir))
    return table.read()


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding statistics for all valid topic readings (first arrival per key, no
    lateness rule), upserted into the aggregates table."""
    valid = strict_readings(messages(spark, tables_dir), dedupe=False)
    valid = deal_by_hour(valid, read_table(spark, tables_dir, "sensor_messages").count())
    firsts = first_arrival_per_key(valid, ["_hour", "time", "device_id", "sensor_type"])
    table = stored_keyed_table(spark, tables_dir)
    table.merge(dealt_sliding_stats(firsts))
    return table.read()


def aggregate_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute sliding rows from the raw table (identical rows once, NULL device
    types skipped) and upsert them, repairing zero-seeded and missing rows."""
    stored = readings(spark, tables_dir).select(*READING_COLUMNS).where(F.col("device_type").isNotNull())
    table = stored_keyed_table(spark, tables_dir)
    table.merge(dealt_sliding_stats(deal_by_hour(stored, stored.count()).dropDuplicates()))
    return table.read()


def aggregate_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored one-minute tumbling counts next to the raw readings in each window."""
    stored = (
        aggregates(spark, tables_dir)
        .where(F.col("window_type") == F.lit("tumbling"))
        .groupBy("window_start", *SERIES)
        .agg(F.max("count").alias("stored_count"))
    )
    # Windows may start off the minute, so each is compared with readings of both minutes it touches.
    minute = floor_seconds("window_start", 60)
    touched = stored.select("window_start", *SERIES, F.explode(F.array(minute, minute + F.expr("INTERVAL 60 SECONDS"))).alias("_minute"))
    raw = readings(spark, tables_dir).select("time", *SERIES, floor_seconds("time", 60).alias("_minute"))
    within = (F.col("time") >= F.col("window_start")) & (F.col("time") < F.col("window_start") + F.expr("INTERVAL 60 SECONDS"))
    raw = touched.join(raw, ["_minute", *SERIES]).where(within).groupBy("window_start", *SERIES).agg(F.count(F.lit(1)).alias("_raw"))
    joined = stored.join(raw, ["window_start", *SERIES], "left")
    raw_count = F.coalesce(F.col("_raw"), F.lit(0)).cast("bigint")
    return joined.select(
        "window_start", *SERIES, "stored_count", raw_count.alias("raw_count"), (raw_count - F.col("stored_count")).alias("diff")
    )


def deliver_once(rows: DataFrame, sinks: list) -> DataFrame:
    """Compute ``rows`` once and hand the same rows to every sink."""
    rows = rows.persist()
    try:
        for sink in sinks:
            sink(rows)
    finally:
        rows.unpersist()
    return rows


def fan_out_window_stats(spark: SparkSession, tables_dir: str, console: bool = True) -> DataFrame:
    """Sliding statistics computed once and delivered to the aggregates table and the console."""
    rows = sliding_stats(readings(spark, tables_dir).where(F.col("device_id").isNotNull()))
    target = AppendTable(spark, work_path(spark, "fan_out_aggregates"))

    def to_table(df: DataFrame) -> None:
        target.write_batch(df, 0)

    def to_console(df: DataFrame) -> None:
        if console:
            print_rows(df)
        else:
            log.info("delivered %d window rows", df.count())

    deliver_once(rows, [to_table, to_console])
    return target.read()
