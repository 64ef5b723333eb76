"""Window statistics jobs over the stored raw readings table.

Each job reads ``sensor_readings`` from a tables folder and returns rows in
the nine-column aggregate layout (``window_start, window_type, device_id,
device_type, sensor_type, average_val, min_val, max_val, count``).  Every
stored row counts (repeats included), strings group exactly and a NULL
``device_type`` forms its own group.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the Spark jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.windows import merge_partials, partial_states, sliding_stats, tumbling_stats
from sensorlake.sources.tables import readings

SLIDING_WINDOW_STATS_SQL = """
SELECT to_timestamp((epoch_us(time) // 10000000 - k) * 10) AS window_start,
       'sliding' AS window_type, device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       CAST(count(*) AS INTEGER) AS "count"
FROM sensor_readings, range(6) AS t(k)
GROUP BY ALL
"""

SLIDING_WINDOW_STATS_ZERO_SEEDED_SQL = """
SELECT to_timestamp((epoch_us(time) // 10000000 - k) * 10) AS window_start,
       'sliding' AS window_type, device_id, device_type, sensor_type,
       coalesce(avg(sensor_val), 0.0) AS average_val,
       least(coalesce(min(sensor_val), 0.0), 0.0) AS min_val,
       greatest(coalesce(max(sensor_val), 0.0), 0.0) AS max_val,
       CAST(count(*) AS INTEGER) AS "count"
FROM sensor_readings, range(6) AS t(k)
GROUP BY ALL
"""

TUMBLING_WINDOW_STATS_SQL = """
SELECT to_timestamp((epoch_us(time) // 60000000) * 60) AS window_start,
       'tumbling' AS window_type, device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       CAST(count(*) AS INTEGER) AS "count"
FROM sensor_readings
GROUP BY ALL
"""

# Merging six 10-second partials gives exactly the sliding statistics.
MERGE_PARTIAL_STATS_SQL = SLIDING_WINDOW_STATS_SQL


def sliding_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per series over 60 s event-time windows starting every 10 s."""
    return sliding_stats(readings(spark, tables_dir))


def sliding_window_stats_zero_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding statistics with minimum and maximum seeded at 0.0 and an empty mean of 0.0."""
    return sliding_stats(readings(spark, tables_dir), zero_seeded=True)


def tumbling_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per series over non-overlapping 60 s event-time windows."""
    return tumbling_stats(readings(spark, tables_dir))


def merge_partial_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding statistics built from 10 s partial states merged six at a time."""
    return merge_partials(partial_states(readings(spark, tables_dir)))
