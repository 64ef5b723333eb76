"""Reports and lookups over the stored raw readings and aggregates tables.

Whole-table statistics, latest-value lookups, top-k reports, quality checks
and an hourly rollup.  Each job reads the tables it needs from a tables
folder; the ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import gaps, quality, series
from sensorlake.operators.correlation import sensor_pair_correlation as pair_correlation
from sensorlake.operators.runs import machine_run_stats as run_stats
from sensorlake.sources.tables import aggregates, readings

AS_OF = "2025-06-01T00:00:00"

SENSOR_STATS_SQL = """
SELECT device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       CAST(count(*) AS INTEGER) AS "count"
FROM sensor_readings GROUP BY ALL
"""

SENSOR_STATS_ZERO_SEEDED_SQL = """
SELECT device_id, device_type, sensor_type,
       coalesce(avg(sensor_val), 0.0) AS average_val,
       least(coalesce(min(sensor_val), 0.0), 0.0) AS min_val,
       greatest(coalesce(max(sensor_val), 0.0), 0.0) AS max_val,
       CAST(count(*) AS INTEGER) AS "count"
FROM sensor_readings GROUP BY ALL
"""

DAILY_DEVICE_STATS_SQL = """
SELECT CAST(time AS DATE) AS date, device_id, device_type, sensor_type,
       count(*) AS readings, count(*) - count(sensor_val) AS null_vals,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY ALL
"""

MACHINE_RUN_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
times AS (
  SELECT device_id, time, coalesce(epoch_us(time) - lag(epoch_us(time)) OVER w > 60000000, true) AS starts
  FROM (SELECT DISTINCT device_id, time FROM r) WINDOW w AS (PARTITION BY device_id ORDER BY time)),
runs AS (SELECT device_id, time, count_if(starts) OVER (PARTITION BY device_id ORDER BY time) AS run FROM times),
spans AS (SELECT device_id, run, min(time) AS run_start, max(time) AS run_end FROM runs GROUP BY ALL)
SELECT device_id, run_start, run_end, sensor_type, avg(sensor_val) AS average_val, min(sensor_val) AS min_val,
       max(sensor_val) AS max_val, count(*) AS "count"
FROM r JOIN runs USING (device_id, time) JOIN spans USING (device_id, run)
GROUP BY device_id, run_start, run_end, sensor_type
"""

HOURLY_GAPFILLED_SERIES_SQL = """
WITH hourly AS (
  SELECT device_id, lower(trim(sensor_type, ' ' || chr(9) || chr(10) || chr(13))) AS sensor_type, date_trunc('hour', time) AS hour,
         count(*) AS readings, avg(sensor_val) AS average_val
  FROM (SELECT DISTINCT * FROM sensor_readings WHERE sensor_val IS NOT NULL) GROUP BY ALL),
grid AS (
  SELECT device_id, sensor_type, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM hourly GROUP BY device_id, sensor_type)
SELECT device_id, sensor_type, hour, coalesce(readings, 0) AS readings,
       last_value(average_val IGNORE NULLS) OVER (PARTITION BY device_id, sensor_type ORDER BY hour) AS average_val,
       readings IS NULL AS filled
FROM grid LEFT JOIN hourly USING (device_id, sensor_type, hour)
"""

SENSOR_PAIR_CORRELATION_SQL = """
WITH v AS (SELECT device_id, time, sensor_type, max(sensor_val) AS value FROM sensor_readings
           WHERE sensor_val IS NOT NULL GROUP BY ALL)
SELECT a.device_id, a.sensor_type AS sensor_a, b.sensor_type AS sensor_b, count(*) AS rounds,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM v a JOIN v b ON a.device_id = b.device_id AND a.time = b.time AND a.sensor_type < b.sensor_type
GROUP BY ALL HAVING count(*) >= 30
"""

LATEST_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time DESC, device_id ASC, sensor_type ASC, sensor_val ASC NULLS LAST,
                                        device_type ASC NULLS FIRST, location ASC NULLS FIRST) AS INTEGER) AS rank,
       time, device_id, device_type, sensor_type, sensor_val, location
FROM sensor_readings
QUALIFY rank <= 10
"""

LATEST_AGGREGATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, window_type ASC, device_id ASC, device_type ASC NULLS FIRST,
                                        sensor_type ASC, "count" DESC, average_val ASC NULLS LAST,
                                        min_val ASC NULLS FIRST, max_val ASC NULLS FIRST) AS INTEGER) AS rank,
       window_start, window_type, device_id, device_type, sensor_type, average_val, min_val, max_val, "count"
FROM sensor_aggregates
QUALIFY rank <= 10
"""

LATEST_VALUE_PER_SERIES_SQL = """
WITH v AS (SELECT * FROM sensor_readings WHERE sensor_val IS NOT NULL),
     m AS (SELECT device_id, sensor_type, max(time) AS last_time, count(*) AS readings FROM v GROUP BY ALL)
SELECT m.device_id, m.sensor_type, m.last_time, max(v.sensor_val) AS sensor_val, m.readings
FROM m JOIN v ON v.device_id = m.device_id AND v.sensor_type = m.sensor_type AND v.time = m.last_time
GROUP BY m.device_id, m.sensor_type, m.last_time, m.readings
"""

LATEST_ROUND_PER_DEVICE_SQL = """
WITH m AS (SELECT device_id, max(time) AS last_time FROM sensor_readings GROUP BY device_id)
SELECT m.device_id, m.last_time, list_sort(list(DISTINCT r.sensor_type)) AS sensors,
       count(*) FILTER (WHERE r.sensor_val IS NULL) AS null_vals
FROM m JOIN sensor_readings r ON r.device_id = m.device_id AND r.time = m.last_time
GROUP BY m.device_id, m.last_time
"""

LATEST_AGGREGATE_PER_SERIES_SQL = """
SELECT window_type, device_id, device_type, sensor_type, window_start, average_val, min_val, max_val, "count"
FROM sensor_aggregates
QUALIFY row_number() OVER (PARTITION BY window_type, device_id, device_type, sensor_type
                           ORDER BY window_start DESC, "count" DESC, average_val ASC NULLS LAST,
                                    min_val DESC NULLS LAST, max_val DESC NULLS LAST) = 1
"""

SILENT_DEVICES_SQL = """
SELECT device_id, max(time) AS last_time,
       (epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00') - epoch_us(max(time))) / 3600000000.0 AS silent_hours
FROM sensor_readings
WHERE time <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY device_id
HAVING max(time) < TIMESTAMPTZ '2025-05-31 00:00:00+00'
"""

HOURLY_ROLLUP_FROM_AGGREGATES_SQL = """
SELECT date_trunc('hour', window_start) AS hour, device_id, device_type, sensor_type,
       sum(average_val * "count") FILTER (WHERE average_val IS NOT NULL)
         / sum("count") FILTER (WHERE average_val IS NOT NULL) AS average_val,
       min(min_val) AS min_val, max(max_val) AS max_val, CAST(sum("count") AS BIGINT) AS "count"
FROM (SELECT DISTINCT * FROM sensor_aggregates WHERE window_type = 'tumbling')
GROUP BY ALL
"""

CONSTRAINT_REPORT_SQL = """
WITH k AS (
  SELECT time, device_id, sensor_type, count(*) AS n,
         count(DISTINCT {'device_type': device_type, 'sensor_val': sensor_val, 'location': location}) AS d
  FROM sensor_readings
  WHERE time IS NOT NULL AND device_id IS NOT NULL AND sensor_type IS NOT NULL
  GROUP BY ALL)
SELECT 'null_time' AS check_name, count(*) FILTER (WHERE time IS NULL) AS violations FROM sensor_readings
UNION ALL SELECT 'null_device_id', count(*) FILTER (WHERE device_id IS NULL) FROM sensor_readings
UNION ALL SELECT 'null_device_type', count(*) FILTER (WHERE device_type IS NULL) FROM sensor_readings
UNION ALL SELECT 'null_sensor_type', count(*) FILTER (WHERE sensor_type IS NULL) FROM sensor_readings
UNION ALL SELECT 'repeated_key', count(*) FILTER (WHERE n > 1) FROM k
UNION ALL SELECT 'conflicting_key', count(*) FILTER (WHERE d > 1) FROM k
"""

AGGREGATE_CONSTRAINT_REPORT_SQL = """
WITH k AS (
  SELECT window_start, window_type, device_id, device_type, sensor_type, count(*) AS n,
         count(DISTINCT {'a': average_val, 'lo': min_val, 'hi': max_val, 'c': "count"}) AS d
  FROM sensor_aggregates GROUP BY ALL)
SELECT 'null_key' AS check_name,
       count(*) FILTER (WHERE window_start IS NULL OR window_type IS NULL OR device_id IS NULL
                          OR device_type IS NULL OR sensor_type IS NULL OR "count" IS NULL) AS violations
FROM sensor_aggregates
UNION ALL SELECT 'repeated_key', count(*) FILTER (WHERE n > 1) FROM k
UNION ALL SELECT 'conflicting_key', count(*) FILTER (WHERE d > 1) FROM k
UNION ALL SELECT 'bad_order', count(*) FILTER (WHERE min_val > average_val OR average_val > max_val) FROM sensor_aggregates
UNION ALL SELECT 'zero_seeded', count(*) FILTER (WHERE window_type = 'sliding' AND (
              (min_val = 0.0 AND max_val > 0 AND average_val > 0) OR (max_val = 0.0 AND min_val < 0 AND average_val < 0)))
          FROM sensor_aggregates
UNION ALL SELECT 'bad_count', count(*) FILTER (WHERE "count" < 1) FROM sensor_aggregates
"""

LABEL_VARIANT_REPORT_SQL = """
WITH v AS (
  SELECT 'sensor_type' AS column_name, sensor_type AS raw_value FROM sensor_readings WHERE sensor_type IS NOT NULL
  UNION ALL
  SELECT 'location', location FROM sensor_readings WHERE location IS NOT NULL),
n AS (
  SELECT column_name,
         lower(regexp_replace(regexp_replace(raw_value, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+', ' ', 'g')) AS normalised,
         raw_value, count(*) AS rows
  FROM v GROUP BY column_name, raw_value)
SELECT column_name, normalised, raw_value, rows FROM n
WHERE (column_name, normalised) IN (SELECT (column_name, normalised) FROM n GROUP BY ALL HAVING count(*) >= 2)
"""


DEVICE_UPTIME_REPORT_SQL = """
WITH m AS (SELECT DISTINCT device_id, CAST(time AS DATE) AS date,
                  CAST(hour(time) * 60 + minute(time) AS INTEGER) AS m FROM sensor_readings),
g AS (SELECT device_id, date, m, m - coalesce(lag(m) OVER (PARTITION BY device_id, date ORDER BY m), -1) - 1 AS gap FROM m)
SELECT device_id, date, count(*) AS active_minutes, count(*) / 1440.0 AS uptime_share,
       CAST(greatest(max(gap), 1440 - max(m) - 1) AS INTEGER) AS longest_gap_minutes
FROM g GROUP BY device_id, date
"""


SENSOR_GAP_REPORT_SQL = """
WITH t AS (SELECT DISTINCT device_id, sensor_type, time FROM sensor_readings),
g AS (SELECT device_id, sensor_type, lag(time) OVER (PARTITION BY device_id, sensor_type ORDER BY time) AS gap_start,
             time AS gap_end FROM t),
s AS (SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds FROM g WHERE gap_start IS NOT NULL),
m AS (SELECT device_id, sensor_type, quantile_disc(gap_seconds, 0.5) AS median_interval_s FROM s GROUP BY ALL)
SELECT s.device_id, s.sensor_type, gap_start, gap_end, gap_seconds, median_interval_s
FROM s JOIN m ON s.device_id = m.device_id AND s.sensor_type = m.sensor_type
WHERE gap_seconds > 5 * median_interval_s
"""


SENSOR_DRIFT_REPORT_SQL = """
WITH d AS (SELECT device_id, sensor_type, CAST(time AS DATE) AS date, avg(sensor_val) AS mean
           FROM sensor_readings
           WHERE sensor_val IS NOT NULL AND time >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
           GROUP BY ALL)
SELECT device_id, sensor_type, count(*) AS days,
       regr_slope(mean, CAST(date - DATE '1970-01-01' AS DOUBLE)) AS slope_per_day,
       min(date) AS first_date, max(date) AS last_date
FROM d GROUP BY ALL HAVING count(*) >= 7
"""


def sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, extremes and row count per series over the whole raw table."""
    return series.sensor_stats(readings(spark, tables_dir))


def sensor_stats_zero_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series statistics with minimum and maximum seeded at 0.0."""
    return series.sensor_stats(readings(spark, tables_dir), zero_seeded=True)


def daily_device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and series, each repeated row counted once."""
    return series.daily_device_stats(readings(spark, tables_dir))


SERIES_SEASONALITY_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_val IS NOT NULL),
m AS (SELECT device_id, sensor_type, avg(sensor_val) AS series_mean FROM v GROUP BY ALL)
SELECT device_id, sensor_type, CAST(epoch_us(time) // 3600000000 % 24 AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(sensor_val) AS hour_mean, any_value(series_mean) AS series_mean, avg(sensor_val) - any_value(series_mean) AS difference
FROM v JOIN m USING (device_id, sensor_type) GROUP BY 1, 2, 3
"""


def series_seasonality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean by hour of day against the series mean, to tell daily cycles from faults."""
    return series.seasonality(readings(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest raw readings."""
    return series.latest_readings(readings(spark, tables_dir), 10)


def latest_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest stored window statistics rows."""
    return series.latest_aggregates(aggregates(spark, tables_dir), 10)


def extract_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty stored raw rows for a quick look."""
    return series.preview(readings(spark, tables_dir), 20)


def latest_value_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest non-null value per device sensor."""
    return series.latest_value_per_series(readings(spark, tables_dir))


def latest_round_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's newest round and the sensors that reported in it."""
    return series.latest_round_per_device(readings(spark, tables_dir))


def latest_aggregate_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored statistics row per window type and series."""
    return series.latest_aggregate_per_series(aggregates(spark, tables_dir))


def silent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices with no reading in the 24 hours before 2025-06-01 00:00 UTC."""
    return series.silent_devices(readings(spark, tables_dir), AS_OF, 24)


def hourly_rollup_from_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics rolled up from stored one-minute tumbling rows."""
    return series.hourly_rollup(aggregates(spark, tables_dir))


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL and primary-key violations of the raw table."""
    return quality.constraint_report(readings(spark, tables_dir))


def aggregate_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL, key and plausibility violations of the aggregates table."""
    return quality.aggregate_constraint_report(aggregates(spark, tables_dir))


def readings_key_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per primary key of the raw table."""
    return quality.dedupe_readings_by_key(readings(spark, tables_dir))


def label_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-type and location spellings that differ only in case or white space."""
    return quality.label_variants(readings(spark, tables_dir))


def device_uptime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: minutes with readings, uptime share and the longest silent stretch."""
    return series.device_uptime(readings(spark, tables_dir))


def sensor_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in a series longer than five times its median interval (connectivity or sensor drop-outs)."""
    return gaps.long_gaps(readings(spark, tables_dir), factor=5.0)


def sensor_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of each series' daily mean over the 90 days before 2025-06-01, to catch slow drift."""
    return series.drift(readings(spark, tables_dir), "2025-03-03T00:00:00", min_days=7)


def machine_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every sensor in each operating run of its device."""
    return run_stats(readings(spark, tables_dir))


def hourly_gapfilled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of every series without gaps; empty hours repeat the mean before them."""
    return gaps.hourly_gapfilled(readings(spark, tables_dir))


def sensor_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each pair of a device's sensors over the rounds that hold both."""
    return pair_correlation(readings(spark, tables_dir))
