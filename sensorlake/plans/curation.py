"""The export's transform step: stored readings, cleaned and made unique, as a lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.curation import conflicting_rows, curated
from sensorlake.session import work_path
from sensorlake.sinks.lake import write_partitioned
from sensorlake.sources.tables import readings

CURATED_READINGS_SQL = """
WITH tidied AS (
  SELECT time, device_id, device_type, sensor_val,
         lower(regexp_replace(trim(sensor_type, ' ' || chr(9) || chr(10) || chr(13)), '[ \\t\\r\\n]+', ' ', 'g')) AS sensor_type,
         regexp_replace(trim(location, ' ' || chr(9) || chr(10) || chr(13)), '[ \\t\\r\\n]+', ' ', 'g') AS place
  FROM sensor_readings),
spellings AS (
  SELECT lower(place) AS label, place AS location FROM tidied WHERE place IS NOT NULL GROUP BY place
  QUALIFY row_number() OVER (PARTITION BY lower(place) ORDER BY count(*) DESC, place) = 1),
cleaned AS (SELECT * FROM tidied LEFT JOIN spellings ON lower(place) = label)
SELECT time, device_id, device_type, sensor_type, sensor_val, location,
       count(*) OVER same AS copies,
       count(DISTINCT sensor_val) OVER same + CAST(count(*) OVER same > count(sensor_val) OVER same AS INTEGER) > 1 AS conflict,
       CAST(time AS DATE) AS date
FROM cleaned
WINDOW same AS (PARTITION BY time, device_id, sensor_type)
QUALIFY row_number() OVER (PARTITION BY time, device_id, sensor_type
                           ORDER BY sensor_val DESC NULLS LAST, device_type DESC NULLS LAST, location DESC NULLS LAST) = 1
"""


def export_curated(source: DataFrame, target: str, conflicts: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Overwrite ``target`` with the clean readings by date, and ``conflicts`` with the stored rows that disagree.

    Returns the lake table as written.
    """
    spark = source.sparkSession
    write_partitioned(curated(source), target, "date", fmt=fmt, options=options)
    stored = spark.read.format(fmt).load(target)
    conflicting_rows(source, stored).write.format(fmt).mode("overwrite").options(**(options or {})).save(conflicts)
    return stored


def curated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical row per stored reading, written to the lake by date."""
    return export_curated(readings(spark, tables_dir), work_path(spark, "curated_readings"), work_path(spark, "conflicting_readings"))
