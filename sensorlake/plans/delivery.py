"""Repair of refused topic messages, and the audit of what reached the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.delivery import ingest_losses, repaired_readings, with_stored
from sensorlake.operators.messages import first_arrival_per_key, strict_readings
from sensorlake.plans.topic_reports import DECODED_MESSAGES_CTE
from sensorlake.schemas import READING_COLUMNS, READING_KEY
from sensorlake.session import work_path
from sensorlake.sinks.raw import RawReadingsTable
from sensorlake.sources.tables import messages, readings

QUARANTINE_RECOVERY_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
fields AS (
  SELECT "partition", "offset", device_id, device_type, sensor_type, sensor_val, location,
         json_extract(txt, '$.sensor_val') AS val, json_extract(txt, '$.location') AS place, json_type(txt, '$.location') AS place_t,
         json_type(txt, '$.device_type') AS kind_t, json_type(txt, '$.sensor_type') AS sensor_t, json_type(txt, '$.time') AS time_t,
         json_extract_string(txt, '$.time') AS time_txt
  FROM decoded WHERE reason IS NOT NULL AND reason <> 'not_json'),
repaired AS (
  SELECT "partition", "offset",
         CASE WHEN time_t = 'VARCHAR' AND regexp_full_match(time_txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?Z?')
              THEN CAST(TRY_CAST(replace(rtrim(time_txt, 'Z'), 'T', ' ') AS TIMESTAMP) AS TIMESTAMPTZ) END AS time,
         device_id, device_type, sensor_type, sensor_val, location,
         CASE WHEN val IS NULL OR place IS NULL THEN 'missing_field' WHEN json_type(val) = 'NULL' THEN 'bad_sensor_val' ELSE 'bad_time' END AS reason
  FROM fields
  WHERE device_id IS NOT NULL AND sensor_t = 'VARCHAR' AND kind_t IN ('VARCHAR', 'NULL')
    AND (sensor_val IS NOT NULL OR val IS NULL OR json_type(val) = 'NULL') AND (place IS NULL OR place_t IN ('VARCHAR', 'NULL')))
SELECT r.*, EXISTS (SELECT 1 FROM sensor_readings s WHERE s.time = r.time AND s.device_id = r.device_id AND s.sensor_type = r.sensor_type) AS stored
FROM repaired r WHERE time IS NOT NULL
"""

INGEST_LOSS_AUDIT_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
sent AS (SELECT DISTINCT time, device_id, sensor_type, sensor_val FROM decoded WHERE reason IS NULL),
keys AS (
  SELECT s.time, s.device_id, s.sensor_type, count(r.time) > 0 AS stored, coalesce(bool_or(r.sensor_val = s.sensor_val), false) AS agrees
  FROM sent s LEFT JOIN sensor_readings r ON r.time = s.time AND r.device_id = s.device_id AND r.sensor_type = s.sensor_type
  GROUP BY ALL)
SELECT CAST(time AS DATE) AS date, device_id, count(*) AS sent, count_if(NOT stored) AS missing, count_if(stored AND NOT agrees) AS altered
FROM keys GROUP BY ALL
"""

#: The repair's name among the writers of the raw table.
REPAIR = "quarantine-recovery"


def recover(source: DataFrame, table: RawReadingsTable) -> DataFrame:
    """Add what can be repaired of a topic's refused messages to the raw table, the first arrival of each new key.

    Returns all repaired messages as the table stood before.  Keys that the table holds already
    are not added again, so a rerun adds nothing.
    """
    path = work_path(source.sparkSession, "repaired-readings")
    with_stored(repaired_readings(source), table.read()).write.parquet(path)
    repaired = source.sparkSession.read.parquet(path)
    table.append_first_arrivals(repaired.where("NOT stored"), table.next_batch(REPAIR), writer=REPAIR)
    return repaired


def quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused topic messages that could be repaired; those not yet stored are added to (a copy of) the raw table."""
    table = RawReadingsTable(spark, work_path(spark, "raw_readings")).create(readings(spark, tables_dir).select(*READING_COLUMNS))
    return recover(messages(spark, tables_dir), table).select("partition", "offset", *READING_COLUMNS, "reason", "stored")


def missing_readings(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid readings whose key the raw table lacks, the first arrival of each, ready to be loaded again."""
    return first_arrival_per_key(sent).join(stored.select(*READING_KEY), READING_KEY, "left_anti").select(*READING_COLUMNS)


def audit(source: DataFrame, stored: DataFrame, missing: str) -> DataFrame:
    """Losses per device and day; the missing readings are written to ``missing``."""
    path = work_path(source.sparkSession, "sent-readings")
    strict_readings(source, dedupe=False).write.parquet(path)
    sent = source.sparkSession.read.parquet(path)
    missing_readings(sent, stored).write.mode("overwrite").parquet(missing)
    return ingest_losses(sent, stored)


def ingest_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid topic readings are missing or altered in the raw table, per device and day."""
    return audit(messages(spark, tables_dir), readings(spark, tables_dir), work_path(spark, "missing-readings"))
