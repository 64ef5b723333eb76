"""Made-up rows for tests that need a certain reading or message."""

from __future__ import annotations

import datetime as dt
import json

from sensorlake.schemas import MESSAGE_SCHEMA, READING_SCHEMA

START = dt.datetime(2025, 5, 20, 10, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def readings(spark, rows: list[tuple]):
    """Stored readings from ``seconds, device_id, sensor_type, sensor_val`` and, if given, ``device_type, location``."""
    full = [(at(r[0]), r[1], r[4] if len(r) > 4 else "Pump", r[2], r[3], r[5] if len(r) > 5 else None) for r in rows]
    return spark.createDataFrame(full, READING_SCHEMA)


def messages(spark, rows: list[tuple]):
    """Topic records from ``offset, seconds`` of event time and a dict of fields that differ from a valid reading; None as a value leaves the field out."""
    full = []
    for offset, seconds, changes in rows:
        reading = {"device_id": 1, "device_type": "Pump", "sensor_type": "current", "sensor_val": 1.0, "location": "Hall", "time": at(seconds).strftime("%Y-%m-%dT%H:%M:%S")}
        text = json.dumps({k: v for k, v in {**reading, **changes}.items() if v is not None}).replace('"null"', "null")
        full.append((0, offset, at(seconds + 1), b"1", text.encode(), "plant-telemetry"))
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def message(spark, offset: int, time: str, **changes):
    """One topic record with a given event time."""
    return messages(spark, [(offset, (dt.datetime.fromisoformat(time + "+00:00") - START).total_seconds(), changes)])
