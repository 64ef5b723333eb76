from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from sensorlake.operators import encode
from sensorlake.operators.messages import strict_readings
from sensorlake.sources.tables import readings


def _within(approx, exact, rel):
    return abs(approx - exact) <= rel * exact


def _rank_ok(values, v, q, slack):
    # A value repeated k times covers k consecutive ranks; any of them may count.
    lowest = sum(1 for x in values if x < v) + 1
    highest = sum(1 for x in values if x <= v)
    target = q * len(values)
    return lowest - slack <= target <= highest + slack


def test_encode_round_trip(spark, tables_dir):
    stored = readings(spark, tables_dir)
    msgs = encode.encode_messages(stored)
    assert msgs.count() == stored.count()
    sample = msgs.limit(50).collect()
    for m in sample:
        body = json.loads(m.value.decode("utf-8"))
        assert set(body) == {"device_id", "device_type", "sensor_type", "sensor_val", "location", "time"}
        assert m.key.decode("utf-8") == str(body["device_id"])
        assert len(body["time"]) == 26
    rows = msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id()).withColumn(
        "timestamp", F.current_timestamp()
    )
    decoded = strict_readings(rows, dedupe=False).select("time", "device_id", "device_type", "sensor_type", "sensor_val", "location")
    expected = stored.where(F.col("sensor_val").isNotNull()).withColumn("sensor_val", F.bround("sensor_val", 4)).select(*decoded.columns)
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0
