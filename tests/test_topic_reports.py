from __future__ import annotations

import json

import pytest
from sensorlake.operators import messages as ops
from sensorlake.schemas import MESSAGE_SCHEMA


BASE = {
    "device_id": 0,
    "device_type": "Press",
    "sensor_type": "temperature",
    "sensor_val": 64.8213,
    "location": "Factory Floor 1",
    "time": "2024-01-01T00:00:01.500000",
}


def _message(spark, values):
    import datetime as dt

    rows = []
    for i, v in enumerate(values):
        body = v if isinstance(v, (str, bytes)) or v is None else json.dumps(v)
        if isinstance(body, str):
            body = body.encode("utf-8")
        rows.append((0, i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), b"0", body, "t"))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _changed(**kw):
    out = dict(BASE)
    for k, v in kw.items():
        if v is KeyError:
            out.pop(k)
        else:
            out[k] = v
    return out


# Each row changes one thing in a well-formed reading (made-up values for the test).
DECODE_CASES = [
    ("extra key", _changed(fw="1.2"), None, True),
    ("id as text", _changed(device_id="1"), None, True),
    ("value as text", _changed(sensor_val="2.5"), None, True),
    ("id with fraction", _changed(device_id=1.9), "bad_device_id", False),
    ("id out of int range", _changed(device_id=2**31), "bad_device_id", False),
    ("null location", _changed(location=None), None, True),
    ("missing location", _changed(location=KeyError), "missing_field", True),
    ("null value", _changed(sensor_val=None), "bad_sensor_val", True),
    ("text value", _changed(sensor_val="high"), "bad_sensor_val", False),
    ("null device type", _changed(device_type=None), None, True),
    ("numeric sensor type", _changed(sensor_type=5), "bad_sensor_type", True),
    ("whole second", _changed(time="2024-01-01T00:00:01"), None, True),
    ("zone suffix", _changed(time="2024-01-01T00:00:01Z"), "bad_time", False),
    ("space separator", _changed(time="2024-01-01 00:00:01"), "bad_time", False),
    ("seven fraction digits", _changed(time="2024-01-01T00:00:01.1234567"), "bad_time", False),
    ("truncated json", '{"device_id": 0, "dev', "not_json", False),
    ("json array", "[]", "not_json", False),
    ("json null", "null", "not_json", False),
    ("tombstone", None, "not_json", False),
    ("not utf-8", b"\xff\xfe{}", "not_json", False),
]


@pytest.mark.parametrize("name,value,reason,lenient", DECODE_CASES, ids=[c[0] for c in DECODE_CASES])
def test_decode_rules(spark, name, value, reason, lenient):
    df = _message(spark, [value])
    got = ops.with_decoded(df).select("reason").collect()[0][0]
    assert got == reason
    assert (ops.lenient_readings(df).count() == 1) == lenient


def test_decoded_values(spark):
    df = _message(spark, [_changed(device_id="17", sensor_val="2.5", time="2024-01-01T00:00:01.5", location="Hall É")])
    row = ops.strict_readings(df).collect()[0]
    assert (row.device_id, row.sensor_val, row.location) == (17, 2.5, "Hall É")
    assert row.time.isoformat().startswith("2024-01-01T00:00:01.500000")


def test_repeated_key_keeps_last_value(spark):
    # Made-up message that names device_id twice.
    body = '{"device_id": 1, "device_type": "Press", "sensor_type": "temperature", "sensor_val": 1.5, ' \
           '"location": null, "time": "2024-01-01T00:00:01", "device_id": 2}'
    row = ops.strict_readings(_message(spark, [body])).collect()[0]
    assert row.device_id == 2


def test_strict_decoding_of_odd_messages(spark):
    """Messages made up for the test: text around the object, and numbers with suffixes."""
    from pyspark.sql import functions as F

    from sensorlake.operators.messages import with_decoded

    good = '{"device_id": 7, "device_type": "Pump", "sensor_type": "current", "sensor_val": 1.5, "location": null, "time": "2025-05-30T10:00:00"}'
    cases = {
        good: True,
        "\n\t" + good + " ": True,
        good + " xyz": False,
        good + good: False,
        good + "," + good: False,
        good.replace("7,", '"7",'): True,
        good.replace("7,", '"7d",'): False,
        good.replace("1.5", '"1.5"'): True,
        good.replace("1.5", '"1.5f"'): False,
    }
    rows = [(0, i, text.encode()) for i, text in enumerate(cases)]
    frame = spark.createDataFrame(rows, "partition int, offset long, value binary")
    frame = frame.withColumn("timestamp", F.current_timestamp()).withColumn("key", F.lit(None).cast("binary")).withColumn("topic", F.lit("t"))
    decoded = with_decoded(frame).orderBy("offset").select("reason").collect()
    assert [r[0] is None for r in decoded] == list(cases.values())
