"""Record schemas, keys and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Reading: one sensor value of one device at one event time.
READING_COLUMNS = ["time", "device_id", "device_type", "sensor_type", "sensor_val", "location"]
READING_KEY = ["time", "device_id", "sensor_type"]
READING_NOT_NULL = ["time", "device_id", "device_type", "sensor_type"]
READING_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType(), True),
        T.StructField("device_id", T.IntegerType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("sensor_type", T.StringType(), True),
        T.StructField("sensor_val", T.DoubleType(), True),
        T.StructField("location", T.StringType(), True),
    ]
)

# A series is one sensor of one device.
SERIES = ["device_id", "device_type", "sensor_type"]

# Aggregate: statistics of one series over one window.
AGGREGATE_COLUMNS = [
    "window_start",
    "window_type",
    "device_id",
    "device_type",
    "sensor_type",
    "average_val",
    "min_val",
    "max_val",
    "count",
]
AGGREGATE_KEY = ["window_start", "window_type", "device_id", "device_type", "sensor_type"]
AGGREGATE_STATS = ["average_val", "min_val", "max_val", "count"]
AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_type", T.StringType(), True),
        T.StructField("device_id", T.IntegerType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("sensor_type", T.StringType(), True),
        T.StructField("average_val", T.DoubleType(), True),
        T.StructField("min_val", T.DoubleType(), True),
        T.StructField("max_val", T.DoubleType(), True),
        T.StructField("count", T.IntegerType(), True),
    ]
)

# Topic record as a message broker exposes it.
MESSAGE_COLUMNS = ["partition", "offset", "timestamp", "key", "value", "topic"]
MESSAGE_POSITION = ["partition", "offset"]
# Arrival order on the topic: broker time, then position.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)

UPDATE_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), True), *AGGREGATE_SCHEMA.fields])

# Fields every JSON reading carries.
JSON_FIELDS = ["device_id", "device_type", "sensor_type", "sensor_val", "location", "time"]
