"""Readings to topic messages, and publishing them keyed by device.

The value is the JSON object of the six reading fields: strings as stored,
NULL as JSON ``null`` (never omitted), ``sensor_val`` rounded half-to-even to
4 decimals, ``time`` as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC with no zone.
The key is the device id as decimal text, so a keyed producer keeps each
device on one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wire format of event times: six fraction digits, no zone.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Producer settings of the telemetry publisher: all replicas acknowledge, 5 retries,
# gzip batches of up to 16 KiB or 10 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
}


def encode_messages(readings: DataFrame) -> DataFrame:
    """``(key, value)`` binary pairs, one per reading."""
    body = F.struct(
        F.col("device_id"),
        F.col("device_type"),
        F.col("sensor_type"),
        F.bround(F.col("sensor_val"), 4).alias("sensor_val"),
        F.col("location"),
        F.date_format(F.col("time"), WIRE_TIME_FORMAT).alias("time"),
    )
    value = F.to_json(body, {"ignoreNullFields": "false"})
    return readings.select(
        F.encode(F.col("device_id").cast("string"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def assign_partitions(messages: DataFrame, partitions: int) -> DataFrame:
    """Add ``partition``: a hash of the key, so all messages of a key share one partition."""
    return messages.withColumn("partition", F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int"))


def publish(messages: DataFrame, topic: str, fmt: str = "kafka", path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write keyed messages to the topic.

    With ``fmt="kafka"`` the producer settings above apply and the explicit
    ``partition`` column is honoured.  Any other format writes a topic dump
    folder at ``path`` with the same columns, partitioned like the topic.
    """
    if fmt == "kafka":
        writer = messages.select("key", "value", "partition").write.format("kafka").option("topic", topic)
        for key, value in {**PRODUCER_OPTIONS, **(options or {})}.items():
            writer = writer.option(key, value)
        writer.save()
        return
    (
        messages.withColumn("topic", F.lit(topic))
        .hint("rebalance", F.col("partition"))
        .write.format(fmt)
        .mode("append")
        .partitionBy("partition")
        .save(path)
    )
