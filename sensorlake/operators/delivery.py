"""What became of the topic's readings: repair of refused messages, and losses on the way to the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timebuckets import utc_date
from sensorlake.operators.messages import DECODED_COLUMNS, distinct_positions, with_decoded
from sensorlake.schemas import READING_KEY

#: Event times that only the strict rules refuse: a space for the T, or a Z at the end.
REPAIRABLE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?$"


def repaired_readings(messages: DataFrame) -> DataFrame:
    """Refused messages whose fault is harmless, as readings with the ``reason`` of their refusal.

    A missing or null value or location becomes NULL, and a time in another notation is read
    as UTC.  Everything else has to be as in a valid message.  Each topic position counts once.
    """
    doc = F.col("_doc")
    kind = {name: F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant")) for name in ("device_type", "sensor_val", "location", "time")}
    text = F.try_variant_get(doc, "$.time", "string")
    time = F.when((kind["time"] == "STRING") & text.rlike(REPAIRABLE_TIME), F.regexp_replace(F.rtrim(text, F.lit("Z")), " ", "T").try_cast("timestamp"))
    absent = {name: kind[name].isNull() | (kind[name] == "VOID") for name in ("sensor_val", "location")}
    reason = (
        F.when(kind["sensor_val"].isNull() | kind["location"].isNull(), "missing_field")
        .when(kind["sensor_val"] == "VOID", "bad_sensor_val")
        .otherwise("bad_time")
    )
    sound = (
        F.col("_is_object")
        & F.col("_id_ok")
        & F.col("_type_ok")
        & kind["device_type"].isin("STRING", "VOID")
        & (F.col("_val_ok") | absent["sensor_val"])
        & ((kind["location"] == "STRING") | absent["location"])
    )
    refused = with_decoded(messages).where(F.col("reason").isNotNull())
    repaired = refused.withColumns({"_sound": sound, "time": time, "reason": reason}).where("_sound AND time IS NOT NULL")
    return distinct_positions(repaired.select(*DECODED_COLUMNS, "reason"))


def with_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``stored``: whether the raw table holds the reading's key."""
    keys = stored.select(*READING_KEY).distinct().withColumn("stored", F.lit(True))
    return rows.join(keys, READING_KEY, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


def ingest_losses(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Per device and day: readings sent, those missing in the raw table, and those stored with other values only.

    Both sides are reduced to one row per key and value, then to one per key, so resends and
    repeated rows change nothing and none of a key's values are gathered.
    """
    sides = sent.select(*READING_KEY, "sensor_val", F.lit(True).alias("sent"), F.lit(False).alias("stored")).unionByName(
        stored.select(*READING_KEY, "sensor_val", F.lit(False).alias("sent"), F.lit(True).alias("stored"))
    )
    values = sides.groupBy(*READING_KEY, "sensor_val").agg(F.max("sent").alias("sent"), F.max("stored").alias("stored"))
    keys = values.groupBy(*READING_KEY).agg(F.max("sent").alias("sent"), F.max("stored").alias("stored"), F.max(F.col("sent") & F.col("stored")).alias("agrees"))
    return keys.where("sent").groupBy(utc_date("time").alias("date"), "device_id").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if(~F.col("stored")).alias("missing"), F.count_if(F.col("stored") & ~F.col("agrees")).alias("altered")
    )
