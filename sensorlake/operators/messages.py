"""Topic messages: decoding, quarantine and topic-level diagnostics.

A topic dump (or a Kafka stream) has the columns ``partition, offset,
timestamp, key, value, topic``.  A record stored twice at one position
(same partition and offset) is one record; producer resends (same key and
value at a new offset) are distinct records.

Decoding narrows each row to the decoded columns on the map side before any
shuffle, so deduplication of positions moves small rows, never the raw JSON
(which may carry multi-kilobyte diagnostic strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import decode
from sensorlake.functions.timebuckets import utc_date
from sensorlake.schemas import READING_COLUMNS

DECODED_COLUMNS = ["partition", "offset", "timestamp", *READING_COLUMNS]


def _one_row(*columns) -> F.Column:
    # A one-element inline: the columns become generated output, which the
    # optimizer does not substitute into filters pushed down from above.
    return F.inline(F.array(F.struct(*columns)))


def with_decoded(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed VARIANT, the typed fields, validity flags, ``reason`` and ``_lenient_ok``.

    The JSON is parsed once per record and each field is extracted once.
    Parse and verdicts are produced by one-row ``inline`` generators, so a
    filter on ``reason`` or ``_lenient_ok`` stays above them; pushed below a
    plain projection, every use of them in the filter would be replaced by its
    own copy of the parse and of the field checks.
    """
    parsed_cols = decode.parsed_columns(value)
    parsed = messages.select("*", _one_row(*[c.alias(n) for n, c in parsed_cols.items()]))
    fields = parsed.withColumns(decode.field_columns(F.col("_doc")))
    return fields.select(
        "*", _one_row(decode.reject_reason().alias("reason"), decode.lenient_keep().alias("_lenient_ok"))
    )


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Copies stored at one position are identical records, so their derived
    columns are identical too and a whole-row ``distinct`` keeps one row per
    position.  It plans as a hash aggregate on the narrow columns the caller
    kept (``dropDuplicates`` would carry each column in a sort-based buffer).
    """
    return df.distinct()


def strict_readings(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Strictly valid readings with their position and arrival time."""
    valid = with_decoded(messages).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)
    return distinct_positions(valid) if dedupe else valid


def lenient_readings(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Leniently decoded readings: missing or null fields are NULL."""
    kept = with_decoded(messages).where(F.col("_lenient_ok")).select(*DECODED_COLUMNS)
    return distinct_positions(kept) if dedupe else kept


def quarantine(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every record strict decoding refuses, with the first failing check."""
    refused = with_decoded(messages).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", decode.lossy_text("value").alias("value_text"), "reason"
    )
    return distinct_positions(refused) if dedupe else refused


def reject_summary(messages: DataFrame) -> DataFrame:
    """Daily refused records per reason, with their share of that day's records."""
    per_record = distinct_positions(with_decoded(messages).select("partition", "offset", "timestamp", "reason"))
    counts = per_record.groupBy(utc_date("timestamp").alias("date"), "reason").agg(F.count(F.lit(1)).alias("records"))
    # The counts frame holds a handful of rows per date, so the per-date window is small.
    day_total = F.sum("records").over(Window.partitionBy("date"))
    return counts.withColumn("share", F.col("records") / day_total).where(F.col("reason").isNotNull()).select(
        "date", "reason", "records", "share"
    )


def topic_text(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid sequences replaced) with position and arrival time."""
    return messages.select(
        "partition",
        "offset",
        "timestamp",
        decode.lossy_text("key").alias("key_text"),
        decode.lossy_text("value").alias("value_text"),
    )


def offset_gap_check(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, missing offsets and positions stored more than once."""
    per_position = messages.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("_ts_lo"), F.max("timestamp").alias("_ts_hi")
    )
    summary = per_position.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("_copies").alias("_rows"),
        F.min("_ts_lo").alias("first_ts"),
        F.max("_ts_hi").alias("last_ts"),
    )
    return summary.select(
        "partition",
        "first_offset",
        "last_offset",
        "positions",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("positions")).alias("missing"),
        (F.col("_rows") - F.col("positions")).alias("repeated"),
        "first_ts",
        "last_ts",
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of identical key and value bytes stored at two or more positions.

    Values are grouped by length and SHA-256 digest with the key, so the
    shuffle carries 32-byte digests instead of whole message bodies.  Every
    aggregate combines map-side, so one hot message resent many times is
    reduced before the shuffle.
    """
    positions = distinct_positions(
        messages.where(F.col("value").isNotNull()).select(
            "partition",
            "offset",
            "timestamp",
            "key",
            F.sha2(F.col("value"), 256).alias("_digest"),
            F.length("value").alias("_len"),
        )
    )
    groups = positions.groupBy("key", "_len", "_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "copies",
        "last_timestamp",
    )


def message_volume(messages: DataFrame) -> DataFrame:
    """Records per key and arrival day, the key's share of the day and partitions used."""
    positions = distinct_positions(messages.select("partition", "offset", "timestamp", "key"))
    per_key = positions.groupBy(utc_date("timestamp").alias("date"), decode.lossy_text("key").alias("key_text")).agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("partition").alias("partitions")
    )
    # Day totals are one row per date; joining them back keeps a day's keys spread over tasks.
    totals = per_key.groupBy("date").agg(F.sum("messages").alias("_day"))
    return per_key.join(totals, "date").select(
        "date", "key_text", "messages", (F.col("messages") / F.col("_day")).alias("share"), "partitions"
    )


def first_arrival_per_key(readings: DataFrame, key: list[str] = ("time", "device_id", "sensor_type")) -> DataFrame:
    """One reading per key: the values of its earliest arrival (timestamp, partition, offset).

    ``min`` over a struct led by the arrival order combines map-side, so a
    key repeated many times never gathers in one task.
    """
    key = list(key)
    others = [c for c in ("device_type", "sensor_val", "location") if c not in key]
    first = F.min(F.struct("timestamp", "partition", "offset", *others)).alias("_f")
    return readings.groupBy(*key).agg(first).select(
        *key, *[F.col(f"_f.{c}").alias(c) for c in others], F.col("_f.partition").alias("partition"), F.col("_f.offset").alias("offset"),
        F.col("_f.timestamp").alias("timestamp"),
    )
