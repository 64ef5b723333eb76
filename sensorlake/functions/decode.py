"""Column expressions that turn topic message bytes into typed readings.

The JSON is parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON type of every field.  That lets the strict rules tell a number from a
numeric string, a JSON ``null`` from a missing key, and a whole number from a
fraction, all inside the JVM with no Python UDF.

Strict rules (the event-time job):
  * the value is UTF-8 text holding a JSON object;
  * all six fields ``device_id, device_type, sensor_type, sensor_val,
    location, time`` are present (``null`` counts as present; a
    ``device_type`` or ``location`` that is neither text nor ``null`` does not);
  * ``device_id`` is a whole number, or a string holding one, within int range;
  * ``sensor_type`` is a string;
  * ``sensor_val`` is a number or a numeric string, not null;
  * ``time`` is text ``yyyy-MM-ddTHH:mm:ss`` with an optional ``.`` and 1-6
    fraction digits and no zone, read as UTC.
The first failing rule, in that order, names the reject reason.

Lenient rules (the SQL job): the value must be a JSON object; every field is
taken when present and is NULL when missing or ``null``; a record is dropped
when ``device_id`` is present but not a whole int, ``sensor_val`` is present
but not numeric, or ``time`` is present in any other form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time on the wire: ISO-8601 local date-time, optional 1-6 digit fraction, no zone.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"

# Numbers sent as text; a cast alone would also take suffixes such as "7d".
NUMBER_TEXT_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Reject reasons, in the order the strict checks are applied.
REJECT_REASONS = [
    "not_json",
    "missing_field",
    "bad_device_id",
    "bad_sensor_type",
    "bad_sensor_val",
    "bad_time",
]

INT_MIN = -2147483648
INT_MAX = 2147483647

JSON_FIELD_NAMES = ("device_id", "device_type", "sensor_type", "sensor_val", "location", "time")


def utf8_text(col: str | Column) -> Column:
    """Bytes as text when they are valid UTF-8, else NULL."""
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def lossy_text(col: str | Column) -> Column:
    """Bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.make_valid_utf8(text)


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def _is_number(type_name: Column) -> Column:
    return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | type_name.startswith(
        "DECIMAL"
    )


def _is_numeric_text(kind: Column, value: Column) -> Column:
    return (kind == F.lit("STRING")) & F.try_variant_get(value, "$", "string").rlike(NUMBER_TEXT_PATTERN)


def parsed_columns(value: str | Column = "value") -> dict[str, Column]:
    """The text of a message value and its parsed VARIANT (NULL when not JSON)."""
    text = utf8_text(value)
    # The parser stops after the first value; inside an array, anything that follows shows.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = (F.try_variant_get(listed, "$[1]", "int") == 0) & F.variant_get(listed, "$[2]", "variant").isNull()
    return {"_text": text, "_doc": F.when(alone, F.variant_get(listed, "$[0]", "variant"))}


def field_columns(doc: Column | None = None, text: Column | None = None) -> dict[str, Column]:
    """Typed field values and validity flags computed from a parsed VARIANT column.

    Each field is looked up once in the document; its JSON type and typed
    value are then read from the extracted sub-value.
    """
    doc = F.col("_doc") if doc is None else doc
    text = F.col("_text") if text is None else text
    sub = {name: _field(doc, name) for name in JSON_FIELD_NAMES}
    kind = {name: F.schema_of_variant(sub[name]) for name in JSON_FIELD_NAMES}
    # Whole numbers in int range are exact in a double, so a double exposes a fraction.
    id_num = F.try_variant_get(sub["device_id"], "$", "double")
    val_num = F.try_variant_get(sub["sensor_val"], "$", "double")
    time_text = F.try_variant_get(sub["time"], "$", "string")
    time_ok = (
        (kind["time"] == F.lit("STRING"))
        & time_text.rlike(TIME_TEXT_PATTERN)
        & time_text.try_cast("timestamp").isNotNull()
    )
    id_ok = (
        (_is_number(kind["device_id"]) | _is_numeric_text(kind["device_id"], sub["device_id"]))
        & id_num.isNotNull()
        & (id_num == F.floor(id_num))
        & id_num.between(INT_MIN, INT_MAX)
    )
    val_ok = (_is_number(kind["sensor_val"]) | _is_numeric_text(kind["sensor_val"], sub["sensor_val"])) & val_num.isNotNull()
    present = {name: sub[name].isNotNull() for name in JSON_FIELD_NAMES}
    is_label = {name: F.coalesce(kind[name].isin("STRING", "VOID"), F.lit(False)) for name in ("device_type", "location")}
    is_null = {name: F.is_variant_null(sub[name]) for name in ("device_id", "sensor_val", "time")}
    # A valid JSON text that opens with a brace is an object.
    is_object = doc.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")
    return {
        "_is_object": F.coalesce(is_object, F.lit(False)),
        "_all_present": present["device_id"]
        & is_label["device_type"]
        & present["sensor_type"]
        & present["sensor_val"]
        & is_label["location"]
        & present["time"],
        "_id_ok": F.coalesce(id_ok, F.lit(False)),
        "_type_ok": F.coalesce(kind["sensor_type"] == F.lit("STRING"), F.lit(False)),
        "_val_ok": F.coalesce(val_ok, F.lit(False)),
        "_time_ok": F.coalesce(time_ok, F.lit(False)),
        # Lenient view: a field that is missing or null is acceptable.
        "_id_absent": ~present["device_id"] | is_null["device_id"],
        "_val_absent": ~present["sensor_val"] | is_null["sensor_val"],
        "_time_absent": ~present["time"] | is_null["time"],
        "device_id": F.when(F.coalesce(id_ok, F.lit(False)), id_num.cast("int")),
        "device_type": F.try_variant_get(sub["device_type"], "$", "string"),
        "sensor_type": F.try_variant_get(sub["sensor_type"], "$", "string"),
        "sensor_val": F.when(F.coalesce(val_ok, F.lit(False)), val_num),
        "location": F.try_variant_get(sub["location"], "$", "string"),
        "time": F.when(F.coalesce(time_ok, F.lit(False)), time_text.try_cast("timestamp")),
    }


def reject_reason() -> Column:
    """First failing strict check, or NULL for a valid message (needs ``field_columns``)."""
    passed = ["_is_object", "_all_present", "_id_ok", "_type_ok", "_val_ok", "_time_ok"]
    verdict = None
    for flag, reason in zip(passed, REJECT_REASONS):
        verdict = (F.when if verdict is None else verdict.when)(~F.col(flag), F.lit(reason))
    return verdict


def lenient_keep() -> Column:
    """Whether the lenient decoder keeps a message (needs ``field_columns``)."""
    return (
        F.col("_is_object")
        & (F.col("_id_absent") | F.col("_id_ok"))
        & (F.col("_val_absent") | F.col("_val_ok"))
        & (F.col("_time_absent") | F.col("_time_ok"))
    )
