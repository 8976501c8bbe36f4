"""Wire format of a sensor reading: one UTF-8 JSON object per broker message.

A message body looks like::

    {"eventId": "...", "equipmentId": "...", "sensorType": "...",
     "timestamp": "2025-03-01 10:00:00" | 1740823200000, "value": 57.18 | "57.18"}

Decoding is done entirely with built-in expressions: the body is parsed once
into a ``VARIANT`` (``try_parse_json``), which keeps the JSON type of every
field so that a number and a string holding digits can be told apart, and each
field is then validated in order.  A message that fails gets the first reason
that applies and null reading columns; it never raises.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reasons, in the order they are checked.
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_TIMESTAMP = "bad_timestamp"
BAD_VALUE = "bad_value"

# Wire timestamps are UTC wall-clock text in this layout, or epoch milliseconds.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999
# A string value must hold a plain decimal number (optional sign, fraction and exponent).
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Truncated values must fit a signed 64-bit integer: [-2^63, 2^63).
LONG_LOWER = -9.223372036854775808e18
LONG_UPPER = 9.223372036854775808e18

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


# The fields of a message that readings keep.
WIRE_FIELDS = ["eventId", "equipmentId", "sensorType", "timestamp", "value"]
DECODED_FIELDS = ["event_id", "equipment_id", "sensor_type", "event_time", "value", "reject_reason"]


def decode_frame(df: DataFrame, body: str, carry: list[str]) -> DataFrame:
    """Add the decoded reading columns and ``reject_reason`` for the message body column ``body``.

    The work is staged in projections so that every row's body is parsed
    once and searched for its fields once: the parsed fields and their values
    are columns of one projection and are only referenced by the next, never
    re-evaluated inside each output expression.  ``carry`` names the columns to
    keep alongside.
    """
    text = F.col(body).cast("string")
    # The parser ignores text after an object. Inside an array, before a last element, it cannot; that
    # element is a new random text each time, which no body can hold.
    end = uuid.uuid4().hex
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{end}"]')))
    whole = (F.try_variant_get("_list", "$[1]", "string") == end) & F.try_variant_get("_list", "$[2]", "variant").isNull()
    # All fields in one step, as each look-up by name compares it with every name in the body.
    wanted = "struct<" + ", ".join(f"{name}: variant" for name in WIRE_FIELDS) + ">"
    parsed = df.select(*carry, listed.alias("_list"), text.rlike(r"^\s*\{").alias("_brace")).select(
        *carry, F.when(whole, F.try_variant_get("_list", "$[0]", wanted)).alias("_fields"), "_brace"
    )
    types = [F.schema_of_variant(f"_fields.{name}").alias(f"_type_{name}") for name in WIRE_FIELDS]
    found = parsed.select(*carry, "_fields", (F.col("_fields").isNotNull() & F.col("_brace")).alias("_object"), *types)
    # A field is only read as what it is: reading a text as a number costs an exception.
    read = lambda name, kind: F.try_variant_get(f"_fields.{name}", "$", kind)
    text_of = lambda name: F.when(F.col(f"_type_{name}") == "STRING", read(name, "string"))
    number_of = lambda name, kind: F.when(_is_number(F.col(f"_type_{name}")), read(name, kind))
    fields = found.select(
        *carry,
        "_object",
        text_of("equipmentId").alias("_eq"),
        text_of("sensorType").alias("_st"),
        text_of("eventId").alias("_id"),
        text_of("timestamp").alias("_ts_text"),
        number_of("timestamp", "decimal(38,6)").alias("_ms"),
        text_of("value").alias("_val_text"),
        number_of("value", "double").alias("_val_num"),
    )
    ts_text, ms, val_text = F.col("_ts_text"), F.col("_ms"), F.col("_val_text")
    ms_ok = (ms == F.floor(ms)) & ms.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    # The pattern leaves nothing for a time format to decide, and a cast is several times as fast.
    event_time = (
        F.when(ts_text.rlike(WIRE_TIME_PATTERN), F.concat(ts_text, F.lit("Z")).try_cast("timestamp"))
        .when(ms_ok, F.timestamp_millis(ms.cast("long")))
    )
    value = F.coalesce("_val_num", F.when(val_text.rlike(DECIMAL_TEXT_PATTERN), val_text.try_cast("double")))
    typed = fields.select(*carry, "_object", "_eq", "_st", "_id", event_time.alias("_time"), value.alias("_value"))
    value_ok = (
        F.col("_value").isNotNull() & ~F.isnan("_value")
        & (F.col("_value") >= F.lit(LONG_LOWER)) & (F.col("_value") < F.lit(LONG_UPPER))
    )
    reason = (
        F.when(~F.col("_object"), F.lit(MALFORMED))
        .when(F.col("_eq").isNull() | F.col("_st").isNull(), F.lit(MISSING_KEY))
        .when(F.col("_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(~F.coalesce(value_ok, F.lit(False)), F.lit(BAD_VALUE))
    )
    judged = typed.select(*carry, "_eq", "_st", "_id", "_time", "_value", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return judged.select(
        *carry,
        F.when(ok, F.col("_id")).alias("event_id"),
        F.when(ok, F.col("_eq")).alias("equipment_id"),
        F.when(ok, F.col("_st")).alias("sensor_type"),
        F.when(ok, F.col("_time")).alias("event_time"),
        F.when(ok, F.col("_value")).alias("value"),
        "reject_reason",
    )


def body_fields(body: Column) -> Column:
    """The fields of a JSON object, as an array of ``key`` (escapes resolved) and ``json_type``.

    Null unless the body is one valid JSON object in UTF-8. Only its own fields
    are listed, not those of objects inside; of a repeated name the last value counts.
    """
    text = body.cast("string")
    # As the only field of another object, besides a mark that no body can hold, the body cannot be followed by anything.
    mark = uuid.uuid4().hex
    wrapped = F.concat(F.lit('{"body":'), text, F.lit(f',"{mark}":1}}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, f"body map<string, variant>, `{mark}` int", strict)
    alone = F.json_object_keys(wrapped) == F.array(F.lit("body"), F.lit(mark))
    whole = F.is_valid_utf8(text) & alone & (parsed[mark] == 1)
    fields = F.map_entries(parsed["body"])
    names = F.transform(fields, lambda f: f["key"])
    is_last = lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["key"])
    once = F.when(F.size(F.array_distinct(names)) < F.size(names), F.filter(fields, is_last)).otherwise(fields)
    return F.when(whole, F.transform(once, lambda f: F.struct(f["key"].alias("key"), _wire_type(f["value"]).alias("json_type"))))


def _wire_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``, as the value is written."""
    t = F.schema_of_variant(value)
    return (
        F.when(t.isNull() | (t == "VOID"), "null").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise("number")
    )


def encoded_message(
    event_id="event_id", equipment_id="equipment_id", sensor_type="sensor_type", event_time="event_time", value="value"
) -> Column:
    """The wire JSON of a reading: camelCase fields, UTC time to the second, null id omitted."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return F.to_json(
        F.struct(
            c(event_id).alias("eventId"),
            c(equipment_id).alias("equipmentId"),
            c(sensor_type).alias("sensorType"),
            c(event_time).alias("timestamp"),
            c(value).alias("value"),
        ),
        {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"},
    )
