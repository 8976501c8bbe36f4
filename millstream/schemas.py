"""Declared schemas of the tables this library reads and writes.

Columns are always resolved by name, never by position, so files written with
a different column order read back the same.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ["equipment_id", "sensor_type"]
READING_COLUMNS = ["event_id", "equipment_id", "sensor_type", "event_time", "value"]
PROVENANCE_COLUMNS = ["kafka_offset", "topic", "kafka_partition", "day_of_week"]
ARCHIVE_COLUMNS = READING_COLUMNS + PROVENANCE_COLUMNS
VIEW_KEY = ["view_name", "equipment_id", "record_date", "sensor_type"]

READING = StructType(
    [
        StructField("event_id", StringType()),
        StructField("equipment_id", StringType()),
        StructField("sensor_type", StringType()),
        StructField("event_time", TimestampType()),
        StructField("value", DoubleType()),
    ]
)

ARCHIVE = StructType(
    READING.fields
    + [
        StructField("kafka_offset", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("day_of_week", IntegerType()),
    ]
)

# Broker log as a stream source delivers it (a subset of Spark's Kafka source columns).
MESSAGE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

ROSTER = StructType(
    [
        StructField("equipment_id", StringType()),
        StructField("plant", StringType()),
        StructField("kind", StringType()),
        StructField("model", StringType()),
        StructField("sensors", ArrayType(StringType())),
        StructField("commissioned_on", DateType()),
    ]
)

VIEW_ROW = StructType(
    [
        StructField("view_name", StringType()),
        StructField("equipment_id", StringType()),
        StructField("record_date", DateType()),
        StructField("sensor_type", StringType()),
        StructField("total_count", LongType()),
        StructField("total_sum", LongType()),
        StructField("updated_at", TimestampType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
    ]
)

CONSOLE_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

MAINTENANCE = StructType(
    [
        StructField("record_id", LongType()),
        StructField("equipment_id", StringType()),
        StructField("sensor_type", StringType()),
        StructField("opened_at", TimestampType()),
        StructField("closed_at", TimestampType()),
        StructField("action", StringType()),
        StructField("failure", BooleanType()),
        StructField("note", StringType()),
    ]
)

# Work orders of the earlier maintenance system.
SERVICE_ORDER = StructType(
    [f for f in MAINTENANCE.fields if f.name != "note"]
    + [StructField("load_pct", DoubleType()), StructField("part_origin", StringType())]
)

DOCUMENT = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)

TABLE_SCHEMAS = {
    "sensor_messages": MESSAGE,
    "reading_archive": ARCHIVE,
    "equipment_roster": ROSTER,
    "view_updates": VIEW_ROW,
    "console_lines": CONSOLE_LINE,
    "maintenance_log": MAINTENANCE,
    "service_history": SERVICE_ORDER,
    "documents": DOCUMENT,
}
