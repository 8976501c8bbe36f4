"""From broker messages to archive rows and back.

``decode_readings`` turns the broker envelope into typed readings with a
reject reason; ``attach_provenance`` gives accepted readings their archive row
form; ``encode_readings`` writes readings back in the wire format.  All three
are projections, so they work unchanged on streams.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.codec import decode_frame, encoded_message
from millstream.functions.time import iso_weekday
from millstream.schemas import ARCHIVE_COLUMNS

ENVELOPE = ["topic", "kafka_partition", "kafka_offset"]
DECODED_COLUMNS = ENVELOPE + ["event_id", "equipment_id", "sensor_type", "event_time", "value", "reject_reason"]


def decode_readings(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every message: envelope columns, reading columns and ``reject_reason``.

    ``messages`` has the broker columns ``topic, partition, offset, value``
    (as Spark's Kafka source delivers them).  ``keep`` names further message
    columns to carry along; ``value`` and ``timestamp`` come out as
    ``message_value`` and ``message_timestamp``.
    """
    extra = [F.col(c).alias(f"message_{c}") if c in ("value", "timestamp") else F.col(c) for c in (keep or [])]
    extra_names = [f"message_{c}" if c in ("value", "timestamp") else c for c in (keep or [])]
    envelope = messages.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").alias("_body"),
        *extra,
    )
    decoded = decode_frame(envelope, "_body", ENVELOPE + extra_names).select(*DECODED_COLUMNS, *extra_names)
    # Decode metrics (messages, rejects) for listeners and streaming progress.  The observation also
    # keeps filters on the decoded columns above it, so the parse runs once per message instead of
    # being inlined into a pushed-down filter.
    return decoded.observe(
        f"decode_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("messages"),
        F.count("reject_reason").alias("rejected"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNotNull())


def attach_provenance(decoded: DataFrame, *keep: str) -> DataFrame:
    """Accepted readings in archive row form: reading, offset, topic, partition and ISO weekday; then the columns ``keep``."""
    return accepted(decoded).withColumn("day_of_week", iso_weekday("event_time")).select(*ARCHIVE_COLUMNS, *keep)


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the raw body and the reason, for the quarantine table."""
    decoded = decode_readings(messages, keep=["timestamp", "value"])
    return rejected(decoded).select(
        *ENVELOPE,
        F.col("message_timestamp").alias("broker_time"),
        F.col("message_value").alias("body"),
        "reject_reason",
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Wire messages of readings: ``topic, kafka_partition, kafka_offset`` kept, ``value`` the JSON body."""
    keep = [c for c in ENVELOPE if c in readings.columns]
    return readings.select(*keep, encoded_message().alias("value"))


def from_start_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after the start offset of their topic partition.

    ``starts`` holds ``topic, kafka_partition, start_offset`` (one row per
    partition, so it is tiny and broadcast); partitions without a row keep
    all their messages.  On a Kafka source, pass the same offsets as
    ``startingOffsets`` so the broker never sends the skipped messages.
    """
    s = starts.select(
        F.col("topic").alias("_s_topic"), F.col("kafka_partition").alias("_s_partition"), "start_offset"
    )
    joined = messages.join(
        F.broadcast(s),
        (messages["topic"] == s["_s_topic"]) & (messages["partition"] == s["_s_partition"]),
        "left",
    )
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).select(
        *messages.columns
    )
