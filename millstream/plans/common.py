"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators.ingest import decode_readings
from millstream.sources.archive import read_archive
from millstream.sources.tables import read_table, table_path


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_archive(spark, table_path(root, "reading_archive"))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages")


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """The whole log decoded, with ``broker_time`` (the broker timestamp) and ``body`` carried along."""
    d = decode_readings(messages(spark, root), keep=["timestamp", "value"])
    return d.withColumnRenamed("message_timestamp", "broker_time").withColumnRenamed("message_value", "body")


def accepted_messages(spark: SparkSession, root: str) -> DataFrame:
    return decoded_messages(spark, root).where(F.col("reject_reason").isNull())
