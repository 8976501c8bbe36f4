"""Lasting shifts of a sensor's level, found by cumulative sums over its scores.

A single spike is no shift: scores are limited, and only what exceeds an
allowance adds to the sum for its direction. The sums go on from hour to hour and
from run to run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millstream.functions.time import floor_to, utc_date
from millstream.schemas import KEY
from millstream.sources import changelog

# Scores count up to GREATEST; ALLOWANCE of each is usual; a sum above LIMIT is an alarm.
GREATEST, ALLOWANCE, LIMIT = 3.0, 0.5, 8.0

PLACE = "topic string, kafka_partition int, kafka_offset long"
SCORED = f"equipment_id string, sensor_type string, hour timestamp, at timestamp, {PLACE}, score double, day date"
SUM = "struct<total: double, since: timestamp, readings: long>"
ALARM = (
    "struct<direction: string, started_at: timestamp, detected_at: timestamp, readings: long, "
    "topic: string, kafka_partition: int, kafka_offset: long>"
)
HOUR = f"equipment_id string, sensor_type string, hour timestamp, up {SUM}, down {SUM}, alarms array<{ALARM}>"


class _Sums:
    """The two sums of one sensor: total, time of the first reading since it was 0, and readings since then."""

    def __init__(self, up: dict | None = None, down: dict | None = None):
        start = {"total": 0.0, "since": None, "readings": 0}
        self.held = {"up": up or start, "down": down or start}

    def add(self, score: float, at) -> str | None:
        """Take in a score; the direction if this is an alarm, after which ``restart`` is due."""
        score = max(-GREATEST, min(GREATEST, score))
        for direction, change in (("up", score - ALLOWANCE), ("down", -score - ALLOWANCE)):
            before = self.held[direction]
            total = before["total"] + change
            if total > 0:
                self.held[direction] = {"total": total, "since": before["since"] or at, "readings": before["readings"] + 1}
            else:
                self.held[direction] = {"total": 0.0, "since": None, "readings": 0}
        return next((d for d, s in self.held.items() if s["total"] > LIMIT), None)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums at the end of each hour with readings, and its alarms, for rows in the order of sensor and time.

    Only the sensor at hand is held, so a sensor may have any number of readings.
    """
    key, hour, sums, alarms, schema = None, None, _Sums(), [], None
    for batch in batches:
        schema = pa.schema([
            batch.schema.field(c) for c in ("equipment_id", "sensor_type", "hour", "up", "down")
        ] + [pa.field("alarms", pa.list_(pa.struct([
            ("direction", pa.string()), ("started_at", batch.schema.field("at").type), ("detected_at", batch.schema.field("at").type),
            ("readings", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
        ])))])
        done = []
        for row in batch.to_pylist():
            own = (row["equipment_id"], row["sensor_type"])
            if hour is not None and (own, row["hour"]) != (key, hour):
                done.append((*key, hour, *sums.held.values(), alarms))
                hour, alarms = None, []
            if own != key:
                key, sums = own, _Sums()
            if row["score"] is None:  # the sums before the first hour
                sums = _Sums(row["up"], row["down"])
                continue
            hour = row["hour"]
            if direction := sums.add(row["score"], row["at"]):
                found = sums.held[direction]
                alarms.append({
                    "direction": direction, "started_at": found["since"], "detected_at": row["at"], "readings": found["readings"],
                    **{c: row[c] for c in ("topic", "kafka_partition", "kafka_offset")},
                })
                sums = _Sums()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema=schema)
    if hour is not None:
        last = dict(zip(schema.names, (*key, hour, *sums.held.values(), alarms)))
        yield pa.RecordBatch.from_pylist([last], schema=schema)


def follow_scores(scored: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per sensor and hour of ``scored``, the sums at its end and the alarms in it.

    Readings go by broker time, topic, partition and offset. ``before`` holds
    the sums to start from, one row per sensor, if not from 0.
    """
    rows = scored.select(*[c.split()[0] for c in SCORED.split(", ")[:-1]])
    rows = rows.withColumns({"up": F.lit(None).cast(SUM), "down": F.lit(None).cast(SUM)})
    if before is not None:
        rows = rows.unionByName(before.select(*KEY, "up", "down"), allowMissingColumns=True)
    order = [*KEY, F.col("score").isNotNull(), "at", "topic", "kafka_partition", "kafka_offset"]
    return rows.repartition(*KEY).sortWithinPartitions(*order).mapInArrow(_follow, HOUR)


def shifts_to_table(scores: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow the stream ``scores`` (key, broker_time, place, score) and keep the alarms in a table under ``out``.

    Each micro-batch adds its scores to ``<out>/scores`` and then works out
    anew, for its sensors only, the hours from its first reading on, starting
    from the sums saved at the end of the hour before. So readings may arrive in
    any order, and a batch that is run again replaces what it wrote.
    """
    from millstream.streaming.jobs import start_query

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = floor_to("broker_time", 3600)
        rows = batch.where("score is not null").select(
            *KEY, hour.alias("hour"), F.col("broker_time").alias("at"), "topic", "kafka_partition", "kafka_offset", "score",
            utc_date("broker_time").alias("day"),
        )
        changelog.write_batch(rows, f"{out}/scores", batch_id, by=["day"])
        scored = changelog.read_changelog(spark, f"{out}/scores", SCORED).where(F.col("batch_id") <= batch_id)
        new = scored.where(F.col("batch_id") == batch_id)
        first_day = new.agg(F.min("day")).first()[0]
        if first_day is None:
            return
        touched = new.groupBy(*KEY).agg(F.min("hour").alias("first"))
        anew = scored.where(F.col("day") >= first_day).join(touched, KEY).where(F.col("hour") >= F.col("first"))
        hours = changelog.read_changelog(spark, f"{out}/hours", f"{HOUR}, day date").where(F.col("batch_id") < batch_id)
        earlier = hours.join(touched, KEY).where(F.col("hour") < F.col("first"))
        last = F.max(F.struct("hour", "batch_id", "up", "down")).alias("last")
        before = earlier.groupBy(*KEY).agg(last).select(*KEY, "last.up", "last.down")
        followed = follow_scores(anew, before)
        changelog.write_batch(followed.withColumn("day", utc_date("hour")), f"{out}/hours", batch_id, by=["day"])

    return start_query(scores, "shifts", checkpoint, trigger, foreach_batch=follow)


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    """The alarms in the table that ``shifts_to_table`` keeps under ``out``."""
    log = changelog.read_changelog(spark, f"{out}/hours", f"{HOUR}, day date")
    latest = F.max("batch_id").over(Window.partitionBy(*KEY, "hour"))
    current = log.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
    return current.select(*KEY, F.explode("alarms").alias("alarm")).select(*KEY, "alarm.*")
