"""Readings under their registered names, and what a component reported before a work order.

Machines and sensors are often sent in another case or padded with spaces. Two
names match when they are equal in lower case without outer spaces and no-break spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.time import MICROS_PER_SECOND, seconds_of
from millstream.operators.offsets import PARTITION
from millstream.operators.quality import first_per_event_id
from millstream.schemas import ARCHIVE_COLUMNS

NAME_PADDING = " \u00a0"
POSITION = [*PARTITION, "kafka_offset"]
CONFORMED_COLUMNS = ["event_id", "equipment_id", "sensor_type", "event_time", "value", "plant", "kind", *POSITION]


def name_key(name) -> Column:
    return F.lower(F.trim(name, F.lit(NAME_PADDING)))


def conform_readings(archive: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per real reading, named as in the roster, with an ``outcome``.

    Copies of an event collapse to the first by topic, partition and offset.
    The outcome is ``registered``, ``unknown_equipment`` or ``unknown_sensor``;
    readings of the last two keep the names they came with. Where several
    registered names match, an identical one wins, else the least.
    """
    machines = roster.groupBy(name_key("equipment_id").alias("_name")).agg(
        F.array_sort(F.collect_list(F.struct("equipment_id", "plant", "kind", "sensors"))).alias("_machines")
    )
    readings = first_per_event_id(archive, ARCHIVE_COLUMNS, POSITION).withColumn("_name", name_key("equipment_id"))
    identical = F.filter("_machines", lambda m: m["equipment_id"] == F.col("equipment_id"))
    found = readings.join(machines, "_name", "left").withColumn(
        "_machine", F.coalesce(F.get(identical, F.lit(0)), F.get("_machines", F.lit(0)))
    ).withColumn("_sensors", F.filter("_machine.sensors", lambda s: name_key(s) == name_key("sensor_type")))
    sensor = F.when(F.array_contains("_sensors", F.col("sensor_type")), F.col("sensor_type")).otherwise(F.array_min("_sensors"))
    outcome = F.when(F.col("_machine").isNull(), "unknown_equipment").when(sensor.isNull(), "unknown_sensor")
    registered = found.withColumns({"outcome": F.coalesce(outcome, F.lit("registered")), "_sensor": sensor})
    named = F.col("outcome") == "registered"
    return registered.withColumns({
        "equipment_id": F.when(named, F.col("_machine.equipment_id")).otherwise(F.col("equipment_id")),
        "sensor_type": F.when(named, F.col("_sensor")).otherwise(F.col("sensor_type")),
        "plant": F.col("_machine.plant"),
        "kind": F.col("_machine.kind"),
    }).select(*CONFORMED_COLUMNS, "outcome")


def readings_before_orders(orders: DataFrame, archive: DataFrame, period: str = "24 hours") -> DataFrame:
    """Each work order on a component with a summary of its sensor's readings in the ``period`` before it was opened.

    Time is cut into slots of that length, so that an order meets the readings
    of two slots by an equal-key join and not the whole history of its sensor.
    Readings archived twice count once.
    """
    length = seconds_of(period) * MICROS_PER_SECOND
    slot = lambda time: F.floor(F.unix_micros(time) / length)
    on = ["_machine", "_sensor", "_slot"]
    named = [name_key("equipment_id").alias("_machine"), name_key("sensor_type").alias("_sensor")]
    components = orders.where(F.col("sensor_type").isNotNull()).select(
        "record_id", "equipment_id", "sensor_type", "opened_at", "failure"
    )
    last = slot(F.col("opened_at"))
    wanted = components.select("record_id", "opened_at", *named, F.explode(F.array(last - 1, last)).alias("_slot"))
    readings = archive.select(*POSITION, "event_time", "value", *named, slot(F.col("event_time")).alias("_slot"))
    age = F.unix_micros("opened_at") - F.unix_micros("event_time")
    before = readings.join(wanted, on).where((age > 0) & (age <= length))
    summary = before.select("record_id", *POSITION, "event_time", "value").distinct().groupBy("record_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.struct("event_time", "value")).alias("_last"),
    )
    return components.join(summary, "record_id", "left").select(
        *components.columns,
        F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
        "mean_value",
        "min_value",
        "max_value",
        F.col("_last.event_time").alias("last_event_time"),
        F.col("_last.value").alias("last_value"),
    )
