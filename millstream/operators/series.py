"""Irregular readings on regular time axes: hourly series per sensor and daily running time per machine.

Readings are first reduced to one row per series and UTC hour. What lies
between two readings of different hours follows from the last one of the
earlier hour and the first one of the later, so no task orders a whole series.
Times are whole microseconds until the end, so their sums are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_to, utc_date
from millstream.operators.fleet import name_key
from millstream.schemas import KEY

HOUR = 3600 * MICROS_PER_SECOND


def _axis(times: DataFrame) -> DataFrame:
    """The different values of the only column of ``times``, as one row with a sorted array ``_axis``.

    The values are hours or days, so the array is small however many readings there are.
    """
    return times.distinct().agg(F.sort_array(F.collect_list(times.columns[0])).alias("_axis"))


def hourly_series(readings: DataFrame) -> DataFrame:
    """Per key and hour, the time covered by values and their mean weighted by time.

    A value holds until the key's next later reading, for an hour at most; of
    several at one time the greatest counts. Every key gets each hour in which any key
    has a reading, from that of its first reading to that of its last. Hours
    in which no value holds have a null mean.
    """
    hour = floor_to("event_time", 3600)
    values = readings.select(*KEY, hour.alias("hour_start"), F.unix_micros("event_time").alias("_at"), F.col("value").alias("_value"))
    start = F.unix_micros("hour_start")
    # The last of several values at one time is the greatest; the others hold for no time.
    later = F.lead("_at").over(Window.partitionBy(*KEY, "hour_start").orderBy("_at", "_value"))
    held = values.withColumn("_held", F.coalesce(later, start + HOUR) - F.col("_at"))
    hours = held.groupBy(*KEY, "hour_start").agg(
        F.min("_at").alias("_first"),
        F.sum(F.when(F.col("_held") > 0, F.col("_value") * F.col("_held"))).alias("_area"),
        F.max(F.struct("_at", "_value")).alias("_last"),
    )
    # The places of the hours on the axis are whole numbers, so a key's silent hours are those up to its next hour's place.
    axis = F.broadcast(_axis(readings.select(hour.alias("hour_start"))).select(F.posexplode("_axis").alias("_place", "hour_start")))
    by_time = Window.partitionBy(*KEY).orderBy("_place")
    linked = hours.join(axis, "hour_start").drop("hour_start").withColumns(
        {"_before": F.lag("_last").over(by_time), "_next": F.lead("_place").over(by_time)}
    )
    until_next = F.sequence("_place", F.coalesce(F.col("_next") - 1, "_place"))
    shown = linked.select(
        *KEY, "_first", "_area", "_before", "_last", F.posexplode(until_next).alias("_since", "_place")
    )
    silent = F.col("_since") > 0
    merged = shown.join(axis, "_place").select(
        *KEY,
        "hour_start",
        F.when(~silent, F.col("_first")).alias("_first"),
        F.when(~silent, F.col("_area")).alias("_area"),
        F.when(silent, F.col("_last")).otherwise(F.col("_before")).alias("_before"),
    )
    # The last value of an hour may hold on into the next one.
    end_of_carried = F.least(F.col("_before._at") + HOUR, F.coalesce("_first", start + HOUR))
    merged = merged.withColumns({
        "_carried": F.when(F.col("_before").isNotNull(), F.greatest(end_of_carried - start, F.lit(0))).otherwise(0),
        "_own": F.coalesce(start + HOUR - F.col("_first"), F.lit(0)),
    })
    covered = F.col("_carried") + F.col("_own")
    area = F.coalesce("_area", F.lit(0.0)) + F.coalesce(
        F.when(F.col("_carried") > 0, F.col("_before._value") * F.col("_carried")), F.lit(0.0)
    )
    return merged.select(
        *KEY,
        "hour_start",
        (covered / F.lit(float(MICROS_PER_SECOND))).alias("covered_seconds"),
        F.when(covered > 0, area / covered).alias("mean_value"),
    )


def machine_uptime(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Per registered machine and day with any reading: different reading times, running time and stops.

    A machine runs between two consecutive readings of any of its sensors that
    are an hour apart at most, else it has stopped. A stop belongs to the
    day on which it begins; running time across midnight is divided. Names match as
    in ``fleet``. Machines without readings get their days too.
    """
    seen = readings.select(name_key("equipment_id").alias("_name"), "event_time")
    hours = seen.groupBy("_name", floor_to("event_time", 3600).alias("_hour")).agg(
        F.unix_micros(F.min("event_time")).alias("_first"),
        F.unix_micros(F.max("event_time")).alias("_last"),
        F.count_distinct("event_time").alias("_times"),
    )
    before = F.lag("_last").over(Window.partitionBy("_name").orderBy("_hour"))
    midnight = F.col("_first") - F.pmod("_first", F.lit(MICROS_PER_DAY))
    linked = hours.withColumns({"_before": before, "_midnight": midnight})
    gap = F.col("_first") - F.col("_before")
    runs_on = F.coalesce(gap <= HOUR, F.lit(False))
    today = F.when(runs_on, F.col("_first") - F.greatest("_before", "_midnight")).otherwise(0)
    yesterday = F.when(runs_on, F.greatest(F.col("_midnight") - F.col("_before"), F.lit(0))).otherwise(0)
    own = F.struct(
        F.timestamp_micros("_first").alias("at"), F.col("_times").alias("times"),
        (F.col("_last") - F.col("_first") + today).alias("running"), F.lit(0).alias("stops"),
    )
    # What began on the day of the reading before: the rest of that day, or a stop.
    earlier = F.struct(
        F.timestamp_micros("_before").alias("at"), F.lit(0).cast("long").alias("times"),
        yesterday.alias("running"), F.when(gap > HOUR, 1).otherwise(0).alias("stops"),
    )
    parts = linked.select("_name", F.explode(F.array(own, earlier)).alias("p")).where("p.at IS NOT NULL")
    days = parts.groupBy("_name", utc_date("p.at").alias("record_date")).agg(
        F.sum("p.times").alias("_times"), F.sum("p.running").alias("_running"), F.sum("p.stops").alias("_stops")
    )
    axis = _axis(readings.select(utc_date("event_time").alias("record_date")))
    machines = roster.select("equipment_id", "plant", name_key("equipment_id").alias("_name")).crossJoin(F.broadcast(axis))
    machines = machines.select("equipment_id", "plant", "_name", F.explode("_axis").alias("record_date"))
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return machines.join(days, ["_name", "record_date"], "left").select(
        "equipment_id",
        "record_date",
        "plant",
        total("_times").alias("reading_times"),
        (total("_running") / F.lit(float(MICROS_PER_SECOND))).alias("running_seconds"),
        total("_stops").alias("stops"),
    )
