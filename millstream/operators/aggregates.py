"""Keyed aggregates over readings: totals, daily and hourly rollups, statistics.

Every aggregate groups on columns that include the series key or a time
bucket, so Spark plans a partial (map-side) aggregate, one shuffle and a final
aggregate: a machine that sends a third of all readings is combined inside
each input task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.numeric import half_up_average, truncated
from millstream.functions.time import floor_to, iso_weekday, utc_date
from millstream.schemas import KEY


def total_counts(readings: DataFrame) -> DataFrame:
    """Number of readings per (equipment_id, sensor_type); repeats count."""
    return readings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total_count"))


def sensor_totals(readings: DataFrame) -> DataFrame:
    """Count and sum of values truncated toward zero, per (equipment_id, sensor_type)."""
    return readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_count"), F.sum(truncated("value")).alias("total_sum")
    )


def merged_totals(archive: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per key, the readings of the archive and those that came after it, with their total and average.

    Rows archived twice by a replay count once; fresh messages all count.
    """
    columns = ["topic", "kafka_partition", "kafka_offset", *KEY, "event_time", "value"]
    archived = archive.select(*columns).distinct().withColumn("_live", F.lit(False))
    both = archived.unionByName(fresh.select(*columns, F.lit(True).alias("_live")))
    totals = both.groupBy(*KEY).agg(
        F.count_if(~F.col("_live")).alias("batch_count"),
        F.count_if("_live").alias("live_count"),
        F.count(F.lit(1)).alias("total_count"),
        F.sum(truncated("value")).alias("total_sum"),
        F.max("event_time").alias("last_event_time"),
    )
    average = half_up_average("total_sum", "total_count").alias("average")
    return totals.select(*KEY, "batch_count", "live_count", "total_count", "total_sum", average, "last_event_time")


def sensor_value_stats(readings: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of raw values per key."""
    return readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def filter_time_range(readings: DataFrame, start, end, time_col: str = "event_time") -> DataFrame:
    """Rows with ``start <= time < end`` (half-open; pushed into the Parquet scan)."""
    t = F.col(time_col)
    return readings.where((t >= F.lit(start)) & (t < F.lit(end)))


def daily_counts(readings: DataFrame, closed_days_only: bool = False) -> DataFrame:
    """Readings per UTC event day and key; ``closed_days_only`` drops the newest day of the whole input."""
    counts = readings.groupBy(utc_date("event_time").alias("record_date"), *KEY).agg(
        F.count(F.lit(1)).alias("total_count")
    )
    if not closed_days_only:
        return counts
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    newest = readings.agg(F.max(utc_date("event_time")).alias("_newest"))
    return counts.join(F.broadcast(newest), F.col("record_date") < F.col("_newest"), "inner").drop("_newest")


def daily_sensor_summary(readings: DataFrame) -> DataFrame:
    """Per UTC day and key: count, truncated sum, dashboard average and raw value range."""
    agg = readings.groupBy(utc_date("event_time").alias("record_date"), *KEY).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum(truncated("value")).alias("total_sum"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.select(
        "record_date",
        *KEY,
        "total_count",
        "total_sum",
        half_up_average("total_sum", "total_count").alias("average"),
        "min_value",
        "max_value",
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Tumbling UTC hours of event time: count, truncated sum and raw min, max and mean per key."""
    return readings.groupBy(floor_to("event_time", 3600).alias("hour_start"), *KEY).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum(truncated("value")).alias("total_sum"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def weekday_counts(archive: DataFrame) -> DataFrame:
    """Per stored ``day_of_week`` partition: rows, distinct keys and distinct machines."""
    return archive.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_distinct(*KEY).alias("key_count"),
        F.count_distinct("equipment_id").alias("machine_count"),
    )


def time_bounds(readings: DataFrame) -> DataFrame:
    """One row: least and greatest event time (nulls ignored) and the UTC calendar days between them."""
    b = readings.agg(F.min("event_time").alias("min_time"), F.max("event_time").alias("max_time"))
    return b.select(
        "min_time", "max_time", F.datediff(utc_date("max_time"), utc_date("min_time")).cast("int").alias("span_days")
    )


def iso_weekday_check(archive: DataFrame) -> DataFrame:
    """Per distinct event time: its ISO weekday and how many archive rows store a different one."""
    mismatch = F.when(~F.col("day_of_week").eqNullSafe(iso_weekday("event_time")), 1).otherwise(0)
    return (
        archive.groupBy("event_time")
        .agg(F.sum(mismatch).cast("long").alias("archived_mismatches"))
        .select("event_time", iso_weekday("event_time").alias("day_of_week"), "archived_mismatches")
    )


def top_equipment(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` machines with most readings, ties by equipment_id; ranked 1..k.

    ``orderBy(...).limit(k)`` plans a per-partition top-k and a k-row merge,
    never a global sort.
    """
    counts = readings.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("reading_count"))
    top = counts.orderBy(F.desc("reading_count"), F.asc("equipment_id")).limit(k)
    w = Window.orderBy(F.desc("reading_count"), F.asc("equipment_id"))
    return top.select(F.row_number().over(w).alias("rank"), "equipment_id", "reading_count")


def dedup_by_event_id(archive: DataFrame) -> DataFrame:
    """Keep, per non-null event_id, the row with the least (topic, kafka_partition, kafka_offset).

    Rows without an event_id are all kept.  The choice is a ``min`` over a
    struct led by the provenance columns, which aggregates partially.
    """
    order = ["topic", "kafka_partition", "kafka_offset"]
    rest = [c for c in archive.columns if c not in order and c != "event_id"]
    with_id = archive.where(F.col("event_id").isNotNull())
    first = (
        with_id.groupBy("event_id")
        .agg(F.min(F.struct(*order, *rest)).alias("_r"))
        .select("event_id", *[F.col("_r")[c].alias(c) for c in order + rest])
    )
    return first.select(*archive.columns).unionByName(archive.where(F.col("event_id").isNull()))


def value_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of raw values per key (rank error at most n / accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return readings.groupBy(*KEY).agg(q.alias("_q")).select(
        *KEY, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def distinct_machines_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct machines per UTC event day."""
    return readings.groupBy(utc_date("event_time").alias("record_date")).agg(
        F.approx_count_distinct("equipment_id", rsd).cast("double").alias("approx_machines")
    )
