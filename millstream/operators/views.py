"""Serving-view operators: the dashboard's reads and the arithmetic it shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.numeric import half_up_average
from millstream.functions.time import utc_date
from millstream.sources.views import latest_versions

LIVE_VIEWS = ["total_equipment", "window_equipment"]
TOTAL_VIEW = "total_equipment"
WINDOW_VIEW = "window_equipment"
TOTAL_BATCH_VIEW = "total_equipment_batch"
DAILY_BATCH_VIEW = "window_equipment_batch"
# The dashboard chart's sensor axis, in display order.
CHART_SENSORS = ["Temperature", "Current", "Voltage", "Vibration", "Level"]


def view_upsert(updates: DataFrame) -> DataFrame:
    """Apply a write log: per view key the greatest ``updated_at`` wins, then the greatest count, then sum."""
    return latest_versions(updates)


def stamp_view(aggregates: DataFrame, view_name: str, as_of) -> DataFrame:
    """Give aggregates their view columns: ``view_name``, ``updated_at = as_of`` and, unless present, its UTC date."""
    out = aggregates.withColumn("view_name", F.lit(view_name)).withColumn("updated_at", F.lit(as_of).cast("timestamp"))
    if "record_date" not in out.columns:
        out = out.withColumn("record_date", utc_date(F.lit(as_of).cast("timestamp")))
    return out


def view_by_date(views: DataFrame, date) -> DataFrame:
    """One date's rows of the two live views (``record_date`` is a partition column of the store)."""
    return views.where(F.col("view_name").isin(LIVE_VIEWS) & (F.col("record_date") == F.lit(date)))


def sensor_average(view: DataFrame) -> DataFrame:
    """Add ``average``: truncated sum over count, rounded half away from zero to two decimals."""
    return view.withColumn("average", half_up_average("total_sum", "total_count"))


def average_matrix(averaged: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Machines by sensor grid of averages, 0 where a machine has no row; unlisted sensors are ignored.

    Input has one row per (equipment_id, sensor_type).  Every machine with a
    row gets a grid row, whatever its sensors.
    """
    sensors = sensors or CHART_SENSORS
    grid = averaged.groupBy("equipment_id").pivot("sensor_type", sensors).agg(F.first("average"))
    return grid.select("equipment_id", *[F.coalesce(F.col(s).cast("double"), F.lit(0.0)).alias(s) for s in sensors])


def average_matrix_for(machines: DataFrame, averaged: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """The grid with its machine axis taken from ``machines``: one row each, zeros for silent ones."""
    sensors = sensors or CHART_SENSORS
    grid = average_matrix(averaged, sensors)
    return machines.select("equipment_id").join(grid, "equipment_id", "left").select(
        "equipment_id", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in sensors]
    )


def dashboard_snapshot(day_rows: DataFrame) -> DataFrame:
    """One JSON document per machine: ``{"totalEquipment": [...], "windowEquipment": [...]}``.

    A machine's documents hold at most one row per sensor and view, so the
    per-machine lists are small whatever the fleet size.
    """
    item = F.struct(
        F.col("sensor_type").alias("sensorType"),
        F.col("equipment_id").alias("equipmentId"),
        F.date_format("record_date", "yyyy-MM-dd").alias("recordDate"),
        F.col("total_count").alias("totalCount"),
        F.col("total_sum").alias("totalSum"),
        F.unix_millis("updated_at").alias("timeStamp"),
    )
    empty = F.array().cast("array<struct<sensorType:string,equipmentId:string,recordDate:string,totalCount:bigint,totalSum:bigint,timeStamp:bigint>>")

    def items(view):
        return F.coalesce(F.sort_array(F.collect_list(F.when(F.col("view_name") == view, item))), empty)

    docs = day_rows.groupBy("equipment_id").agg(
        items(TOTAL_VIEW).alias("totalEquipment"), items(WINDOW_VIEW).alias("windowEquipment")
    )
    payload = F.to_json(F.struct("totalEquipment", "windowEquipment"), {"ignoreNullFields": "false"})
    return docs.select("equipment_id", payload.alias("payload"))


def live_batch_diff(views: DataFrame) -> DataFrame:
    """Live running totals against the batch recount, per key and date (full outer join)."""
    key = ["equipment_id", "record_date", "sensor_type"]
    live = views.where(F.col("view_name") == TOTAL_VIEW).select(*key, F.col("total_count").alias("live_count"))
    batch = views.where(F.col("view_name") == TOTAL_BATCH_VIEW).select(*key, F.col("total_count").alias("batch_count"))
    both = live.join(batch, key, "full_outer")
    return both.select(*key, "live_count", "batch_count", (F.col("live_count") - F.col("batch_count")).alias("difference"))
