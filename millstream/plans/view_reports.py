"""Reads of the serving views: the dashboard's queries and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import views as V
from millstream.session import job_folder
from millstream.sources.tables import read_table
from millstream.sources.views import DEFAULT_VERSION, ViewStore

DASHBOARD_DATE = dt.date(2025, 3, 23)


def _views(spark: SparkSession, root: str) -> DataFrame:
    """The serving store's current rows, rebuilt from its write log."""
    return V.view_upsert(read_table(spark, root, "view_updates"))


def view_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The write log upserted by primary key into a view store; returns what the store holds."""
    store = ViewStore(spark, job_folder(spark, "views"), DEFAULT_VERSION)
    store.upsert(read_table(spark, root, "view_updates"))
    return store.read()


def view_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both live views for 2025-03-23."""
    return V.view_by_date(_views(spark, root), DASHBOARD_DATE)


def sensor_average(spark: SparkSession, root: str) -> DataFrame:
    """Live view rows with their dashboard average, all dates."""
    live = _views(spark, root).where(F.col("view_name").isin(V.LIVE_VIEWS))
    return V.sensor_average(live).select(
        "view_name", "equipment_id", "record_date", "sensor_type", "total_count", "total_sum", "average"
    )


def _day_totals_averaged(spark: SparkSession, root: str) -> DataFrame:
    day = V.view_by_date(_views(spark, root), DASHBOARD_DATE).where(F.col("view_name") == V.TOTAL_VIEW)
    return V.sensor_average(day)


def average_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Machines by sensor grid of live-total averages for 2025-03-23."""
    return V.average_matrix(_day_totals_averaged(spark, root))


def average_matrix_roster(spark: SparkSession, root: str) -> DataFrame:
    """The same grid with one row per registered machine."""
    roster = read_table(spark, root, "equipment_roster")
    return V.average_matrix_for(roster, _day_totals_averaged(spark, root))


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One JSON dashboard document per machine for 2025-03-23."""
    return V.dashboard_snapshot(V.view_by_date(_views(spark, root), DASHBOARD_DATE))


def live_batch_view_diff(spark: SparkSession, root: str) -> DataFrame:
    """Live running totals against the batch recount, per key and date."""
    return V.live_batch_diff(_views(spark, root))
