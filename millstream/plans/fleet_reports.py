"""Reports and jobs over the whole fleet: clean readings, complete totals, drift and evidence for work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import aggregates, fleet, quality, series
from millstream.plans.common import archive
from millstream.plans.jobs import new_readings
from millstream.session import job_folder
from millstream.sources.tables import read_table


def conformed_readings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every real reading under its registered names; returns the clean ones.

    One table takes them all, partitioned by ``outcome``: readings that match no
    registered machine or sensor are set aside there (``unmatched_readings``).
    A new run replaces the table.
    """
    out = out or job_folder(spark, "conformed_readings")
    rows = fleet.conform_readings(archive(spark, root), read_table(spark, root, "equipment_roster"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).where("outcome = 'registered'").drop("outcome")


def unmatched_readings(spark: SparkSession, out: str) -> DataFrame:
    """The readings a ``conformed_readings_job`` set aside in ``out``, with the reason as ``outcome``."""
    return spark.read.parquet(out).where(F.col("outcome") != "registered").drop("plant", "kind")


def merged_totals_view(spark: SparkSession, root: str) -> DataFrame:
    """Totals per machine and sensor over the archive and the messages that arrived after it."""
    return aggregates.merged_totals(archive(spark, root), new_readings(spark, root))


def sensor_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose mean is more than three deviations off the sensor's baseline; an alert from the second in a row."""
    readings = archive(spark, root)
    return quality.drift_alerts(readings, quality.robust_baseline(readings), k=3.0, hours=2)


def work_order_sensor_context(spark: SparkSession, root: str) -> DataFrame:
    """What each work order's component reported in the day before."""
    return fleet.readings_before_orders(read_table(spark, root, "maintenance_log"), archive(spark, root))


def machine_uptime_report(spark: SparkSession, root: str) -> DataFrame:
    """How long each registered machine ran on each day, and how often it stopped."""
    return series.machine_uptime(archive(spark, root), read_table(spark, root, "equipment_roster"))


def regular_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's readings as hourly means on one time axis, weighted by time, with gaps shown."""
    return series.hourly_series(archive(spark, root))
