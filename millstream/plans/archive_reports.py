"""Batch reports over the readings archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.functions.time import utc
from millstream.operators import aggregates as agg
from millstream.operators import offsets, quality, windows
from millstream.plans.common import archive
from millstream.sources.archive import archive_scan as scan_readings
from millstream.sources.tables import read_table

FILTER_START = utc("2025-03-10 00:00:00")
FILTER_END = utc("2025-03-12 00:00:00")
CURRENT_AS_OF = utc("2025-03-20 12:00:02")
SILENT_AS_OF = utc("2025-03-21 12:00:00")


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive read back as readings (columns by name, repeats kept)."""
    return scan_readings(archive(spark, root))


def total_counts(spark: SparkSession, root: str) -> DataFrame:
    """Archived readings per machine and sensor."""
    return agg.total_counts(archive(spark, root))


def sensor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count and truncated-value sum per machine and sensor over the whole archive."""
    return agg.sensor_totals(archive(spark, root))


def sensor_value_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, range, mean and sample standard deviation of raw values per machine and sensor."""
    return agg.sensor_value_stats(archive(spark, root))


def daily_sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, machine and sensor: count, truncated sum, dashboard average and value range."""
    return agg.daily_sensor_summary(archive(spark, root))


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tumbling rollup per machine and sensor by reading time."""
    return agg.hourly_rollup(archive(spark, root))


def weekday_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys and machines per stored weekday partition."""
    return agg.weekday_counts(archive(spark, root))


def top_equipment_by_readings(spark: SparkSession, root: str) -> DataFrame:
    """The ten machines with the most archived readings."""
    return agg.top_equipment(archive(spark, root), k=10)


def dedup_sensor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per machine and sensor counting each event id once (its earliest archived copy)."""
    return agg.sensor_totals(agg.dedup_by_event_id(archive(spark, root)))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per UTC event day, machine and sensor, the newest day included."""
    return agg.daily_counts(archive(spark, root))


def daily_counts_closed_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts without the newest (still open) day."""
    return agg.daily_counts(archive(spark, root), closed_days_only=True)


def time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest reading time and the calendar days between them."""
    return agg.time_bounds(archive(spark, root))


def filter_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows with 2025-03-10 <= event_time < 2025-03-12 (UTC)."""
    return agg.filter_time_range(archive(spark, root), FILTER_START, FILTER_END)


def iso_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    """ISO weekday of each distinct reading time, and archive rows storing another one."""
    return agg.iso_weekday_check(archive(spark, root))


def value_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p95 and p99 of values per machine and sensor."""
    return agg.value_percentiles(archive(spark, root))


def distinct_equipment_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct machines reporting per UTC day."""
    return agg.distinct_machines_per_day(archive(spark, root))


def sliding_totals(spark: SparkSession, root: str) -> DataFrame:
    """30 s windows sliding every 5 s by reading time: count and truncated sum per key."""
    return windows.sliding_totals(archive(spark, root))


def current_window(spark: SparkSession, root: str) -> DataFrame:
    """The 'last 30 seconds' view as of 2025-03-20 12:00:02 UTC."""
    return windows.current_window(archive(spark, root), CURRENT_AS_OF)


def current_window_keep_stale(spark: SparkSession, root: str) -> DataFrame:
    """The 'last 30 seconds' view keeping each quiet key's latest window."""
    return windows.current_window_keep_stale(archive(spark, root), CURRENT_AS_OF)


def expiring_totals(spark: SparkSession, root: str) -> DataFrame:
    """Runs of activity per key, split by silences longer than an hour."""
    return windows.activity_runs(archive(spark, root), "1 hour")


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than an hour between consecutive readings of a key."""
    return windows.reporting_gaps(archive(spark, root), "1 hour")


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offset at which each archived topic partition resumes."""
    return offsets.resume_offsets(archive(spark, root))


def archive_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Offset runs missing from the archive inside each partition's archived range."""
    return offsets.offset_gaps(archive(spark, root))


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than four sample standard deviations from their key's mean."""
    return quality.zscore_outliers(archive(spark, root))


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Fitted sensors of registered machines silent for a day before 2025-03-21 12:00 UTC."""
    return quality.silent_sensors(read_table(spark, root, "equipment_roster"), archive(spark, root), SILENT_AS_OF)


def unregistered_equipment(spark: SparkSession, root: str) -> DataFrame:
    """Machine tags that send readings but are not in the roster."""
    return quality.unregistered_equipment(archive(spark, root), read_table(spark, root, "equipment_roster"))


def equipment_tag_variants(spark: SparkSession, root: str) -> DataFrame:
    """Machine tags seen in more than one spelling (case or padding), with readings per spelling."""
    return quality.tag_variants(archive(spark, root))
