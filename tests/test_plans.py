"""Plan shape: filters and projections reach the Parquet scan; the hot path stays in the JVM."""

from millstream.plans import archive_reports as A
from millstream.plans import text_reports as T


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_into_the_scan(spark, small_root):
    plan = _plan(A.filter_time_range(spark, small_root))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_only_needed_columns_are_read(spark, small_root):
    plan = _plan(A.total_counts(spark, small_root))
    assert "ReadSchema: struct<equipment_id:string,sensor_type:string>" in plan


def test_aggregates_combine_before_the_shuffle(spark, small_root):
    plan = _plan(A.sensor_totals(spark, small_root))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan


def test_archive_partitions_are_pruned(spark, scratch):
    from pyspark.sql import functions as F

    from millstream.plans.jobs import read_current_archive, rebuild_archive_by_date
    from millstream.sources.archive import archive_append, read_archive
    from tests.fixtures import archive_rows

    rows = archive_rows(spark)
    archive_append(rows, f"{scratch}/archive")
    by_weekday = read_archive(spark, f"{scratch}/archive").where(F.col("day_of_week") == 1)
    plan = _plan(by_weekday)
    assert "PartitionFilters: [isnotnull(day_of_week" in plan and "(day_of_week" in plan
    assert by_weekday.count() == rows.where(F.col("day_of_week") == 1).count()
    rebuild_archive_by_date(rows, f"{scratch}/by_date")
    one_day = read_current_archive(spark, f"{scratch}/by_date").where(F.col("event_date") == F.lit("2024-01-08").cast("date"))
    assert "PartitionFilters: [isnotnull(event_date" in _plan(one_day)
    assert one_day.count() == 4
