"""Sliding windows, current windows, runs and gaps on a hand-built fixture."""

from datetime import timedelta

from pyspark.sql import functions as F

from millstream.functions.time import utc
from millstream.operators import aggregates as agg
from millstream.operators import windows as W
from tests.fixtures import readings, ts


def _naive(t):
    return t.replace(tzinfo=None)


def test_sensor_totals_truncate_before_summing(spark):
    got = {(r.equipment_id, r.sensor_type): (r.total_count, r.total_sum) for r in agg.sensor_totals(readings(spark)).collect()}
    assert got == {("Equipment_A", "Temperature"): (4, 65), ("Equipment_A", "Current"): (1, -1),
                   ("Equipment_B", "Voltage"): (2, 198), ("Equipment_C", "Level"): (1, 1)}


def test_daily_counts_and_closed_days(spark):
    all_days = agg.daily_counts(readings(spark)).count()
    closed = agg.daily_counts(readings(spark), closed_days_only=True).collect()
    assert all_days == 5 and len(closed) == 4
    assert all(str(r.record_date) != "2024-01-10" for r in closed)


def test_time_bounds_ignore_null_times(spark):
    df = readings(spark).unionByName(spark.createDataFrame([("x", "E", "S", None, 1.0)], readings(spark).schema))
    r = agg.time_bounds(df).first()
    assert (r.min_time, r.max_time, r.span_days) == (_naive(ts("2024-01-07 23:59:40")), _naive(ts("2024-01-10 12:00:00")), 3)
    empty = agg.time_bounds(df.limit(0)).first()
    assert tuple(empty) == (None, None, None)


def test_sliding_windows(spark):
    wins = W.sliding_totals(readings(spark))
    assert wins.count() == 36
    assert wins.groupBy().sum("total_count").first()[0] == 6 * 8
    a = {_naive(r.window_start): (r.total_count, r.total_sum) for r in
         wins.where("equipment_id = 'Equipment_A' and sensor_type = 'Temperature'").collect()}
    assert a[_naive(ts("2024-01-07 23:59:40"))] == (2, 30)
    assert a[_naive(ts("2024-01-07 23:59:45"))] == (2, 50)


def test_sliding_windows_hold_each_reading_once_and_agree_with_spark(spark):
    # Made-up readings around the hour, some without a value or a time.
    seconds = [-3600, -31, -26, -25, -5, -1, 0, 0, 4, 5, 24, 25, 29, 30, 3570, 3575, 3599.999, 3600, None]
    at = lambda s: None if s is None else ts("2024-01-08 01:00:00") + timedelta(seconds=s)
    rows = [("e", "E", kind, at(s), None if i % 5 == 0 else i - 7.5) for i, s in enumerate(seconds) for kind in ("S", None)]
    df = spark.createDataFrame(rows, readings(spark).schema)
    found = W.sliding_totals(df)
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    w = F.window("event_time", "30 seconds", "5 seconds")
    expected = df.groupBy(w.alias("w"), "equipment_id", "sensor_type").agg(F.count("*"), F.sum(F.col("value").cast("long")))
    expected = expected.select("w.start", "w.end", *expected.columns[1:])
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, found.collect())) == sorted(map(key, expected.collect()))


def test_current_window_and_keep_stale(spark):
    now = W.current_window(readings(spark), utc("2024-01-08 00:00:15")).collect()
    assert {(r.equipment_id, r.sensor_type): (r.total_count, r.total_sum) for r in now} == {
        ("Equipment_A", "Temperature"): (2, 50), ("Equipment_A", "Current"): (1, -1), ("Equipment_B", "Voltage"): (2, 198)}
    quiet = utc("2024-01-08 00:05:00")
    assert W.current_window(readings(spark), quiet).count() == 0
    stale = {(r.equipment_id, r.sensor_type): (r.total_count, r.total_sum)
             for r in W.current_window_keep_stale(readings(spark), quiet).collect()}
    assert stale == {("Equipment_A", "Temperature"): (1, 30), ("Equipment_A", "Current"): (1, -1),
                     ("Equipment_B", "Voltage"): (2, 198)}


def test_runs_and_gaps(spark):
    runs = W.activity_runs(readings(spark)).where("equipment_id = 'Equipment_A' and sensor_type = 'Temperature'")
    assert sorted((r.total_count, r.total_sum) for r in runs.collect()) == [(1, 5), (3, 60)]
    gaps = W.reporting_gaps(readings(spark)).collect()
    assert [(r.equipment_id, r.gap_seconds) for r in gaps] == [("Equipment_A", 7190.0)]


def test_exactly_one_hour_continues_a_run(spark):
    rows = [("a", "E", "S", ts("2024-01-01 00:00:00"), 1.0), ("b", "E", "S", ts("2024-01-01 01:00:00"), 1.0),
            ("c", "E", "S", ts("2024-01-01 02:00:00"), 1.0)]
    df = spark.createDataFrame(rows, readings(spark).schema)
    assert W.activity_runs(df).count() == 1
    assert W.reporting_gaps(df).count() == 0


def test_offsets_compare_as_numbers(spark):
    from millstream.operators.offsets import offset_ranges, resume_offsets
    from millstream.schemas import MESSAGE

    first = spark.createDataFrame([("t", 0, o, ts("2024-01-01 00:00:00"), b"") for o in range(99)], MESSAGE)
    second = spark.createDataFrame([("t", 0, 99, ts("2024-01-01 00:00:00"), b"")], MESSAGE)
    assert [(r.from_offset, r.until_offset) for r in offset_ranges(first).collect()] == [(0, 99)]
    assert [(r.from_offset, r.until_offset) for r in offset_ranges(second).collect()] == [(99, 100)]
    archived = first.unionByName(second).selectExpr("topic", "partition as kafka_partition", "offset as kafka_offset")
    assert [r.until_offset for r in resume_offsets(archived).collect()] == [100]
