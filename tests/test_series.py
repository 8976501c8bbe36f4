"""Hourly series, running time and message fields, on made-up readings and bodies."""

import pytest

from millstream.operators.quality import field_inventory
from millstream.operators.series import hourly_series, machine_uptime
from millstream.schemas import MESSAGE, ROSTER
from tests.fixtures import archive_rows, ts


def test_values_hold_for_an_hour_at_most_and_silent_hours_are_shown(spark):
    rows = archive_rows(spark, [
        ("a", "M1", "Level", ts("2024-01-07 10:30:00"), 4.0),
        ("b", "M1", "Level", ts("2024-01-07 10:30:00"), 2.0),
        ("c", "M1", "Level", ts("2024-01-07 13:00:00"), 8.0),
        ("d", "M1", "Level", ts("2024-01-07 13:45:00"), 0.0),
        ("e", "M2", "Level", ts("2024-01-07 12:59:59"), 1.0),
        ("f", "M2", "Level", ts("2024-01-07 15:00:00"), 1.0),
        ("g", "M3", "Flow", ts("2024-01-07 11:10:00"), 1.0),
    ])
    found = hourly_series(rows).where("equipment_id = 'M1'").orderBy("hour_start").collect()
    assert [(r["hour_start"].hour, r["covered_seconds"], r["mean_value"]) for r in found] == [
        (10, 1800.0, 4.0), (11, 1800.0, 4.0), (12, 0.0, None), (13, 3600.0, 6.0)]
    # No machine reported between 14:00 and 15:00, so that hour is not on the axis.
    found = hourly_series(rows).where("equipment_id = 'M2'").orderBy("hour_start").collect()
    assert [(r["hour_start"].hour, r["covered_seconds"]) for r in found] == [(12, 1.0), (13, 3599.0), (15, 3600.0)]


def test_hourly_series_with_repeats_missing_names_and_missing_values(spark):
    # Made-up readings: two rows twice, one without a machine, one without a time, one without a value.
    rows = spark.createDataFrame([
        ("M1", "Level", ts("2024-01-07 10:15:00"), 3.0), ("M1", "Level", ts("2024-01-07 10:15:00"), 3.0),
        ("M1", "Level", ts("2024-01-07 10:45:00"), None), ("M1", "Level", ts("2024-01-07 11:30:00"), 5.0),
        ("M1", "Level", ts("2024-01-07 11:30:00"), 5.0), ("M1", "Level", ts("2024-01-07 11:30:00"), float("-inf")),
        (None, "Level", ts("2024-01-07 10:00:00"), 1.0), (None, "Level", ts("2024-01-07 12:00:00"), 1.0),
        ("M2", "Level", None, 1.0),
    ], "equipment_id string, sensor_type string, event_time timestamp, value double")
    found = hourly_series(rows).orderBy("equipment_id", "hour_start").collect()
    assert [(r["equipment_id"], r["hour_start"].hour, r["covered_seconds"], r["mean_value"]) for r in found] == [
        (None, 10, 3600.0, 1.0), (None, 11, 0.0, None), (None, 12, 3600.0, 1.0),
        ("M1", 10, 2700.0, 2.0), ("M1", 11, 3600.0, 2.5)]


def test_hourly_series_shuffles_each_reading_once(spark):
    plan = hourly_series(archive_rows(spark))._jdf.queryExecution().executedPlan().toString()
    # Readings by key and hour, hours by key, and twice the hours of the axis.
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange SinglePartition") <= 6, plan


def test_running_time_is_divided_at_midnight_and_stops_belong_to_their_first_day(spark):
    roster = spark.createDataFrame(
        [("M1", "P01", "CMP", None, ["Level"], None), ("M9", "P02", "CMP", None, ["Level"], None)], ROSTER)
    rows = archive_rows(spark, [
        ("a", "m1", "Level", ts("2024-01-07 23:40:00"), 1.0),
        ("b", " M1", "Flow", ts("2024-01-08 00:40:00"), 1.0),
        ("b", " M1", "Flow", ts("2024-01-08 00:40:00"), 1.0),
        ("c", "M1", "Level", ts("2024-01-08 01:40:01"), 1.0),
        ("d", "M1", "Level", ts("2024-01-10 00:00:00"), 1.0),
        ("e", "unregistered", "Level", ts("2024-01-09 00:00:00"), 1.0),
    ])
    found = machine_uptime(rows, roster).orderBy("equipment_id", "record_date").collect()
    assert [(r["equipment_id"], r["record_date"].day, r["reading_times"], r["running_seconds"], r["stops"]) for r in found] == [
        ("M1", 7, 1, 1200.0, 0), ("M1", 8, 2, 2400.0, 2), ("M1", 9, 0, 0.0, 0), ("M1", 10, 1, 0.0, 0),
        ("M9", 7, 0, 0.0, 0), ("M9", 8, 0, 0.0, 0), ("M9", 9, 0, 0.0, 0), ("M9", 10, 0, 0.0, 0)]


@pytest.mark.parametrize("body, fields", [
    (b'{"value": "12", "Value": 12, "a b": null}', {("value", "string"), ("Value", "number"), ("a b", "null")}),
    (b'{"o": {"in": 1}, "l": [1], "t": true, "d": 1.5e3}', {("o", "object"), ("l", "array"), ("t", "boolean"), ("d", "number")}),
    (b'{"v": "x", "v": 1, "\\u0076": false}', {("v", "boolean")}),
    (b' {} ', set()),
    (b'{"v": 1} x', None),
    (b'{"v": 1}, "w": {"x": 2}', None),
    (b'{"v": 1}, {"x": 2}', None),
    (b"{'v': 1}", None),
    (b'{"v": NaN}', None),
    (b'{"v": "\xff"}', None),
    (b'[{"v": 1}]', None),
    (b'"v"', None),
    (b"null", None),
    (b"", None),
    (None, None),
])
def test_fields_of_valid_objects_only(spark, body, fields):
    at = ts("2024-01-07 10:00:00")
    found = field_inventory(spark.createDataFrame([("t", 0, 1, at, body), ("t", 0, 2, at, body)], MESSAGE)).collect()
    assert {(r["field_name"], r["json_type"]) for r in found} == (fields or set())
    assert all(r["message_count"] == 2 and r["archived"] == (r["field_name"] == "value") for r in found)


def test_empty_tables_give_no_rows(spark):
    none = archive_rows(spark).where("false")
    roster = spark.createDataFrame([("M1", "P01", "CMP", None, ["Level"], None)], ROSTER)
    assert hourly_series(none).count() == 0 and machine_uptime(none, roster).count() == 0
