"""Matching of readings to registered names, and runs of drifted hours."""

import pytest

from millstream.operators.fleet import conform_readings
from millstream.operators.quality import drift_alerts
from millstream.plans.fleet_reports import conformed_readings_job, unmatched_readings
from millstream.schemas import ROSTER
from tests.fixtures import archive_rows, ts

AT = ts("2024-01-07 10:00:00")


@pytest.mark.parametrize("sent, sensor, expected", [
    ("M1", "Level", ("M1", "Level", "P01", "registered")),
    (" m1 ", " LEVEL ", ("M1", "Level", "P01", "registered")),
    ("m2", "Flow", ("m2", "Flow", "P03", "registered")),
    (" M2", "flow", ("M2", "Flow", "P02", "registered")),
    ("M2", "FLOW ", ("M2", "Flow", "P02", "registered")),
    ("M2", "flow ", ("M2", "Flow", "P02", "registered")),
    ("M1", "flow", ("M1", "flow", "P01", "unknown_sensor")),
    ("M 1", "Level", ("M 1", "Level", None, "unknown_equipment")),
])
def test_readings_take_registered_names(spark, sent, sensor, expected):
    # Made-up machines, two of which differ only in case.
    roster = spark.createDataFrame(
        [("M1", "P01", "CMP", None, ["Level", None], None), ("M2", "P02", "CMP", None, ["flow meter", "Flow", "fLow"], None),
         ("m2", "P03", "CMP", None, ["Flow"], None)], ROSTER)
    rows = archive_rows(spark, [("e1", sent, sensor, AT, 1.0), ("e1", sent, sensor, AT, 1.0)])
    row = conform_readings(rows, roster).collect()
    assert [(r["equipment_id"], r["sensor_type"], r["plant"], r["outcome"]) for r in row] == [expected]
    assert row[0]["kafka_offset"] == 0


def test_unmatched_readings_are_set_aside_and_a_rerun_replaces_the_table(spark, small_root, scratch):
    first = conformed_readings_job(spark, small_root, scratch).count()
    aside = {r["outcome"] for r in unmatched_readings(spark, scratch).select("outcome").distinct().collect()}
    assert aside and aside <= {"unknown_equipment", "unknown_sensor"}
    assert conformed_readings_job(spark, small_root, scratch).count() == first > 0


def test_an_hour_without_readings_ends_a_run_of_drift(spark):
    values = {8: 9.0, 9: -9.0, 10: 9.0, 11: 0.0, 12: 9.0, 14: 9.0, 15: 9.0}
    rows = archive_rows(spark, [(None, "M1", "Level", AT.replace(hour=h), v) for h, v in values.items()])
    baseline = spark.createDataFrame([("M1", "Level", 0.0, 1.0)],
                                     "equipment_id string, sensor_type string, baseline_mean double, baseline_stddev double")
    found = drift_alerts(rows, baseline).orderBy("hour_start").collect()
    assert [(r["drifted_hours"], r["alert"]) for r in found] == [
        (1, False), (2, True), (3, True), (0, False), (1, False), (1, False), (2, True)]
