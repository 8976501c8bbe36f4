"""Keyed views: latest version wins whatever the order; replays and other dates are untouched."""

import datetime as dt
import random

from pyspark.sql import functions as F

from millstream.operators import views as V
from millstream.schemas import VIEW_ROW
from millstream.sources.views import DEFAULT_VERSION, ViewStore
from tests.fixtures import ts

D1, D2 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)


def _row(version, count, date=D1, total=None, view="total_equipment", eq="A"):
    return (view, eq, date, "Temperature", count, total if total is not None else count * 10,
            ts(f"2024-01-08 00:00:0{version}"), None, None)


def test_latest_version_wins_in_any_order(spark):
    writes = [_row(1, 5), _row(2, 7), _row(1, 5), _row(2, 6), _row(2, 7, total=None), _row(1, 9, date=D2)]
    for seed in range(3):
        random.Random(seed).shuffle(writes)
        got = V.view_upsert(spark.createDataFrame(writes, VIEW_ROW)).orderBy("record_date").collect()
        assert [(r.record_date, r.total_count, r.total_sum) for r in got] == [(D1, 7, 70), (D2, 9, 90)]


def test_store_upsert_replays_and_leaves_other_dates(spark, scratch):
    store = ViewStore(spark, f"{scratch}/views")
    store.upsert(spark.createDataFrame([_row(1, 5), _row(1, 3, date=D2)], VIEW_ROW))
    store.upsert(spark.createDataFrame([_row(2, 8)], VIEW_ROW))
    store.upsert(spark.createDataFrame([_row(1, 5)], VIEW_ROW))  # a late replay of version 1
    store.upsert(spark.createDataFrame([_row(2, 8)], VIEW_ROW))  # a replay of version 2
    got = sorted((r.record_date, r.total_count) for r in store.read().collect())
    assert got == [(D1, 8), (D2, 3)]


def test_dashboard_snapshot_documents(spark):
    import json

    rows = [
        ("total_equipment", "A", D1, "Voltage", 2, 198, ts("2024-01-08 00:00:01"), None, None),
        ("total_equipment", "A", D1, "Current", 1, -1, ts("2024-01-08 00:00:01"), None, None),
        ("window_equipment", "B", D1, "Level", 1, 1, ts("2024-01-08 00:00:02"), ts("2024-01-08 00:00:00"),
         ts("2024-01-08 00:00:30")),
    ]
    docs = {r.equipment_id: json.loads(r.payload) for r in V.dashboard_snapshot(spark.createDataFrame(rows, VIEW_ROW)).collect()}
    assert [x["sensorType"] for x in docs["A"]["totalEquipment"]] == ["Current", "Voltage"]
    assert docs["A"]["windowEquipment"] == [] and docs["B"]["totalEquipment"] == []
    first = docs["A"]["totalEquipment"][0]
    assert first == {"sensorType": "Current", "equipmentId": "A", "recordDate": "2024-01-08", "totalCount": 1,
                     "totalSum": -1, "timeStamp": 1704672001000}


def test_average_matrix_ignores_unknown_sensors(spark):
    rows = [("A", "Temperature", 16.25), ("A", "Pressure", 3.0), ("A", "temperature", 9.0), ("B", "Voltage", 99.0)]
    df = spark.createDataFrame(rows, "equipment_id string, sensor_type string, average double")
    got = {r.equipment_id: tuple(r)[1:] for r in V.average_matrix(df).collect()}
    assert got == {"A": (16.25, 0.0, 0.0, 0.0, 0.0), "B": (0.0, 0.0, 99.0, 0.0, 0.0)}
    machines = spark.createDataFrame([("A",), ("C",)], "equipment_id string")
    roster_grid = {r.equipment_id: tuple(r)[1:] for r in V.average_matrix_for(machines, df).collect()}
    assert roster_grid == {"A": (16.25, 0.0, 0.0, 0.0, 0.0), "C": (0.0,) * 5}


def test_batch_view_job_rerun_changes_nothing(spark, small_root, scratch):
    from millstream.plans.jobs import batch_total_view_job

    first = batch_total_view_job(spark, small_root, store_path=f"{scratch}/v").collect()
    again = batch_total_view_job(spark, small_root, store_path=f"{scratch}/v").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert ViewStore(spark, f"{scratch}/v").read().count() == len(first)


def test_incremental_refresh_leaves_untouched_days(spark, small_root, scratch):
    from millstream.plans.jobs import batch_daily_view_job, incremental_daily_view_refresh

    full = batch_daily_view_job(spark, small_root, store_path=f"{scratch}/v")
    before = {(r.equipment_id, r.record_date, r.sensor_type): r.total_count for r in full.collect()}
    touched = incremental_daily_view_refresh(spark, small_root, store_path=f"{scratch}/v")
    touched_dates = {r.record_date for r in touched.collect()}
    after = ViewStore(spark, f"{scratch}/v").read("window_equipment_batch").collect()
    for r in after:
        if r.record_date not in touched_dates:
            assert before[(r.equipment_id, r.record_date, r.sensor_type)] == r.total_count
    assert touched.where(F.col("total_count") <= 0).count() == 0


def test_stamp_view_uses_as_of_in_utc(spark):
    from millstream.functions.time import utc

    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        agg = spark.createDataFrame([("A", "Temperature", 3, 30)], "equipment_id string, sensor_type string, total_count long, total_sum long")
        row = V.stamp_view(agg, "total_equipment", utc("2024-01-08 23:30:00")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.record_date == D1 and row.view_name == "total_equipment"


def test_archive_keeps_full_timestamps(spark, scratch):
    from millstream.sources.archive import archive_append, archive_scan, read_archive
    from tests.fixtures import archive_rows

    rows = archive_rows(spark).withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 0.123456 SECONDS"))
    archive_append(rows, f"{scratch}/archive")
    archive_append(rows, f"{scratch}/archive")
    back = read_archive(spark, f"{scratch}/archive")
    assert back.count() == 2 * rows.count()
    assert archive_scan(back).exceptAll(archive_scan(rows.unionByName(rows))).count() == 0


def test_a_recount_with_the_same_stamp_replaces_the_row(spark, scratch):
    from millstream.operators.aggregates import total_counts
    from millstream.operators.views import stamp_view
    from tests.fixtures import READINGS, readings, ts

    store = ViewStore(spark, f"{scratch}/views")
    counted = lambda rows: stamp_view(total_counts(rows), "total_equipment_batch", ts("2024-01-11 00:00:00"))
    store.upsert(counted(readings(spark).unionByName(readings(spark))))
    for _ in range(2):
        store.upsert(counted(readings(spark)))
        assert store.read().groupBy().sum("total_count").first()[0] == len(READINGS)


def test_the_order_of_writes_does_not_matter_to_a_store_versioned_by_content(spark, scratch):
    writes = [_row(1, 5), _row(1, 3), _row(2, 4), _row(2, 9), _row(2, 1)]
    held = []
    for name, order in (("a", writes), ("b", writes[::-1])):
        store = ViewStore(spark, f"{scratch}/{name}", DEFAULT_VERSION)
        for row in order:
            store.upsert(spark.createDataFrame([row], VIEW_ROW))
        held.append(store.read().collect())
    assert held[0] == held[1] and held[0][0].total_count == 9
