"""Streams end with the batch answer, however they are cut into micro-batches and restarted."""

import os
import shutil
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millstream.operators import text as T
from millstream.operators import windows as W
from millstream.operators.offsets import resume_offsets
from millstream.plans import streams as ST
from millstream.plans.archive_reports import sensor_totals
from millstream.plans.common import archive
from millstream.schemas import ARCHIVE
from millstream.sources.archive import archive_append, last_offsets
from millstream.streaming import jobs as S
from millstream.testing.compare import compare
from millstream.plans.archive_reports_sql import EXPIRING_TOTALS_SQL
from millstream.plans.streams_sql import (
    APPLICATION_RUN_AUDIT_SQL,
    ARCHIVE_INGEST_STREAM_SQL,
    LIVE_SCORING_JOB_SQL,
    LIVE_TOTAL_VIEW_JOB_SQL,
    LIVE_WINDOW_VIEW_JOB_SQL,
    RETRY_FREE_ARCHIVE_SQL,
)
from millstream.plans.text_reports import text_stream_stats_job
from millstream.plans.text_reports_sql import TEXT_STREAM_STATS_JOB_SQL
from tests.conftest import data_root
from tests.fixtures import ts


def _split(src_root, dst_root, table, order_col, parts, upto=None):
    """Write ``table`` of ``src_root`` as ``parts`` files ordered by ``order_col`` (only the first ``upto``)."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    t = t.take(pc.sort_indices(t, [(order_col, "ascending")]))
    os.makedirs(f"{dst_root}/{table}.parquet", exist_ok=True)
    size = -(-t.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = f"{dst_root}/{table}.parquet/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * size, size), path)
        # File streams take new files in modification-time order; make it the intended order.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _shuffled(src_root, dst_root, table, parts, upto=None, seed=3):
    """Write ``table`` as ``parts`` files that each hold rows of all times and offsets (only the first ``upto``)."""
    t = pq.read_table(f"{src_root}/{table}.parquet")
    t = t.take(np.random.default_rng(seed).permutation(t.num_rows))
    os.makedirs(f"{dst_root}/{table}.parquet", exist_ok=True)
    size = -(-t.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = f"{dst_root}/{table}.parquet/part-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(t.slice(i * size, size), path)


def _copy(src_root, dst_root, table):
    shutil.copy(f"{src_root}/{table}.parquet", f"{dst_root}/{table}.parquet")


def test_archive_ingest_restart_loses_and_repeats_nothing(spark, scratch):
    src = data_root("sf0.001")
    data = f"{scratch}/data"
    os.makedirs(data)
    _copy(src, data, "reading_archive")
    _split(src, data, "sensor_messages", "timestamp", 4, upto=2)
    out = f"{scratch}/job"
    ST.archive_ingest_stream(spark, data, out=out, max_files_per_trigger=1)
    _split(src, data, "sensor_messages", "timestamp", 4)
    appended = ST.archive_ingest_stream(spark, data, out=out, max_files_per_trigger=1)
    assert compare(appended, ARCHIVE_INGEST_STREAM_SQL, src) == []
    quarantined = ST.quarantined(spark, out)
    assert quarantined.count() == quarantined.select("topic", "kafka_partition", "kafka_offset").distinct().count()


def test_only_rejected_bodies_are_kept_for_the_quarantine(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(S, "start_query", lambda rows, *args, **options: kept.append(rows))
    starts = spark.createDataFrame([], ST.STARTS)
    messages = spark.read.parquet(f"{data_root('sf0.001')}/sensor_messages.parquet")
    S.ingest_to_archive(S.new_accepted_readings(messages, starts), f"{scratch}/job")
    bodies = kept[0].groupBy(F.isnull("reject_reason").alias("accepted")).agg(F.count("body").alias("bodies")).collect()
    assert {r.accepted: r.bodies > 0 for r in bodies} == {True: False, False: True}
    assert "equipment_id" not in kept[0].columns


def test_live_totals_restart_equals_one_shot(spark, scratch):
    src = data_root("sf0.001")
    data = f"{scratch}/data"
    os.makedirs(data)
    _copy(src, data, "reading_archive")
    _split(src, data, "sensor_messages", "timestamp", 3, upto=1)
    out = f"{scratch}/job"
    ST.live_total_view_job(spark, data, out=out, max_files_per_trigger=1)
    _split(src, data, "sensor_messages", "timestamp", 3)
    view = ST.live_total_view_job(spark, data, out=out, max_files_per_trigger=1)
    assert compare(view, LIVE_TOTAL_VIEW_JOB_SQL, src) == []


def test_expiring_runs_stream_equals_batch(spark, scratch):
    src = data_root("sf0.001")
    data = f"{scratch}/data"
    _split(src, data, "reading_archive", "event_time", 3)
    runs = ST.expiring_totals_from_stream(spark, data, out=f"{scratch}/job", max_files_per_trigger=1)
    expected = W.activity_runs(archive(spark, src))
    cols = ["equipment_id", "sensor_type", "run_start", "run_end", "total_count", "total_sum"]
    got = runs.select(*cols)
    assert got.exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(got).count() == 0


def test_late_reading_counts_in_totals_but_not_in_event_time_windows(spark, scratch):
    import pyarrow as pa

    from millstream.sources.tables import stream_table
    from tests.fixtures import READINGS

    # Three made-up batches: e6, then e7 two days later, then e1, which is older than the watermark.
    batches = [[READINGS[6]], [READINGS[7]], [READINGS[0]]]
    os.makedirs(f"{scratch}/data/reading_archive.parquet")
    schema = pa.schema([("event_id", pa.string()), ("equipment_id", pa.string()), ("sensor_type", pa.string()),
                        ("event_time", pa.timestamp("us", tz="UTC")), ("value", pa.float64()),
                        ("kafka_offset", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()),
                        ("day_of_week", pa.int32())])
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, r + (i, "t", 0, r[3].isoweekday()))) for r in rows], schema=schema)
        path = f"{scratch}/data/reading_archive.parquet/part-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    readings = stream_table(spark, f"{scratch}/data", "reading_archive", max_files_per_trigger=1)
    S.await_all([S.event_time_windows(readings, f"{scratch}/windows", f"{scratch}/_ck/windows")])
    wins = spark.read.parquet(f"{scratch}/windows")
    late_time = READINGS[0][3]
    assert wins.where((F.col("window_start") <= F.lit(late_time)) & (F.col("window_end") > F.lit(late_time))).count() == 0
    assert wins.groupBy().sum("total_count").first()[0] == 6
    totals = ST.running_totals_stream(spark, f"{scratch}/data", out=f"{scratch}/rt", max_files_per_trigger=1)
    a_temp = totals.where("equipment_id = 'Equipment_A' and sensor_type = 'Temperature'").first()
    assert (a_temp.total_count, a_temp.total_sum) == (2, 15)


@pytest.mark.parametrize("job, table, sql", [
    (ST.archive_ingest_stream, "sensor_messages", ARCHIVE_INGEST_STREAM_SQL),
    (ST.live_total_view_job, "sensor_messages", LIVE_TOTAL_VIEW_JOB_SQL),
    (ST.live_scoring_job, "sensor_messages", LIVE_SCORING_JOB_SQL),
    (ST.application_run_audit, "sensor_messages", APPLICATION_RUN_AUDIT_SQL),
    (ST.live_window_view_job, "sensor_messages", LIVE_WINDOW_VIEW_JOB_SQL),
    (ST.expiring_totals_from_stream, "reading_archive", EXPIRING_TOTALS_SQL),
    (text_stream_stats_job, "console_lines", TEXT_STREAM_STATS_JOB_SQL),
])
def test_any_order_of_arrival_and_a_restart_give_the_batch_answer(spark, scratch, job, table, sql):
    src, data = data_root("sf0.001"), f"{scratch}/data"
    os.makedirs(data)
    if table == "sensor_messages":
        _copy(src, data, "reading_archive")
    _shuffled(src, data, table, 4, upto=2)
    job(spark, data, out=f"{scratch}/job", max_files_per_trigger=1)
    _shuffled(src, data, table, 4)
    assert compare(job(spark, data, out=f"{scratch}/job", max_files_per_trigger=1), sql, src) == []


def test_an_archive_that_grows_while_the_job_is_stopped_changes_nothing(spark, scratch):
    src, data = data_root("sf0.001"), f"{scratch}/data"
    os.makedirs(f"{data}/reading_archive.parquet")
    shutil.copy(f"{src}/reading_archive.parquet", f"{data}/reading_archive.parquet/part-0.parquet")
    _shuffled(src, data, "sensor_messages", 4, upto=2)
    ST.live_total_view_job(spark, data, out=f"{scratch}/job")
    archived = ST.archive_ingest_stream(spark, src).coalesce(1).write
    archived.parquet(f"{scratch}/more")
    more = next(f for f in os.listdir(f"{scratch}/more") if f.endswith(".parquet"))
    shutil.copy(f"{scratch}/more/{more}", f"{data}/reading_archive.parquet/part-1.parquet")
    _shuffled(src, data, "sensor_messages", 4)
    assert compare(ST.live_total_view_job(spark, data, out=f"{scratch}/job"), LIVE_TOTAL_VIEW_JOB_SQL, src) == []


def test_application_writes_scores_and_views_and_goes_on_after_a_restart(spark, scratch):
    src, data, out = data_root("sf0.001"), f"{scratch}/data", f"{scratch}/app"
    os.makedirs(data)
    _copy(src, data, "reading_archive")
    _shuffled(src, data, "sensor_messages", 3, upto=1)
    ST.telemetry_stream_app(spark, data, out=out, as_of=ST.LIVE_AS_OF)
    _shuffled(src, data, "sensor_messages", 3)
    totals = ST.telemetry_stream_app(spark, data, out=out, as_of=ST.LIVE_AS_OF)
    columns = ["equipment_id", "record_date", "sensor_type", "total_count", "total_sum", "updated_at"]
    assert compare(totals.select(*columns), LIVE_TOTAL_VIEW_JOB_SQL, src) == []
    scored = spark.read.parquet(f"{out}/scored")
    assert scored.count() == totals.groupBy().sum("total_count").first()[0]
    assert len(scored.columns) > len(archive(spark, src).columns)
    windows = S.window_view_store(spark, f"{out}/views_windows").read("window_equipment").select(
        "equipment_id", "record_date", "sensor_type", "window_start", "window_end", "total_count", "total_sum")
    assert compare(windows, LIVE_WINDOW_VIEW_JOB_SQL, src) == []


def test_a_machines_sensors_share_one_state_of_live_windows(spark, scratch):
    # Made-up readings: three sensors of one machine within a minute.
    rows = [("e", "M1", kind, ts("2024-01-07 10:00:00") + timedelta(seconds=s), 1.5) for kind in ("A", "B", "C") for s in (0, 20, 40)]
    spark.createDataFrame(rows, StructType(ARCHIVE.fields[:5])).coalesce(1).write.parquet(f"{scratch}/sent")
    sent = spark.readStream.schema(StructType(ARCHIVE.fields[:5])).parquet(f"{scratch}/sent")
    store = S.window_view_store(spark, f"{scratch}/views")
    query = S.live_windows_to_view(sent, store, f"{scratch}/_ck", "event_time", ST.LIVE_AS_OF)
    S.await_all([query])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    found = store.read("window_equipment").select("sensor_type", "total_count", "total_sum").collect()
    assert sorted(map(tuple, found)) == [("A", 1, 1), ("B", 1, 1), ("C", 1, 1)]


def test_every_micro_batch_is_on_record_across_a_restart(spark, scratch):
    src, data, out = data_root("sf0.001"), f"{scratch}/data", f"{scratch}/app"
    os.makedirs(data)
    _copy(src, data, "reading_archive")
    _split(src, data, "sensor_messages", "timestamp", 4, upto=2)
    ST.stream_health_job(spark, data, out=out, max_files_per_trigger=1)
    _split(src, data, "sensor_messages", "timestamp", 4)
    health = ST.stream_health_job(spark, data, out=out, max_files_per_trigger=1)
    rows = health.collect()
    assert len({r.batch_id for r in rows}) > 2
    assert all(r.kept_up == (r.duration_ms <= 5000) and r.from_offset < r.until_offset and r.messages for r in rows)
    found = health.groupBy("topic", "kafka_partition").agg(F.sum("messages"), F.sum("rejected")).collect()
    audit = ST.application_run_audit(spark, data, out=out).select("topic", "kafka_partition", "messages", "quarantined").collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in audit}


def test_retries_go_across_micro_batches_and_a_restart(spark, scratch):
    src = data_root("sf0.001")
    data, out = f"{scratch}/data", f"{scratch}/job"
    os.makedirs(data)
    _copy(src, data, "reading_archive")
    _split(src, data, "sensor_messages", "timestamp", 6, upto=3)
    ST.retry_free_archive_stream(spark, data, out=out, max_files_per_trigger=1)
    _split(src, data, "sensor_messages", "timestamp", 6)
    kept = ST.retry_free_archive_stream(spark, data, out=out, max_files_per_trigger=1)
    assert compare(kept, RETRY_FREE_ARCHIVE_SQL, src) == []


def test_retries_are_known_by_the_last_delay_only(spark, scratch):
    # Made-up messages: one event sent at these minutes, each in a micro-batch of its own.
    minutes = [0, 50, 100, 170, 165, 400]
    schema = StructType(list(ARCHIVE.fields)).add("broker_time", "timestamp")
    for i, minute in enumerate(minutes):
        at = ts("2024-01-07 10:00:00") + timedelta(minutes=minute)
        rows = [(event, "M1", "Level", at, 1.0, i, "t", p, 7, at) for p, event in enumerate(["e1", None])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/sent")
        S.await_all([S.without_retries(spark.readStream.schema(schema).parquet(f"{scratch}/sent"), scratch, f"{scratch}/_ck")])
        if minute == 170:
            # What is older than the delay is not needed any more.
            shutil.rmtree(f"{scratch}/seen/slot={int(ts('2024-01-07 10:00:00').timestamp()) // 3600}")
    kept = spark.read.parquet(f"{scratch}/readings")
    assert sorted(r["kafka_offset"] for r in kept.where("event_id = 'e1'").collect()) == [0, 3, 5]
    assert kept.where("event_id IS NULL").count() == len(minutes)


def test_start_offsets_come_from_the_footers(spark, small_root, scratch):
    rows = archive(spark, small_root)
    archive_append(rows, f"{scratch}/archive")
    last = last_offsets(spark, f"{scratch}/archive")
    assert "PushedAggregation: [MAX(kafka_offset)]" in last._jdf.queryExecution().executedPlan().toString()
    expected = {tuple(r) for r in resume_offsets(rows).collect()}
    assert {tuple(r) for r in resume_offsets(last).collect()} == expected
