"""Writing jobs: what they publish equals the matching reports, and reruns or retries change nothing."""

import json
import os

from pyspark.sql import functions as F

from millstream.plans import jobs as J
from millstream.plans import streams as ST
from millstream.plans import view_reports as V
from millstream.plans.message_reports_sql import STREAM_DEDUP_EVENT_IDS_SQL
from millstream.testing.compare import compare
from tests.conftest import data_root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dashboard_refresh_publishes_snapshots_and_grid(spark, scratch):
    root = data_root("sf0.001")
    rows = J.dashboard_refresh_job(spark, root, out=scratch)
    assert rows.count() == V.view_by_date(spark, root).count()
    published = {r.equipment_id: json.loads(r.payload) for r in spark.read.json(f"{scratch}/snapshots").collect()}
    expected = {r.equipment_id: json.loads(r.payload) for r in V.dashboard_snapshot(spark, root).collect()}
    assert published == expected
    grid = spark.read.json(f"{scratch}/grid").select(*V.average_matrix(spark, root).columns)
    assert _same(grid, V.average_matrix(spark, root))


def test_replay_retry_adds_no_duplicates(spark, scratch):
    root = data_root("sf0.001")
    first = J.replay_readings_to_topic(spark, root, out=f"{scratch}/topic").collect()
    again = J.replay_readings_to_topic(spark, root, out=f"{scratch}/topic").collect()
    assert sorted(r.value for r in first) == sorted(r.value for r in again)
    days = {json.loads(r.value)["timestamp"][:10] for r in again}
    assert days <= {"2025-03-10"}


def test_archive_rebuild_is_complete_deduplicated_and_repeatable(spark, scratch):
    root = data_root("odd")
    target = f"{scratch}/by_date"
    a = J.archive_rebuild_by_date(spark, root, target=target)
    b = J.archive_rebuild_by_date(spark, root, target=target)
    assert _same(a, b)
    src = J.archive(spark, root)
    assert a.count() == src.distinct().count()
    versions = [d for d in os.listdir(target) if not d.startswith("_")]
    assert len(versions) == 2
    assert all(p.startswith("topic=") for p in os.listdir(f"{target}/{versions[0]}") if not p.startswith(("_", ".")))


def test_stream_dedup_equals_batch(spark, scratch):
    root = data_root("odd")
    got = ST.stream_dedup_event_ids_from_stream(spark, root, out=scratch)
    assert compare(got, STREAM_DEDUP_EVENT_IDS_SQL, root) == []


def test_ingest_records_offset_ranges_per_batch(spark, scratch):
    from millstream.operators.offsets import offset_ranges
    from millstream.sources.tables import read_table

    root = data_root("sf0.001")
    ST.archive_ingest_stream(spark, root, out=scratch)
    ranges = spark.read.parquet(f"{scratch}/offset_ranges")
    assert ranges.select("batch_id").distinct().count() == 1
    msgs = read_table(spark, root, "sensor_messages")
    starts = J.offsets.resume_offsets(J.archive(spark, root))
    pending = msgs.join(starts.withColumnRenamed("kafka_partition", "partition"), ["topic", "partition"], "left").where(
        F.col("until_offset").isNull() | (F.col("offset") >= F.col("until_offset"))).drop("until_offset")
    assert _same(ranges.drop("batch_id"), offset_ranges(pending))


def test_publish_readings_from_a_stream(spark, scratch):
    from millstream.sources.archive import read_archive
    from millstream.sources.tables import stream_table, table_path
    from millstream.sources.topics import publish_readings

    root = data_root("sf0.001")
    q = publish_readings(stream_table(spark, root, "reading_archive"), path=f"{scratch}/topic",
                         checkpoint=f"{scratch}/_ck")
    q.awaitTermination(300)
    got = spark.read.parquet(f"{scratch}/topic")
    expected = J.ingest.encode_readings(read_archive(spark, table_path(root, "reading_archive"))).select("value")
    assert _same(got, expected)
