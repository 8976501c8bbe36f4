"""Batch jobs that write: view refreshes, the dashboard publish, replay and archive rebuild.

Each job writes to a folder under the session's checkpoint root (one new
folder per run unless a path is given) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from millstream.functions.time import utc, utc_date
from millstream.operators import aggregates as agg
from millstream.operators import ingest, offsets, quality
from millstream.operators import views as V
from millstream.plans.common import archive, messages
from millstream.plans.view_reports import DASHBOARD_DATE, _views
from millstream.schemas import ARCHIVE, ARCHIVE_COLUMNS
from millstream.session import job_folder
from millstream.sources.topics import publish_readings
from millstream.sources.views import ViewStore

BATCH_AS_OF = utc("2025-03-24 02:00:00")
REPLAY_START = utc("2025-03-10 00:00:00")
REPLAY_END = utc("2025-03-11 00:00:00")
VERSIONS = "written long, version string"
BATCH_VIEW_COLUMNS = ["equipment_id", "record_date", "sensor_type", "total_count", "updated_at"]


def _store(spark: SparkSession, path: str | None) -> ViewStore:
    return ViewStore(spark, path or job_folder(spark, "views"))


def batch_total_view_job(spark: SparkSession, root: str, store_path: str | None = None, as_of=BATCH_AS_OF) -> DataFrame:
    """Recount the whole archive per machine and sensor and upsert the batch totals view for as_of's date."""
    store = _store(spark, store_path)
    rows = V.stamp_view(agg.total_counts(archive(spark, root)), V.TOTAL_BATCH_VIEW, as_of)
    store.upsert(rows)
    return (
        store.read(V.TOTAL_BATCH_VIEW)
        .where(F.col("record_date") == utc_date(F.lit(as_of)))
        .select(*BATCH_VIEW_COLUMNS)
    )


def batch_daily_view_job(spark: SparkSession, root: str, store_path: str | None = None, as_of=BATCH_AS_OF) -> DataFrame:
    """Count readings per event day, machine and sensor in one scan and upsert the daily batch view."""
    store = _store(spark, store_path)
    rows = V.stamp_view(agg.daily_counts(archive(spark, root)), V.DAILY_BATCH_VIEW, as_of)
    store.upsert(rows)
    return store.read(V.DAILY_BATCH_VIEW).select(*BATCH_VIEW_COLUMNS)


def new_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages at or after the offsets resumed from the archive, in archive row form."""
    starts = offsets.resume_offsets(archive(spark, root)).withColumnRenamed("until_offset", "start_offset")
    fresh = ingest.from_start_offsets(messages(spark, root), starts)
    return ingest.attach_provenance(ingest.decode_readings(fresh))


def incremental_daily_view_refresh(
    spark: SparkSession, root: str, store_path: str | None = None, as_of=BATCH_AS_OF
) -> DataFrame:
    """Recount only the event days that new readings touch and upsert those days of the daily batch view.

    The new readings are decoded once and kept for the run. The archive scan
    skips row groups outside their range of event times; within it, readings
    are semi-joined with the touched dates.
    """
    store = _store(spark, store_path)
    fresh = new_readings(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = fresh.select(utc_date("event_time").alias("record_date")).distinct()
        first, last = dates.agg(F.min("record_date"), F.max("record_date")).first()
        if first is None:
            return store.read(V.DAILY_BATCH_VIEW).limit(0).select(*BATCH_VIEW_COLUMNS)
        day = lambda date: F.lit(dt.datetime.combine(date, dt.time(), tzinfo=dt.timezone.utc))
        in_range = (F.col("event_time") >= day(first)) & (F.col("event_time") < day(last + dt.timedelta(days=1)))
        old = archive(spark, root).where(in_range).withColumn("record_date", utc_date("event_time"))
        old = old.join(dates, "record_date", "left_semi").drop("record_date")
        rows = V.stamp_view(agg.daily_counts(old.unionByName(fresh)), V.DAILY_BATCH_VIEW, as_of)
        store.upsert(rows)
        touched = store.read(V.DAILY_BATCH_VIEW).join(dates, "record_date", "left_semi")
        return touched.select(*BATCH_VIEW_COLUMNS).checkpoint(eager=True)
    finally:
        fresh.unpersist()


def dashboard_refresh_job(spark: SparkSession, root: str, out: str | None = None, date=DASHBOARD_DATE) -> DataFrame:
    """Read one day of both live views, derive averages, publish snapshot documents and the chart grid.

    Snapshots go to ``<out>/snapshots`` and the grid to ``<out>/grid`` (JSON
    lines, replaced on every refresh); the returned rows are the day's view
    rows with their averages.
    """
    out = out or job_folder(spark, "dashboard")
    day = V.view_by_date(_views(spark, root), date).cache()
    averaged = V.sensor_average(day)
    V.dashboard_snapshot(day).write.mode("overwrite").json(f"{out}/snapshots")
    V.average_matrix(averaged.where(F.col("view_name") == V.TOTAL_VIEW)).write.mode("overwrite").json(f"{out}/grid")
    result = averaged.select("view_name", "equipment_id", "sensor_type", "total_count", "total_sum", "average")
    return result


def encode_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every archived reading as a wire-format JSON message, with its provenance."""
    return ingest.encode_readings(archive(spark, root))


def replay_readings_to_topic(
    spark: SparkSession, root: str, out: str | None = None, start=REPLAY_START, end=REPLAY_END,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Republish the archived readings of ``[start, end)`` as unkeyed wire messages.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the
    messages go to Kafka; consumers can drop those that a retry sends again
    by their ``eventId``.  Otherwise a folder stands in for the topic and is
    replaced as a whole, so a retried replay leaves one copy of each message.
    """
    rows = agg.filter_time_range(archive(spark, root), start, end)
    if kafka_options:
        publish_readings(rows, kafka_options=kafka_options)
        return ingest.encode_readings(rows).select("value")
    out = out or job_folder(spark, "replay")
    publish_readings(rows, path=out)
    return spark.read.parquet(out)


def rebuild_archive_by_date(archive_rows: DataFrame, target: str, version: str | None = None) -> DataFrame:
    """Write a deduplicated copy of the archive partitioned by topic and event date, then switch to it.

    The copy goes to ``<target>/<version>``; only after that write has
    committed is its name added under ``<target>/_versions``, where readers
    (``read_current_archive``) take the newest, so they always find a whole
    archive. Older copies stay until someone deletes their folders.
    Identical rows archived twice collapse to one; rows differing in any
    column are all kept.  Rerunning gives the same archive.
    """
    spark = archive_rows.sparkSession
    version = version or uuid.uuid4().hex
    rows = archive_rows.select(*ARCHIVE_COLUMNS).distinct().withColumn("event_date", utc_date("event_time"))
    # One task writes a date, or a part of a large one, so that files are few.
    rows = rows.hint("rebalance", "topic", "event_date")
    rows.write.mode("overwrite").partitionBy("topic", "event_date").parquet(f"{target}/{version}")
    named = spark.createDataFrame([(time.time_ns(), version)], VERSIONS)
    named.coalesce(1).write.mode("append").json(f"{target}/_versions")
    return read_current_archive(spark, target)


def read_current_archive(spark: SparkSession, target: str) -> DataFrame:
    version = spark.read.schema(VERSIONS).json(f"{target}/_versions").orderBy(F.desc("written")).first()["version"]
    schema = StructType(ARCHIVE.fields + [StructField("event_date", DateType())])
    return spark.read.schema(schema).parquet(f"{target}/{version}").select(*ARCHIVE_COLUMNS, "event_date")


def archive_rebuild_by_date(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The archive rewritten by event date without replayed duplicates."""
    target = target or job_folder(spark, "archive_by_date")
    return rebuild_archive_by_date(archive(spark, root), target)


def robust_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and sensor, mean and deviation after iterated three-sigma trimming."""
    return quality.robust_baseline(archive(spark, root), k=3.0)
