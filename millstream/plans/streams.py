"""Stream jobs as named queries: each runs its streaming queries to completion and returns what they wrote.

Run against a data folder, the broker log (``sensor_messages``) and the
archive are read as file streams that stand in for Kafka; every run writes
to a new job folder under the checkpoint root unless ``out`` names one, in
which case it resumes from that folder's checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import Row, StructType

from millstream.functions.time import iso_weekday, utc
from millstream.operators import ingest, offsets
from millstream.operators.models import ZScoreStage
from millstream.operators.quality import judge_alarms, robust_baseline
from millstream.plans.common import archive
from millstream.schemas import ARCHIVE, ARCHIVE_COLUMNS, KEY
from millstream.session import job_folder
from millstream.sources import changelog
from millstream.sources.archive import last_offsets, read_archive
from millstream.sources.registry import ModelRegistry
from millstream.sources.tables import read_table, stream_table, table_path
from millstream.sources.views import ViewStore
from millstream.streaming import jobs as S
from millstream.streaming import shifts
from millstream.streaming.sources import message_source, message_table

LIVE_AS_OF = utc("2025-03-24 00:00:00")
# When the second model version takes over in ``model_rollout_job``.
ROBUST_FROM = utc("2025-03-22 12:00:00")
# The time of the failures in ``shift_alarm_backtest``.
BACKTEST = utc("2025-03-21 12:00:00"), utc("2025-03-24 00:00:00")
FIRST_MESSAGE = (
    "_group struct<event_id: string, own: struct<topic: string, kafka_partition: int, kafka_offset: long>>, "
    "first struct<broker_time: timestamp, topic: string, kafka_partition: int, kafka_offset: long, event_id: string, "
    "equipment_id: string, sensor_type: string, event_time: timestamp, value: double, day_of_week: int>"
)


STARTS = "topic string, kafka_partition int, start_offset long"
REJECTED = "topic string, kafka_partition int, kafka_offset long, broker_time timestamp, body binary, reject_reason string"
LEVELS = "equipment_id string, sensor_type string, baseline_mean double, baseline_sd double"
SCORED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", *KEY, "event_time", "value"]


def _decided_once(spark: SparkSession, path: str, schema: str, decide: Callable[[], tuple]) -> Row:
    """The row saved at ``path``; at a job's first start, what ``decide`` returns is saved there."""
    try:
        row = spark.read.schema(schema).json(path).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    if row is None:
        spark.createDataFrame([decide()], schema).coalesce(1).write.mode("overwrite").json(path)
        row = spark.read.schema(schema).json(path).first()
    return row


def start_offsets(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Where the job in ``out`` begins in each topic partition: after what the archive of ``root`` held at its first start.

    They are saved in the job's folder and never change, whatever is archived
    later; after a restart the checkpoints know how far each query has come.
    """

    def after_archive() -> tuple:
        # One row per topic partition.
        resume = offsets.resume_offsets(last_offsets(spark, table_path(root, "reading_archive"))).collect()
        return ([(r["topic"], r["kafka_partition"], r["until_offset"]) for r in resume],)

    saved = "starts array<struct<topic: string, kafka_partition: int, start_offset: long>>"
    starts = _decided_once(spark, f"{out}/start_offsets", saved, after_archive)["starts"]
    return spark.createDataFrame([tuple(s) for s in starts], STARTS)


def normal_levels(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Each sensor's baseline over the archive of ``root`` as it stood when the job in ``out`` first started.

    The table is named in the job's folder only once it is whole, and never changes.
    """

    def from_archive() -> tuple:
        name = f"levels/{uuid.uuid4().hex}"
        levels = robust_baseline(archive(spark, root)).withColumnRenamed("baseline_stddev", "baseline_sd")
        levels.select(*KEY, "baseline_mean", "baseline_sd").write.parquet(f"{out}/{name}")
        return (name,)

    name = _decided_once(spark, f"{out}/normal_levels", "name string", from_archive)["name"]
    return spark.read.schema(LEVELS).parquet(f"{out}/{name}")


def _messages(spark: SparkSession, root: str, starts: DataFrame | None, kafka_options: dict | None,
              max_files_per_trigger: int | None) -> DataFrame:
    """The broker log: Kafka from the start offsets on with ``kafka_options``, else the table of ``root``."""
    first = [tuple(r) for r in starts.collect()] if kafka_options and starts is not None else None
    return message_source(spark, root, kafka_options, first, max_files_per_trigger)


def archive_ingest_stream(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode new broker messages, quarantine rejects and append readings to the archive; returns the appended rows."""
    out = out or job_folder(spark, "archive_ingest")
    starts = start_offsets(spark, root, out)
    source = _messages(spark, root, starts, kafka_options, max_files_per_trigger)
    S.await_all(S.ingest_to_archive(S.new_accepted_readings(source, starts), out))
    return read_archive(spark, f"{out}/archive")


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table an ingest run under ``out`` wrote: rejected messages with body and reason."""
    return changelog.read_changelog(spark, f"{out}/quarantine", REJECTED).drop("batch_id")


def _new_readings_stream(spark: SparkSession, root: str, out: str, kafka_options: dict | None,
                         max_files_per_trigger: int | None) -> DataFrame:
    starts = start_offsets(spark, root, out)
    source = _messages(spark, root, starts, kafka_options, max_files_per_trigger)
    return S.new_accepted_readings(source, starts).where(F.col("reject_reason").isNull())


def live_total_view_job(spark: SparkSession, root: str, out: str | None = None, as_of=LIVE_AS_OF,
                        kafka_options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals of new readings upserted into the live totals view; returns the view."""
    out = out or job_folder(spark, "live_totals")
    store = ViewStore(spark, f"{out}/views")
    readings = _new_readings_stream(spark, root, out, kafka_options, max_files_per_trigger)
    S.await_all([S.live_totals_to_view(readings, store, f"{out}/_checkpoints/totals", as_of)])
    return store.read("total_equipment").select(
        "equipment_id", "record_date", "sensor_type", "total_count", "total_sum", "updated_at"
    )


def live_window_view_job(spark: SparkSession, root: str, out: str | None = None, as_of=LIVE_AS_OF,
                         kafka_options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sliding windows by arrival time; per key and day the latest window, upserted into the live window view."""
    out = out or job_folder(spark, "live_windows")
    store = S.window_view_store(spark, f"{out}/views")
    readings = _new_readings_stream(spark, root, out, kafka_options, max_files_per_trigger)
    S.await_all([S.live_windows_to_view(readings, store, f"{out}/_checkpoints/windows", as_of=as_of)])
    return store.read("window_equipment").select(
        "equipment_id", "record_date", "sensor_type", "window_start", "window_end", "total_count", "total_sum"
    )


def running_totals_stream(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive as a stream: per batch the cumulative totals of touched keys; returns each key's last row."""
    out = out or job_folder(spark, "running_totals")
    readings = stream_table(spark, root, "reading_archive", max_files_per_trigger)
    S.await_all([S.running_totals_changelog(readings, f"{out}/changelog", f"{out}/_checkpoints/totals")])
    return changelog.read_latest(
        spark, f"{out}/changelog", KEY, "equipment_id string, sensor_type string, total_count long, total_sum long"
    )


def sliding_totals_event_time_watermark(spark: SparkSession, root: str, out: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time sliding windows of all accepted messages with a 30 s watermark; returns the closed windows."""
    out = out or job_folder(spark, "event_time_windows")
    msgs = message_source(spark, root, max_files_per_trigger=max_files_per_trigger)
    empty = spark.createDataFrame([], "topic string, kafka_partition int, start_offset long")
    readings = S.new_accepted_readings(msgs, empty).where(F.col("reject_reason").isNull())
    S.await_all([S.event_time_windows(readings, f"{out}/windows", f"{out}/_checkpoints/windows", "30 seconds")])
    return spark.read.parquet(f"{out}/windows")


def expiring_totals_from_stream(spark: SparkSession, root: str, out: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity runs of the archive read as a stream: a pause of more than an hour ends a run."""
    out = out or job_folder(spark, "expiring_totals")
    readings = stream_table(spark, root, "reading_archive", max_files_per_trigger)
    S.await_all([S.runs_changelog(readings, f"{out}/runs", f"{out}/_checkpoints/runs")])
    return S.read_runs(spark, f"{out}/runs")


def retry_free_archive_stream(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """New readings without those that producers sent again within the hour; returns the table of the others."""
    out = out or job_folder(spark, "retry_free")
    readings = _new_readings_stream(spark, root, out, kafka_options, max_files_per_trigger)
    readings = readings.withColumn("day_of_week", iso_weekday("event_time")).select(*ARCHIVE_COLUMNS, "broker_time")
    S.await_all([S.without_retries(readings, out, f"{out}/_checkpoints/readings")])
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE)
    return changelog.read_changelog(spark, f"{out}/readings", columns).drop("batch_id")


def live_scoring_job(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new reading's distance from its sensor's normal level, in deviations; returns the table of scores.

    The score is null for sensors that the archive did not know at the first
    start and for those whose normal readings were all equal.
    """
    out = out or job_folder(spark, "live_scores")
    readings = _new_readings_stream(spark, root, out, kafka_options, max_files_per_trigger)
    scores = ZScoreStage(normal_levels(spark, root, out)).transform(readings.select(*SCORED_COLUMNS))
    S.await_all([S.scores_to_table(scores, out)])
    return scored(spark, out)


def scored(spark: SparkSession, out: str) -> DataFrame:
    """The table of scores that a scoring job or the application wrote under ``out``."""
    schema = StructType([ARCHIVE[c] for c in SCORED_COLUMNS]).add("zscore", "double")
    return spark.read.schema(schema).parquet(f"{out}/scored").withColumnRenamed("zscore", "score")


def _value_levels(readings: DataFrame) -> DataFrame:
    """Mean and population deviation of all of each sensor's values; no deviation if they are equal."""
    spread = F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).otherwise(0.0)
    return readings.groupBy(*KEY).agg(F.avg("value").alias("centre"), spread.alias("spread"))


def model_rollout_job(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Score new readings while the model is replaced: plain levels at first, from ``ROBUST_FROM`` on robust ones.

    Both versions are learned from the archive at the first start. Further ones
    can be published to the registry in ``<out>/models`` while the job runs.
    Returns the table of scores, each with its model version.
    """
    out = out or job_folder(spark, "model_rollout")
    models = ModelRegistry(spark, f"{out}/models")
    if len(models.versions()) < 2:
        history = archive(spark, root)
        robust = robust_baseline(history).withColumnsRenamed({"baseline_mean": "centre", "baseline_stddev": "spread"})
        models.publish(1, _value_levels(history))
        models.publish(2, robust, ROBUST_FROM)
    readings = _new_readings_stream(spark, root, out, kafka_options, max_files_per_trigger)
    readings = readings.select(*SCORED_COLUMNS, "broker_time")
    S.await_all([S.versioned_scores(readings, models, f"{out}/scored", f"{out}/_checkpoints/scored")])
    schema = StructType([ARCHIVE[c] for c in SCORED_COLUMNS]).simpleString()[len("struct<") : -1].replace(":", " ")
    return changelog.read_changelog(spark, f"{out}/scored", f"{schema}, model_version int, score double").drop("batch_id")


def sensor_shift_job(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Alarms for sensors whose level has lastingly moved away from the normal one, up or down."""
    out = out or job_folder(spark, "sensor_shifts")
    readings = _new_readings_stream(spark, root, out, kafka_options, max_files_per_trigger)
    scores = ZScoreStage(normal_levels(spark, root, out)).transform(readings.select(*SCORED_COLUMNS, "broker_time"))
    scores = scores.withColumnRenamed("zscore", "score")
    S.await_all([shifts.shifts_to_table(scores, out, f"{out}/_checkpoints/shifts")])
    return shifts.read_alarms(spark, out)


def shift_alarm_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many of the failures in the work orders the shift alarms announced, how early, and the false alarms."""
    failures = read_table(spark, root, "maintenance_log").where(
        F.col("failure") & (F.col("opened_at") >= BACKTEST[0]) & (F.col("opened_at") < BACKTEST[1])
    )
    return judge_alarms(sensor_shift_job(spark, root, out), failures, "12 hours", BACKTEST[1])


def start_application(spark: SparkSession, root: str, out: str, as_of=None, kafka_options: dict | None = None,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start archive, quarantine, model scores and both live views on one stream of new messages.

    Returns the running queries; they refresh every 5 seconds unless ``trigger``
    says otherwise. Started again with the same ``out``, they go on where they stopped.
    """
    starts = start_offsets(spark, root, out)
    source = _messages(spark, root, starts, kafka_options, max_files_per_trigger)
    return S.run_pipeline(source, starts, out, [ZScoreStage(normal_levels(spark, root, out))], as_of, trigger)


def _work_off(queries: list[StreamingQuery]) -> None:
    """Let every query finish the input that is there, sources first, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def telemetry_stream_app(spark: SparkSession, root: str, out: str | None = None, as_of=None,
                         kafka_options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The deployed application on the messages that are there; returns the live totals view.

    Its scores are read with ``scored``, its rejected messages with ``quarantined``.
    """
    out = out or job_folder(spark, "telemetry_app")
    at_once = {"processingTime": "0 seconds"}
    _work_off(start_application(spark, root, out, as_of, kafka_options, max_files_per_trigger, at_once))
    return ViewStore(spark, f"{out}/views").read("total_equipment")


def application_run_audit(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the application and account for every new message: archived or quarantined, and scored.

    One row per topic partition with new messages. These are counted in the
    source after the run, the rest in what the application wrote, so a message
    that came too late for the run, or was lost, shows as a difference.
    """
    out = out or job_folder(spark, "telemetry_app")
    telemetry_stream_app(spark, root, out, None, kafka_options, max_files_per_trigger)
    starts = start_offsets(spark, root, out)
    sent = message_table(spark, root, kafka_options, [tuple(r) for r in starts.collect()])
    ranges = offsets.offset_ranges(ingest.from_start_offsets(sent, starts)).join(F.broadcast(starts), offsets.PARTITION, "left")
    audit = ranges.select(
        *offsets.PARTITION,
        F.coalesce("start_offset", "from_offset").alias("start_offset"),
        "until_offset",
        F.col("message_count").alias("messages"),
    )
    written = {"archived": read_archive(spark, f"{out}/archive"), "quarantined": quarantined(spark, out),
               "scored": scored(spark, out)}
    for name, table in written.items():
        counts = table.groupBy(*offsets.PARTITION).agg(F.count(F.lit(1)).alias(name))
        audit = audit.join(counts, offsets.PARTITION, "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return audit


def stream_health_job(spark: SparkSession, root: str, out: str | None = None, kafka_options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the application and report for each micro-batch and topic partition whether it kept up.

    The record is written while the application runs and goes on after a restart.
    """
    out = out or job_folder(spark, "telemetry_app")
    telemetry_stream_app(spark, root, out, None, kafka_options, max_files_per_trigger)
    record = changelog.read_changelog(spark, f"{out}/health", S.HEALTH)
    return record.select("batch_id", *[c for c in record.columns if c != "batch_id"])


def stream_dedup_event_ids_from_stream(spark: SparkSession, root: str, out: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The broker log as a stream without producer retries: the first message of each event id."""
    out = out or job_folder(spark, "stream_dedup")
    msgs = message_source(spark, root, max_files_per_trigger=max_files_per_trigger)
    empty = spark.createDataFrame([], "topic string, kafka_partition int, start_offset long")
    accepted = S.new_accepted_readings(msgs, empty).where(F.col("reject_reason").isNull()).withColumn(
        "day_of_week", iso_weekday("event_time")
    )
    S.await_all([S.first_messages_changelog(accepted, f"{out}/changelog", f"{out}/_checkpoints/first")])
    latest = changelog.read_latest(spark, f"{out}/changelog", ["_group"], FIRST_MESSAGE)
    return latest.select("first.*").select(*ARCHIVE_COLUMNS)
