"""The streaming jobs.

Every job is one or more ``writeStream`` queries with their own checkpoint
folder, so offsets and state are recovered together after a stop.  Sinks
are exactly-once: Parquet file sinks (commit log) for appends, and keyed
upserts or batch-partitioned changelogs for updates, which a re-run batch
overwrites rather than repeats.  ``trigger`` defaults to ``availableNow``
(process what is there, then stop); pass ``{"processingTime": "5 seconds"}``
to run continuously.
"""

from __future__ import annotations

import time
import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from millstream.functions.text import line_words
from millstream.functions.time import seconds_between, seconds_of, utc_date
from millstream.operators import ingest, offsets, windows
from millstream.operators import text as T
from millstream.operators import views as V
from millstream.operators.aggregates import sensor_totals
from millstream.sources import changelog
from millstream.sources.archive import archive_append
from millstream.sources.registry import ModelRegistry
from millstream.schemas import ARCHIVE_COLUMNS, KEY
from millstream.sources.views import ViewStore
from millstream.streaming import keyed

AVAILABLE_NOW = {"availableNow": True}
# How often the running application starts a micro-batch, which should end within that time.
INTERVAL_SECONDS = 5

ACTIVITY = (
    "equipment_id string, sensor_type string, _bucket timestamp, _first timestamp, _last timestamp, _n long, _sum long, day date"
)
HEALTH = (
    "topic string, kafka_partition int, from_offset long, until_offset long, messages long, rejected long, "
    "max_lag_seconds double, duration_ms long, kept_up boolean"
)
SEEN = "event_id string, slot long, first_seen timestamp, last_seen timestamp"
BATCH_WORDS = "batch_start timestamp, word string, word_count long"
BATCH_STATS = (
    "batch_start timestamp, line_count long, total_length long, word_count long, distinct_words long, "
    "longest_word string, top_word string"
)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until ``availableNow`` queries have finished, however long that takes; raises if one fails."""
    for q in queries:
        q.awaitTermination()


def start_query(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, output_mode: str = "append",
                foreach_batch: Callable | None = None, sink_path: str | None = None,
                partition_by: list[str] | None = None) -> StreamingQuery:
    """Start a query that writes to ``foreach_batch`` or appends to Parquet files under ``sink_path``."""
    # Names must be unique among a session's active queries; runs of the same job may overlap.
    w = df.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").option("checkpointLocation", checkpoint)
    w = w.outputMode(output_mode)
    w = w.trigger(**(trigger or AVAILABLE_NOW))
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format("parquet").option("path", sink_path).start()


def new_accepted_readings(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Decoded messages at or after the start offsets, with ``broker_time`` carried along."""
    fresh = ingest.from_start_offsets(messages, starts)
    decoded = ingest.decode_readings(fresh, keep=["timestamp", "value"])
    return decoded.withColumnRenamed("message_timestamp", "broker_time").withColumnRenamed("message_value", "body")


def ingest_to_archive(decoded: DataFrame, out: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append accepted readings to ``<out>/archive``; quarantine rejects and record offset ranges.

    The archive is a Parquet file sink: its commit log makes each batch land
    once and lets later streams over the archive read it exactly once. Its files
    also hold ``broker_time``, for streams that go by arrival.
    Rejects never stop the stream: a second query writes them, with their
    reason and untouched body, to ``<out>/quarantine``, and records the
    half-open offset range each micro-batch covered per topic partition in
    ``<out>/offset_ranges``, and in ``<out>/health`` how many messages and rejects
    it held, the greatest lag behind the readings' own time and how long it took.
    All are written under ``batch_id=<n>``, which a re-run batch replaces.
    """
    rows = ingest.attach_provenance(decoded, "broker_time")
    archive_q = archive_append(rows, f"{out}/archive", f"{out}/_checkpoints/archive", trigger or AVAILABLE_NOW, ("broker_time",))

    # All that the side outputs need of a message, which are kept in memory while they are written: bodies only of rejects.
    is_rejected = F.col("reject_reason").isNotNull()
    outcomes = decoded.select(
        *ingest.ENVELOPE, "broker_time", F.when(is_rejected, F.col("body")).alias("body"), "reject_reason",
        F.when(~is_rejected, seconds_between("broker_time", "event_time")).alias("lag_seconds"),
    )

    def side_outputs(batch: DataFrame, batch_id: int) -> None:
        begun = time.monotonic()
        b = batch.persist()
        quarantine = ingest.rejected(b).select(*ingest.ENVELOPE, "broker_time", "body", "reject_reason")
        changelog.write_batch(quarantine, f"{out}/quarantine", batch_id)
        envelope = b.select("topic", F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
        changelog.write_batch(offsets.offset_ranges(envelope), f"{out}/offset_ranges", batch_id)
        # One row per topic partition.
        seen = b.groupBy("topic", "kafka_partition").agg(
            F.min("kafka_offset"), F.max("kafka_offset") + 1, F.count("*"), F.count("reject_reason"), F.max("lag_seconds")
        ).collect()
        b.unpersist()
        took = int((time.monotonic() - begun) * 1000)
        health = b.sparkSession.createDataFrame([(*row, took, took <= 1000 * INTERVAL_SECONDS) for row in seen], HEALTH)
        changelog.write_batch(health, f"{out}/health", batch_id)

    side_q = start_query(outcomes, "quarantine_and_offsets", f"{out}/_checkpoints/side", trigger, foreach_batch=side_outputs)
    return [archive_q, side_q]


def live_totals_to_view(readings: DataFrame, store: ViewStore, checkpoint: str, as_of=None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running count and truncated sum per key, each batch's touched keys upserted into ``total_equipment``.

    Totals are absolute, so a re-run batch writes the same rows again.
    ``as_of`` fixes the stamp; by default each batch is stamped with its
    processing time.
    """
    totals = sensor_totals(readings)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stamp = as_of if as_of is not None else F.current_timestamp()
        store.upsert(V.stamp_view(batch, V.TOTAL_VIEW, stamp))

    return start_query(totals, "live_totals", checkpoint, trigger, "update", foreach_batch=upsert)


def live_windows_to_view(readings: DataFrame, store: ViewStore, checkpoint: str, time_col: str = "broker_time",
                         as_of=None, trigger: dict | None = None) -> StreamingQuery:
    """Per key and day, the last 30 s / 5 s window with readings, upserted into ``window_equipment``.

    Readings may come in any order and at any age.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stamp = as_of if as_of is not None else F.current_timestamp()
        rows = V.stamp_view(batch.withColumn("record_date", utc_date("window_end")), V.WINDOW_VIEW, stamp)
        store.upsert(rows)

    return start_query(keyed.latest_windows(readings, time_col), "live_windows", checkpoint, trigger, "update",
                  foreach_batch=upsert)


def window_view_store(spark: SparkSession, path: str) -> ViewStore:
    return ViewStore(spark, path, version=["window_end"])


def runs_changelog(readings: DataFrame, path: str, checkpoint: str, idle: str = "1 hour",
                   trigger: dict | None = None) -> StreamingQuery:
    """Activity of each micro-batch, from which ``read_runs`` makes the runs per key.

    A micro-batch adds the first and last time, count and sum of its readings
    per key and ``idle``-wide bucket to a table partitioned by day. These merge
    with whatever comes later, so the stream keeps no state, however many runs
    there are and however late a reading is.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        buckets = windows.activity_buckets(batch, seconds_of(idle))
        changelog.write_batch(buckets.withColumn("day", utc_date("_bucket")), path, batch_id, by=["day"])

    return start_query(readings, "activity_runs", checkpoint, trigger, foreach_batch=add)


def read_runs(spark: SparkSession, path: str, idle: str = "1 hour") -> DataFrame:
    """The runs per key over all that a ``runs_changelog`` with the same ``idle`` has taken in."""
    return windows.runs_of_buckets(windows.merged_buckets(changelog.read_changelog(spark, path, ACTIVITY)), idle)


def running_totals_changelog(readings: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per batch, the cumulative count and truncated sum of every key the batch touched, into a changelog."""
    return start_query(sensor_totals(readings), "running_totals", checkpoint, trigger, "update",
                  foreach_batch=changelog.batch_writer(path))


def event_time_windows(readings: DataFrame, path: str, checkpoint: str, delay: str = "30 seconds",
                       trigger: dict | None = None) -> StreamingQuery:
    """Sliding 30 s / 5 s totals by event time; a window is written once the watermark closes it.

    Readings older than the watermark (the greatest event time seen minus
    ``delay``) are dropped, so very late data never reopens a written window.
    Each reading is counted once, in a pane of 5 s; the windows are sums of panes.
    """
    wins = windows.sliding_totals_of_panes(readings.withWatermark("event_time", delay))
    return start_query(wins, "event_time_windows", checkpoint, trigger, "append", sink_path=path)


def text_batches(lines: DataFrame, out: str, checkpoint: str, seconds: int = 30,
                 trigger: dict | None = None) -> StreamingQuery:
    """The console demo per ``seconds``-wide arrival batch: stats, word counts and the words without hello.

    Each micro-batch adds its own counts per (batch, word) to ``<out>/counts``,
    partitioned by day; a null word stands for the lines and carries their
    number and total length. The batches it touches are then summed up anew from
    their days, so lines may arrive in any order and every output is exact after
    every micro-batch. Outputs, one ``batch_id`` partition per micro-batch
    (latest row per key wins): ``<out>/stats`` (per batch), ``<out>/word_counts``
    (per batch and word, sorted by falling count) and ``<out>/filtered`` (the
    same without ``hello``).
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            F.window("received_at", f"{seconds} seconds")["start"].alias("batch_start"),
            F.explode(
                F.concat(
                    F.array(F.struct(F.lit(None).cast("string").alias("word"), F.length("line").alias("len"))),
                    F.transform(line_words("line"), lambda x: F.struct(x.alias("word"), F.lit(0).alias("len"))),
                )
            ).alias("item"),
        )
        updates = rows.groupBy("batch_start", F.col("item.word").alias("word")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("item.len").cast("long").alias("len")
        ).withColumn("day", utc_date("batch_start")).persist()
        changelog.write_batch(updates, f"{out}/counts", batch_id, by=["day"])
        first, last = updates.agg(F.min("day"), F.max("day")).first()
        log = changelog.read_changelog(spark, f"{out}/counts", "batch_start timestamp, word string, n long, len long, day date")
        log = log.where((F.col("batch_id") <= batch_id) & F.col("day").between(first, last))
        current = (
            log.join(updates.select("batch_start").distinct(), "batch_start", "left_semi")
            .groupBy("batch_start", "word")
            .agg(F.sum("n").alias("n"), F.sum("len").alias("len"))
            .persist()
        )
        line_level = current.where(F.col("word").isNull()).select(
            "batch_start", F.col("n").alias("line_count"), F.col("len").alias("total_length")
        )
        counts = current.where(F.col("word").isNotNull()).select(
            "batch_start", "word", F.col("n").alias("word_count")
        )
        word_level = counts.groupBy("batch_start").agg(
            F.sum("word_count").alias("word_count"),
            F.count(F.lit(1)).alias("distinct_words"),
            F.min(F.struct((-F.length("word")).alias("l"), F.col("word").alias("w"))).alias("_l"),
            F.min(F.struct((-F.col("word_count")).alias("c"), F.col("word").alias("w"))).alias("_t"),
        )
        stats = line_level.join(word_level, "batch_start", "left").select(
            "batch_start", "line_count", "total_length",
            F.coalesce("word_count", F.lit(0)).cast("long").alias("word_count"),
            F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
            F.col("_l.w").alias("longest_word"), F.col("_t.w").alias("top_word"),
        )
        changelog.write_batch(stats, f"{out}/stats", batch_id)
        changelog.write_batch(counts.orderBy("batch_start", F.desc("word_count"), "word"), f"{out}/word_counts",
                              batch_id)
        changelog.write_batch(T.filter_words(counts), f"{out}/filtered", batch_id)
        current.unpersist()
        updates.unpersist()

    return start_query(lines, "text_batches", checkpoint, trigger, foreach_batch=publish)


def text_batch_outputs(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Current ``stats``, ``word_counts`` and ``filtered`` of a ``text_batches`` run under ``out``."""
    latest = lambda name, key, schema: changelog.read_latest(spark, f"{out}/{name}", key, schema)
    return {
        "stats": latest("stats", ["batch_start"], BATCH_STATS),
        "word_counts": latest("word_counts", ["batch_start", "word"], BATCH_WORDS),
        "filtered": latest("filtered", ["batch_start", "word"], BATCH_WORDS),
    }


def first_messages_changelog(accepted: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the first message of each event id as a streaming aggregate (update mode) into a changelog.

    The state holds, per event id, the least (broker time, topic, partition,
    offset) message seen so far; messages without an id are their own group.
    Read it back with ``changelog.read_latest(spark, path, ["_group"])``.
    For an unbounded stream, bound the state with a watermark on
    ``broker_time`` (retries arrive within minutes of the original).
    """
    order = ["broker_time", "topic", "kafka_partition", "kafka_offset"]
    rest = ["event_id", "equipment_id", "sensor_type", "event_time", "value", "day_of_week"]
    own = F.when(F.col("event_id").isNull(), F.struct("topic", "kafka_partition", "kafka_offset"))
    group = F.struct(F.col("event_id"), own.alias("own")).alias("_group")
    firsts = accepted.groupBy(group).agg(F.min(F.struct(*order, *rest)).alias("first"))
    return start_query(firsts, "first_messages", checkpoint, trigger, "update",
                  foreach_batch=changelog.batch_writer(path))


def without_retries(readings: DataFrame, out: str, checkpoint: str, delay: str = "1 hour",
                    trigger: dict | None = None) -> StreamingQuery:
    """Write readings (archive columns, broker_time) to ``<out>/readings`` but for repeats of an event id.

    A message goes if one with its event id reached the broker up to ``delay``
    before it; messages without an id stay. The stream keeps no state: the ids
    of each micro-batch are saved under ``<out>/seen`` in slots as long as the
    delay, and a micro-batch reads the slots around its own. Older ones may be
    deleted. No message is dropped for being late.
    """
    width = seconds_of(delay)
    slot = F.floor(F.unix_seconds("broker_time") / width)
    order = ["broker_time", "topic", "kafka_partition", "kafka_offset"]
    message = F.struct(*order, *[c for c in ARCHIVE_COLUMNS if c not in order])
    near = lambda later, earlier: F.coalesce(seconds_between(later, earlier) <= width, F.lit(False))

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        ids = rows.where(F.col("event_id").isNotNull()).groupBy("event_id", slot.alias("slot")).agg(
            F.min(message).alias("_first"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen")
        ).persist()
        lowest, highest = ids.agg(F.coalesce(F.min("slot"), F.lit(0)), F.coalesce(F.max("slot"), F.lit(0))).first()
        seen = changelog.read_changelog(batch.sparkSession, f"{out}/seen", SEEN).where(
            (F.col("batch_id") < batch_id) & F.col("slot").between(lowest - 1, highest + 1)
        )
        known = seen.drop("batch_id").withColumn("_known", F.lit(True))
        slots = known.unionByName(ids, True).groupBy("event_id", "slot").agg(
            *[F.max(c).alias(c) for c in ("_first", "_known", "last_seen")], F.min("first_seen").alias("first_seen")
        )
        by_time = Window.partitionBy("event_id").orderBy("slot")
        slots = slots.withColumns({
            "_before": F.lag("last_seen").over(by_time),
            "_after": F.lead(F.when(F.col("_known"), F.col("first_seen"))).over(by_time),
        }).where(F.col("_first").isNotNull() & F.col("_known").isNull())
        first = slots.where(~near("_first.broker_time", "_before") & ~near("_after", "_first.broker_time")).select("_first.*")
        unnamed = rows.where(F.col("event_id").isNull())
        kept = first.select(*ARCHIVE_COLUMNS).unionByName(unnamed.select(*ARCHIVE_COLUMNS))
        changelog.write_batch(kept, f"{out}/readings", batch_id)
        changelog.write_batch(ids.drop("_first"), f"{out}/seen", batch_id, by=["slot"])
        ids.unpersist()
        rows.unpersist()

    return start_query(readings, "without_retries", checkpoint, trigger, foreach_batch=add)


def scores_to_table(scores: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Append scored readings to ``<out>/scored``; its commit log makes each land once."""
    return start_query(scores, "scored", f"{out}/_checkpoints/scored", trigger, sink_path=f"{out}/scored")


def versioned_scores(readings: DataFrame, models: ModelRegistry, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Score ``readings`` (archive columns, broker_time) by the model version in force when each was sent.

    Every micro-batch looks up the versions anew, so one that is published while
    the stream runs needs no restart.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(models.score(batch), path, batch_id)

    return start_query(readings, "versioned_scores", checkpoint, trigger, foreach_batch=score)


def run_pipeline(messages: DataFrame, starts: DataFrame, out: str, stages: list | None = None, as_of=None,
                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the whole application on one message stream and return its running queries, sources first.

    Messages at or after ``starts`` are decoded; readings are archived and
    rejects quarantined; the archive, read back as a stream, goes through the
    model ``stages`` into ``<out>/scored`` and feeds the live totals and windows, so
    a reading reaches these only once it is archived. The windows go by arrival time,
    which the archive's files hold beside its columns. With the default 5-second
    processing-time trigger all queries run concurrently until stopped.
    """
    from millstream.operators.models import apply_models
    from millstream.schemas import ARCHIVE

    trigger = trigger or {"processingTime": f"{INTERVAL_SECONDS} seconds"}
    spark = messages.sparkSession
    decoded = new_accepted_readings(messages, starts)
    queries = ingest_to_archive(decoded, out, trigger)
    archived = spark.readStream.schema(ARCHIVE).parquet(f"{out}/archive")
    scored = apply_models(archived, stages or [])
    totals = ViewStore(spark, f"{out}/views")
    wins = window_view_store(spark, f"{out}/views_windows")
    queries.append(scores_to_table(scored, out, trigger))
    queries.append(live_totals_to_view(archived, totals, f"{out}/_checkpoints/totals", as_of, trigger))
    # Streams of files take columns by their place, with those of the folders last.
    arrival = StructType([StructField("broker_time", TimestampType()), *ARCHIVE.fields])
    arrived = spark.readStream.schema(arrival).parquet(f"{out}/archive")
    queries.append(live_windows_to_view(arrived, wins, f"{out}/_checkpoints/windows", as_of=as_of, trigger=trigger))
    return queries
