"""Time-window operators: sliding totals, the current window, activity runs and gaps.

Sliding windows on streams use Spark's ``window`` (an ``Expand`` of each row
into its length/slide windows, then a keyed aggregate); on tables they are sums
of neighbouring slide-wide panes.  Runs and gaps are found
without a window function over a whole series: readings are first reduced to
one row per key and time bucket as wide as the gap threshold, and only that
bounded series (one row per active bucket) is ordered.  A gap longer than the
threshold can only lie between the last reading of one bucket and the first of
the next active bucket, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.numeric import truncated
from millstream.functions.time import floor_to, seconds_between, seconds_of, utc_date
from millstream.schemas import KEY


def sliding_totals(
    readings: DataFrame, length: str = "30 seconds", slide: str = "5 seconds", time_col: str = "event_time"
) -> DataFrame:
    """Count and truncated sum per key over windows ``[s, s + length)``, ``s`` a multiple of ``slide``.

    Works on streams too (add a watermark on ``time_col`` first).
    """
    if not readings.isStreaming and seconds_of(length) % seconds_of(slide) == 0:
        return _sums_of_neighbours(readings, seconds_of(length), seconds_of(slide), time_col)
    w = F.window(time_col, length, slide)
    return (
        readings.groupBy(w.alias("w"), *KEY)
        .agg(F.count(F.lit(1)).alias("total_count"), F.sum(truncated("value")).alias("total_sum"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *KEY,
            "total_count",
            "total_sum",
        )
    )


def _sums_of_neighbours(readings: DataFrame, length: int, slide: int, time_col: str) -> DataFrame:
    """The windows of ``sliding_totals`` over a table, in seconds.

    Each reading is held once, in its pane, and not once for every window over it.
    A window comes from its first pane with readings, which sees those after it.
    Series are cut into stretches of 120 lengths, so no task holds a whole one; a
    pane whose windows start in two stretches is in both.
    """
    length, slide = length * 1_000_000, slide * 1_000_000
    stretch = 120 * length
    floor = lambda micros, unit: micros - F.pmod(micros, F.lit(unit))
    pane = F.col("_pane")
    panes = readings.where(F.col(time_col).isNotNull()).groupBy(*KEY, floor(F.unix_micros(time_col), slide).alias("_pane")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(truncated("value")).alias("_sum")
    )
    stretches = F.array_distinct(F.array(floor(pane, stretch), floor(pane - length + slide, stretch)))
    by_time = Window.partitionBy(*KEY, "_stretch").orderBy("_pane")
    rows = panes.withColumn("_stretch", F.explode(stretches)).withColumns({
        "_before": F.lag("_pane").over(by_time),
        "_near": F.collect_list(F.struct("_pane", "_n", "_sum")).over(by_time.rangeBetween(0, length - slide)),
    })
    first = F.greatest(pane - length + slide, F.col("_before") + slide, F.col("_stretch"))
    last = F.least(pane, F.col("_stretch") + stretch - slide)
    wins = rows.where(first <= last).withColumn("_start", F.explode(F.sequence(first, last, F.lit(slide))))
    end = F.col("_start") + length
    inside = F.filter("_near", lambda p: p["_pane"] < end)
    total = lambda c: F.aggregate(inside[c], F.lit(None).cast("long"), lambda a, b: F.coalesce(a + b, a, b))
    return wins.select(
        F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(end).alias("window_end"), *KEY,
        total("_n").alias("total_count"), total("_sum").alias("total_sum"),
    )


def sliding_totals_of_panes(
    readings: DataFrame, length: str = "30 seconds", slide: str = "5 seconds", time_col: str = "event_time"
) -> DataFrame:
    """The windows of ``sliding_totals`` (``length`` a multiple of ``slide``) as sums of slide-wide panes.

    On a stream this updates the state once per reading, not once for each window over it.
    """
    panes = readings.groupBy(F.window(time_col, slide).alias("pane"), *KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(truncated("value")).alias("_sum")
    )
    sums = panes.groupBy(F.window("pane", length, slide).alias("w"), *KEY).agg(
        F.sum("_n").alias("total_count"), F.sum("_sum").alias("total_sum")
    )
    return sums.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *KEY, "total_count", "total_sum"
    )


def current_window(readings: DataFrame, as_of, length: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """The window ending at ``as_of`` floored to the slide: per key with a reading in it, count and sum."""
    end = floor_to(F.lit(as_of), seconds_of(slide))
    start = end - F.expr(f"INTERVAL {seconds_of(length)} SECONDS")
    rows = readings.where((F.col("event_time") >= start) & (F.col("event_time") < end))
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_count"), F.sum(truncated("value")).alias("total_sum")
    ).select(
        "equipment_id",
        utc_date(end).alias("record_date"),
        "sensor_type",
        start.alias("window_start"),
        end.alias("window_end"),
        "total_count",
        "total_sum",
    )


def current_window_keep_stale(
    readings: DataFrame, as_of, length: str = "30 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Like ``current_window``, but a quiet key keeps its most recent window.

    For each key with a reading before F (``as_of`` floored to the slide),
    its last reading at ``t`` is covered by windows ending up to
    ``b + length - slide`` where ``b`` is the first slide boundary after
    ``t``; the shown window ends at ``min(F, b + length - slide)``.

    The last reading of each key is found first; of all readings only those in
    the keys' windows are then aggregated.
    """
    L, S = seconds_of(length), seconds_of(slide)
    f = floor_to(F.lit(as_of), S)
    before = readings.where(F.col("event_time") < f).select(*KEY, "event_time", "value")
    end = F.least(f, floor_to("last", S) + F.expr(f"INTERVAL {L} SECONDS"))
    ends = before.groupBy(*KEY).agg(F.max("event_time").alias("last")).select(*KEY, end.alias("window_end"))
    ends = ends.withColumn("window_start", F.col("window_end") - F.expr(f"INTERVAL {L} SECONDS"))
    shown = (F.col("event_time") >= F.col("window_start")) & (F.col("event_time") < F.col("window_end"))
    return before.join(ends, KEY).where(shown).groupBy(*KEY, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total_count"), F.sum(truncated("value")).alias("total_sum")
    ).select(
        "equipment_id",
        utc_date("window_end").alias("record_date"),
        "sensor_type",
        "window_start",
        "window_end",
        "total_count",
        "total_sum",
    )


def activity_buckets(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per key and gap-wide time bucket: first and last time, count and truncated sum."""
    return readings.where(F.col("event_time").isNotNull()).groupBy(
        *KEY, floor_to("event_time", gap_seconds).alias("_bucket")
    ).agg(
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(truncated("value")).alias("_sum"),
    )


def _with_gap_flags(buckets: DataFrame, gap_seconds: int) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    gap = F.unix_micros("_first") - F.unix_micros(prev_last) > F.lit(gap_seconds * 1_000_000)
    return buckets.withColumn("_prev_last", prev_last).withColumn("_starts_run", prev_last.isNull() | gap)


def activity_runs(readings: DataFrame, idle: str = "1 hour") -> DataFrame:
    """Runs of activity per key: a gap longer than ``idle`` starts a new run (a gap of exactly ``idle`` does not)."""
    return runs_of_buckets(activity_buckets(readings, seconds_of(idle)), idle)


def merged_buckets(parts: DataFrame) -> DataFrame:
    """The ``activity_buckets`` of all readings from those of any parts of them."""
    return parts.groupBy(*KEY, "_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")
    )


def runs_of_buckets(buckets: DataFrame, idle: str = "1 hour") -> DataFrame:
    """The runs of ``activity_runs`` from the readings' ``activity_buckets``."""
    flagged = _with_gap_flags(buckets, seconds_of(idle))
    w = Window.partitionBy(*KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = flagged.withColumn("_run", F.sum(F.col("_starts_run").cast("long")).over(w))
    return runs.groupBy(*KEY, "_run").agg(
        F.min("_first").alias("run_start"),
        F.max("_last").alias("run_end"),
        F.sum("_n").alias("total_count"),
        F.sum("_sum").alias("total_sum"),
    ).drop("_run")


def reporting_gaps(readings: DataFrame, idle: str = "1 hour") -> DataFrame:
    """Pairs of consecutive readings of a key more than ``idle`` apart: the boundaries between runs."""
    g = seconds_of(idle)
    flagged = _with_gap_flags(activity_buckets(readings, g), g)
    gaps = flagged.where(F.col("_prev_last").isNotNull() & F.col("_starts_run"))
    return gaps.select(
        *KEY,
        F.col("_prev_last").alias("gap_start"),
        F.col("_first").alias("gap_end"),
        seconds_between("_first", "_prev_last").alias("gap_seconds"),
    )


def late_readings(decoded: DataFrame, delay: str = "30 seconds", order_time: str = "broker_time") -> DataFrame:
    """Readings behind an event-time watermark: the greatest event time seen strictly before, minus ``delay``.

    Arrival order is ``(broker_time, topic, kafka_partition, kafka_offset)``.
    The running maximum is carried in levels: over the readings of a second of
    arrival, the seconds of an hour and the hours, so no task holds more than one
    second of the stream.
    """
    d = seconds_of(delay)
    order = [order_time, "topic", "kafka_partition", "kafka_offset"]
    rows = decoded.withColumn("_second", floor_to(order_time, 1))
    before = lambda by, over: Window.partitionBy(*by).orderBy(*over).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max("event_time").over(before(["_second"], order)))
    seconds = decoded.groupBy(floor_to(order_time, 1).alias("_second")).agg(F.max("event_time").alias("_max"))
    seconds = seconds.withColumn("_hour", floor_to("_second", 3600))
    hours = seconds.groupBy("_hour").agg(F.max("_max").alias("_max"))
    hours = hours.select("_hour", F.max("_max").over(before([], ["_hour"])).alias("_before_hour"))
    in_hour = F.max("_max").over(before(["_hour"], ["_second"]))
    seconds = seconds.withColumn("_in_hour", in_hour).join(hours, "_hour")
    prefix = seconds.select("_second", F.greatest("_before_hour", "_in_hour").alias("_before_second"))
    rows = rows.join(prefix, "_second")
    seen = F.greatest("_before_second", "_within")
    wm = seen - F.expr(f"INTERVAL {d} SECONDS")
    out = rows.withColumn("watermark", wm).where(F.col("event_time") < F.col("watermark"))
    return out.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "event_time",
        F.col(order_time).alias("broker_time"),
        "watermark",
        seconds_between("watermark", "event_time").alias("lateness_seconds"),
    )
