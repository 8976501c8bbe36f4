"""Data-quality and monitoring operators over the message log and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.codec import WIRE_FIELDS, body_fields
from millstream.functions.time import floor_to, seconds_between, seconds_of, utc_date
from millstream.schemas import KEY


def reject_reason_summary(decoded: DataFrame) -> DataFrame:
    """Rejected messages per topic, broker date and reason, with their share of that day's messages.

    ``decoded`` carries the broker timestamp as ``broker_time``.  One
    aggregate counts every (topic, date, reason) cell, accepted messages
    included; the share's denominator is then a window over the few cells of
    each (topic, date).
    """
    cells = decoded.groupBy("topic", utc_date("broker_time").alias("broker_date"), "reject_reason").agg(
        F.count(F.lit(1)).alias("reject_count")
    )
    day = Window.partitionBy("topic", "broker_date")
    return cells.withColumn("share", F.col("reject_count") / F.sum("reject_count").over(day)).where(
        F.col("reject_reason").isNotNull()
    )


def ingest_rate_per_minute(decoded: DataFrame) -> DataFrame:
    """Per topic and arrival minute: messages, body bytes (null body = 0) and rejects."""
    return decoded.groupBy("topic", floor_to("broker_time", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("body_bytes"),
        F.count("reject_reason").alias("rejected_count"),
    )


def field_inventory(messages: DataFrame) -> DataFrame:
    """Every field of the message bodies per topic and JSON type: how often it came, when first and when last.

    All bodies that are JSON objects count, whether or not they decode to a
    reading. ``archived`` tells whether readings keep the field.
    """
    fields = messages.select("topic", "timestamp", F.explode(body_fields(F.col("value"))).alias("f"))
    return fields.groupBy("topic", F.col("f.key").alias("field_name"), F.col("f.json_type").alias("json_type")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).withColumn("archived", F.col("field_name").isin(*WIRE_FIELDS))


def duplicate_event_ids(accepted: DataFrame) -> DataFrame:
    """Event ids carried by two or more accepted messages, with copies, distinct readings and broker time span."""
    reading = F.struct("equipment_id", "sensor_type", "event_time", "value")
    return (
        accepted.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(reading).alias("distinct_readings"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .where(F.col("copies") >= 2)
    )


ARRIVAL = ["broker_time", "topic", "kafka_partition", "kafka_offset"]


def first_per_event_id(accepted: DataFrame, columns: list[str], order: list[str] = ARRIVAL) -> DataFrame:
    """Keep the first message of each non-null event_id in the given order.

    Messages without an event_id all pass: each is its own group, keyed by
    its broker position, so only copies of one message collapse.  One
    aggregate with partial aggregation does both, so the log is read and
    decoded once.  ``columns`` are the output columns.
    """
    rest = [c for c in columns if c not in order and c != "event_id"]
    own_group = F.when(F.col("event_id").isNull(), F.struct("topic", "kafka_partition", "kafka_offset"))
    return (
        accepted.groupBy("event_id", own_group.alias("_own"))
        .agg(F.min(F.struct(*order, *rest)).alias("_r"))
        .select("event_id", *[F.col("_r")[c].alias(c) for c in order + rest])
        .select(*columns)
    )


def lag_percentiles(accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Arrival lag (broker time minus event time, seconds) per topic and broker date: count, p50, p95, max."""
    lag = seconds_between("broker_time", "event_time")
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return accepted.groupBy("topic", utc_date("broker_time").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("message_count"), q.alias("_q"), F.max(lag).alias("max_lag")
    ).select("topic", "broker_date", "message_count", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p95_lag"), "max_lag")


def zscore_outliers(archive: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Archive rows more than ``threshold`` sample standard deviations from their key's mean, with z.

    Key statistics are one row per key; Spark chooses the join by their size and
    splits skewed partitions.
    """
    stats = archive.groupBy(*KEY).agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    s = stats.select(*[F.col(k).alias(f"_{k}") for k in KEY], "_mean", "_sd").where(F.col("_sd") > 0)
    joined = archive.join(s, [archive[k] == s[f"_{k}"] for k in KEY])
    out = joined.where(F.abs(F.col("value") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
    return out.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        *KEY,
        "event_time",
        "value",
        ((F.col("value") - F.col("_mean")) / F.col("_sd")).alias("z"),
    ).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def silent_sensors(roster: DataFrame, readings: DataFrame, as_of, quiet: str = "24 hours") -> DataFrame:
    """Fitted sensors of registered machines with no reading in the ``quiet`` period before ``as_of``."""
    pairs = (
        roster.select("equipment_id", F.explode("sensors").alias("sensor_type"))
        .where(F.col("sensor_type").isNotNull())
        .distinct()
    )
    last = (
        readings.where(F.col("event_time") < F.lit(as_of)).groupBy(*KEY).agg(F.max("event_time").alias("last_seen"))
    )
    joined = pairs.join(last, KEY, "left")
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {seconds_of(quiet)} SECONDS")
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))


def unregistered_equipment(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Machine tags in the readings that match no roster tag exactly, with counts and first/last time."""
    seen = readings.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return seen.join(roster.select("equipment_id"), "equipment_id", "left_anti")


def robust_baseline(readings: DataFrame, k: float = 3.0, checkpoint_every: int = 1) -> DataFrame:
    """Per key, the mean and population deviation left after repeatedly discarding values beyond ``k`` deviations.

    Round r computes the mean m and population deviation s of the kept values
    and keeps those with ``|v - m| <= k s``.  A value is therefore kept after
    round r exactly when it passed the test of every round so far.  A key stops
    when a round keeps every value; ``rounds`` counts the rounds computed.

    A pass over the readings sums up each key's values near the mean and lists
    only those further off (``_near_and_far``).  As long as all of the near ones
    pass the tests, rounds are computed from these.  Keys whose tests begin to
    divide them wait for the next pass, which starts from the tests so far. A
    last pass takes mean and deviation from the kept values themselves, so they
    carry no rounding of the steps before.
    """
    values = readings.select(*KEY, "value")
    # The average of equal values can differ from them in the last bit, and would then reject them all.
    equal = F.min("value") == F.max("value")
    stats = [
        F.when(equal, F.min("value")).otherwise(F.avg("value")).alias("m"),
        F.when(equal, F.lit(0.0)).otherwise(F.stddev_pop("value")).alias("s"),
    ]
    state = values.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), *stats).select(
        *KEY, "n", "m", "s", F.lit(1).alias("rounds"), F.array(F.struct("m", "s")).alias("tests"), F.lit(False).alias("done")
    ).checkpoint(eager=True)
    i = 0
    while not state.where(~F.col("done")).isEmpty():
        parts = _near_and_far(values, state.where(~F.col("done")), k).checkpoint(eager=True)
        near = parts.where(F.col("far").isNull()).drop("far")
        far = parts.where(F.col("far").isNotNull()).select(*KEY, "far", "count")
        state = state.join(near, KEY, "left")
        whole = F.coalesce(_passes("least", k) & _passes("greatest", k), F.lit(True))
        ready = ~F.col("done") & whole
        while not state.where(ready).isEmpty():
            i += 1
            state = _next_round(state.withColumn("ready", ready), far, k)
            if i % checkpoint_every == 0:
                state = state.checkpoint(eager=True)
        state = state.drop(*[c for c in near.columns if c not in KEY])
    kept = _kept(values, state.where("rounds > 1"), k).groupBy(*KEY).agg(*[c.alias(f"kept_{name}") for c, name in zip(stats, "ms")])
    return state.join(kept, KEY, "left").select(
        *KEY,
        F.col("n").alias("kept_count"),
        F.coalesce("kept_m", "m").alias("baseline_mean"),
        F.coalesce("kept_s", "s").alias("baseline_stddev"),
        F.col("rounds").cast("int").alias("rounds"),
    )


def _passes(value: str, k: float) -> Column:
    return F.forall("tests", lambda t: F.abs(F.col(value) - t["m"]) <= F.lit(k) * t["s"])


def _kept(values: DataFrame, state: DataFrame, k: float) -> DataFrame:
    """The values that pass all tests of their key so far, with its last mean and deviation."""
    tests = state.select(*[F.col(c).alias(f"_{c}") for c in KEY], "m", "s", "tests")
    return values.join(tests, [values[c] == tests[f"_{c}"] for c in KEY]).where(_passes("value", k))


def _near_and_far(values: DataFrame, active: DataFrame, k: float) -> DataFrame:
    """Of each active key's values that pass its tests, one row for those near the mean and one per different other value.

    Near is half as far as the last test allows, so that most values are, and
    stay kept until the deviation has about halved.
    """
    far = F.when(F.abs(F.col("value") - F.col("m")) > k / 2 * F.col("s"), F.col("value"))
    equal = F.min("value") == F.max("value")
    return _kept(values, active, k).groupBy(*KEY, far.alias("far")).agg(
        F.count(F.lit(1)).alias("count"),
        F.when(equal, F.min("value")).otherwise(F.avg("value")).alias("centre"),
        F.when(equal, F.lit(0.0)).otherwise(F.var_pop("value") * F.count(F.lit(1))).alias("squares"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def _next_round(state: DataFrame, far: DataFrame, k: float) -> DataFrame:
    """One more round for the keys that are ``ready``: their near values and the far ones that pass."""
    centre = F.coalesce("centre", "m")
    tests = state.where("ready").select(*KEY, "tests", centre.alias("_centre"))
    off = F.col("far") - F.col("_centre")
    passed = far.join(tests, KEY).where(_passes("far", k)).groupBy(*KEY).agg(
        F.sum("count").alias("_count"),
        F.sum(F.col("count") * off).alias("_off"),
        F.sum(F.col("count") * off * off).alias("_squares"),
    )
    # Null if no value is left.
    n = F.coalesce(F.col("count") + F.col("_count"), "count", "_count")
    shift = F.coalesce("_off", F.lit(0.0)) / n
    squares = F.coalesce("squares", F.lit(0.0)) + F.coalesce("_squares", F.lit(0.0)) - n * shift * shift
    found = state.join(passed, KEY, "left").withColumns({
        "_n": n, "_m": centre + shift, "_s": F.sqrt(F.greatest(squares, F.lit(0.0)) / n),
    })
    go_on = F.col("ready") & ~F.coalesce(F.col("_n") == F.col("n"), F.lit(False))
    return found.select(
        *KEY,
        *[F.when(go_on, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("n", "m", "s")],
        F.when(go_on, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
        F.when(go_on, F.concat("tests", F.array(F.struct(F.col("_m").alias("m"), F.col("_s").alias("s")))))
        .otherwise(F.col("tests")).alias("tests"),
        (F.col("done") | (F.col("ready") & (~go_on | F.col("_n").isNull()))).alias("done"),
        "count", "centre", "squares", "least", "greatest",
    )


def drift_alerts(readings: DataFrame, baseline: DataFrame, k: float = 3.0, hours: int = 2) -> DataFrame:
    """Per key and UTC hour with readings, for how many hours in a row the mean has been off the baseline.

    An hour has drifted when its mean lies more than ``k`` baseline deviations
    from the baseline mean; a key whose baseline has no deviation never drifts.
    An hour without readings ends the run. ``alert`` is set from ``hours``
    drifted hours in a row on.
    """
    means = readings.groupBy(*KEY, floor_to("event_time", 3600).alias("hour_start")).agg(F.avg("value").alias("mean_value"))
    off = F.abs(F.col("mean_value") - F.col("baseline_mean")) > k * F.col("baseline_stddev")
    units = means.join(baseline.select(*KEY, "baseline_mean", "baseline_stddev"), KEY).withColumns(
        {"_drifted": (F.col("baseline_stddev") > 0) & off, "_hour": F.unix_seconds("hour_start") / 3600}
    )
    by_hour = Window.partitionBy(*KEY).orderBy("hour_start")
    goes_on = F.lag("_drifted").over(by_hour) & (F.lag("_hour").over(by_hour) == F.col("_hour") - 1)
    began = F.when(F.col("_drifted") & ~F.coalesce(goes_on, F.lit(False)), F.col("_hour"))
    runs = units.withColumn("_began", began).withColumn("_began", F.last("_began", ignorenulls=True).over(by_hour))
    length = F.when(F.col("_drifted"), F.col("_hour") - F.col("_began") + 1).otherwise(0).cast("long")
    return runs.withColumn("drifted_hours", length).select(
        *KEY, "hour_start", "mean_value", "baseline_mean", "baseline_stddev", "drifted_hours",
        (F.col("drifted_hours") >= hours).alias("alert"),
    )


def judge_alarms(alarms: DataFrame, failures: DataFrame, lead: str, end) -> DataFrame:
    """Per sensor type, how well ``alarms`` (key, detected_at) announce ``failures`` (key, opened_at) before ``end``.

    An alarm announces a failure of its machine and sensor that opens after it,
    at most ``lead`` later. Names are compared without case and padding. Failures
    equal in name and time are one. Alarms less than ``lead`` before ``end``
    can't be judged yet, so they count neither as alarms nor as false ones.
    """
    plain = [F.lower(F.trim(F.col(c), F.lit(" \u00a0"))).alias(c) for c in KEY]
    span = F.expr(f"INTERVAL {seconds_of(lead)} SECONDS")
    failures = failures.where(F.col("sensor_type").isNotNull()).select(*plain, "opened_at").distinct()
    alarms = alarms.select(*plain, "detected_at", F.monotonically_increasing_id().alias("alarm"))
    alarms = alarms.checkpoint(eager=True)
    near = (F.col("opened_at") > F.col("detected_at")) & (F.col("opened_at") <= F.col("detected_at") + span)
    pairs = alarms.join(failures, KEY).where(near)
    first = pairs.groupBy(*KEY, "opened_at").agg(F.min("detected_at").alias("first_alarm"))
    announced = failures.join(first, [*KEY, "opened_at"], "left").groupBy("sensor_type").agg(
        F.count("*").alias("failures"), F.count("first_alarm").alias("announced"),
        (F.avg(seconds_between("opened_at", "first_alarm")) / 3600).alias("mean_lead_hours"),
    )
    judged = alarms.join(pairs.select("alarm").distinct().withColumn("true", F.lit(True)), "alarm", "left")
    due = F.col("detected_at") <= F.lit(end) - span
    counts = judged.groupBy("sensor_type").agg(
        F.count_if(due).alias("alarms"), F.count_if(due & F.col("true").isNull()).alias("false_alarms")
    )
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("failures", "announced", "alarms", "false_alarms")]
    return announced.join(counts, "sensor_type", "full").select("sensor_type", *zero[:2], "mean_lead_hours", *zero[2:])


# Characters stripped from both ends of a tag before comparing spellings: space, no-break space, tab.
TAG_PADDING = " \u00a0\t"


def tag_variants(readings: DataFrame) -> DataFrame:
    """Machine tags that arrive in more than one spelling once padding is trimmed and case is folded.

    One row per spelling of such a tag: its canonical form (trimmed, upper
    case), the spelling, its readings and the number of spellings.
    """
    canonical = F.upper(F.trim(F.col("equipment_id"), F.lit(TAG_PADDING)))
    spellings = readings.groupBy(canonical.alias("canonical_id"), "equipment_id").agg(
        F.count(F.lit(1)).alias("reading_count")
    )
    per_tag = spellings.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("spellings"))
    return spellings.join(per_tag.where(F.col("spellings") > 1), "canonical_id").select(
        "canonical_id", "equipment_id", "reading_count", "spellings"
    )
