"""Models on the running stream: shift alarms, versions that are replaced, and how alarms did against failures."""

import os
import random

import pytest
from pyspark.sql import functions as F

from millstream.functions.time import utc
from millstream.operators.quality import judge_alarms
from millstream.plans import streams as ST
from millstream.sources.registry import ModelRegistry
from millstream.streaming import shifts
from tests.conftest import data_root
from tests.test_streams import _copy, _shuffled

KEYS = ["topic", "kafka_partition", "kafka_offset"]


def run_in_parts(spark, job, scratch):
    """Run ``job`` over a shuffled log in four files, stopped and started again after two."""
    src, data = data_root("sf0.001"), f"{scratch}/data"
    os.makedirs(data)
    _copy(src, data, "reading_archive")
    _shuffled(src, data, "sensor_messages", 4, upto=2)
    job(spark, data, out=f"{scratch}/job", max_files_per_trigger=1)
    _shuffled(src, data, "sensor_messages", 4)
    return job(spark, data, out=f"{scratch}/job", max_files_per_trigger=1)


@pytest.fixture(scope="module")
def scored(spark):
    """Every new reading's score by its robust level, with its broker time."""
    src = data_root("sf0.001")
    sent = spark.read.parquet(f"{src}/sensor_messages.parquet").select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("at")
    )
    return ST.live_scoring_job(spark, src).join(sent, KEYS).toPandas()


def alarms_by_force(rows):
    """One pass over each sensor's scores, in order."""
    found = set()
    for (machine, sensor), own in rows[rows.score.notna()].sort_values(["at", *KEYS]).groupby(["equipment_id", "sensor_type"]):
        sums = {1: (0.0, None, 0), -1: (0.0, None, 0)}
        for r in own.itertuples():
            z = max(-3.0, min(3.0, r.score))
            for sign, (total, since, n) in sums.items():
                total += sign * z - 0.5
                sums[sign] = (total, since or r.at, n + 1) if total > 0 else (0.0, None, 0)
            for sign, (total, since, n) in list(sums.items()):
                if total > 8:
                    name = "up" if sign > 0 else "down"
                    found.add((machine, sensor, name, since, r.at, n, r.topic, r.kafka_partition, r.kafka_offset))
                    sums = {1: (0.0, None, 0), -1: (0.0, None, 0)}
    return found


def test_alarms_do_not_depend_on_batches_and_restarts(spark, scratch, scored):
    alarms = run_in_parts(spark, ST.sensor_shift_job, scratch)
    found = alarms.toPandas()[["equipment_id", "sensor_type", "direction", "started_at", "detected_at", "readings", *KEYS]]
    expected = alarms_by_force(scored)
    assert len(expected) > 3
    assert len(found) == len(expected)
    assert {tuple(r) for r in found.itertuples(index=False)} == expected


def test_planted_shifts_are_noticed_soon_and_noise_is_not(spark):
    rng = random.Random(4)
    rows = []
    for sensor in range(40):
        for i in range(400):
            # Made-up scores: every second sensor moves by two deviations after 300 readings.
            score = rng.gauss(0, 1) + (2 if sensor % 2 and i >= 300 else 0)
            rows.append((f"m{sensor}", "s", i // 60, i * 60, "t", 0, i, score))
    table = spark.createDataFrame(rows, "equipment_id string, sensor_type string, h int, s int, topic string, kafka_partition int, kafka_offset long, score double")
    table = table.withColumns({"hour": F.timestamp_seconds(F.col("h") * 3600), "at": F.timestamp_seconds("s")})
    alarms = shifts.follow_scores(table).select("equipment_id", F.explode("alarms").alias("a")).select("equipment_id", "a.*").collect()
    first = {}
    for a in sorted(alarms, key=lambda a: a.kafka_offset):
        if a.kafka_offset >= 300 and int(a.equipment_id[1:]) % 2:
            first.setdefault(a.equipment_id, (a.kafka_offset - 300, a.direction))
    assert len(first) == 20 and all(delay <= 25 and direction == "up" for delay, direction in first.values())
    false = [a for a in alarms if a.kafka_offset < 300 or int(a.equipment_id[1:]) % 2 == 0]
    assert len(false) <= 10


def test_versions_take_over_at_their_time(spark, scratch, scored):
    found = run_in_parts(spark, ST.model_rollout_job, scratch).toPandas().set_index(KEYS).sort_index()
    archive = spark.read.parquet(f"{data_root('sf0.001')}/reading_archive.parquet").toPandas()
    levels = archive.groupby(["equipment_id", "sensor_type"]).value.agg(["mean", lambda v: v.std(ddof=0) if v.nunique() > 1 else None])
    expected = scored.set_index(KEYS).sort_index().join(levels.set_axis(["mean", "sd"], axis=1), on=["equipment_id", "sensor_type"])
    robust = expected["at"] >= "2025-03-22 12:00:00"
    assert (found.index == expected.index).all() and 0 < robust.sum() < len(robust)
    assert (found.model_version == robust + 1).all()
    score = ((expected.value - expected["mean"]) / expected.sd.astype(float)).where(~robust, expected.score)
    assert (found.score.isna() == score.isna()).all()
    assert (found.score - score).abs().max() < 1e-6


def test_a_version_published_while_the_job_exists_scores_later_messages_only(spark, scratch):
    src, data, out = data_root("sf0.001"), f"{scratch}/data", f"{scratch}/job"
    os.makedirs(data)
    _copy(src, data, "reading_archive")
    _shuffled(src, data, "sensor_messages", 2, upto=1)
    before = {tuple(r) for r in ST.model_rollout_job(spark, data, out=out).collect()}
    flat = spark.read.parquet(f"{src}/reading_archive.parquet").select("equipment_id", "sensor_type").distinct()
    levels = flat.withColumns({"centre": F.lit(0.0), "spread": F.lit(1.0)})
    models = ModelRegistry(spark, f"{out}/models")
    for _ in range(2):  # the second time changes nothing
        models.publish(3, levels, utc("2025-03-23 00:00:00"))
    assert [v["model_version"] for v in models.versions()] == [1, 2, 3]
    _shuffled(src, data, "sensor_messages", 2)
    after = ST.model_rollout_job(spark, data, out=out)
    assert before <= {tuple(r) for r in after.collect()}
    new = after.where("model_version = 3")
    assert new.count() > 0 and new.where("score is not null and score != value").count() == 0


def test_alarms_are_judged_by_the_failures_after_them(spark):
    at = lambda hour: utc(f"2025-03-2{1 + hour // 24} {hour % 24:02d}:00:00")
    alarms = [("M1 ", "Heat", 10), ("m1", "heat", 12), ("M1", "Heat", 2), ("M2", "Heat", 20), ("M2", "Heat", 40), ("M3", "Flow", 5)]
    failures = [("m1", "Heat", 20), ("M1 ", "heat", 20), ("M2", "Heat", 20), ("M4", "Load", 7), ("M4", None, 7)]
    table = lambda rows, time: spark.createDataFrame([(m, s, at(h)) for m, s, h in rows], f"equipment_id string, sensor_type string, {time} timestamp")
    found = judge_alarms(table(alarms, "detected_at"), table(failures, "opened_at"), "12 hours", at(48))
    assert {tuple(r) for r in found.collect()} == {("heat", 2, 1, 10.0, 4, 2), ("flow", 0, 0, None, 1, 1), ("load", 1, 0, None, 0, 0)}
