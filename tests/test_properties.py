"""Properties that hold for any input: checked on generated readings."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millstream.operators import aggregates as agg
from millstream.operators import windows as W
from millstream.operators.ingest import decode_readings, encode_readings
from tests.fixtures import archive_rows

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Generated readings: a few keys (odd spellings included), times over three days, any finite values.
reading = st.tuples(
    st.one_of(st.none(), st.text(min_size=1, max_size=6)),
    st.sampled_from(["A", "a", "A ", "B"]),
    st.sampled_from(["Temperature", "Level", "Pressure"]),
    st.integers(min_value=0, max_value=3 * 86400 * 1000).map(lambda ms: EPOCH + dt.timedelta(milliseconds=ms)),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False),
)
readings_lists = st.lists(reading, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=readings_lists)
def test_daily_counts_sum_to_totals_and_windows_to_six_times(spark, rows):
    df = archive_rows(spark, rows)
    totals = {(r.equipment_id, r.sensor_type): r.total_count for r in agg.total_counts(df).collect()}
    daily = agg.daily_counts(df).groupBy("equipment_id", "sensor_type").agg(F.sum("total_count").alias("n"))
    assert {(r.equipment_id, r.sensor_type): r.n for r in daily.collect()} == totals
    assert W.sliding_totals(df).agg(F.sum("total_count")).first()[0] == 6 * len(rows)
    runs = W.activity_runs(df).agg(F.sum("total_count")).first()[0]
    assert runs == len(rows)


@SETTINGS
@given(rows=readings_lists)
def test_repartitioning_changes_nothing(spark, rows):
    df = archive_rows(spark, rows)
    a = agg.daily_sensor_summary(df)
    b = agg.daily_sensor_summary(df.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(rows=readings_lists)
def test_decode_inverts_encode_at_whole_seconds(spark, rows):
    df = archive_rows(spark, rows)
    enc = encode_readings(df)
    back = decode_readings(enc.select("topic", F.col("kafka_partition").alias("partition"),
                                      F.col("kafka_offset").alias("offset"), F.col("value").cast("binary")))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    expected = df.select("kafka_offset", "event_id", "equipment_id", "sensor_type",
                         F.timestamp_seconds(F.floor(F.unix_micros("event_time") / 1_000_000)).alias("event_time"),
                         "value")
    got = back.select("kafka_offset", "event_id", "equipment_id", "sensor_type", "event_time", "value")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
