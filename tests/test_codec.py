"""Decoding rules of the wire format, and encode/decode round trips."""

import json

import pytest
from pyspark.sql import functions as F

from millstream.operators.ingest import decode_readings, encode_readings
from millstream.schemas import MESSAGE
from tests.fixtures import archive_rows, ts

BASE = {"eventId": "e1", "equipmentId": "Equipment_A", "sensorType": "Temperature",
        "timestamp": "2024-01-07 23:59:40", "value": 10.9}


def _with(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


_DROP = object()

# Made-up message bodies for the test, valid and deliberately broken, with the expected reason.
CASES = [
    (_with(), None),
    (_with(timestamp=1704671980000), None),
    (_with(value="10.9"), None),
    (_with(extra={"nested": [1, 2]}), None),
    (_with(eventId=_DROP), None),
    (_with(eventId=17), None),
    (b'{"eventId":"e1","equipmentId":"Equipment_A"', "malformed"),
    (b"", "malformed"),
    (None, "malformed"),
    (b"[1, 2]", "malformed"),
    (b'"just text"', "malformed"),
    (_with(equipmentId=_DROP), "missing_key"),
    (_with(sensorType=None), "missing_key"),
    (_with(equipmentId=12), "missing_key"),
    (_with(timestamp=_DROP), "bad_timestamp"),
    (_with(timestamp="soon"), "bad_timestamp"),
    (_with(timestamp="2024-1-7 23:59:40"), "bad_timestamp"),
    (_with(timestamp="2024-02-30 00:00:00"), "bad_timestamp"),
    (_with(timestamp=9000000000000000000), "bad_timestamp"),
    (_with(timestamp=1704671980000.5), "bad_timestamp"),
    (_with(timestamp="1704671980000"), "bad_timestamp"),
    (_with(value=_DROP), "bad_value"),
    (_with(value=None), "bad_value"),
    (_with(value="NaN"), "bad_value"),
    (_with(value=1e30), "bad_value"),
    (_with(value="ten"), "bad_value"),
    (_with(value=True), "bad_value"),
    (_with(equipmentId=_DROP, timestamp="soon", value=None), "missing_key"),
    (_with(timestamp="soon", value=None), "bad_timestamp"),
]


def _decode(spark, bodies):
    rows = [("t", 0, i, ts("2024-01-08 00:00:00"), b) for i, b in enumerate(bodies)]
    return decode_readings(spark.createDataFrame(rows, MESSAGE)).orderBy("kafka_offset").collect()


def test_reject_reasons(spark):
    got = _decode(spark, [c[0] for c in CASES])
    assert [r.reject_reason for r in got] == [c[1] for c in CASES]
    for r in got:
        if r.reject_reason is not None:
            assert (r.event_id, r.equipment_id, r.sensor_type, r.event_time, r.value) == (None,) * 5


def test_accepted_fields(spark):
    got = _decode(spark, [c[0] for c in CASES[:6]])
    assert got[0].event_time == got[1].event_time == ts("2024-01-07 23:59:40").replace(tzinfo=None)
    assert got[2].value == 10.9
    assert got[4].event_id is None and got[5].event_id is None
    assert got[0].equipment_id == "Equipment_A"


def test_keys_kept_exactly(spark):
    # Made-up tag variants: trailing space, lower case, no-break space.
    bodies = [_with(equipmentId="P01-CNC-000101 "), _with(equipmentId="p01-cnc-000101"),
              _with(equipmentId=" P01"), _with(**{"EquipmentId": "X", "equipmentId": _DROP})]
    got = _decode(spark, bodies)
    assert [r.equipment_id for r in got[:3]] == ["P01-CNC-000101 ", "p01-cnc-000101", " P01"]
    assert got[3].reject_reason == "missing_key"


def test_decoding_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("t", 0, 0, ts("2024-01-08 00:00:00"), _with())]
        d = decode_readings(spark.createDataFrame(rows, MESSAGE))
        micros = d.select(F.unix_micros("event_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == 1704671980 * 1_000_000


def test_encode_then_decode_round_trip(spark):
    # Odd made-up values: unicode text, a null id, a fraction of a second, a large negative value.
    rows = [
        ("é-1", "P01 ✓ ", "Vibration", ts("2024-01-07 23:59:40").replace(microsecond=123456), -1234567.891),
        (None, "P02", "Level", ts("2024-01-08 00:00:00"), 0.1),
    ]
    arch = archive_rows(spark, rows)
    msgs = encode_readings(arch)
    parsed = [json.loads(r.value) for r in msgs.orderBy("kafka_offset").collect()]
    assert parsed[0]["timestamp"] == "2024-01-07 23:59:40"
    assert "eventId" not in parsed[1] or parsed[1]["eventId"] is None
    back = decode_readings(msgs.select(F.col("topic"), F.col("kafka_partition").alias("partition"),
                                       F.col("kafka_offset").alias("offset"), F.col("value").cast("binary")))
    got = back.orderBy("kafka_offset").collect()
    assert [r.reject_reason for r in got] == [None, None]
    assert got[0].equipment_id == "P01 ✓ " and got[0].value == -1234567.891
    assert got[0].event_time == ts("2024-01-07 23:59:40").replace(tzinfo=None)
    assert got[1].event_id is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_encode_readings_round_trips_the_archive(spark, scale):
    from millstream.plans.jobs import encode_readings as encode_job
    from millstream.plans.archive_reports import archive_scan
    from tests.conftest import data_root

    root = data_root(scale)
    enc = encode_job(spark, root)
    back = decode_readings(enc.select("topic", F.col("kafka_partition").alias("partition"),
                                      F.col("kafka_offset").alias("offset"), F.col("value").cast("binary")))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    expected = archive_scan(spark, root).withColumn(
        "event_time", F.timestamp_seconds(F.floor(F.unix_micros("event_time") / 1_000_000))
    )
    got = back.select("event_id", "equipment_id", "sensor_type", "event_time", "value")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_text_after_the_object_and_line_breaks_in_values_are_rejected(spark):
    from millstream.operators.ingest import decode_readings

    # Made-up bodies: one good reading, then the same with something after it, then a value ending in a line break.
    good = '{"eventId":"e","equipmentId":"m","sensorType":"s","timestamp":"2024-01-01 00:00:00","value":"10.9"}'
    bodies = [good, good + " \n", *[good + more for more in (" trailing", "2", "}", ",", ',"end"', "," + good, "]", '],["end"')],
              good.replace("10.9", "10.9\\n")]
    rows = [("t", 0, i, bytearray(b.encode())) for i, b in enumerate(bodies)]
    decoded = decode_readings(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    reasons = [r.reject_reason for r in decoded.orderBy("kafka_offset").collect()]
    assert reasons == [None, None] + ["malformed"] * 8 + ["bad_value"]


def test_no_text_may_follow_the_object(spark):
    body = '{"equipmentId":"E","sensorType":"S","timestamp":0,"value":1}'
    tails = [',"end"]', ',"end":"end"}', ',"end"],"end":"end"}', ',"end":"end"},"end"]', ' {}', ',', ']', '}', ' \n']
    rows = [("t", 0, i, (body + tail).encode()) for i, tail in enumerate(tails)]
    decoded = decode_readings(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    reasons = {r.kafka_offset: r.reject_reason for r in decoded.collect()}
    assert reasons == {i: None if tail.isspace() else "malformed" for i, tail in enumerate(tails)}


def test_wire_times_at_the_edges_of_the_calendar(spark):
    # Made-up times; None stands for those that do not exist.
    times = {"2024-02-29 00:00:00": 1709164800, "2023-02-29 00:00:00": None, "2024-01-01 24:00:00": None,
             "2024-01-01 23:59:60": None, "2024-13-01 00:00:00": None, "1582-10-10 00:00:00": -12219724800,
             "0000-01-01 00:00:00": -62167219200, "9999-12-31 23:59:59": 253402300799, "0000-00-00 00:00:00": None}
    rows = [("t", 0, i, ts("2024-01-08 00:00:00"), _with(timestamp=t)) for i, t in enumerate(times)]
    decoded = decode_readings(spark.createDataFrame(rows, MESSAGE)).orderBy("kafka_offset")
    got = [tuple(r) for r in decoded.select(F.unix_seconds("event_time"), "reject_reason").collect()]
    assert got == [(t, None if t is not None else "bad_timestamp") for t in times.values()]


def test_the_fields_of_a_body_are_looked_up_in_one_step(spark):
    decoded = decode_readings(spark.createDataFrame([], MESSAGE))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    # The body and what may follow it; no field by its name.
    assert plan.count(", $[") == 3 and ", $." not in plan
