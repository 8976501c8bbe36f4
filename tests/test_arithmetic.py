"""Truncation, exact half-up averages and UTC calendar helpers."""

from pyspark.sql import functions as F

from millstream.functions.numeric import half_up_average
from millstream.functions.time import floor_to, iso_weekday, utc_date
from tests.fixtures import ts


def test_half_up_average(spark):
    rows = [(201, 200), (1, 8), (-1, 8), (0, 5), (5, 0), (None, 3), (9_000_000_000_000_000_000, 3), (-3, 2)]
    df = spark.createDataFrame(rows, "s long, c long")
    got = [r[0] for r in df.select(half_up_average("s", "c")).collect()]
    assert got == [1.01, 0.13, -0.13, 0.0, None, None, 3.0e18, -1.5]


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(ts("2025-03-09 23:30:00"),), (ts("2025-03-10 00:00:00"),)], "t timestamp")
        got = df.select(utc_date("t").cast("string"), iso_weekday("t"), F.unix_micros(floor_to("t", 3600))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in got] == [
        ("2025-03-09", 7, int(ts("2025-03-09 23:00:00").timestamp()) * 1_000_000),
        ("2025-03-10", 1, int(ts("2025-03-10 00:00:00").timestamp()) * 1_000_000),
    ]
