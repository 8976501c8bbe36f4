"""Small hand-built inputs for the operator tests."""

from datetime import datetime, timezone

from millstream.schemas import ARCHIVE, READING


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


# Made-up readings for the tests, chosen to exercise truncation, window edges, midnight,
# repeats and an idle gap.
READINGS = [
    ("e1", "Equipment_A", "Temperature", ts("2024-01-07 23:59:40"), 10.9),
    ("e2", "Equipment_A", "Temperature", ts("2024-01-07 23:59:45"), 20.9),
    ("e3", "Equipment_A", "Current", ts("2024-01-07 23:59:59"), -1.9),
    ("e4", "Equipment_B", "Voltage", ts("2024-01-08 00:00:00"), 99.0),
    ("e4", "Equipment_B", "Voltage", ts("2024-01-08 00:00:00"), 99.0),
    ("e5", "Equipment_A", "Temperature", ts("2024-01-08 00:00:10"), 30.0),
    ("e6", "Equipment_A", "Temperature", ts("2024-01-08 02:00:00"), 5.0),
    ("e7", "Equipment_C", "Level", ts("2024-01-10 12:00:00"), 1.0),
]


def readings(spark):
    return spark.createDataFrame(READINGS, READING)


def archive_rows(spark, rows=READINGS, topic="t", partition=0):
    from millstream.functions.time import iso_weekday

    data = [r + (i, topic, partition, 0) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, ARCHIVE)
    return df.withColumn("day_of_week", iso_weekday("event_time"))
