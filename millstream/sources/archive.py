"""The readings archive: append-only Parquet partitioned by provenance.

Rows are readings plus the broker offset they came from; directories are
``topic=/kafka_partition=/day_of_week=``.  An archive may span several
locations (for example the historical folder plus the folder a stream job
appends to), so readers take any number of paths and union them by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millstream.schemas import ARCHIVE, ARCHIVE_COLUMNS, READING_COLUMNS

ARCHIVE_PARTITIONS = ["topic", "kafka_partition", "day_of_week"]


def read_archive(spark: SparkSession, *paths: str) -> DataFrame:
    """All archive columns from one or more archive locations, resolved by name."""
    frames = [spark.read.schema(ARCHIVE).parquet(p).select(*ARCHIVE_COLUMNS) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def last_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The greatest archived offset of each archive partition, from the files' footers; no data pages are read.

    The settings that this takes are made in a session of its own, to which the result belongs.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    files = session.read.schema(ARCHIVE).parquet(path)
    return files.groupBy(*ARCHIVE_PARTITIONS).agg(F.max("kafka_offset").alias("kafka_offset"))


def archive_scan(archive: DataFrame) -> DataFrame:
    """The five reading columns of archive rows, unchanged; repeats kept."""
    return archive.select(*READING_COLUMNS)


def archive_append(rows: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None,
                   keep: tuple[str, ...] = ()):
    """Append archive rows to ``path``, partitioned by topic, partition and weekday.

    A batch frame is appended in one write.  A streaming frame becomes a
    Parquet file-sink query: its commit log makes every micro-batch land
    exactly once, even when a batch is retried after a failure.  The files also hold
    the columns ``keep``, which only readers that ask for them see.
    """
    rows = rows.select(*ARCHIVE_COLUMNS, *keep)
    if not rows.isStreaming:
        rows.write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(path)
        return None
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*ARCHIVE_PARTITIONS)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query: StreamingQuery = writer.start()
    return query
