"""Compaction leaves every row once, whatever is appended, followed or interrupted meanwhile."""

import os
import re

import pytest
from pyspark.sql import functions as F

from millstream.plans.common import archive
from millstream.sources.archive import ARCHIVE_PARTITIONS, archive_append
from millstream.sources.compaction import CompactedArchive, compaction_report
from tests.fixtures import archive_rows


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def append_parts(spark, rows, folder, parts):
    """Stream ``rows`` into ``<folder>/archive``, each of ``parts`` in a micro-batch of its own."""
    for part in parts:
        rows.where(F.pmod(F.xxhash64("kafka_offset"), F.lit(8)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        feed = spark.readStream.schema(rows.schema).parquet(f"{folder}/feed")
        archive_append(feed, f"{folder}/archive", f"{folder}/checkpoint").awaitTermination()


def test_rows_stay_exact_between_appends_and_for_streams(spark, small_root, scratch):
    rows = archive(spark, small_root)
    store = CompactedArchive(spark, f"{scratch}/archive", f"{scratch}/compacted")
    append_parts(spark, rows, scratch, range(4))
    followed = spark.readStream.schema(rows.schema).parquet(f"{scratch}/archive")
    follow = lambda: archive_append(followed, f"{scratch}/followed", f"{scratch}/follower").awaitTermination()
    follow()
    before = store.read()
    assert store.compact()
    append_parts(spark, rows, scratch, range(4, 8))
    assert same_rows(store.read(), rows)
    assert store.compact() and not store.compact()
    follow()
    assert same_rows(store.read(), rows)
    assert before.count() == rows.where(F.pmod(F.xxhash64("kafka_offset"), F.lit(8)) < 4).count()
    report = compaction_report(store, spark.read.parquet(f"{scratch}/followed")).collect()
    assert len(report) == rows.select(*ARCHIVE_PARTITIONS).distinct().count()
    for r in report:
        assert (r["streamed_count"], r["streamed_sum"], r["files_after"]) == (r["row_count"], r["total_sum"], 1)
    assert sum(r["files_before"] for r in report) > 4 * len(report)


@pytest.mark.parametrize("step", ["kept", "copied", "runs"])
def test_an_interrupted_compaction_changes_nothing(spark, scratch, monkeypatch, step):
    from pyspark.sql import DataFrameWriter

    rows = archive_rows(spark)
    for _ in range(2):
        archive_append(rows, f"{scratch}/archive")
    store = CompactedArchive(spark, f"{scratch}/archive", f"{scratch}/compacted")

    def fails_at(write):
        def attempt(self, path, *args, **kwargs):
            if f"/compacted/{step}/" in path:
                raise RuntimeError("interrupted")
            return write(self, path, *args, **kwargs)
        return attempt

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", fails_at(DataFrameWriter.parquet))
        patch.setattr(DataFrameWriter, "json", fails_at(DataFrameWriter.json))
        with pytest.raises(RuntimeError, match="interrupted"):
            store.compact()
    assert os.listdir(f"{scratch}/compacted/data")
    assert same_rows(store.read(), rows.unionByName(rows))
    assert store.compact()
    assert same_rows(store.read(), rows.unionByName(rows))


def test_large_partitions_get_several_files_that_are_not_copied_again(spark, small_root, scratch):
    rows = archive(spark, small_root).withColumns({"topic": F.lit("007"), "kafka_partition": F.lit(0), "day_of_week": F.lit(1)})
    archive_append(rows.repartition(6), f"{scratch}/archive")
    store = CompactedArchive(spark, f"{scratch}/archive", f"{scratch}/compacted")
    size = store.appended_files().agg(F.sum("length")).first()[0]
    with_aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert store.compact(size // 4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_aqe)
    files = {r["path"]: r["length"] for r in store.current_files().collect()}
    assert 1 < len(files) <= 4
    large = {path for path, length in files.items() if length >= 1000}
    archive_append(rows.limit(10), f"{scratch}/archive")
    assert store.compact(1000)
    assert large <= {r["path"] for r in store.current_files().collect()}
    assert store.read().count() == rows.count() + 10


def test_each_new_file_is_written_by_a_task_of_its_own(spark, small_root, scratch):
    rows = archive(spark, small_root)
    for _ in range(2):
        archive_append(rows, f"{scratch}/archive")
    store = CompactedArchive(spark, f"{scratch}/archive", f"{scratch}/compacted")
    assert store.compact()
    files = [r["path"] for r in store.current_files().collect()]
    assert len(files) == rows.select(*ARCHIVE_PARTITIONS).distinct().count() > 1
    assert len({re.search(r"/part-(\d+)", path)[1] for path in files}) == len(files)


def test_an_archive_without_files_is_empty(spark, scratch):
    store = CompactedArchive(spark, f"{scratch}/archive", f"{scratch}/compacted")
    assert store.read().count() == 0 and not store.compact()
    os.makedirs(f"{scratch}/archive")
    assert store.read().count() == 0 and not store.compact()
