"""Compaction of an archive that a stream appends to in many small files.

The appended files stay as they are, so streams that follow the archive neither
lose nor repeat a row. Compaction writes copies of them, few and large, to a
folder of its own, and then names the run in a list. Readers take the files of the
newest run named there and those appended files that no run has copied. A
run that was interrupted is in no list, so its files are never read.

One compaction runs at a time; appends and readers may go on meanwhile. Copied
files and the files of earlier runs can be deleted once no stream or reader
needs them; nothing here does that.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.numeric import truncated
from millstream.schemas import ARCHIVE, ARCHIVE_COLUMNS
from millstream.sources.archive import ARCHIVE_PARTITIONS

TARGET_BYTES = 128 << 20
RUNS = "number long, run string"
FILES = "path string, length long, topic string, kafka_partition int, day_of_week int"


class CompactedArchive:
    """The archive at ``appended``, with its compacted copy under ``compacted``."""

    def __init__(self, spark: SparkSession, appended: str, compacted: str):
        self.spark, self.appended, self.compacted = spark, appended.rstrip("/"), compacted.rstrip("/")

    def _saved(self, schema: str, path: str, form: str = "parquet") -> DataFrame:
        try:
            return self.spark.read.schema(schema).format(form).load(f"{self.compacted}/{path}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _listed(self, folder: str) -> DataFrame:
        """Path, length and archive partition of the Parquet files in ``folder``; of a stream's, the committed ones."""
        try:
            found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], FILES)
        # Taken from the names of the folders: Spark would make a number of a topic such as 007.
        named = lambda c: F.replace(F.regexp_extract("path", f"/{c}=([^/]+)/", 1), F.lit("+"), F.lit("%2B"))
        return found.select("path", "length", *[F.url_decode(named(c)).cast(ARCHIVE[c].dataType).alias(c) for c in ARCHIVE_PARTITIONS])

    def appended_files(self) -> DataFrame:
        return self._listed(self.appended)

    def current_files(self) -> DataFrame:
        """The files that hold every row once: those of the newest run and the appended ones not copied yet."""
        runs = self._saved(RUNS, "runs/*", "json")
        newest = runs.orderBy(F.desc("number")).first()
        waiting = self.appended_files()
        if newest is None:
            return waiting.withColumn("copied", F.lit(False))
        copied = self._saved(f"{FILES}, run string", "copied").join(runs, "run", "left_semi")
        kept = self._saved(f"{FILES}, run string", "kept").where(F.col("run") == newest["run"])
        return kept.drop("run").withColumn("copied", F.lit(True)).unionByName(
            waiting.join(copied, "path", "left_anti").withColumn("copied", F.lit(False))
        )

    def _rows(self, files: list) -> DataFrame:
        """The archive rows of some ``current_files``."""
        rows = self.spark.createDataFrame([], ARCHIVE).select(*ARCHIVE_COLUMNS)
        for base, copied in ((self.appended, False), (f"{self.compacted}/data", True)):
            paths = [f["path"] for f in files if f["copied"] == copied]
            if paths:
                part = self.spark.read.schema(ARCHIVE).option("basePath", base).parquet(*paths)
                rows = rows.unionByName(part.select(*ARCHIVE_COLUMNS))
        return rows

    def read(self) -> DataFrame:
        """Every archived row once. The names of the files to open pass through the driver, as in any scan."""
        return self._rows(self.current_files().select("path", "copied").collect())

    def compact(self, target_bytes: int = TARGET_BYTES) -> bool:
        """Merge the files smaller than ``target_bytes`` in each archive partition; false if there is nothing to merge.

        New files have ``target_bytes`` or more, unless the partition holds less.
        Large ones are kept, so a row is copied again only while its partition's
        last file is small.
        """
        files = self.current_files().persist()
        small = files.where(~F.col("copied") | (F.col("length") < target_bytes))
        per_partition = small.groupBy(*ARCHIVE_PARTITIONS).agg(
            F.sum("length").alias("_bytes"), F.count(F.lit(1)).alias("_files"), F.min("copied").alias("_old")
        )
        # A partition whose only small file is the end of an earlier run stays as it is.
        due = per_partition.where((F.col("_files") > 1) | ~F.col("_old"))
        merged = small.join(F.broadcast(due), ARCHIVE_PARTITIONS).persist()
        try:
            chosen = merged.select("path", "copied").collect()
            if not chosen:
                return False
            self._write_run(files, merged, chosen, target_bytes)
            return True
        finally:
            merged.unpersist()
            files.unpersist()

    def _write_run(self, files: DataFrame, merged: DataFrame, chosen: list, target_bytes: int) -> None:
        run = f"run-{uuid.uuid4().hex}"
        count = F.greatest(F.floor(F.col("_bytes") / target_bytes), F.lit(1)).cast("int")
        counts = merged.select(*ARCHIVE_PARTITIONS, count.alias("_n")).distinct().collect()
        *firsts, total = accumulate((c["_n"] for c in counts), initial=0)
        numbered = self.spark.createDataFrame(
            [(*c, first) for c, first in zip(counts, firsts, strict=True)],
            "topic string, kafka_partition int, day_of_week int, _n int, _first int",
        )
        rows = self._rows(chosen).join(F.broadcast(numbered), ARCHIVE_PARTITIONS, "left")
        # Each new file has a task of its own, which writes it in the order of time.
        share = F.pmod(F.xxhash64("kafka_offset", "equipment_id", "event_time"), F.coalesce("_n", F.lit(1)))
        rows = rows.repartitionById(total, (F.coalesce("_first", F.lit(0)) + share).cast("int"))
        rows = rows.sortWithinPartitions(*ARCHIVE_PARTITIONS, "event_time")
        rows.select(*ARCHIVE_COLUMNS).write.partitionBy(*ARCHIVE_PARTITIONS).parquet(f"{self.compacted}/data/written={run}")

        listing = lambda df, kind: df.select("path", "length", *ARCHIVE_PARTITIONS).write.parquet(
            f"{self.compacted}/{kind}/run={run}"
        )
        left = files.where("copied").join(merged, "path", "left_anti").drop("copied")
        listing(self._listed(f"{self.compacted}/data/written={run}").unionByName(left), "kept")
        listing(merged.where(~F.col("copied")), "copied")
        number = (self._saved(RUNS, "runs/*", "json").agg(F.max("number")).first()[0] or 0) + 1
        named = self.spark.createDataFrame([(number, run)], RUNS)
        named.coalesce(1).write.mode("errorifexists").json(f"{self.compacted}/runs/{number}")


def partition_sums(rows: DataFrame, count: str, total: str) -> DataFrame:
    """Rows and truncated sum of each archive partition."""
    return rows.groupBy(*ARCHIVE_PARTITIONS).agg(F.count(F.lit(1)).alias(count), F.sum(truncated("value")).alias(total))


def compaction_report(archive: CompactedArchive, streamed: DataFrame) -> DataFrame:
    """Per archive partition: what is stored, what a stream over the archive received, and the files before and now."""
    files = lambda df, name: df.groupBy(*ARCHIVE_PARTITIONS).agg(F.count(F.lit(1)).alias(name))
    parts = [
        partition_sums(streamed, "streamed_count", "streamed_sum"),
        files(archive.appended_files(), "files_before"),
        files(archive.current_files(), "files_after"),
    ]
    report = partition_sums(archive.read(), "row_count", "total_sum")
    for part in parts:
        report = report.join(part, ARCHIVE_PARTITIONS, "full")
    return report.na.fill(0)
