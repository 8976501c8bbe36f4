"""Keyed serving views on Parquet, updated in place by primary key.

A view row is keyed by ``(view_name, equipment_id, record_date, sensor_type)``.
The store is partitioned by ``view_name`` and ``record_date``; an upsert
rewrites only the partitions its rows touch (dynamic partition overwrite), so
other dates are never read or written.  Within a key the latest version wins,
and of equal versions the one written last, so a recount with the same stamp
replaces a row, and the same write applied again leaves the store unchanged. A
store with ``version=DEFAULT_VERSION`` holds the same rows in whatever order the
writes arrive.

One writer at a time: the partition rewrite is not atomic across partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.schemas import VIEW_KEY, VIEW_ROW
from millstream.session import checkpoint_root

VIEW_COLUMNS = [f.name for f in VIEW_ROW.fields]
DEFAULT_VERSION = ["updated_at", "total_count", "total_sum"]


def latest_versions(rows: DataFrame, version: list[str] | None = None, key: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest version (nulls lowest), all its columns unchanged.

    Implemented as ``max`` of a struct led by the version columns, so it is a
    plain aggregate with map-side partial aggregation: a key with millions of
    versions never has to sit in one task.
    """
    key = key or VIEW_KEY
    version = version or DEFAULT_VERSION
    rest = [c for c in rows.columns if c not in key and c not in version]
    best = F.max(F.struct(*[F.col(c) for c in version + rest])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col("_best")[c].alias(c) for c in version + rest]).select(
        *rows.columns
    )


class ViewStore:
    """A folder of keyed views (see module docstring)."""

    def __init__(self, spark: SparkSession, path: str, version: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.version = version or ["updated_at"]

    def _exists(self) -> bool:
        try:
            self.spark.read.schema(VIEW_ROW).parquet(self.path).inputFiles()
            return True
        except Exception as err:  # a missing folder is an empty store; anything else is a real failure
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return False
            raise

    def read(self, view_name: str | None = None) -> DataFrame:
        if not self._exists():
            empty = self.spark.createDataFrame([], VIEW_ROW)
            return empty if view_name is None else empty.where(F.col("view_name") == view_name)
        df = self.spark.read.schema(VIEW_ROW).parquet(self.path).select(*VIEW_COLUMNS)
        return df if view_name is None else df.where(F.col("view_name") == view_name)

    def upsert(self, updates: DataFrame) -> None:
        """Merge ``updates`` (view rows; missing view columns are null) into the store."""
        for c in VIEW_COLUMNS:
            if c not in updates.columns:
                updates = updates.withColumn(c, F.lit(None).cast(VIEW_ROW[c].dataType))
        # The updates feed several actions below; keep them so their plan (a stream's micro-batch,
        # an aggregate over the archive) runs once.
        updates = updates.select(*[F.col(c).cast(VIEW_ROW[c].dataType) for c in VIEW_COLUMNS]).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            self._merge(updates)
        finally:
            updates.unpersist()

    def _merge(self, updates: DataFrame) -> None:
        merged = latest_versions(updates, self.version + [c for c in DEFAULT_VERSION if c not in self.version])
        if self._exists():
            first, last = updates.agg(F.min("record_date"), F.max("record_date")).first()
            touched = updates.select("view_name", "record_date").distinct()
            held = self.read().where(F.col("record_date").between(first, last))
            held = held.join(touched, ["view_name", "record_date"], "left_semi").select(*VIEW_COLUMNS)
            both = held.withColumn("_written", F.lit(0)).unionByName(merged.withColumn("_written", F.lit(1)))
            # Where the whole content is the version, the order of writes plays no part.
            by_content = set(DEFAULT_VERSION) <= set(self.version)
            merged = latest_versions(both, self.version if by_content else self.version + ["_written"]).drop("_written")
        # Materialise before overwriting the partitions it was read from.
        checkpoint_root(self.spark)
        merged = merged.checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("view_name", "record_date")
            .parquet(self.path)
        )
