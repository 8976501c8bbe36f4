"""Intermediate tables on shared storage, so that finished work survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millstream.session import job_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    The result no longer depends on how ``df`` was computed: a lost executor
    costs a reread of its files, not a recomputation.
    """
    path = job_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
