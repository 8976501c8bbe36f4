"""Loading the named tables of a data folder, in batch or as a stream.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``, a
file or a directory).  Reads use the declared schema, so Catalyst prunes
columns and pushes filters into the scan without an inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    A file stream source watches a directory, so the folder is watched with a
    glob that only admits this table's files.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single-file table: watch its folder, admitting only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
