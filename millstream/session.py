"""Session settings and the shared working folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on or benefits from: UTC as the session zone
# (times are rendered in UTC), adaptive execution with skew-join splitting and
# partition coalescing, dynamic partition overwrite for the keyed views, and the
# RocksDB state store so that stream state with many keys lives off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "millstream", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    On a cluster this must be shared storage and is taken from the session.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session: the server owns the checkpoint folder
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running millstream jobs")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millstream-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running millstream jobs")
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` (its outputs and stream checkpoints) under the checkpoint root.

    Each run gets a new folder unless ``run_id`` names an earlier run to resume.
    """
    return f"{checkpoint_root(spark)}/millstream/{job}/{run_id or uuid.uuid4().hex}"
