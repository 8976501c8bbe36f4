"""Published versions of a model of every sensor's normal level, for streams that take up new ones as they run."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import Row

from millstream.schemas import KEY

LEVELS = "equipment_id string, sensor_type string, centre double, spread double"
VERSIONS = "model_version int, valid_from timestamp, levels string"


class ModelRegistry:
    """A folder of model versions.

    Each version is a table with a centre and a spread per machine and sensor,
    and is in force for messages from a broker time on, until a later version
    is. It is named only once its table is whole, and never changes after that.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[Row]:
        """What is published now, by the time from which it is in force. One small row per version."""
        try:
            rows = self.spark.read.schema(VERSIONS).json(f"{self.path}/versions/*").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        since = lambda r: r["valid_from"].timestamp() if r["valid_from"] else -math.inf
        return sorted(rows, key=lambda r: (since(r), r["model_version"]))

    def publish(self, version: int, levels: DataFrame, valid_from: dt.datetime | None = None) -> None:
        """Publish ``levels`` (machine, sensor, centre, spread), in force from the start if no time is given.

        A version that is published already stays as it is, so a job may publish
        its versions again after a restart.
        """
        if any(r["model_version"] == version for r in self.versions()):
            return
        name = f"levels/{uuid.uuid4().hex}"
        levels.select(*KEY, "centre", "spread").write.parquet(f"{self.path}/{name}")
        named = self.spark.createDataFrame([(version, valid_from, name)], VERSIONS)
        named.coalesce(1).write.mode("errorifexists").json(f"{self.path}/versions/{version}")

    def score(self, readings: DataFrame, time_col: str = "broker_time") -> DataFrame:
        """``readings`` with the version in force at ``time_col`` and the distance from its centre in spreads.

        The score is null for sensors that the version does not know and for those without a spread.
        """
        versions = self.versions()
        in_force = F.lit(None).cast("int")
        for v in versions:
            since = F.lit(True) if v["valid_from"] is None else F.col(time_col) >= F.lit(v["valid_from"])
            in_force = F.when(since, v["model_version"]).otherwise(in_force)
        levels = [
            self.spark.read.schema(LEVELS).parquet(f"{self.path}/{v['levels']}").withColumn("model_version", F.lit(v["model_version"]))
            for v in versions
        ] or [self.spark.createDataFrame([], f"{LEVELS}, model_version int")]
        known = reduce(DataFrame.unionByName, levels)
        scored = readings.withColumn("model_version", in_force).join(known, [*KEY, "model_version"], "left")
        score = F.when(F.col("spread") > 0, (F.col("value") - F.col("centre")) / F.col("spread"))
        return scored.select(*readings.columns, "model_version", score.alias("score"))
