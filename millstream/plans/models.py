"""Model jobs: the scoring chain, failure-risk scoring, remaining life and fleet profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.functions.time import utc
from millstream.operators import models
from millstream.plans.common import archive
from millstream.sources.tables import read_table

TRAIN_CUTOFF = utc("2025-03-15 00:00:00")
LIFE_AS_OF = utc("2025-03-21 12:00:00")


def apply_models(spark: SparkSession, root: str) -> DataFrame:
    """The archive run through the stock scoring chain (a z-score outlier flag per reading)."""
    readings = archive(spark, root)
    return models.apply_models(readings, models.default_stages(readings))


def anomaly_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Failure risk of every machine-sensor hour, trained only on failures opened before 2025-03-15."""
    return models.anomaly_scores(archive(spark, root), read_table(spark, root, "maintenance_log"), TRAIN_CUTOFF)


def part_life_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Remaining useful life of each running component as of the archive's end (2025-03-21 12:00 UTC)."""
    return models.remaining_life(archive(spark, root), read_table(spark, root, "maintenance_log"), LIFE_AS_OF)


def equipment_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Machines grouped by similar sensor behaviour (k-means over standardised per-sensor profiles)."""
    return models.equipment_profiles(archive(spark, root), k=4)
