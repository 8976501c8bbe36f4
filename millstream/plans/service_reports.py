"""Reports on the lives of machine components, from the work orders of both maintenance systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.functions.time import utc
from millstream.operators import service
from millstream.sources.tables import read_table

OBSERVED_UNTIL = utc("2025-03-24 00:00:00")


def component_service_intervals(spark: SparkSession, root: str) -> DataFrame:
    """From each replacement or repair of a component to its next one or its next failure."""
    earlier, current = [read_table(spark, root, t).select(*service.ORDER_COLUMNS) for t in ("service_history", "maintenance_log")]
    return service.service_intervals(earlier.unionByName(current), OBSERVED_UNTIL)


def component_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """The share of components still working at each age, per sensor type."""
    return service.survival_curves(component_service_intervals(spark, root))


def failure_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """How much machine load and refurbished parts raise a component's risk of failure."""
    lives = component_service_intervals(spark, root)
    return service.failure_risks(service.lives_with_conditions(lives, read_table(spark, root, "service_history")))
