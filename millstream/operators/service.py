"""Component lives from work orders: service intervals, survival curves and what raises the risk of failure."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import MICROS_PER_DAY, seconds_between
from millstream.schemas import KEY
from millstream.session import checkpoint_root

ORDER_COLUMNS = ["record_id", "equipment_id", "sensor_type", "opened_at", "action", "failure"]
COVARIATES = ["load", "refurbished"]
RISKS = "covariate string, coefficient double, hazard_ratio double, standard_error double, lives long, failures long"


def _of_components(orders: DataFrame) -> DataFrame:
    """Orders on single components, with machine tags in upper case and without outer spaces."""
    return orders.where(F.col("sensor_type").isNotNull()).withColumn("equipment_id", F.upper(F.trim("equipment_id")))


def _renews() -> Column:
    return F.col("action").isin("replace", "repair")


def service_intervals(orders: DataFrame, observed_until) -> DataFrame:
    """From each replacement or repair of a component to its next one or its next failure.

    Orders of one component opened at the same time are one event, so double
    entries change nothing. The last interval of a component has no end; its
    hours run to ``observed_until``, and later orders are not looked at.
    """
    known = _of_components(orders).where(F.col("opened_at") < F.lit(observed_until))
    events = known.groupBy(*KEY, "opened_at").agg(
        F.coalesce(F.bool_or(_renews()), F.lit(False)).alias("renewal"),
        F.coalesce(F.bool_or("failure"), F.lit(False)).alias("failed"),
    ).where(F.col("renewal") | F.col("failed"))
    in_order = Window.partitionBy(*KEY).orderBy("opened_at")
    following = events.select(
        *KEY,
        "renewal",
        F.col("opened_at").alias("started_at"),
        F.lead("opened_at").over(in_order).alias("ended_at"),
        F.coalesce(F.lead("failed").over(in_order), F.lit(False)).alias("failed"),
    )
    end = F.coalesce("ended_at", F.lit(observed_until).cast("timestamp"))
    return following.where("renewal").drop("renewal").withColumn("life_hours", seconds_between(end, "started_at") / 3600)


def survival_curves(lives: DataFrame) -> DataFrame:
    """Per sensor type, the share of components still working after each age at which one failed.

    This is the product-limit estimate over ages in whole days: lives that ended
    without a failure, or still run, count as at risk up to their own age. A
    curve has at most one row a day, so its windows stay small at any number of lives.
    """
    ages = lives.groupBy("sensor_type", F.floor(F.col("life_hours") / 24).cast("int").alias("age_days")).agg(
        F.count(F.lit(1)).alias("lives"), F.count_if("failed").alias("failures")
    )
    oldest_first = Window.partitionBy("sensor_type").orderBy(F.desc("age_days"))
    youngest_first = Window.partitionBy("sensor_type").orderBy("age_days")
    at_risk = ages.withColumn("at_risk", F.sum("lives").over(oldest_first)).where("failures > 0")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(youngest_first)
    return at_risk.select("sensor_type", "age_days", "at_risk", "failures", survival.alias("survival"))


def lives_with_conditions(lives: DataFrame, service_orders: DataFrame) -> DataFrame:
    """Lives whose starting order tells the machine's load (in tenths of the full load) and the part's origin.

    Of several orders that start a life, the one with the least ``record_id`` counts.
    """
    starts = _of_components(service_orders).where(_renews()).groupBy(*KEY, F.col("opened_at").alias("started_at")).agg(
        F.min_by(F.struct("load_pct", "part_origin"), "record_id").alias("start")
    )
    return lives.join(starts, [*KEY, "started_at"]).where("start.load_pct IS NOT NULL AND start.part_origin IS NOT NULL").select(
        *lives.columns,
        (F.col("start.load_pct") / 10).alias("load"),
        (F.col("start.part_origin") == "refurbished").cast("double").alias("refurbished"),
    )


def _over_risk_sets(cases: DataFrame, measures: dict[str, Column], combine: Callable[[Column], Column],
                    join: Callable[[Column, Column], Column], failures: dict[str, Column]) -> DataFrame:
    """Per sensor type and life length with failures: ``measures`` combined over all lives at least as long.

    Lengths are first combined by day, and the days of a sensor type in order;
    then the lengths within one day. So no window holds more than the days of
    the observation or the moments of a day. ``failures`` are aggregates over the
    lives of exactly that length.
    """
    moment = ["sensor_type", "day", "life"]
    at = cases.groupBy(*moment).agg(*[combine(c).alias(n) for n, c in measures.items()],
                                    *[c.alias(n) for n, c in failures.items()], F.sum("failed").alias("deaths"))
    longer_days = Window.partitionBy("sensor_type").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = at.groupBy("sensor_type", "day").agg(*[combine(F.col(n)).alias(n) for n in measures])
    days = days.select("sensor_type", "day", *[combine(F.col(n)).over(longer_days).alias(f"later_{n}") for n in measures])
    longer = Window.partitionBy("sensor_type", "day").orderBy(F.desc("life"))
    within = at.select(*moment, "deaths", *failures, *[combine(F.col(n)).over(longer).alias(n) for n in measures])
    return within.where("deaths > 0").join(days, ["sensor_type", "day"]).select(
        "deaths", *failures, *[join(F.col(n), F.col(f"later_{n}")).alias(n) for n in measures]
    )


def _has_finite_maximum(cases: DataFrame) -> bool:
    """Whether the partial likelihood has exactly one maximum, at finite coefficients.

    It has none if some direction of the coefficients never makes a failed life
    less likely to be the one that failed, that is, if all differences between
    failed lives and the lives then at risk lie in one half-plane. With one
    covariate of two values, the extremes of the other span all differences.
    """
    extremes = lambda cond: {"most": F.when(cond, F.col("load")), "least": F.when(cond, -F.col("load"))}
    sides = {r: F.col("refurbished") == r for r in (0, 1)}
    measures = {f"{n}_{r}": c for r, cond in sides.items() for n, c in extremes(cond).items()}
    failed = {f"failed_{n}_{r}": F.max(c) for r, cond in sides.items()
              for n, c in extremes(cond & (F.col("failed") > 0)).items()}
    sets = _over_risk_sets(cases, measures, F.max, F.greatest, failed)
    spans = [(f, r) for f in sides for r in sides]
    bounds = sets.agg(*[F.max(F.col(f"failed_{a}_{f}") + F.col(f"{b}_{r}")).alias(f"{a}_{f}_{r}")
                        for f, r in spans for a, b in (("most", "least"), ("least", "most"))]).first()
    found = [(sign * bounds[f"{a}_{f}_{r}"], float(f - r)) for f, r in spans for a, sign in (("most", 1), ("least", -1))
             if bounds[f"{a}_{f}_{r}"] is not None]
    differences = np.array([d for d in found if d != (0.0, 0.0)]).reshape(-1, 2)
    edges = np.concatenate([differences @ [[0, 1], [-1, 0]], differences @ [[0, -1], [1, 0]]])
    return len(differences) > 0 and bool(((edges @ differences.T).min(axis=1) < 0).all())


def _likelihood(cases: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood at ``beta`` (tied failures after Breslow), its gradient and the observed information."""
    load, refurbished = F.col("load"), F.col("refurbished")
    weight = F.col("lives") * F.exp(load * float(beta[0]) + refurbished * float(beta[1]))
    measures = {"w": weight, "wl": weight * load, "wr": weight * refurbished,
                "wll": weight * load * load, "wlr": weight * load * refurbished}
    failed = {"l": F.sum(F.col("failed") * load), "r": F.sum(F.col("failed") * refurbished)}
    sets = _over_risk_sets(cases, measures, F.sum, lambda a, b: a + F.coalesce(b, F.lit(0.0)), failed)
    mean = {n: F.col(n) / F.col("w") for n in ("wl", "wr", "wll", "wlr")}
    deaths = F.col("deaths")
    row = sets.agg(
        F.sum(F.col("l") * float(beta[0]) + F.col("r") * float(beta[1]) - deaths * F.log("w")),
        F.sum(F.col("l") - deaths * mean["wl"]),
        F.sum(F.col("r") - deaths * mean["wr"]),
        F.sum(deaths * (mean["wll"] - mean["wl"] * mean["wl"])),
        F.sum(deaths * (mean["wlr"] - mean["wl"] * mean["wr"])),
        F.sum(deaths * (mean["wr"] - mean["wr"] * mean["wr"])),
    ).first()
    value, g_load, g_ref, i_ll, i_lr, i_rr = row
    return value, np.array([g_load, g_ref]), np.array([[i_ll, i_lr], [i_lr, i_rr]])


def failure_risks(lives: DataFrame) -> DataFrame:
    """How much load and refurbished parts raise the risk of failure, in one proportional-hazards model.

    ``lives`` come from ``lives_with_conditions``. Each sensor type has its own
    base risk; lives without a failure are censored. Newton's method climbs the
    partial likelihood, with shorter steps where a full one would lead down; each
    step is one aggregation over the lives. The estimates are null where the data do not
    settle them, such as without failures or if all parts are alike.
    """
    life = F.round(F.col("life_hours") * 3_600_000_000).cast("long")
    cases = lives.groupBy("sensor_type", life.alias("life"), *COVARIATES).agg(
        F.count(F.lit(1)).alias("lives"), F.count_if("failed").alias("failed")
    ).withColumn("day", F.floor(F.col("life") / MICROS_PER_DAY))
    # Every step groups by sensor type and day, so the lives are shuffled that way once.
    checkpoint_root(lives.sparkSession)
    cases = cases.repartition("sensor_type", "day").checkpoint(eager=True)
    total = cases.agg(F.coalesce(F.sum("lives"), F.lit(0)), F.coalesce(F.sum("failed"), F.lit(0))).first()
    estimates = [(None, None, None)] * len(COVARIATES)
    if _has_finite_maximum(cases):
        beta = np.zeros(len(COVARIATES))
        value, gradient, information = _likelihood(cases, beta)
        step = np.linalg.solve(information, gradient)
        while np.abs(step).max() > 1e-9:
            tried = _likelihood(cases, beta + step)
            if not tried[0] >= value - 1e-9 * abs(value):
                step = step / 2
                continue
            beta, (value, gradient, information) = beta + step, tried
            step = np.linalg.solve(information, gradient)
        errors = np.sqrt(np.diag(np.linalg.inv(information)))
        estimates = [(float(b), math.exp(b), float(e)) for b, e in zip(beta, errors)]
    return lives.sparkSession.createDataFrame([(c, *e, *total) for c, e in zip(COVARIATES, estimates)], RISKS)
