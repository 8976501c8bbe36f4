"""The proportional-hazards estimates against the likelihood written out in plain numpy."""

import math

import numpy as np
import pytest

from millstream.operators.service import failure_risks, lives_with_conditions
from tests.fixtures import ts

LIFE = "sensor_type string, life_hours double, failed boolean, load double, refurbished double"


def _gradient_and_information(rows, beta):
    """Over every failed life, what it differs by from the weighted mean of the lives then at risk."""
    gradient, information = np.zeros(2), np.zeros((2, 2))
    for kind, hours, failed, *x in rows:
        if failed:
            at_risk = np.array([r[3:] for r in rows if r[0] == kind and r[1] >= hours])
            w = np.exp(at_risk @ beta)
            mean = w @ at_risk / w.sum()
            gradient += np.array(x) - mean
            information += (at_risk.T * w) @ at_risk / w.sum() - np.outer(mean, mean)
    return gradient, information


def test_estimates_maximise_the_partial_likelihood(spark):
    rng = np.random.default_rng(5)
    # Made-up lives of two sensor types over several days, many of equal length.
    rows = [(str(k), float(h), bool(f), float(l / 10), float(r)) for k, h, f, l, r in zip(
        rng.integers(0, 2, 120), rng.integers(1, 60, 120) * 6, rng.random(120) < 0.6, rng.integers(0, 100, 120),
        rng.integers(0, 2, 120))]
    found = {r["covariate"]: r for r in failure_risks(spark.createDataFrame(rows, LIFE)).collect()}
    beta = np.array([found["load"]["coefficient"], found["refurbished"]["coefficient"]])
    gradient, information = _gradient_and_information(rows, beta)
    assert np.abs(gradient).max() < 1e-6
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    for name, b, e in zip(("load", "refurbished"), beta, errors):
        assert found[name]["standard_error"] == pytest.approx(e)
        assert found[name]["hazard_ratio"] == pytest.approx(math.exp(b))
        assert (found[name]["lives"], found[name]["failures"]) == (120, sum(r[2] for r in rows))


@pytest.mark.parametrize("rows", [
    [],
    [("a", 5.0, False, 3.0, 0.0), ("a", 9.0, False, 4.0, 1.0)],
    # All parts are new, so nothing tells what a refurbished one changes.
    [("a", 5.0, True, 3.0, 0.0), ("a", 6.0, True, 2.0, 0.0), ("a", 7.0, True, 4.0, 0.0)],
    # Always the greatest load fails first: the likelihood rises without end.
    [("a", float(h), True, 10.0 - h, float(h % 2)) for h in range(1, 8)],
], ids=["no lives", "no failures", "one covariate never varies", "separated"])
def test_no_estimate_where_the_lives_do_not_settle_one(spark, rows):
    found = failure_risks(spark.createDataFrame(rows, LIFE)).collect()
    assert [(r["covariate"], r["coefficient"], r["hazard_ratio"], r["standard_error"]) for r in found] == [
        ("load", None, None, None), ("refurbished", None, None, None)]
    assert {(r["lives"], r["failures"]) for r in found} == {(len(rows), sum(r[2] for r in rows))}


def test_conditions_come_from_the_least_order_that_starts_a_life(spark):
    start = ts("2024-01-01 00:00:00")
    lives = spark.createDataFrame([("M1", "Level", start)], "equipment_id string, sensor_type string, started_at timestamp")
    # Made-up orders: an inspection, then two entries of one repair.
    orders = spark.createDataFrame(
        [(1, "M1", "Level", start, "inspect", 10.0, "new"), (3, "M1", "Level", start, "repair", 20.0, "new"),
         (2, " m1", "Level", start, "repair", 50.0, "refurbished")],
        "record_id long, equipment_id string, sensor_type string, opened_at timestamp, action string, load_pct double, "
        "part_origin string")
    row = lives_with_conditions(lives, orders).first()
    assert (row["load"], row["refurbished"]) == (5.0, 1.0)
