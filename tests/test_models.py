"""Scoring chain, failure-risk model quality and label hygiene, trimming baseline, profiles."""

import collections

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millstream.functions.time import utc
from millstream.plans import jobs as J
from millstream.plans import models as PM
from millstream.plans.common import archive
from millstream.sources.tables import read_table
from tests.conftest import data_root


def _auc(labels, scores):
    y = np.asarray(labels, bool)
    r = pd.Series(np.asarray(scores, float)).rank().to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    return (r[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_robust_baseline_matches_brute_force(spark, scale):
    root = data_root(scale)
    got = {(r.equipment_id, r.sensor_type): r for r in J.robust_baseline(spark, root).collect()}
    t = pq.read_table(f"{root}/reading_archive.parquet", columns=["equipment_id", "sensor_type", "value"]).to_pydict()
    groups = collections.defaultdict(list)
    for e, s, v in zip(t["equipment_id"], t["sensor_type"], t["value"]):
        groups[(e, s)].append(v)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        x, rounds = np.array(vals), 0
        while True:
            rounds += 1
            m, sd = x.mean(), x.std()
            keep = x[np.abs(x - m) <= 3 * sd]
            if len(keep) == len(x):
                break
            x = keep
        r = got[key]
        assert (r.kept_count, r.rounds) == (len(x), rounds)
        assert r.baseline_mean == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r.baseline_stddev == pytest.approx(sd, rel=1e-9, abs=1e-9)


def test_profiles_and_remaining_life_cover_the_fleet(spark):
    root = data_root("sf0.01")
    prof = PM.equipment_profile_clusters(spark, root)
    machines = archive(spark, root).select("equipment_id").distinct().count()
    assert prof.count() == machines
    assert prof.select("cluster").distinct().count() <= 4
    life = PM.part_life_prediction(spark, root)
    assert life.where(F.col("remaining_hours") < 0).count() == 0
    assert life.count() == life.select("equipment_id", "sensor_type").distinct().count()


def test_a_stuck_sensor_keeps_all_its_readings(spark):
    from millstream.operators.quality import robust_baseline

    rows = [("a", "s", 0.1)] * 3 + [("b", "s", 0.7)] * 10
    found = robust_baseline(spark.createDataFrame(rows, "equipment_id string, sensor_type string, value double"))
    assert sorted(map(tuple, found.collect())) == [("a", "s", 3, 0.1, 0.0, 1), ("b", "s", 10, 0.7, 0.0, 1)]


def test_robust_baseline_with_many_rounds_reads_the_values_a_few_times(spark):
    from millstream.operators.quality import robust_baseline

    # Made-up values: "a" sheds its long tail bit by bit, "b" one huge value after the other.
    rng = np.random.default_rng(5)
    made = {"a": np.exp(rng.normal(0, 1, 3000)), "b": np.append(rng.normal(50, 1, 200), [1e3, 1e5, 1e7, 1e7]), "c": np.array([4.0])}
    rows = spark.createDataFrame(
        [(key, "s", float(v)) for key, values in made.items() for v in values], "equipment_id string, sensor_type string, value double"
    )
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    found = {r.equipment_id: r for r in robust_baseline(rows.mapInPandas(counted, rows.schema)).collect()}
    for key, x in made.items():
        rounds = 1
        while len(kept := x[np.abs(x - x.mean()) <= 3 * x.std()]) < len(x):
            x, rounds = kept, rounds + 1
        r = found[key]
        assert (r.kept_count, r.rounds) == (len(x), rounds)
        assert (r.baseline_mean, r.baseline_stddev) == pytest.approx((x.mean(), x.std()), rel=1e-9)
    assert found["a"].rounds >= 9
    assert read.value <= 6 * sum(map(len, made.values()))


def test_robust_baseline_without_names_or_values(spark):
    from millstream.operators.quality import robust_baseline

    rows = [("a", "s", 1.0), ("a", "s", None), ("a", "s", 3.0), ("b", "s", None), (None, "s", 1.0), (None, "s", 2.0),
            ("n", "s", float("nan")), ("n", "s", 1.0)]
    found = robust_baseline(spark.createDataFrame(rows, "equipment_id string, sensor_type string, value double"))
    assert sorted(map(str, map(tuple, found.collect()))) == [
        "('a', 's', 2, 2.0, 1.0, 2)", "('b', 's', None, None, None, 2)", "('n', 's', 2, nan, nan, 1)",
        "(None, 's', None, None, None, 2)",
    ]
    assert robust_baseline(spark.createDataFrame([], "equipment_id string, sensor_type string, value double")).count() == 0
