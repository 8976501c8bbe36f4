"""Approximate answers are checked against exact ones computed here by brute force."""

import collections

import numpy as np
import pyarrow.parquet as pq
import pytest

from millstream.plans import archive_reports as A
from millstream.plans import text_reports as T
from tests.conftest import data_root


def _within_rank(values, got, q):
    v = np.sort(np.asarray(values))
    n = len(v)
    tol = max(1.0, 0.01 * n)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    return hi >= lo and (lo - tol <= q * n <= hi + tol)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_percentiles_by_rank(spark, scale):
    root = data_root(scale)
    t = pq.read_table(f"{root}/reading_archive.parquet", columns=["equipment_id", "sensor_type", "value"]).to_pydict()
    groups = collections.defaultdict(list)
    for e, s, v in zip(t["equipment_id"], t["sensor_type"], t["value"]):
        groups[(e, s)].append(v)
    got = A.value_percentiles_approx(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.equipment_id, r.sensor_type)]
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank(vals, x, q), (r, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    root = data_root(scale)
    exact = (
        A.archive_scan(spark, root).selectExpr("cast(event_time as date) d", "equipment_id").distinct()
        .groupBy("d").count().collect()
    )
    est = {r.record_date: r.approx_machines for r in A.distinct_equipment_per_day_approx(spark, root).collect()}
    for r in exact:
        assert abs(est[r.d] - r["count"]) <= 0.05 * r["count"]
    words = T.word_counts(spark, root).count()
    approx = T.distinct_words_approx(spark, root).first()[0]
    assert abs(approx - words) <= 0.05 * words
