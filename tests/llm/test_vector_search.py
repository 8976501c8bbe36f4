import numpy as np
import pytest
from pyspark.sql import functions as F

from millstream.llm import vector_search
from millstream.llm.vector_search import scaled, top_matches


def matches(vectors, queries, k=5):
    found = {}
    for r in top_matches(vectors, queries, k).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    return {q: [m for _, m in sorted(ranked.items())] for q, ranked in found.items()}


def by_force(rows, queries, k=5):
    best = lambda q: sorted(((i, int(np.dot(v, rows[q]))) for i, v in rows.items() if i != q), key=lambda m: (-m[1], m[0]))[:k]
    return {q: best(q) for q in queries}


@pytest.mark.parametrize("kind", ["spread", "clusters", "ties"])
def test_same_matches_as_by_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "INDEXED_VECTORS", 700)
    monkeypatch.setattr(vector_search, "HELD_QUERIES", 15)
    rng = np.random.default_rng(3)
    rows = rng.normal(0, 40, (1500, 24))
    if kind == "clusters":
        rows = rng.normal(0, 40, (30, 24))[rng.integers(0, 30, 1500)] + rng.normal(0, 5, (1500, 24))
    if kind == "ties":
        rows = rng.integers(-1, 2, (1500, 24)) * (rng.random((1500, 1)) < 0.5)
    rows = {i: v for i, v in enumerate(rows.astype(int).tolist())}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    assert matches(vectors, vectors.where("vec_id % 50 = 0")) == by_force(rows, range(0, 1500, 50))


def test_few_short_and_missing_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0]), (1, [1.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (None, [1.0]), (5, [float("inf")]), (6, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    vectors = vectors.select("vec_id", scaled(F.col("embedding")).alias("vector"), "score")
    assert matches(vectors, vectors.where("vec_id in (0, 2)")) == {0: [(1, 65536), (6, 0)]}
    assert matches(vectors.limit(0), vectors) == {}
    assert matches(vectors, vectors.limit(0)) == {}
