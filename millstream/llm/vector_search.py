"""Exact nearest neighbours by inner product from impact-ordered posting lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors of an index and queries that one task holds.
INDEXED_VECTORS, HELD_QUERIES = 4096, 4096
LEVELS = 32
# Share of the postings that a query takes before it first looks what is still possible.
FIRST_SHARE = 0.2


def scaled(vector: Column, factor: int = 256) -> Column:
    """Whole-numbered components floor(factor * x); null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


class ImpactIndex:
    """Postings of each dimension in segments of similar value.

    A vector's score with a query is half their squared lengths less half the
    square of their difference. So every posting takes something off the score
    that its vector can still reach, and this is its impact. A query takes the
    segments in the order of their impact, until this proves that few vectors can
    be among the best, and scores these exactly.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        n, d = self.vectors.shape
        low, high = self.vectors.min(axis=0), self.vectors.max(axis=0)
        step = np.maximum((high - low) / LEVELS, 1e-9)
        level = np.minimum(((self.vectors - low) / step).astype(np.int64), LEVELS - 1)
        self.low_edge = low[:, None] + step[:, None] * np.arange(LEVELS)
        self.high_edge = self.low_edge + step[:, None]
        segment = (level + LEVELS * np.arange(d)).T.ravel()
        by_segment = np.argsort(segment, kind="stable")
        self.rows = by_segment % n
        self.values = self.vectors.T.ravel()[by_segment]
        self.sizes = np.bincount(segment, minlength=d * LEVELS)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.squares = (self.vectors**2).sum(axis=1)
        self.usual_length = np.sqrt(np.median(self.squares))

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the ``k`` best, and perhaps others."""
        n, length = len(self.ids), np.sqrt((query**2).sum())
        # Lengths are evened out first, as the bound is tightest for equal ones.
        scale = np.sqrt(max(self.usual_length, 1) / max(length, 1))
        query, reach = query * scale, ((length * scale) ** 2 + self.squares / scale**2) / 2
        away = lambda edge: np.abs(query[:, None] - edge / scale)
        impact = np.maximum(away(self.low_edge), away(self.high_edge)).ravel()
        order = np.argsort(-impact)
        order = order[self.sizes[order] > 0]
        seen, begin, share, rows = np.cumsum(self.sizes[order]), 0, FIRST_SHARE, np.arange(n)
        while begin < len(order) and len(rows) > max(4 * k, n // 8):
            end = max(begin + 1, int(np.searchsorted(seen, share * seen[-1])))
            taken = order[begin:end]
            sizes = self.sizes[taken]
            at = np.repeat(self.starts[taken] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            reach -= np.bincount(self.rows[at], (np.repeat(query[taken // LEVELS], sizes) - self.values[at] / scale) ** 2 / 2, n)
            likely = np.argpartition(reach, n - k)[n - k :]
            rows = np.flatnonzero(reach >= (self.vectors[likely] @ query).min() / scale - 1e-6 * max(1, reach.max()))
            begin, share = end, share + (1 - share) / 3
        return rows

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; of equal scores the smaller ids."""
        rows = self.possible(query, k + 1) if len(self.ids) > k + 1 else np.arange(len(self.ids))
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first].astype(np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best of ``vectors`` for each of ``queries``.

    Both are (vec_id, vector) with whole-numbered components whose products sum
    to less than 2**53. The score is the inner product, where a shorter vector
    is filled up with zeros; of equal scores the smaller vec_id comes first. A
    query does not find its own id. Rows with a null id or vector take no part,
    and of those that share an id the smallest vector counts. With fewer than
    ``k`` others, all are returned. Other columns are left out.

    Blocks of vectors are indexed in tasks of their own, and blocks of queries
    go to each; the best of every block are then ranked.
    """
    once = lambda df: df.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors, queries = once(vectors), once(queries)
    blocks, groups = vectors.count() // INDEXED_VECTORS + 1, queries.count() // HELD_QUERIES + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = vectors.withColumn("block", own(blocks)).withColumn("group", each(groups)).groupBy("block", "group")
    asked = queries.withColumn("group", own(groups)).withColumn("block", each(blocks)).groupBy("block", "group")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        if len(held) and len(asked):
            width = max(held["vector"].map(len).max(), asked["vector"].map(len).max(), 1)
            index = ImpactIndex(held["vec_id"].to_numpy(), _matrix(held["vector"], width))
            for query_id, query in zip(asked["vec_id"], _matrix(asked["vector"], width).astype(np.float64)):
                ids, scores = index.best(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    found = held.cogroup(asked).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
