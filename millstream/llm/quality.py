"""Document quality from text statistics by regularised quadratic discriminant analysis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = 0.7
# Share of the pooled, diagonal covariance in that of each class.
SHRINKAGE = 0.1

# What is counted in a text, as the bytes that count.
CHARACTERS = {
    "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "marks": b"!?#$%&*+/<=>@[\\]^_`{|}~",
    "stops": b".,;:",
    "spaces": b" \t\n\r\x0b\x0c",
}
# About the share of each in ordinary prose.
USUAL = (0.02, 0.01, 0.002, 0.02, 0.15)
STATISTICS = [*CHARACTERS, "repeats", "distinct", "length"]


def text_statistics(text: Column) -> Column:
    """Transformed statistics of a text as an array of doubles, in the order of ``STATISTICS``.

    Shares of characters, of words that repeat the word before and of distinct
    words are smoothed as if every text held a few more ordinary words, so that
    very short texts stay close to the rest, and enter as log odds. Length
    enters as a logarithm. Null counts as empty.
    """

    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_measured(t or b"") for t in batch])

    return F.pandas_udf(measure, "array<double>").asNondeterministic()(text.cast("binary"))


def _measured(text: bytes) -> np.ndarray:
    words = text.split()
    n, w = len(text), len(words)
    shares = [
        (n - len(text.translate(None, kind)) + usual * 200) / (n + 200) for kind, usual in zip(CHARACTERS.values(), USUAL)
    ]
    shares.append((sum(a == b for a, b in zip(words, words[1:])) + 0.2) / (w + 30))
    # The number of distinct words grows about as a power of the text's length.
    shares.append(min(0.99, (len(set(words)) + 30) / (w + 30) ** 0.9 / 2))
    p = np.array(shares)
    return np.append(np.log(p / (1 - p)), np.log(n + 200))


@dataclass
class Discriminant:
    """A Gaussian per class: its mean, the Cholesky factor of its covariance, and its share of the rows."""

    means: dict[int, np.ndarray]
    factors: dict[int, np.ndarray]
    shares: dict[int, float]

    def log_density(self, rows: np.ndarray, label: int) -> np.ndarray:
        factor = self.factors[label]
        away = np.linalg.solve(factor, (rows - self.means[label]).T)
        return -0.5 * (away**2).sum(axis=0) - np.log(np.diag(factor)).sum()

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Of label 1."""
        if len(self.shares) < 2:
            return np.full(len(rows), self.shares.get(1, 0.0) if self.shares else 0.5)
        odds = self.log_density(rows, 1) - self.log_density(rows, 0) + np.log(self.shares[1] / self.shares[0])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to all rows of ``examples`` (statistics, label 0 or 1); other labels and nulls are left out.

    Counts, sums and sums of products are aggregated by Spark, so the driver
    gets one row per label. With no rows of a label every score is the share of
    label 1, and 0.5 without any rows.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = examples.where("label in (0, 1) and statistics is not null").groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]
    )
    counts, means, spreads = {}, {}, {}
    for label, n, *values in sums.collect():
        counts[label], means[label] = n, np.array(values[:d]) / n
        products = np.zeros((d, d))
        for (i, j), v in zip(pairs, values[d:]):
            products[i, j] = products[j, i] = v
        spreads[label] = products - n * np.outer(means[label], means[label])
    total = sum(counts.values())
    if len(counts) < 2:
        return Discriminant(means, {}, {k: 1.0 for k in counts})
    pooled = np.diag(np.diag(sum(spreads.values()) / total)) + 1e-6 * np.eye(d)
    factors = {k: np.linalg.cholesky((1 - shrinkage) * spreads[k] / counts[k] + shrinkage * pooled) for k in counts}
    return Discriminant(means, factors, {k: n / total for k, n in counts.items()})


def learn_quality(documents: DataFrame, labels: DataFrame, text: str = "text") -> Discriminant:
    """Fit to the texts of all ``documents`` that ``labels`` (doc_id, label) covers; repeated labels count as often."""
    measured = documents.select("doc_id", text_statistics(F.col(f"`{text}`")).alias("statistics"))
    return fit_discriminant(measured.join(labels.select("doc_id", "label"), "doc_id"))


def quality_score(text: Column, model: Discriminant) -> Column:
    """The probability, from 0 to 1, that a text has label 1; null counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = np.array([_measured(t or b"") for t in batch]).reshape(-1, len(STATISTICS))
            yield pd.Series(model.probability(rows), dtype="float64")

    return F.pandas_udf(score, "double").asNondeterministic()(text.cast("binary"))


def keep_good(documents: DataFrame, model: Discriminant, text: str = "text", least: float = ACCEPTED) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``least``, with their columns."""
    return documents.where(quality_score(F.col(f"`{text}`"), model) >= least)
