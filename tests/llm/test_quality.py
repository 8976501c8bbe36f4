import numpy as np

from millstream.llm.quality import STATISTICS, keep_good, learn_quality, quality_score
from tests.llm.rows import ODD, documents, prose
from pyspark.sql import functions as F


def examples(count, first=0):
    good = {first + i: prose(first + i, 3 + i % 9) for i in range(0, count, 2)}
    bad = {i + 1: t.upper().replace(" ", "!! ") if i % 4 else " ".join(t.split()[:1] * 90) for i, t in good.items()}
    return good | bad


def learned(spark):
    texts = examples(200)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in texts] + [(1, None), (None, 1), (9999, 0)], "doc_id long, label int")
    return learn_quality(documents(spark, texts), labels)


def test_unseen_documents_are_told_apart(spark):
    texts = examples(100, first=1000)
    kept = keep_good(documents(spark, texts), learned(spark))
    assert kept.columns == documents(spark, {}).columns
    assert {r.doc_id for r in kept.collect()} == {i for i in texts if i % 2 == 0}


def test_log_density_matches_the_formula(spark):
    model, x = learned(spark), np.linspace(-3, 1, 2 * len(STATISTICS)).reshape(2, -1)
    for label in (0, 1):
        covariance = model.factors[label] @ model.factors[label].T
        away = x - model.means[label]
        direct = -0.5 * np.einsum("ni,ij,nj->n", away, np.linalg.inv(covariance), away) - 0.5 * np.linalg.slogdet(covariance)[1]
        assert np.allclose(model.log_density(x, label), direct)


def test_odd_texts_and_missing_labels(spark):
    odd, none = documents(spark, ODD), spark.createDataFrame([], "doc_id long, label int")
    score = lambda model: [r[0] for r in odd.select(quality_score(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in score(learned(spark)))
    assert score(learn_quality(odd, none)) == [0.5] * len(ODD)
    assert score(learn_quality(odd, spark.createDataFrame([(6, 1)], none.schema))) == [1.0] * len(ODD)
    assert keep_good(documents(spark, []), learned(spark)).count() == 0
