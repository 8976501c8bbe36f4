"""What the pipeline's stages do together."""

import random

import corpus_pipeline
from tests.llm.rows import prose

STAGES = dict(corpus_pipeline.STAGES)


def corpus(spark, texts):
    rows = [(i, t, "en", "src", len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_near_copies_leave(spark, small_root):
    rng = random.Random(3)
    texts = {i: prose(i, 30) for i in range(20)}
    for i in range(20):
        words = texts[i].split()
        for place in rng.sample(range(len(words)), len(words) // 50):
            words[place] = f"new{rng.randint(0, 10**6)}"
        texts[100 + i] = " ".join(words)
    docs = corpus(spark, texts)
    for name in ("repeated passages", "near duplicates"):
        docs = STAGES[name](spark, docs, small_root)
    assert {r.doc_id: r.text for r in docs.collect()} == {i: texts[i] for i in range(20)}


def test_documents_with_some_repeated_passages_stay(spark, small_root):
    passage = prose(99, 6)
    texts = {i: f"{prose(i)} {passage}" for i in range(5)}
    kept = STAGES["repeated passages"](spark, corpus(spark, texts), small_root)
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        i: (t, len(t)) for i, t in ((i, texts[i] if i == 0 else prose(i) + " ") for i in texts)
    }
