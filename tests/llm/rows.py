"""Made-up documents for the tests, among them null, empty, repeated and very long ones."""

import random

DOCUMENT = "doc_id long, text string, slot string, shard string, score string, passages string"


def sentence(rng: random.Random, words: int = 12) -> str:
    made = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def prose(seed: int, sentences: int = 10) -> str:
    rng = random.Random(seed)
    return " ".join(sentence(rng) for _ in range(sentences))


def documents(spark, texts: dict | list):
    """Rows whose other columns have the names of columns that operators add."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "a", None, "b", "c") for i, t in pairs], DOCUMENT)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here"), (5, "word " * 30000), (6, prose(6)), (7, "é ß 漢字 🙂 <|endoftext|>")]
