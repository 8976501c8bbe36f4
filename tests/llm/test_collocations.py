import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from millstream.llm import collocations
from millstream.llm.collocations import number_pairs, telling_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_force(rows, least, longest, reported):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", small):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = set()
        for longer, n in phrases.items():
            for size in range(2, len(longer)):
                parts = {longer[i : i + size] for i in range(len(longer) - size + 1)}
                covered |= {p for p in parts if 100 * n >= 80 * phrases[p]}
        scored = []
        for phrase, a in phrases.items():
            if phrase not in covered:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:reported], 1):
            expected.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(expected)


def corpus(seed, texts):
    """Made-up texts with set phrases, marks and odd spaces, in several languages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß", "漢字", "The", "the"]
    phrases = ["new york city", "in spite of", "a a a a", "The end", "one two three four five"]
    rows = []
    for _ in range(texts):
        words = [rng.choice(phrases) if rng.random() < 0.3 else vocabulary[int(65 * rng.random() ** 3)] for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "!", "\x0b"]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows + [("en", None), ("fr", ""), ("fr", " .,"), (None, "word " * 5000)]


@pytest.mark.parametrize("block_words", [1 << 19, 500])
def test_phrases_are_those_counted_by_force(spark, block_words):
    rows = corpus(3, 400)
    table = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = telling_phrases(table, least=5, reported=50, block_words=block_words)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == by_force(rows, 5, 4, 50)


def test_no_documents(spark):
    assert telling_phrases(spark.createDataFrame([], "lang string, text string, a long")).count() == 0


def test_long_texts_are_split_at_marks(monkeypatch):
    monkeypatch.setattr(collocations, "PORTION", 10)
    text = b"one two three, four five six seven eight. nine\nten eleven"
    parts = list(collocations._portions(text))
    assert b"".join(parts) == text and len(parts) > 2
    assert all(part[-1:] in b".,\n" for part in parts[:-1])


def test_pairs_are_numbered_alike_dense_and_sparse():
    rng = np.random.default_rng(4)
    ids = np.concatenate([rng.integers(0, 40, 300_000), rng.integers(0, 1 << 40, 1000), np.arange(5000)])
    left, right = rng.permutation(ids), rng.permutation(ids)
    numbers, lefts, rights, counts = number_pairs(left, right)
    assert (lefts[numbers] == left).all() and (rights[numbers] == right).all()
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(lefts.tolist(), rights.tolist()), counts.tolist()))


def test_pairs_travel_in_parts_and_come_back_in_place():
    """However many different pairs a block has, it lists a row per part, and gets back the ids of its pairs."""
    rng = np.random.default_rng(5)
    blocks = [rng.integers(0, 200, 20_000) for _ in range(3)]
    batch = pa.record_batch([pa.array(range(3)), pa.array(map(collocations._packed, blocks))], names=["block", "ids"])
    listed = pa.Table.from_batches(collocations._list_pairs(4)(iter([batch])))
    assert listed.num_rows == 3 * 4
    counted = pa.concat_tables(
        collocations._count_pairs(4, 3)(listed.filter(pa.compute.equal(listed["part"], part))) for part in range(4)
    ).to_pylist()
    pairs = Counter(pair for ids in blocks for pair in zip(ids[:-1].tolist(), ids[1:].tolist()))
    frequent = {row["id"]: (row["left"], row["right"]) for row in counted if row["block"] is None}
    assert {(row["left"], row["right"]): row["a"] for row in counted if row["block"] is None} == {p: a for p, a in pairs.items() if a >= 3}
    known = [[{"part": r["part"], "ids": r["ids"]} for r in counted if r["block"] == block] for block in range(3)]
    held = pa.record_batch([batch["block"], batch["ids"], pa.array(known)], names=["block", "held", "known"])
    for named, ids in zip(collocations._name_pairs(4)(iter([held])), blocks):
        found = [frequent.get(i) for i in collocations._unpacked(named["ids"][0], np.int64).tolist()]
        assert found == [p if pairs[p] >= 3 else None for p in zip(ids[:-1].tolist(), ids[1:].tolist())] + [None]
