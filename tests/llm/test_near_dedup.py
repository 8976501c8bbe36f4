import random

import pytest

from millstream.llm import near_dedup
from millstream.llm.components import connected_components
from millstream.llm.near_dedup import keep_first, near_duplicates
from tests.llm.rows import ODD, documents, prose


def by_force(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        split = (text or "").lower().split()
        n = min(words, len(split))
        sets[i] = {(*split[j : j + n],) for j in range(len(split) - n + 1)} if split else set()
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def changed(text, rng, count):
    words = text.split()
    for i in rng.sample(range(len(words)), count):
        words[i] = f"new{rng.randint(0, 10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words, pivots, block", [(2, 4, 2048), (5, 4, 2048), (2, 1, 3)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, words, pivots, block):
    monkeypatch.setattr(near_dedup, "PIVOTS", pivots)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    rng = random.Random(words)
    texts = {}
    for family in range(12):
        for _ in range(12):
            texts[len(texts) * 7 % 1009] = changed(prose(family), rng, rng.randint(0, 9))
    rows = near_duplicates(documents(spark, texts), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_force(texts, words, 80)


def test_odd_rows(spark):
    rows = near_duplicates(documents(spark, ODD + [(9, "ONE"), (10, "")]))
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in rows.collect()}
    assert rows.count() == len(ODD) + 2
    assert {(1, 0, 1), (2, 0, 2), (10, 0, 10), (4, 1, 4), (9, 1, 4), (None, 1, None)} <= found
    assert near_duplicates(documents(spark, [])).count() == 0


def test_first_of_each_group_stays(spark):
    texts = {1: prose(1, 40), 2: prose(2), 3: prose(1, 40) + " end", 5: prose(2), None: None}
    kept = keep_first(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 5), (301, 300), (300, 301)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 301: 300}


def test_texts_of_one_id_belong_together(spark):
    x, y, z = prose(1), prose(2), prose(3)
    rows = documents(spark, [(3, x), (5, x), (5, y), (7, y), (8, z), (8, x + " end"), (9, z)])
    found = {(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()}
    assert found == {(i, 3) for i in (3, 5, 7, 8, 9)}
    assert [(r.doc_id, r.text) for r in keep_first(rows).collect()] == [(3, x)]


@pytest.mark.parametrize("percent", [50, 65, 95])
def test_other_similarities(spark, percent):
    rng = random.Random(percent)
    texts = {i: changed(prose(i % 8), rng, rng.randint(0, 40)) for i in range(100)}
    rows = near_duplicates(documents(spark, texts), words=2, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_force(texts, 2, percent)


def test_bands_fit_the_similarity():
    assert [near_dedup.band_minima(p) for p in (50, 80)] == [2, 4]
    with pytest.raises(ValueError):
        near_dedup.band_minima(5)
