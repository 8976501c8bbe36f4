import random

import pytest

from millstream.llm import decontamination
from millstream.llm.decontamination import PassageSearch, find_passages, remove_contaminated, split_words
from tests.llm.rows import ODD, documents, prose


def by_force(words, items, window):
    hit, found = set(), set()
    for item_id, text in items:
        own = split_words(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(item_id)
    return sorted(hit), sorted(found)


@pytest.mark.parametrize("seed", range(30))
def test_search_finds_what_brute_force_finds(seed):
    rng = random.Random(seed)
    text = lambda n: b" ".join(rng.choice([b"a", b"b", b"c"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 3, 5, 8]))) for i in range(6)]
    words = split_words(text(60))
    assert PassageSearch(items, 4).find(words) == by_force(words, items, 4)


@pytest.mark.parametrize("part_bytes", [64 << 20, 200])
def test_documents_with_passages(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    items = [(1, prose(1, 3)), (2, "Short, item!"), (3, None), (4, ""), (None, prose(2, 2)), (1, prose(1, 3))]
    texts = {10: prose(10), 11: prose(11) + " " + prose(1, 3).upper() + " end", 12: "a SHORT -- item", 13: prose(2, 2), **dict(ODD[:6])}
    found = find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r.passages for r in found.collect()}
    assert found.columns == documents(spark, {}).columns
    assert (rows[11].hit_words, rows[11].item_ids) == (list(range(120, 156)), [1])
    assert (rows[12].n_words, rows[12].hit_words, rows[12].item_ids) == (3, [1, 2], [2])
    assert (len(rows[13].hit_words), rows[13].item_ids) == (24, [])
    assert all(not rows[i].hit_words for i in (10, 1, 2, 3, 4, None))


def test_contaminated_documents_go(spark):
    texts = {1: prose(1), 2: prose(2) + " " + prose(3)}
    items = spark.createDataFrame([(1, prose(3, 2))], "item_id long, text string")
    kept = remove_contaminated(documents(spark, texts).drop("passages"), items)
    assert [r.doc_id for r in kept.collect()] == [1]
    assert remove_contaminated(documents(spark, texts), items.limit(0)).count() == 2
    assert remove_contaminated(documents(spark, []), items).count() == 0


def test_very_short_items_cost_no_documents(spark):
    items = spark.createDataFrame([(1, "The answer"), (2, "É one two three four")], "item_id long, text string")
    texts = {1: "Here is the answer to it.", 2: "So É, one two three four!"}
    assert [r.doc_id for r in remove_contaminated(documents(spark, texts), items).collect()] == [1]
