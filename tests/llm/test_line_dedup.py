import random

from hypothesis import given
from hypothesis import strategies as st

from millstream.llm.line_dedup import line_windows, remove_repeated_lines, split_lines
from tests.llm.rows import ODD, documents, prose, sentence


@given(st.text(alphabet="ab.!? \n\té", max_size=200))
def test_windows_reach_from_line_to_line_over_the_whole_text(text):
    text = text.encode()
    places, lines, words = split_lines(text)
    assert len(words) == len(text.split())
    hashes, starts, ends = line_windows(text)
    assert len(hashes) == len(starts) == len(ends) == (max(1, len(lines) - 2) if len(words) else 0)
    if len(words):
        assert (starts[0], ends[-1]) == (0, len(text))
        assert set(starts) <= set(places) and (ends[:-1] == places[3:][: len(ends) - 1]).all()
        assert all(len(text[:place].split()) == line for place, line in zip(places, lines))


def cleaned(spark, texts, **options):
    rows = remove_repeated_lines(documents(spark, texts), **options).collect()
    return {r.doc_id: r.text for r in rows}


def test_later_occurrences_of_a_passage_go(spark):
    passage = prose(99, 5)
    texts = {i: f"{prose(i)}\n{passage} {prose(i + 50)}" for i in range(1, 5)}
    found = cleaned(spark, texts)
    assert found[1] == texts[1]
    assert all(found[i] == f"{prose(i)}\n{prose(i + 50)}" for i in range(2, 5))


def by_force(texts):
    """What stays of texts of short lines when every line in three that stood before goes."""
    seen, whole, left = set(), set(), {}
    for i, text in texts.items():
        lines = text.split("\n")
        gone, own = set(), set()
        for j in range(len(lines) - 2):
            window = tuple(lines[j : j + 3])
            if window in seen or window in own:
                gone |= {j, j + 1, j + 2}
            own.add(window)
        if len(lines) < 3 and text in whole:
            gone = {*range(len(lines))}
        whole.add(text)
        seen |= own
        left[i] = [line for j, line in enumerate(lines) if j not in gone]
    return left


def test_same_lines_as_by_force(spark):
    rng = random.Random(5)
    lines = [sentence(rng, 5) for _ in range(12)]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) for i in range(200)}
    for least_words in (0, 30):
        found = cleaned(spark, texts, least_words=least_words)
        assert {i: t.split("\n") if t else [] for i, t in ((i, t.rstrip("\n")) for i, t in found.items())} == by_force(texts)


def test_short_stretches_go_on_demand(spark):
    notice = "Call our office today. Ask for Ann there. Offers end very soon."
    texts = {1: f"{prose(1)} {notice}", 2: f"{prose(2)} {notice} {prose(3)}"}
    assert cleaned(spark, texts) == texts
    assert cleaned(spark, texts, least_words=0) == {1: texts[1], 2: f"{prose(2)} {prose(3)}"}


def test_short_phrases_and_odd_rows_stay(spark):
    greeting = "Hello there. How are you? Fine, thanks."
    odd = [r for r in ODD if r[0] != 5]
    texts = odd + [(20, greeting + " " + prose(20)), (21, greeting + " " + prose(21))]
    rows = remove_repeated_lines(documents(spark, texts))
    assert rows.columns == documents(spark, []).columns
    key = lambda r: (r[0] is None, r[0], r[1] or "")
    assert sorted([(r.doc_id, r.text) for r in rows.collect()], key=key) == sorted(texts, key=key)
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_copies_become_empty_and_long_runs_shrink(spark):
    found = cleaned(spark, {1: prose(1), 2: prose(1), 5: "word " * 30000})
    assert (found[1], found[2]) == (prose(1), "")
    assert 0 < len(found[5]) < 200


def test_long_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    words = lambda n: sentence(rng, n).lower().rstrip(".")
    for passage in (words(50), words(120), f"{words(9)}. {words(17)}. {words(14)}.\n{words(10)}"):
        texts = {i: f"{words(20 + i)} {passage} {words(25)}" for i in range(20)}
        found = cleaned(spark, texts)
        assert found[0] == texts[0]
        for i in range(1, 20):
            own = texts[i].split(passage)
            assert found[i].startswith(own[0]) and found[i].endswith(own[1])
            assert len(found[i].split()) <= 45 + i + 20


def test_short_footers_and_copies_go(spark):
    footer = "Made by hand.\nAll rights reserved. Ask first.\nWrite to us"
    found = cleaned(spark, {1: f"{prose(1)}\n{footer}", 2: f"{prose(2)}\n{footer}\n", 3: "One. Two. Three. Four.", 4: "One. Two. Three. Four."})
    assert found == {1: f"{prose(1)}\n{footer}", 2: f"{prose(2)}\n", 3: "One. Two. Three. Four.", 4: ""}
