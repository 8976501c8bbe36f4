import random
import re

from pyspark.sql import functions as F

from millstream.llm import queries
from millstream.llm.line_rules import remove_common_lines, text_measures
from tests.llm.rows import ODD, documents, prose, sentence

SPACE = "[\x20\x09-\x0d]+"


def measured_by_force(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.sub(SPACE, "", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again)


def test_measures_are_as_by_force(spark):
    rng = random.Random(2)
    alphabet = ["a", "b", "é", "漢字", "#", "%x", " ", "\x1f", "\x85"]
    texts = ["".join(rng.choice(alphabet) + rng.choice([" ", "\n", "\r\n", "\t", "\x0b", ""]) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    rows = documents(spark, dict(enumerate([*texts, None, "", "\n \n", "a a a a"])))
    found = rows.select("text", text_measures(F.col("text")).alias("m")).select("text", "m.*").collect()
    assert [tuple(r)[1:6] for r in found] == [measured_by_force(r.text) for r in found]


def test_common_lines_go_and_depleted_documents_too(spark):
    menu, notice = "Home | About | 12 items", sentence(random.Random(1), 40)
    texts = {i: f"{menu.replace('12', str(i))}\n{prose(i)}\n" for i in range(30)}
    texts |= {i: f"{notice}\n{sentence(random.Random(i), 5)}" for i in range(30, 50)}
    texts |= {i: prose(50) + "\nCopied." for i in range(50, 80)}
    rows = documents(spark, texts)
    elsewhere = documents(spark, {i: f"{menu}\n{prose(i)}" for i in range(100, 105)}).withColumn("slot", F.lit(None).cast("string"))
    kept = remove_common_lines(rows.unionByName(elsewhere), host="slot")
    assert kept.columns == rows.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert {i: found[i] for i in range(30)} == {i: f"{prose(i)}\n" for i in range(30)}
    assert not any(i in found for i in range(30, 50))
    assert all(found[i] == texts[i] for i in range(50, 80))
    assert all(found[i].startswith(menu) for i in range(100, 105))


def test_odd_rows_stay(spark):
    key = lambda r: (r[0] is None, r[0], r[1] or "")
    kept = remove_common_lines(documents(spark, ODD), host="slot").collect()
    assert sorted([(r.doc_id, r.text) for r in kept], key=key) == sorted(ODD, key=key)
    assert remove_common_lines(documents(spark, []), host="slot").count() == 0


def test_every_document_is_judged(spark, small_root):
    judged = queries.apply_quality_rules(spark, small_root)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    rows = judged.collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.n_words < 3000:
            assert tuple(r)[1:6] == measured_by_force(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert sum(r.kept for r in rows) > 0.9 * sum(not r.base_failed for r in rows)
