"""Word splitting follows the console demo's rules."""

from millstream.operators import text as T
from millstream.schemas import CONSOLE_LINE
from tests.fixtures import ts

LINES = ["hello spark hello", " a  b  ", "", "  ", "Hello", "tab\there", "HELLO héllo"]


def _lines(spark):
    rows = [(i, ts("2024-01-01 00:00:00"), line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, CONSOLE_LINE)


def test_tokenize(spark):
    got = {r.line_id: (r.line_length, r.words) for r in T.tokenize_lines(_lines(spark)).collect()}
    assert got[0] == (17, ["hello", "spark", "hello"])
    assert got[1] == (7, ["", "a", "", "b"])
    assert got[2] == (0, [""])
    assert got[3] == (2, [])
    assert got[5] == (8, ["tab\there"])


def test_counts_longest_and_top(spark):
    words = T.words(_lines(spark).where("line_id < 5"))
    top = [(r.rank, r.word, r.word_count) for r in T.top_words(T.word_counts(words)).collect()]
    assert top == [(1, "", 3), (2, "hello", 2), (3, "Hello", 1), (4, "a", 1), (5, "b", 1), (6, "spark", 1)]
    assert [tuple(r) for r in T.longest_word(words).collect()] == [("Hello", 5)]


def test_filter_words_keeps_other_cases(spark):
    kept = T.filter_words(T.words(_lines(spark), keep=["line_id"])).collect()
    assert sorted((r.line_id, r.position) for r in kept if r.line_id == 0) == [(0, 1)]
    assert {r.word for r in kept if r.line_id == 6} == {"HELLO", "héllo"}


def test_no_words_no_longest(spark):
    words = T.words(_lines(spark).where("line_id = 3"))
    assert T.longest_word(words).count() == 0


def test_text_lines_keeps_trailing_and_carriage_returns(spark):
    docs = spark.createDataFrame([(1, "a\r\nb\n"), (2, None), (3, "")], "doc_id long, text string")
    got = [(r.doc_id, r.line_no, r.line) for r in T.text_lines(docs).orderBy("doc_id", "line_no").collect()]
    assert got == [(1, 0, "a\r"), (1, 1, "b"), (1, 2, ""), (3, 0, "")]


def test_ranking_every_word_is_exact_and_spread(spark):
    from pyspark.sql import functions as F

    # Made-up counts with many ties, spread over several partitions.
    rows = [(f"w{i:04d}", (i * 7919) % 50) for i in range(3000)]
    counts = spark.createDataFrame(rows, "word string, word_count long").repartition(6)
    ranked = T.top_words(counts, k=None).orderBy("rank").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.word, r.word_count) for r in ranked] == expected
    assert [r.rank for r in ranked] == list(range(1, 3001))
    top3 = T.top_words(counts, k=3).collect()
    assert [(r.rank, r.word) for r in top3] == [(i + 1, expected[i][0]) for i in range(3)]
    assert counts.select(F.spark_partition_id()).distinct().count() > 1
