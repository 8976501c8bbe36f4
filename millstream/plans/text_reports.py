"""Word statistics over the console lines and the stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import text as T
from millstream.session import job_folder
from millstream.sources.tables import read_table
from millstream.streaming import jobs as S
from millstream.streaming.sources import console_source


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "console_lines")


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents cut into lines."""
    return T.text_lines(read_table(spark, root, "documents"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each console line's length and words."""
    return T.tokenize_lines(_lines(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all console lines."""
    return T.word_counts(T.words(_lines(spark, root)))


def longest_word(spark: SparkSession, root: str) -> DataFrame:
    """The longest word over all console lines."""
    return T.longest_word(T.words(_lines(spark, root)))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent console words."""
    return T.top_words(T.word_counts(T.words(_lines(spark, root))), k=10)


def filter_words(spark: SparkSession, root: str) -> DataFrame:
    """Console words without the exact word hello, with their position in the line."""
    return T.filter_words(T.words(_lines(spark, root), keep=["line_id"])).select("line_id", "position", "word")


def distinct_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct console words."""
    return T.words(_lines(spark, root)).agg(
        F.approx_count_distinct("word", 0.01).cast("double").alias("approx_distinct_words")
    )


def documents_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences over the lines of all stored documents."""
    return T.word_counts(T.words(T.text_lines(read_table(spark, root, "documents"))))


def _batched_words(spark: SparkSession, root: str) -> DataFrame:
    return T.words(T.with_batch(_lines(spark, root)), keep=["batch_start"])


def word_counts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences within each 30 s batch of console lines."""
    return T.word_counts(_batched_words(spark, root), by=["batch_start"])


def longest_word_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """The longest word of each 30 s batch."""
    return T.longest_word(_batched_words(spark, root), by=["batch_start"])


def top_words_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words of each 30 s batch."""
    return T.top_words(T.word_counts(_batched_words(spark, root), by=["batch_start"]), k=10, by=["batch_start"])


def text_stream_stats_job(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The console demo as a stream: per 30 s batch, lines, length, words, distinct words, longest and top word.

    It also publishes each batch's word counts (sorted by falling count) and
    its words without hello under ``out``; the batch form of the statistics
    is ``text_stream_stats``.
    """
    out = out or job_folder(spark, "text_stream")
    lines = console_source(spark, root, max_files_per_trigger)
    S.await_all([S.text_batches(lines, out, f"{out}/_checkpoints/text")])
    return S.text_batch_outputs(spark, out)["stats"].select(
        "batch_start", "line_count", "total_length", "word_count", "distinct_words", "longest_word", "top_word"
    )


def text_stream_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per 30 s batch of the stored console lines: the demo's statistics, computed as one batch job."""
    return T.batch_stats(T.with_batch(_lines(spark, root)))
