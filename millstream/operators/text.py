"""Word statistics over line tables: the console text demo and stored documents.

Lines become words with ``posexplode`` of the split array, so every word is a
row and all statistics are ordinary aggregates: a word that makes up a third
of the text is still combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.text import code_points, line_words, text_line_array
from millstream.functions.time import floor_to


def text_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of each text (split at every newline, nothing trimmed); null texts give no rows."""
    return documents.select(
        F.col(id_col), F.posexplode(text_line_array(text_col)).alias("line_no", "line")
    ).select(id_col, F.col("line_no").cast("int"), "line")


def tokenize_lines(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Each line's length in code points and its list of words."""
    return lines.select(id_col, code_points("line").alias("line_length"), line_words("line").alias("words"))


def words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``position`` (0-based) and ``word``."""
    return lines.select(*(keep or []), F.posexplode(line_words("line")).alias("position", "word")).withColumn(
        "position", F.col("position").cast("int")
    )


def filter_words(word_rows: DataFrame, exclude: tuple[str, ...] = ("hello",)) -> DataFrame:
    """Drop words equal to one of ``exclude``, matched exactly and case-sensitively."""
    return word_rows.where(~F.col("word").isin(list(exclude)))


def word_counts(word_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per distinct word (and per ``by`` group)."""
    return word_rows.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("word_count"))


def _longest(word_col: str = "word"):
    # The least (-length, word) is the longest word, ties to the least in code-point order.
    return F.min(F.struct((-code_points(word_col)).alias("neg_len"), F.col(word_col).alias("w")))


def longest_word(word_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The word with most code points (ties: least word), per ``by`` group; no row without words."""
    return (
        word_rows.groupBy(*(by or []))
        .agg(_longest().alias("_l"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(*(by or []), F.col("_l.w").alias("word"), (-F.col("_l.neg_len")).cast("int").alias("word_length"))
    )


def global_rank(df: DataFrame, order: list) -> DataFrame:
    """Number all rows 1..n in ``order`` without putting them in one task.

    A range-partitioned sort spreads the rows over ordered partitions; each
    row gets its position inside its partition, and each partition the
    number of rows before it (a prefix sum over one row per partition).
    The order must be total (break ties) so that the numbering is stable.
    """
    ranked = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).persist()
    within = Window.partitionBy("_part").orderBy(*order)
    ranked = ranked.withColumn("_pos", F.row_number().over(within))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_before")
    )
    return ranked.join(F.broadcast(before), "_part").withColumn(
        "rank", (F.col("_before") + F.col("_pos")).cast("int")
    ).drop("_part", "_pos", "_before")


def top_words(counts: DataFrame, k: int | None = 10, by: list[str] | None = None) -> DataFrame:
    """Words by falling count, ties by word; ranked from 1 and cut at ``k`` (per ``by`` group).

    With ``k`` the cut is a per-partition top-k and a k-row merge; without
    it every word is ranked by ``global_rank``.
    """
    order = [F.desc("word_count"), F.asc("word")]
    if not by:
        if k is None:
            return global_rank(counts, order).select("rank", "word", "word_count")
        top = counts.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "word_count")
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(*by, "rank", "word", "word_count")


def with_batch(lines: DataFrame, seconds: int = 30, time_col: str = "received_at") -> DataFrame:
    """Tag lines with their ``batch_start``: the ``seconds``-wide arrival slot since the epoch."""
    return lines.withColumn("batch_start", floor_to(time_col, seconds))


def batch_stats(lines: DataFrame) -> DataFrame:
    """Per ``batch_start``: line count, total length, word count, distinct words, longest and top word.

    Nothing carries across batches.  Two aggregation levels: words per
    (batch, word), then per batch; the top word is the greatest
    (count, -word) struct, so no batch is ever sorted.
    """
    line_level = lines.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(code_points("line")).cast("long").alias("total_length")
    )
    w = words(lines, keep=["batch_start"])
    counts = word_counts(w, by=["batch_start"])
    word_level = counts.groupBy("batch_start").agg(
        F.sum("word_count").alias("word_count"),
        F.count(F.lit(1)).alias("distinct_words"),
        _longest().alias("_l"),
        F.min(F.struct((-F.col("word_count")).alias("neg_count"), F.col("word").alias("w"))).alias("_t"),
    )
    out = line_level.join(word_level, "batch_start", "left")
    return out.select(
        "batch_start",
        "line_count",
        "total_length",
        F.coalesce("word_count", F.lit(0)).cast("long").alias("word_count"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        F.col("_l.w").alias("longest_word"),
        F.col("_t.w").alias("top_word"),
    )
