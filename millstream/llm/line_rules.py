"""Quality rules: lines that recur across the documents of a host, and repetition inside a document."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.llm.storage import stored

# A line is common if it stands in more than LEAST_DOCUMENTS different documents of its host and in
# more than this share of them.
LEAST_DOCUMENTS, SHARE = 10, 0.002
# A document is depleted if its other lines hold less than this share of its words.
LEAST_LEFT = 0.3

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<long>, line_words array<int>"
)
_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_NUMBER = re.compile(rb"[0-9]+")


def line_hash(line: bytes) -> int:
    """A signed 64-bit hash of a line; ASCII capitals, the values of numbers and white space make no difference."""
    return xxhash.xxh3_64_intdigest(b" ".join(_NUMBER.sub(b"0", line.lower()).split())) - (1 << 63)


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in windows of three words that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    again = np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i : i + len(windows)] |= again
    return int(covered.sum())


def _measured(text: bytes) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    sizes = Counter()
    for line in lines:
        sizes[line_hash(line)] += len(line.split())
    return (
        len(words),
        len(text.translate(None, _NOT_COUNTED)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        list(sizes),
        list(sizes.values()),
    )


def text_measures(text: Column) -> Column:
    """Words, their characters, symbols, repeated lines and words of a text, and its different lines with their words.

    Words are separated by ASCII white space; lines end at line breaks and count
    if they hold a word. Null has no words.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_measured(t or b"") for t in texts], columns=names)

    return F.pandas_udf(measure, MEASURES).asNondeterministic()(text.cast("binary"))


def with_common_lines(measured: DataFrame, least: int = LEAST_DOCUMENTS, share: float = SHARE) -> DataFrame:
    """``measured`` (host, n_words, lines, line_words, ...) with common_lines and left_words.

    common_lines are the hashes of its lines above the limits, null if there are
    none; left_words are the words on the others. Documents with the same lines
    are one, so a text does not become common by being copied. A null host is
    one host. All rows and their other columns stay.
    """
    # Copies on a host share one row here, and meet their result again by the same key.
    key = ["_host", "_content"]
    rows = measured.withColumns({"_host": F.coalesce("host", F.lit("")), "_content": F.xxhash64(F.array_sort("lines"))})
    texts = rows.where(F.size("lines") > 0).groupBy(*key).agg(F.any_value(F.arrays_zip("lines", "line_words")).alias("line"))
    lines = stored(texts.select(*key, F.inline("line").alias("_line", "_words")), "line-rules")
    sizes = lines.select(*key).distinct().groupBy("_host").agg(F.count("*").alias("documents"))
    common = lines.groupBy("_host", "_line").agg(F.count("*").alias("holding")).where(F.col("holding") > least)
    common = common.join(sizes, "_host").where(F.col("holding") > share * F.col("documents")).select("_host", "_line")
    lost = lines.join(common, ["_host", "_line"]).groupBy(*key)
    lost = lost.agg(F.collect_list("_line").alias("common_lines"), F.sum("_words").alias("_lost"))
    return rows.join(lost, key, "left").select(
        *measured.columns, "common_lines", (F.col("n_words") - F.coalesce("_lost", F.lit(0))).alias("left_words")
    )


def is_depleted(least_left: float = LEAST_LEFT) -> Column:
    """Whether too few words are left beside the common lines; a text without words is not depleted."""
    return F.col("left_words") < least_left * F.col("n_words")


def _without(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for batch, common in texts:
        cut = []
        for text, hashes in zip(batch, common):
            if text is not None and hashes is not None:
                gone = set(hashes)
                lines = re.findall(rb"[^\n]*\n|[^\n]+", text)
                text = b"".join(line for line in lines if line.isspace() or line_hash(line) not in gone)
            cut.append(text)
        yield pd.Series(cut, dtype=object)


def remove_common_lines(
    documents: DataFrame, host: str = "source", text: str = "text", least: int = LEAST_DOCUMENTS, share: float = SHARE,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """``documents`` without the lines that are common on their host, and without the documents that these deplete.

    Other columns stay as they are, as do null and empty texts.
    """
    whole = documents.select(
        F.struct(*[f"`{c}`" for c in documents.columns]).alias("document"), F.col(f"`{host}`").alias("host"),
        text_measures(F.col(f"`{text}`")).alias("measures"),
    )
    measured = stored(whole.select("document", "host", "measures.n_words", "measures.lines", "measures.line_words"), "line-rules")
    kept = with_common_lines(measured, least, share).where(~is_depleted(least_left))
    cut = F.pandas_udf(_without, "binary").asNondeterministic()
    cleaned = kept.select("document", cut(F.col(f"document.`{text}`").cast("binary"), "common_lines").cast("string").alias("cleaned"))
    return cleaned.select(*[F.col("cleaned").alias(c) if c == text else F.col(f"document.`{c}`") for c in documents.columns])
