"""Removing passages that occur before, found as repeated windows of three lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.llm.storage import stored

WINDOW_LINES = 3
# Repeated stretches of fewer words, such as headings, greetings and stock phrases, stay.
LEAST_WORDS = 30
# A line is also cut before a word whose value is less than those of as many words on either side, on
# average every 7 words. In 998 of 1,000 passages of 51 words three whole lines lie between such cuts.
# The first words of sentences have the least values.
REACH = 3
# Stretches of more words without such a cut, as in endless repetitions of a word, are cut evenly.
LONG_LINE, EVEN_LINE = 32, 8
# Texts that a task turns into lines at a time.
HELD_TEXTS = 500

WINDOW = "doc_id long, text_id int, window long, start int, end int"
RANGES = "array<struct<start: int, end: int>>"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_IS_STOP = np.isin(np.arange(256), list(b".!?"))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * _FACTOR


def split_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines of a text begin, as places in the text and as numbers of words, and the words' hashes.

    A line ends at a line break and, if it is long, also where the words
    themselves say so, best at the end of a sentence: equal passages are cut
    alike, whatever stands around them. Leading white space belongs to the first line.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    n = len(starts)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), dtype=np.uint64, count=n)
    if not n:
        return starts, starts, words
    breaks = np.searchsorted(np.flatnonzero(data == 10), starts)
    first = np.ones(n, dtype=bool)
    first[1:] = breaks[1:] != breaks[:-1]
    middle = n - 2 * REACH
    if middle > 0:
        # With the next word's, so that common words don't decide everything.
        value = _mixed(words * _INVERSE + np.append(words[1:], words[-1:]))
        value[1:][_IS_STOP[data[ends[:-1] - 1]]] >>= np.uint64(16)
        inner = slice(REACH, REACH + middle)
        least = ~first[inner]
        for i in range(1, REACH + 1):
            before, after = value[REACH - i : REACH - i + middle], value[REACH + i : REACH + i + middle]
            least &= (value[inner] < before) & (value[inner] < after)
            least &= ~first[REACH + i : REACH + i + middle]
            if i < REACH:
                least &= ~first[REACH - i : REACH - i + middle]
        first[inner] |= least
    lines = np.flatnonzero(first)
    for line in np.flatnonzero(np.diff(np.append(lines, n)) > LONG_LINE):
        first[lines[line] : np.append(lines, n)[line + 1] - REACH : EVEN_LINE] = True
    lines = np.flatnonzero(first)
    return np.append(0, starts[lines[1:]]), lines, words


def line_windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signed 64-bit hashes of the windows of consecutive lines, and where these start and end in the text.

    Fewer lines are one window. White space does not count.
    """
    places, lines, words = split_lines(text)
    if not len(words):
        return places.astype(np.int64), places, places
    powers = lambda factor: np.cumprod(np.full(len(words), factor, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers(_FACTOR))])
    count = max(1, len(lines) - WINDOW_LINES + 1)
    after = np.append(lines, len(words))[min(WINDOW_LINES, len(lines)) :]
    hashes = _mixed((sums[after] - sums[lines[:count]]) * powers(_INVERSE)[lines[:count]])
    return hashes.view(np.int64), places[:count], np.append(places, len(text))[min(WINDOW_LINES, len(lines)) :]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text; those that stand before in the same text or group of texts have no hash.

    So a window that very many documents share leaves each group only once.
    """
    for batch in batches:
        for part in (batch.slice(i, HELD_TEXTS) for i in range(0, len(batch), HELD_TEXTS)):
            found = [line_windows(t.as_py() or b"") for t in part["text"]]
            owners = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            hashes, starts, ends = map(np.concatenate, zip(*found))
            again = np.zeros(len(hashes), dtype=bool)
            if len(hashes):
                docs = part["doc_id"].to_numpy()[owners]
                order = np.lexsort((starts, owners, docs, hashes))
                new = np.append(True, np.diff(hashes[order]) != 0)
                first_doc = docs[order][new][np.cumsum(new) - 1]
                again[order] = (docs[order] > first_doc) | ~new & np.append(False, np.diff(owners[order]) == 0)
            columns = [part["doc_id"].take(pa.array(owners)), part["text_id"].take(pa.array(owners))]
            columns += [pa.array(hashes, pa.int64(), mask=again), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
            yield pa.record_batch(columns, names=["doc_id", "text_id", "window", "start", "end"])


def _whole_lines(text: bytes, start: int, end: int) -> int:
    """How many lines between line breaks lie in a stretch of ``text`` as a whole."""
    at_break = lambda i: i == len(text) or not text[text.rfind(b"\n", 0, i) + 1 : i].strip()
    lines = [line for line in text[start:end].split(b"\n") if line.strip()]
    return len(lines) - (not at_break(start)) - (not at_break(end))


def without_ranges(text: bytes, ranges: list[tuple[int, int]], least_words: int) -> bytes:
    """``text`` without the merged ``ranges`` that are whole texts, hold three whole lines or ``least_words`` words."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    kept, last = [], 0
    for start, end in merged:
        whole = (start, end) == (0, len(text)) or _whole_lines(text, start, end) >= WINDOW_LINES
        if whole or len(text[start:end].split()) >= least_words:
            kept.append(text[last:start])
            last = end
    return b"".join([*kept, text[last:]])


def _cut(least_words: int):
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            rows = ((t.as_py(), r.as_py()) for t, r in zip(texts, ranges))
            yield pa.array(
                [t and without_ranges(t, [(r["start"], r["end"]) for r in found], least_words) for t, found in rows], pa.binary()
            )

    return cut


def remove_repeated_lines(documents: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from column ``text``; other columns and all rows stay.

    Lines end at line breaks, and long ones are also cut at ends of sentences and
    where their words say so. Three consecutive lines that occur in a document with a
    smaller doc_id, or earlier in the same text, are covered. Covered stretches
    of at least ``least_words`` words are removed, and shorter ones if they hold
    three lines between line breaks or are the whole text: of equal texts only
    the first keeps its content, the others become empty. A passage of 51 words is
    thus found wherever it stands; at an end that is not the end of a line or
    sentence some words can stay. What is removed stays somewhere before.
    Null and empty texts stay as they are. Rows that share a doc_id do not count
    as repeats of each other. Rows without an id lose no lines to other rows and
    cost them none.
    """
    columns = documents.columns
    # Tells different texts of one doc_id apart.
    text_id = lambda column: F.hash(F.col(column).cast("binary"))
    whole = F.col(f"`{text}`").cast("binary").alias("text")
    rows = documents.where("doc_id is not null").select("doc_id", text_id(f"`{text}`").alias("text_id"), whole)
    windows = stored(rows.mapInArrow(_windows, WINDOW), "line-dedup")
    first = F.min("doc_id").over(Window.partitionBy("window"))
    later = windows.where("window is not null").withColumn("first", first).where("doc_id > first").drop("window", "first")
    covered = later.unionByName(windows.where("window is null").drop("window"))
    covered = covered.groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"))
    covered = covered.agg(F.collect_list(F.struct("start", "end")).alias("_ranges"))

    others = F.struct("doc_id", *[f"`{c}`" for c in columns if c not in ("doc_id", text)]).alias("_others")
    keyed = documents.select(F.col("doc_id").alias("_id"), text_id(f"`{text}`").alias("_text_id"), others, whole.alias("_text"))
    found = F.col("_ranges").isNotNull()
    cut = F.arrow_udf(_cut(least_words), "binary").asNondeterministic()
    cut = cut(F.when(found, F.col("_text")), F.coalesce("_ranges", F.array().cast(RANGES)))
    cleaned = keyed.join(covered, ["_id", "_text_id"], "left").select("_others", "_text", found.alias("_found"), cut.alias("_cut"))
    cleaned = cleaned.select("_others", F.when(F.col("_found"), F.col("_cut")).otherwise(F.col("_text")).cast("string").alias("_text"))
    return cleaned.select(*[F.col("_text").alias(c) if c == text else F.col(f"_others.`{c}`") for c in columns])
