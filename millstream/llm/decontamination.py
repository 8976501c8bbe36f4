"""Finding the passages of test sets in documents by Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.storage import stored

WINDOW_WORDS = 10
BLOCK_WORDS = 3
# Items of fewer words also occur in texts that have nothing to do with them.
TELLING_WORDS = 5
# Bytes of item texts that one search holds; larger test sets are searched part by part.
PART_BYTES = 64 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

PASSAGES = "n_words long, hit_words array<int>, item_ids array<long>"

# ASCII letters in lower case, digits and all bytes of other scripts stay; the rest separates words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, in lower case, digits and characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split() if text else []


def _block_hashes(codes: np.ndarray, block: int, bits: int) -> np.ndarray:
    """A hash of each ``block`` consecutive numbers."""
    hashes = codes[block - 1 :].astype(np.uint64)
    for i in range(1, block):
        hashes = hashes * _FACTOR + codes[block - 1 - i : len(codes) - i]
    return (hashes * _FACTOR) >> np.uint64(64 - bits)


class _Windows:
    """The windows of one length over the numbered words of all items, and their shift table.

    The table tells for the hash of a block of words how far the search may move
    on, because no window holds such a block nearer to its end.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray, length: int):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.bits = min(26, max(12, (16 * len(ends)).bit_length()))
        blocks = _block_hashes(codes, self.block, self.bits)
        self.shifts = np.full(1 << self.bits, length - self.block + 1, dtype=np.uint8)
        for shift in range(length - self.block, -1, -1):
            self.shifts[blocks[ends - shift - self.block + 1]] = shift
        self.powers = np.cumprod(np.full(length, _FACTOR, dtype=np.uint64))
        suffixes = sum(codes[ends - i].astype(np.uint64) * power for i, power in enumerate(self.powers))
        order = np.argsort(suffixes, kind="stable")
        self.suffixes, self.ends = suffixes[order], ends[order]

    def find(self, words: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Where in ``words`` windows end, and where these end in the items' ``codes``."""
        if len(words) < self.length:
            return
        shifts = self.shifts[_block_hashes(words, self.block, self.bits)].tobytes()
        end = self.length - self.block
        while end < len(shifts):
            if shifts[end]:
                end += shifts[end]
                continue
            last = end + self.block
            here = words[last - self.length : last]
            suffix = (here[::-1].astype(np.uint64) * self.powers).sum()
            bucket = self.ends[np.searchsorted(self.suffixes, suffix) : np.searchsorted(self.suffixes, suffix, side="right")]
            same = bucket[(codes[bucket[:, None] + np.arange(1 - self.length, 1)] == here).all(axis=1)]
            if len(same):
                yield last, same
            end += 1


class PassageSearch:
    """Occurrences of the word windows of items, found by block shifts.

    Words are held as numbers and windows as places in the items, so that the
    index takes a few times the room of the texts. Where the shift table does not
    let the search move on, the hash of the words up to there selects windows,
    which are then compared word by word.
    """

    def __init__(self, items: Iterable[tuple[int | None, bytes | None]], window: int = WINDOW_WORDS):
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers) + 1)
        ids, codes = [], []
        for item_id, text in items:
            if words := split_words(text):
                ids.append(item_id)
                codes.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.uint32, count=len(words)))
        self.numbers, self.ids = dict(numbers), ids
        sizes = np.array([len(c) for c in codes], dtype=np.int64)
        self.starts = np.cumsum(np.append(0, sizes))[:-1]
        self.codes = np.concatenate([np.empty(0, dtype=np.uint32), *codes])
        self.windows = []
        lengths = np.minimum(sizes, window)
        for length in np.unique(lengths).tolist():
            within = np.arange(len(self.codes)) - np.repeat(self.starts, sizes)
            ends = np.flatnonzero((within >= length - 1) & (np.repeat(lengths, sizes) == length))
            self.windows.append(_Windows(self.codes, ends, length))

    def find(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """Positions of the words inside any occurrence, and the items whose windows occur, both sorted."""
        codes = np.fromiter((self.numbers.get(w, 0) for w in words), dtype=np.uint32, count=len(words))
        hit, found = np.zeros(len(words), dtype=bool), set()
        for windows in self.windows:
            for last, ends in windows.find(codes, self.codes):
                hit[last - windows.length : last] = True
                found.update(np.searchsorted(self.starts, ends, side="right").tolist())
        return np.flatnonzero(hit).tolist(), sorted({self.ids[i - 1] for i in found} - {None})


def _searcher(passages: Broadcast) -> Callable:
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            words = [split_words(t) for t in batch]
            hits, ids = zip(*map(passages.value.find, words)) if words else ((), ())
            yield pd.DataFrame({"n_words": [len(w) for w in words], "hit_words": hits, "item_ids": ids})

    return search


def find_passages(documents: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with the column ``passages``: n_words, hit_words (positions) and item_ids.

    A document's word is hit if it lies in an occurrence of ``window``
    consecutive words of an item (item_id, text), or of a whole shorter item.
    A null or empty text has no words; an item without words occurs nowhere,
    and one without an id marks words but is not listed. Rows are kept as they
    are, without a shuffle; ``passages`` replaces a column of that name.
    """
    spark = documents.sparkSession
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES) + 1
    columns = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "passages"]
    every = lambda name: F.array_sort(F.array_union(f"passages.{name}", f"_more.{name}")).alias(name)
    marked = documents.select(*columns)
    for part in range(parts):
        of_part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = PassageSearch(((i, bytes(t or b"")) for i, t in of_part.collect()), window)
        search = F.pandas_udf(_searcher(spark.sparkContext.broadcast(found)), PASSAGES).asNondeterministic()
        marked = marked.withColumn("_more" if part else "passages", search(F.col(f"`{text}`").cast("binary")))
        if part:
            marked = marked.select(*columns, F.struct("passages.n_words", every("hit_words"), every("item_ids")).alias("passages"))
        if part + 1 < parts:
            # The next part is searched in tasks of its own, which then hold no other.
            marked = stored(marked, "decontamination")
    return marked


def remove_contaminated(
    documents: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW_WORDS, telling_words: int = TELLING_WORDS
) -> DataFrame:
    """The documents in which no passage of ``items`` occurs, with their columns.

    Items of fewer than ``telling_words`` words cost no document.
    """
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0))
    found = find_passages(documents, items.where(F.size(words) >= telling_words), text, window)
    return found.where(F.size("passages.hit_words") == 0).drop("passages")
