"""Telling phrases of each language, from exact counts of all runs of words.

Texts are kept as blocks of numbered words. Frequent words get ids by falling
frequency, so that common pairs of neighbours fall into few square tiles of the
id table; these are counted by direct address. Frequent pairs then get ids of
their own and stand for their places: two pairs side by side are a run of three
words, two such runs one of four.

Each block lists its different pairs once, dealt into parts by their hash and packed.
A part is counted as a whole, and answers with the pairs' ids in the order of the
lists, so neither pairs nor places travel as rows.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.llm.storage import stored

LEAST_COUNT = 30
LONGEST = 4
REPORTED = 2000
# Words of a language that are numbered together; a text between two marks stays whole.
BLOCK_WORDS = 1 << 20
# Ids along a side of a tile are 2 ** TILE_BITS. A tile is counted by direct address if its pairs
# fill at least this share of it, else by sorting.
TILE_BITS = 9
DENSE_SHARE = 1 / 16
# Pairs are dealt into a part for every PART_WORDS words of the corpus, and into LEAST_PARTS at least.
PART_WORDS = 1 << 20
LEAST_PARTS = 512
# Bytes of a long text that are split at a time.
PORTION = 1 << 20

_SMALL = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MARKS = rb".,;:!?\n-\r"
_MARK = re.compile(rb"[%s]" % _MARKS)
_TOKEN = re.compile(rb"[^ \t%s]+|[%s]+" % (_MARKS, _MARKS))

WORD_BLOCK = "block long, lang string, n_words long, codes binary, word array<string>, counts array<long>"
BLOCK = "block long, ids binary"
LISTED = "block long, part int, pairs binary"
# A row for each block with the ids of its listed pairs, and one for each frequent pair.
COUNTED = "block long, part int, ids binary, id long, left long, right long, a long"


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed with all lowest bytes first, then the next ones, as the highest are mostly equal."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def _unpacked(packed: pa.BinaryScalar, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(size, -1).T.tobytes(), kind)


def _portions(text: bytes) -> Iterator[bytes]:
    """``text`` in parts that end at marks."""
    start = 0
    while len(text) - start > PORTION and (mark := _MARK.search(text, start + PORTION)):
        yield text[start : mark.end()]
        start = mark.end()
    yield text[start:]


class _Block:
    """The numbers of a language's words in their order, -1 for marks."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(lambda: len(self.numbers))
        self.codes: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        tokens = _TOKEN.findall(text)
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, tokens), dtype=np.int32, count=len(tokens)))
        self.size += len(tokens)

    def row(self, block: int, lang: str) -> pa.RecordBatch:
        words = pa.array(self.numbers, pa.string())
        codes = np.concatenate(self.codes)
        counts = np.bincount(codes, minlength=len(words))
        marks = np.array([_MARK.match(word) is not None for word in self.numbers], dtype=bool)
        counts[marks] = 0
        codes = np.where(marks[codes], np.int32(-1), codes)
        listed = [pa.ListArray.from_arrays([0, len(words)], c) for c in (words, pa.array(counts, pa.int64()))]
        columns = [pa.array([block]), pa.array([lang]), pa.array([int(counts.sum())]), pa.array([_packed(codes)]), *listed]
        return pa.record_batch(columns, names=["block", "lang", "n_words", "codes", "word", "counts"])


def _word_blocks(block_words: int) -> Callable:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids, held = itertools.count(TaskContext.get().partitionId() << 32), defaultdict(_Block)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for part in _portions((text.as_py() or b"").translate(_SMALL) + b"\n"):
                    held[lang].add(part)
                    if held[lang].size >= block_words:
                        yield held.pop(lang).row(next(ids), lang)
                if sum(block.size for block in held.values()) >= 4 * block_words:
                    yield from (block.row(next(ids), lang) for lang, block in held.items())
                    held.clear()
        yield from (block.row(next(ids), lang) for lang, block in held.items())

    return number


def number_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of each pair of ids among the distinct ones, and these: left, right and count."""
    numbers = np.empty(len(left), dtype=np.int32)
    parts, known, side = [], 0, 1 << TILE_BITS
    (rows, _), (columns, above) = (pd.factorize(ids >> TILE_BITS) for ids in (left, right))
    tiles, _ = pd.factorize(rows * len(above) + columns)
    filled = np.bincount(tiles)
    for tile in np.flatnonzero(filled >= side * side * DENSE_SHARE):
        here = np.flatnonzero(tiles == tile)
        base = [ids[here[0]] & -side for ids in (left, right)]
        cells = (left[here] - base[0]) * side + right[here] - base[1]
        counts = np.bincount(cells, minlength=side * side)
        found = np.flatnonzero(counts)
        place = np.empty(side * side, dtype=np.int32)
        place[found] = np.arange(known, known + len(found))
        numbers[here] = place[cells]
        parts.append((base[0] + found // side, base[1] + found % side, counts[found]))
        known += len(found)
    rest = np.flatnonzero(filled[tiles] < side * side * DENSE_SHARE) if len(tiles) else tiles
    if len(rest):
        rest = rest[np.lexsort((right[rest], left[rest]))]
        a, b = left[rest], right[rest]
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        numbers[rest] = known + np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        parts.append((a[starts], b[starts], np.diff(np.append(starts, len(rest)))))
    empty = np.empty(0, dtype=np.int64)
    return numbers, *(np.concatenate([empty, *c]) for c in (zip(*parts) if parts else ((), (), ())))


def _pairs(ids: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Where two neighbours both have ids, and these pairs numbered."""
    places = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    return places, number_pairs(ids[places], ids[places + 1])


def _dealt(left: np.ndarray, right: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of pairs by their parts, and where each part begins and the last one ends."""
    mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def _list_pairs(parts: int) -> Callable:
    """The different pairs of each block with their counts, packed by part."""

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch["block"].to_pylist(), batch["ids"]):
                _, (_, left, right, counts) = _pairs(_unpacked(ids, np.int64))
                order, bounds = _dealt(left, right, parts)
                pairs = np.stack([left, right, counts])[:, order]
                filled = np.flatnonzero(np.diff(bounds))
                packed = []
                for part in filled:
                    here = pairs[:, bounds[part] : bounds[part + 1]].copy()
                    here[0, 1:] -= here[0, :-1].copy()
                    packed.append(_packed(here.ravel()))
                columns = [pa.array(np.full(len(filled), block)), pa.array(filled.astype(np.int32)), pa.array(packed, pa.binary())]
                yield pa.record_batch(columns, names=["block", "part", "pairs"])

    return list_pairs


def _count_pairs(parts: int, least: int) -> Callable:
    """Number the frequent pairs of a part. As parts are alike, ids rise as the frequency falls, nearly so across parts."""

    def count(listed: pa.Table) -> pa.Table:
        part = listed["part"][0].as_py()
        held = [_unpacked(pairs, np.int64).reshape(3, -1) for pairs in listed["pairs"]]
        ends = np.cumsum([pairs.shape[1] for pairs in held])
        left = np.concatenate([np.cumsum(pairs[0]) for pairs in held])
        numbers, left, right, _ = number_pairs(left, np.concatenate([pairs[1] for pairs in held]))
        total = np.zeros(len(left), dtype=np.int64)
        np.add.at(total, numbers, np.concatenate([pairs[2] for pairs in held]))
        frequent = np.flatnonzero(total >= least)
        frequent = frequent[np.argsort(-total[frequent], kind="stable")]
        new = np.arange(len(frequent), dtype=np.int64) * parts + part
        ids = np.full(len(left), -1, dtype=np.int64)
        ids[frequent] = new
        answers = [_packed(known) for known in np.split(ids[numbers], ends[:-1])]
        known = pa.table({"block": listed["block"], "part": listed["part"], "ids": pa.array(answers, pa.binary())})
        found = pa.table({"id": new, "left": left[frequent], "right": right[frequent], "a": total[frequent]})
        return pa.concat_tables([known, found], promote_options="default")

    return count


def _name_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the ids in ``known`` in the places of the words with their numbers."""
    for batch in batches:
        for block, held, known in zip(batch["block"].to_pylist(), batch["held"], batch["known"]):
            codes = _unpacked(held, np.int32)
            # The last place answers for the code -1.
            named = np.full(len(codes) + 1, -1, dtype=np.int64)
            named[known.values.field("number").to_numpy()] = known.values.field("id").to_numpy()
            yield pa.record_batch([pa.array([block]), pa.array([_packed(named[codes])])], names=["block", "ids"])


def _name_pairs(parts: int) -> Callable:
    """Put the ids in ``known``, part by part, in the places of the pairs."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held, known in zip(batch["block"].to_pylist(), batch["held"], batch["known"]):
                ids = _unpacked(held, np.int64)
                places, (numbers, left, right, _) = _pairs(ids)
                order, _ = _dealt(left, right, parts)
                named = np.empty(len(left), dtype=np.int64)
                named[order] = np.concatenate([_unpacked(part, np.int64) for part in known.values.field("ids")])
                paired = np.full(len(ids), -1, dtype=np.int64)
                paired[places] = named[numbers]
                yield pa.record_batch([pa.array([block]), pa.array([_packed(paired)])], names=["block", "ids"])

    return name


def _ranked_words(listed: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The words with at least ``least`` occurrences, a, and for each block the ids of those in it.

    ``listed`` has a row per block and word. It is shuffled once; few of its rows
    are left after that. Ids rise as the frequency falls.
    """
    keys = ["lang", "word"]
    total = F.sum("n").over(Window.partitionBy(*keys))
    frequent = stored(listed.withColumn("a", total).where(F.col("a") >= least).drop("n"), "collocations")
    ranked = frequent.select(*keys, "a").distinct().orderBy(F.desc("a"), *keys)
    ranked = stored(ranked.withColumn("id", F.monotonically_increasing_id()), "collocations")
    known = frequent.join(ranked.drop("a"), keys).groupBy("block")
    return ranked, known.agg(F.collect_list(F.struct("number", "id")).alias("known"))


def _ranked_pairs(blocks: DataFrame, parts: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The pairs with at least ``least`` occurrences, a, and for each block the ids of all its pairs, -1 for rare ones."""
    listed = blocks.mapInArrow(_list_pairs(parts), LISTED)
    counted = stored(listed.groupBy("part").applyInArrow(_count_pairs(parts, least), COUNTED), "collocations")
    known = counted.where("block IS NOT NULL").groupBy("block")
    known = known.agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("known"))
    return counted.where("block IS NULL").select("id", "left", "right", "a"), known


def _whole(number: Column) -> Column:
    return number.cast("decimal(19,0)")


def _weakest_cut(length: int) -> Column:
    """score, k, l and r of the cut after the first k words that holds a phrase together the least."""
    cuts = []
    for k in range(1, length):
        l, r = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.call_function("div", _whole(F.col("a")) * 2_000_000, _whole(l) + _whole(r))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def frequent_phrases(
    documents: DataFrame, text: str = "text", least: int = LEAST_COUNT, longest: int = LONGEST, block_words: int = BLOCK_WORDS
) -> list[DataFrame]:
    """For each length from 1 to ``longest`` words, the runs of words with at least ``least`` occurrences.

    Columns: lang, id, a (occurrences, overlapping ones included), words,
    heads and tails (occurrences of the first and of the last 1, 2, ... words);
    from two words on also left and right, the ids of the phrases without the last
    and without the first word. The first table has n, all words of the language.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und")).alias("lang")
    rows = documents.select(lang, F.col(f"`{text}`").cast("binary").alias("text"))
    words = stored(rows.mapInArrow(_word_blocks(block_words), WORD_BLOCK), "collocations")
    listed = words.select("block", "lang", F.posexplode(F.arrays_zip("word", "counts")).alias("number", "of"))
    listed = listed.select("block", "lang", "number", "of.word", F.col("of.counts").alias("n")).where("n > 0")
    ranked, known = _ranked_words(listed, least)
    own = F.array("a")
    found = [
        ranked.withColumns({"words": F.array("word"), "heads": own, "tails": own})
        .join(words.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang")
    ]
    blocks = words.select("block", F.col("codes").alias("held"))
    parts = max((words.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS, LEAST_PARTS)
    for length in range(2, longest + 1):
        name = _name_words if length == 2 else _name_pairs(parts)
        blocks = stored(blocks.join(known, "block").mapInArrow(name, BLOCK), "collocations")
        ranked, known = _ranked_pairs(blocks, parts, least)
        blocks = blocks.select("block", F.col("ids").alias("held"))
        shorter = found[-1]
        before = shorter.select("lang", F.col("id").alias("left"), F.col("words").alias("first_words"), "heads")
        after = shorter.select(F.col("id").alias("right"), F.col("words").alias("last_words"), "tails")
        phrases = ranked.join(before, "left").join(after, "right").select(
            "lang", "id", "a", "left", "right",
            F.concat("first_words", F.slice("last_words", -1, 1)).alias("words"),
            F.concat("heads", own).alias("heads"), F.concat("tails", own).alias("tails"),
        )
        found.append(stored(phrases, "collocations"))
    return found


def telling_phrases(
    documents: DataFrame, text: str = "text", least: int = LEAST_COUNT, longest: int = LONGEST, reported: int = REPORTED,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The ``reported`` phrases of each language in ``documents`` (lang, text) that hold together best.

    Words are separated by spaces and tabs, with A-Z in lower case; phrases of
    2 to ``longest`` words don't reach across ``. , ; : ! ?`` or line breaks. A
    phrase with a occurrences, cut into parts with l and r, scores
    2,000,000 * a / (l + r), rounded down, at its weakest cut. Phrases that
    stand inside one longer phrase in at least four fifths of their occurrences
    are left out. Ties go to the more frequent phrase, then by its bytes.

    Returns lang (``und`` for null), rank, phrase, a, l, r, n (all words of the
    language) and score. Null and empty texts have no words; repeated rows count
    each time; other columns play no part.
    """
    words, *phrases = frequent_phrases(documents, text, least, longest, block_words)
    scored = []
    for length, (table, longer) in enumerate(zip(phrases, [*phrases[1:], None]), 2):
        if longer is not None:
            inside = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("inside"))
            table = table.join(inside.groupBy("id").agg(F.max("inside").alias("inside")), "id", "left")
            table = table.where(F.col("inside").isNull() | (_whole(F.col("inside")) * 100 < _whole(F.col("a")) * 80))
        table = table.select("lang", F.array_join("words", " ").alias("phrase"), "a", _weakest_cut(length).alias("cut"))
        scored.append(table.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    every = scored[0]
    for table in scored[1:]:
        every = every.unionByName(table)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return top.join(words.select("lang", "n").distinct(), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
