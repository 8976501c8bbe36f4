"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets, and their connected components."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.components import connected_components
from millstream.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

MINIMA = 128
# Bands are as long as they can be while at most this share of pairs at the similarity share none.
MISSED = 1e-7
# Pairs whose share of equal minima lies more standard deviations below the similarity are not compared in full.
SIGNATURE_MARGIN = 6
# Members that all others of a bucket are compared with first.
PIVOTS = 4
# Texts of each side that one task compares after that, and the shingles that they may hold.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 1 << 21

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**64, MINIMA, dtype=np.uint64) | np.uint64(1)
_TERMS = _random.integers(0, 2**64, MINIMA, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_minima(percent: int) -> int:
    """How many minima make a band: 4 at 80 per cent, fewer below."""
    similar = percent / 100
    lengths = [n for n in range(1, MINIMA + 1) if (1 - similar**n) ** (MINIMA // n) <= MISSED]
    if not lengths:
        raise ValueError(f"{MINIMA} minima don't find pairs of {percent} per cent similarity")
    return max(lengths)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run.

    Words are separated by ASCII white space, and ASCII letters count in lower case.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or b"").lower().split()], dtype=np.uint64)
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    runs = np.full(len(hashes) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        runs = runs * _MIX + hashes[i : len(hashes) - length + 1 + i]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    least = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(shingles), 2048):
        values = (shingles[i : i + 2048, None] * _FACTORS + _TERMS) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=0).astype(np.uint32))
    return least


def _describe(words: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("minima", pa.binary())]
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, signatures = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(minima(shingles).tobytes() if len(shingles) else None)
            columns = [pa.array(c, f.type) for c, f in zip((sizes, names, signatures), [*schema][1:])]
            yield pa.record_batch([batch["doc_id"], *columns], schema=schema)

    return describe


def _confirm(words: int, percent: int):
    similar = percent / 100
    enough = similar * MINIMA - SIGNATURE_MARGIN * (similar * (1 - similar) * MINIMA) ** 0.5

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_set = None, None
        for batch in batches:
            linked = []
            for a, x, y, text_a, text_b in zip(*(batch[c] for c in ("a", "minima_a", "minima_b", "text_a", "text_b"))):
                alike = np.frombuffer(x.as_py(), dtype=np.uint32) == np.frombuffer(y.as_py(), dtype=np.uint32)
                if alike.sum() < enough:
                    linked.append(False)
                    continue
                if last != (text_a := text_a.as_py()):
                    last, first_set = text_a, shingle_set(text_a, words)
                other = shingle_set(text_b.as_py(), words)
                both = len(np.intersect1d(first_set, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(first_set) + len(other) - both))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _compare_blocks(words: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(cell: pa.Table) -> pa.Table:
        """Links between the asked texts and the others, one for each pair of a text and a component."""
        held, asked = cell.filter(pc.invert(cell["asked"])), cell.filter(cell["asked"])
        if not len(held) or not len(asked):
            return schema.empty_table()
        sets = [shingle_set(t.as_py(), words) for t in held["text"]]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        nodes, components = held["node"].to_numpy(), held["component"].to_numpy()
        found = []
        for node, component, text in zip(asked["node"].to_pylist(), asked["component"].to_pylist(), asked["text"]):
            own = shingle_set(text.as_py(), words)
            starts, ends = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
            both = np.bincount(np.concatenate([owners[i:j] for i, j in zip(starts, ends)]), minlength=len(sets))
            linked = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (components != component))
            found += [(node, int(nodes[linked[i]])) for i in np.unique(components[linked], return_index=True)[1]]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), ()))], schema=schema)

    return compare


def _split(members: DataFrame) -> DataFrame:
    """``members`` of the buckets that hold more than one component."""
    split = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(split.where("low < high").select("bucket"), "bucket")


def _in_cells(members: DataFrame) -> DataFrame:
    """Cells (bucket, i, j) in which each member outside its bucket's main component meets every member once."""
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size")).groupBy("bucket")
    sizes = sizes.agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    blocks = lambda n, size: F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(size / BLOCK_SHINGLES)).cast("int")
    placed = members.drop("size").join(sizes, "bucket").select(
        "bucket", "node", "component", "main",
        blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("rows"),
        blocks(F.col("n"), F.col("size")).alias("columns"),
    )
    own = lambda n: F.pmod(F.hash("node"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = lambda i, j, asked: ["bucket", i.alias("i"), j.alias("j"), "node", "component", F.lit(asked).alias("asked")]
    held = placed.select(*cell(each("rows"), own(F.col("columns")), False))
    asked = placed.where("component != main.component").select(*cell(own(F.col("rows")), each("columns"), True))
    return held.unionByName(asked)


def _components(documents: DataFrame, sets: DataFrame, given: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of the documents that stand for ``sets``, over ``given`` links and those between all that share a band.

    The members of a bucket are first compared with a few of them, the pivots,
    which brings most of a large group of near copies into one component. Where
    the rest of a bucket still lies in several components, the members outside
    the largest are compared with all others, in blocks.
    """
    long = 4 * band_minima(percent)
    keys = [F.xxhash64(F.lit(i), F.substring("minima", long * i + 1, long)) for i in range(4 * MINIMA // long)]
    buckets = sets.select("node", "size", F.explode(F.array(*keys)).alias("bucket")).withColumn("component", F.col("node"))
    members = stored(_split(buckets), "near-dedup")
    compared = sets.drop("size").join(members.select("node").distinct(), "node")
    texts = stored(compared.join(documents.withColumnRenamed("doc_id", "node"), "node"), "near-dedup")

    part = F.pmod(F.xxhash64("node"), F.lit(PIVOTS))
    pivots = members.groupBy("bucket", part.alias("part")).agg(F.min("node").alias("pivot")).select("bucket", "pivot")
    pairs = members.join(pivots, "bucket").where("node != pivot")
    pairs = pairs.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    side = lambda end: texts.select(
        F.col("node").alias(end), F.col("text").alias(f"text_{end}"), F.col("minima").alias(f"minima_{end}")
    )
    links = pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_confirm(words, percent), "a long, b long")
    links = stored(links.unionByName(given), "near-dedup")
    components = connected_components(links)

    rest = members.drop("component").join(pivots.withColumnRenamed("pivot", "node"), ["bucket", "node"], "left_anti")
    rest = rest.join(components, "node", "left").select("bucket", "node", "size", F.coalesce("component", "node").alias("component"))
    cells = _in_cells(stored(_split(rest), "near-dedup")).join(texts.select("node", "text"), "node")
    more = cells.groupBy("bucket", "i", "j").applyInArrow(_compare_blocks(words, percent), "a long, b long")
    more = stored(more, "near-dedup")
    return components if more.isEmpty() else connected_components(links.unionByName(more))


def _same_ids(described: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the documents that stand for the different texts of one doc_id."""
    texts = described.where("set_id is not null and doc_id is not null").select("doc_id", "set_id")
    several = texts.groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    of_one = texts.join(several.select("doc_id", F.col("low").alias("first")), "doc_id")
    node = lambda end, key: sets.select(F.col("node").alias(end), F.col("set_id").alias(key))
    return of_one.join(node("a", "first"), "first").join(node("b", "set_id"), "set_id").where("a != b").select("a", "b").distinct()


def near_duplicates(
    documents: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    Documents are linked if their sets of distinct word shingles share at least
    ``percent`` per cent of their union; candidates come from MinHash bands and
    are confirmed on the full sets. A component is named by the smallest doc_id
    in it. Texts without words are linked with nothing. Rows that share a doc_id
    are one document with the links of all its texts; those without one are
    linked with nothing and have no component. Other columns are left out.

    Documents with equal sets are first reduced to one, so copies cost no
    comparisons.
    """
    documents = documents.select("doc_id", F.col(f"`{text}`").cast("binary").alias("text"))
    described = documents.mapInArrow(_describe(words), "doc_id long, n_shingles long, set_id binary, minima binary")
    described = stored(described, "near-dedup")
    sets = described.where("set_id is not null and doc_id is not null").groupBy("set_id")
    first = [F.any_value(name).alias(alias) for name, alias in (("minima", "minima"), ("n_shingles", "size"))]
    sets = stored(sets.agg(F.min("doc_id").alias("node"), *first), "near-dedup")
    components = _components(documents, sets.drop("set_id"), _same_ids(described, sets), words, percent)
    named = sets.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("node"))
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id")).alias("component_id")
    )


def keep_first(
    documents: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``documents`` without those that are near duplicates of one with a smaller doc_id in their component."""
    others = near_duplicates(documents, text, words, percent).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns])
