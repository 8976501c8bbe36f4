"""Packing tokenised documents into training sequences of fixed length with bounded memory."""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.storage import stored

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
# Partitions whose leftover windows are packed again together.
MERGED_PARTITIONS = 64

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, full boolean"
ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
PIECE_SCHEMA = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, PIECE.split(", "))])


# Runs of white space from this length on are left to the slower tokenizer, which takes them of any length.
LONG_SPACE = 20_000


def load_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the byte-level BPE tokenizer whose ranks are in ``ranks_file``.

    The tokenizer itself, a .json file of the same name beside it, encodes texts
    with the strings of its special tokens, which become these tokens, and those
    with very long runs of white space. For all others the ranks give the same
    ids several times faster.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    whole = Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")
    special = [token.content for token in whole.get_added_tokens_decoder().values()]
    spaces = re.compile(r"\s{%d}" % LONG_SPACE)

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or len(text) >= LONG_SPACE and spaces.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode


class Packer:
    """A fixed number of open windows that take pieces best-fit.

    A piece goes to the window that it fills most. When none has room and all
    windows are open, the fullest is closed to make way for a new one.
    """

    def __init__(self, first_id: int, size: int, windows: int):
        self.next_id, self.size, self.windows = first_id, size, windows
        self.open: list[tuple[int, list]] = []
        self.closed: list[tuple] = []

    def close(self, pieces: list, full: bool = True) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.closed.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset, full))
            offset += len(ids)
        self.next_id += 1

    def add(self, pieces: list) -> None:
        """Place ``pieces``, together no longer than a window, in one window."""
        need = sum(len(p[2]) for p in pieces)
        if need == self.size:
            return self.close(pieces)
        fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= need]
        if fits:
            room, i = min(fits)
            held = self.open[i][1] + pieces
            if room == need:
                self.open.pop(i)
                self.close(held)
            else:
                self.open[i] = (room - need, held)
            return
        if len(self.open) == self.windows:
            self.close(self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))[1])
        self.open.append((self.size - need, pieces))

    def leave(self) -> None:
        """Hand over the windows that are still open, marked as not full."""
        for _, pieces in self.open:
            self.close(pieces, full=False)
        self.open = []

    def lay_out(self) -> None:
        """Lay the pieces of all open windows end to end and cut them at the sequence length."""
        held, room = [], self.size
        for _, pieces in self.open:
            for doc_id, start, ids, doc_tokens in pieces:
                while len(ids):
                    part, ids = ids[:room], ids[room:]
                    held.append((doc_id, start, part, doc_tokens))
                    start, room = start + len(part), room - len(part)
                    if not room:
                        self.close(held)
                        held, room = [], self.size
        if held:
            self.close(held)
        self.open = []

    def taken(self) -> pa.RecordBatch:
        rows, self.closed = self.closed, []
        columns = zip(*rows) if rows else [()] * len(PIECE_SCHEMA)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA)


def pack_documents(
    documents: DataFrame, ranks_file: str, text: str = "text", size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS, end_id: int = 0
) -> DataFrame:
    """Pack the tokens of ``documents`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns a row per piece: doc_id, start (tokens of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence. A document is its text's ids, then ``end_id``; a null
    text is empty. Parts of ``size`` tokens are sequences of their own; the rest
    of a document stays in one piece, but in the last few windows of the whole
    corpus. Every row is a document, repeated rows and those without an id too.
    Other columns are left out.

    Each partition keeps ``windows`` open. What they leave is packed again over
    many partitions, level by level, until one group remains, whose windows are
    laid end to end: only the very last sequence can be much shorter.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = load_encoder(ranks_file)
        packer = Packer(TaskContext.get().partitionId() << 40, size, windows)
        for batch in batches:
            for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(content.as_py() or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), size):
                    packer.add([(doc_id, start, ids[start : start + size], len(ids))])
                if len(packer.closed) >= 2000:
                    yield packer.taken()
        packer.leave()
        yield packer.taken()

    def merge(last: bool):
        def pack_again(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
            packer = Packer(rows[0]["sequence_id"] + (1 << 36), size, windows)
            for _, held in itertools.groupby(rows, key=lambda r: r["sequence_id"]):
                packer.add([(r["doc_id"], r["start"], np.frombuffer(r["ids"], dtype="<u4"), r["doc_tokens"]) for r in held])
            if last:
                packer.lay_out()
            else:
                packer.leave()
            return pa.Table.from_batches([packer.taken()])

        return pack_again

    pieces = stored(documents.select("doc_id", F.col(f"`{text}`").alias("text")).mapInArrow(pack, PIECE), "packing")
    packed, partition = pieces.where("full"), F.shiftright("sequence_id", 40)
    rest, span, most = pieces.where("not full"), 1, pieces.where("not full").agg(F.max(partition)).first()[0]
    while most is not None:
        span, last = span * MERGED_PARTITIONS, most < span * MERGED_PARTITIONS
        merged = rest.groupBy(F.floor(partition / span).alias("group")).applyInArrow(merge(last), PIECE)
        merged = stored(merged, "packing")
        packed, rest = packed.unionByName(merged.where("full")), merged.where("not full")
        most = None if last else most
    return packed.drop("full")
