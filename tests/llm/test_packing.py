import os
from collections import defaultdict

import numpy as np
import pytest

from millstream.llm import packing
from tests.llm.rows import ODD, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def packed(df, **options):
    return [r.asDict() for r in packing.pack_documents(df, RANKS, **options).collect()]


def check_sequences(pieces, size):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
    for held in sequences.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == list(np.cumsum([0] + [p["length"] for p in held])[:-1])
        assert sum(p["length"] for p in held) <= size
    return sequences


def test_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = {i: prose(i, i % 40) for i in range(150)} | {1000: "don't  stop\n\n  12345 <|endoftext|> été 漢字🙂 " * 500, 1001: None, 1002: ""}
    texts |= {1003: "a" + " " * 1_000_000 + "b", 1004: "x\n" * 30_000, 1005: "\n\t " * 20_000 + "<|endoftext|>"}
    pieces = packed(documents(spark, texts).repartition(5), size=256, windows=8)
    sequences = check_sequences(pieces, 256)
    parts = defaultdict(dict)
    for p in pieces:
        parts[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], dtype="<u4").tolist()
    for doc_id, text in texts.items():
        whole = [i for _, ids in sorted(parts[doc_id].items()) for i in ids]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    tokens = sum(p["length"] for p in pieces)
    assert tokens / (256 * len(sequences)) > 0.93


def test_leftovers_of_many_partitions_are_merged(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_PARTITIONS", 3)
    pieces = packed(documents(spark, {i: prose(i, 2) for i in range(60)}).repartition(20), size=256)
    sequences = check_sequences(pieces, 256)
    assert sum(p["length"] for p in pieces if p["start"] == 0) + sum(p["length"] for p in pieces if p["start"]) == sum(
        {p["doc_id"]: p["doc_tokens"] for p in pieces}.values()
    )
    assert len(sequences) == -(-sum(p["length"] for p in pieces) // 256)


def test_odd_and_no_documents(spark):
    pieces = packed(documents(spark, ODD))
    assert sum(p["start"] == 0 for p in pieces) == len(ODD)
    assert packed(documents(spark, [])) == []


@pytest.mark.parametrize("need, left", [(30, [100, 70, 30]), (100, [70, 60]), (110, [100, 70, 20]), (60, [100, 70])])
def test_best_fit(need, left):
    packer = packing.Packer(0, 130, 3)
    piece = lambda n: [(1, 0, np.zeros(n, dtype="<u4"), n)]
    packer.open = [(100, piece(30)), (70, piece(60)), (60, piece(70))]
    packer.add(piece(need))
    assert [room for room, _ in packer.open] == left
