from collections import Counter

from millstream.llm.sharding import assign_shards, number_slots
from tests.llm.rows import ODD, documents


def shards_of(df):
    return {r.doc_id: r.shard for r in df.collect()}


def test_a_new_shard_takes_records_only_into_itself(spark):
    records = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = shards_of(assign_shards(records, "doc_id", dict.fromkeys(range(8), 1.0)))
    after = shards_of(assign_shards(records, "doc_id", dict.fromkeys(range(9), 1.0)))
    moved = {i for i in before if before[i] != after[i]}
    assert {after[i] for i in moved} == {8}
    assert 0.07 < len(moved) / 4000 < 0.16


def test_shards_win_records_by_weight(spark):
    records = spark.range(8000).withColumnRenamed("id", "doc_id")
    sizes = Counter(shards_of(assign_shards(records, "doc_id", {0: 1.0, 1: 3.0})).values())
    assert 0.72 < sizes[1] / 8000 < 0.78


def test_slots_are_gapless_with_repeated_and_null_keys_and_clashing_columns(spark):
    records = documents(spark, ODD * 3)
    placed = number_slots(assign_shards(records, "doc_id", {0: 1.0, 1: 1.0}), "doc_id")
    assert sorted(placed.columns) == sorted(records.columns)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == 3 * len(ODD)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_records(spark):
    assert number_slots(assign_shards(documents(spark, []), "doc_id", {0: 1.0}), "doc_id").count() == 0
