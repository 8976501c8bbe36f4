"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups that number a shard's records side by side; a shard of a billion records has groups of 250,000.
NUMBERING_GROUPS = 4096


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard, of those in ``weights``, that wins ``key``.

    Each shard draws an exponential variate with its weight as rate, seeded by
    the key and the shard's number alone; the smallest draw wins. A shard thus
    wins records in proportion to its weight, and adding one moves only the
    records that it wins. A null key is a key like any other.
    """
    draws = []
    for shard, weight in weights.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / 2.0**53
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(shard).cast("int").alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Mapping[int, float], into: str = "shard") -> DataFrame:
    """``records`` with their shard in column ``into``, which replaces a column of that name. Needs no shuffle."""
    return records.withColumn(into, rendezvous_shard(F.col(f"`{key}`"), weights))


def number_slots(records: DataFrame, key: str, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Number each shard's records from 0 without gaps, in column ``into``, which replaces one of that name.

    Records are numbered within hash groups of a shard, and each group starts
    after the groups before it, so that no task holds a whole shard. Repeated
    rows get slots of their own. Pass narrow rows: they are shuffled once.
    """
    columns = [f"`{c}`" for c in records.columns if c.lower() != into.lower()]
    group = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(NUMBERING_GROUPS))
    rows = records.select(F.col(f"`{shard}`").alias("_shard"), group.alias("_group"), F.struct(*columns).alias("_record"))
    before = Window.partitionBy("_shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("_shard", "_group").count()
        .select("_shard", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    order = Window.partitionBy("_shard", "_group").orderBy(F.col(f"_record.`{key}`"), F.hash("_record"))
    return (
        rows.withColumn("_place", F.row_number().over(order))
        .join(starts, ["_shard", "_group"])
        .select("_record.*", (F.col("_start") + F.col("_place") - 1).alias(into))
    )
