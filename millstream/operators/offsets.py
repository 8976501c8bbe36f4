"""Broker offset bookkeeping: ranges, resume points, restart plans, gaps and reconciliation.

Offsets are longs and are compared as numbers.  The per-partition tables here
have one row per topic partition, a size fixed by the broker configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "kafka_partition"]


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Half-open ``[from_offset, until_offset)`` and message count per topic partition of a batch."""
    return messages.groupBy(F.col("topic"), F.col("partition").alias("kafka_partition")).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("message_count"),
    )


def resume_offsets(archive: DataFrame) -> DataFrame:
    """Per archived topic partition, the offset after its greatest archived offset."""
    return archive.groupBy(*PARTITION).agg((F.max("kafka_offset") + 1).alias("until_offset"))


def restart_plan(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Where each retained partition resumes, what is skipped and pending, and whether data was lost."""
    retained = messages.groupBy(F.col("topic"), F.col("partition").alias("kafka_partition")).agg(
        F.min("offset").alias("earliest_offset")
    )
    resume = resume_offsets(archive)
    plan = retained.join(resume, PARTITION, "left").select(
        *PARTITION,
        "earliest_offset",
        F.greatest(F.coalesce("until_offset", "earliest_offset"), "earliest_offset").alias("start_offset"),
        F.coalesce(F.col("until_offset") < F.col("earliest_offset"), F.lit(False)).alias("data_loss"),
    )
    counted = (
        messages.select(F.col("topic"), F.col("partition").alias("kafka_partition"), "offset")
        .join(F.broadcast(plan.select(*PARTITION, "start_offset")), PARTITION)
        .groupBy(*PARTITION)
        .agg(
            F.count(F.when(F.col("offset") < F.col("start_offset"), 1)).alias("skipped_messages"),
            F.count(F.when(F.col("offset") >= F.col("start_offset"), 1)).alias("pending_messages"),
        )
    )
    return plan.join(counted, PARTITION).select(
        *PARTITION, "earliest_offset", "start_offset", "skipped_messages", "pending_messages", "data_loss"
    )


def start_offsets(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """``topic, kafka_partition, start_offset`` for a restart, from the archive's resume offsets."""
    return restart_plan(messages, archive).select(*PARTITION, "start_offset")


def offset_gaps(archive: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets missing between each partition's least and greatest archived offset.

    Offsets are cut into blocks of ``block`` offsets.  Gaps inside a block are
    found by ordering that block's distinct offsets (bounded work per task);
    gaps that cross blocks link each block's last offset with the first offset
    of the next non-empty block, a series with one row per block.
    """
    offs = archive.select(*PARTITION, "kafka_offset").distinct().withColumn(
        "_block", F.floor(F.col("kafka_offset") / F.lit(block))
    )
    inner_w = Window.partitionBy(*PARTITION, "_block").orderBy("kafka_offset")
    inner = offs.select(*PARTITION, F.col("kafka_offset").alias("gap_start_prev"), F.lead("kafka_offset").over(inner_w).alias("gap_end"))
    blocks = offs.groupBy(*PARTITION, "_block").agg(F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi"))
    block_w = Window.partitionBy(*PARTITION).orderBy("_block")
    across = blocks.select(*PARTITION, F.col("_hi").alias("gap_start_prev"), F.lead("_lo").over(block_w).alias("gap_end"))
    pairs = inner.unionByName(across).where(F.col("gap_end").isNotNull())
    gaps = pairs.where(F.col("gap_end") > F.col("gap_start_prev") + 1)
    return gaps.select(
        *PARTITION,
        (F.col("gap_start_prev") + 1).alias("gap_start"),
        "gap_end",
        (F.col("gap_end") - F.col("gap_start_prev") - 1).alias("missing_count"),
    )


def reconcile_with_archive(decoded: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare retained messages below each partition's resume offset with the archive rows at that offset.

    ``decoded`` is ``decode_readings`` of the log.  Status is ``match``,
    ``mismatch``, ``rejected`` or ``missing``; ``archived_rows`` counts the
    archive rows at the offset, repeats included.
    """
    resume = resume_offsets(archive)
    below = decoded.join(F.broadcast(resume), PARTITION).where(F.col("kafka_offset") < F.col("until_offset"))
    cols = ["event_id", "equipment_id", "sensor_type", "event_time", "value"]
    arch = archive.groupBy(*PARTITION, "kafka_offset", *cols).agg(F.count(F.lit(1)).alias("_n"))
    a = arch.select(*[F.col(c).alias(f"_a_{c}") for c in PARTITION + ["kafka_offset"] + cols], "_n")
    on = [below[c] == a[f"_a_{c}"] for c in PARTITION + ["kafka_offset"]]
    joined = below.join(a, on, "left")
    same = F.lit(True)
    for c in cols:
        same = same & joined[c].eqNullSafe(joined[f"_a_{c}"])
    per_msg = joined.groupBy(*PARTITION, "kafka_offset").agg(
        F.first("reject_reason", ignorenulls=True).alias("reject_reason"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("archived_rows"),
        F.max(F.when(F.col("_n").isNotNull() & same, 1).otherwise(0)).alias("_equal"),
    )
    acc = F.col("reject_reason").isNull()
    status = (
        F.when(acc & (F.col("_equal") == 1), "match")
        .when(acc & (F.col("archived_rows") > 0), "mismatch")
        .when(~acc & (F.col("archived_rows") > 0), "mismatch")
        .when(~acc, "rejected")
        .otherwise("missing")
    )
    return per_msg.select(*PARTITION, "kafka_offset", status.alias("status"), "archived_rows")
