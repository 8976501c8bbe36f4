"""What each filter removes in every order of applying them, by recursion over prefixes of filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.storage import stored

# A cell is a set of filters that a document can fail, as bits. Each level of the recursion puts one
# more filter behind every prefix and tells what becomes of every cell there. The cells are all
# subsets of the filters, so the recursion has the same size for any corpus.
FATES = """
WITH RECURSIVE
  letters AS (SELECT substr('{letters}', int(id) + 1, 1) AS letter, 1 << int(id) AS own FROM range({count})),
  steps(applied_filters, step, applied, bit, mask, kept, removed, redundant) AS (
    SELECT '', 0, 0, 0, int(id), 1, 0, 0 FROM range(1 << {count})
    UNION ALL
    SELECT
      concat(applied_filters, letter),
      step + 1,
      applied | own,
      own,
      mask,
      int(mask & (applied | own) = 0),
      int(mask & applied = 0 AND mask & own != 0),
      int(mask & applied != 0 AND mask & own != 0)
    FROM steps JOIN letters ON applied & own = 0
  )
SELECT * FROM steps WHERE step > 0
"""


def fates(spark: SparkSession, letters: str) -> DataFrame:
    """Whether a document that fails the filters in ``mask`` is kept, removed or redundant at the end of each prefix."""
    return spark.sql(FATES.format(letters=letters, count=len(letters)))


def mark_failures(documents: DataFrame, filters: dict[str, Column], text: str = "text") -> DataFrame:
    """``documents`` with ``mask``, the filters that they fail as bits, and ``digest`` of their text in its place.

    ``filters`` names each filter by one letter and tells when a document fails
    it; null counts as passed. A null text has the digest of an empty one.
    """
    failed = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    others = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in (text.lower(), "mask", "digest")]
    digest = F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"), 256))
    return documents.select(*others, reduce(Column.bitwiseOR, failed, F.lit(0)).alias("mask"), digest.alias("digest"))


def count_failures(marked: DataFrame, part: str, copies: int | None = None, counted: tuple[str, ...] = ()) -> DataFrame:
    """Documents per part and set of failed filters: part, mask, documents and the sums of the columns ``counted``.

    With ``copies``, one more filter with that bit fails every document whose
    digest is that of a smaller doc_id; of rows that share both one passes, and
    rows without an id come last. A null part is the empty one.

    Every row is counted as a copy first. Then the first of each text, found by
    an aggregate that combines before the shuffle, is moved to where it belongs,
    so that a text with a third of all rows is no burden.
    """
    told = ["part", "mask", *[f"of_{c}" for c in counted]]
    rows = marked.select(
        F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"),
        "mask",
        *[F.coalesce(F.col(f"`{c}`").cast("long"), F.lit(0)).alias(f"of_{c}") for c in counted],
        F.struct(F.col("doc_id").isNull().alias("last"), "doc_id").alias("place"),
        "digest",
    )
    if copies is None:
        rows = rows.select(*told, F.lit(1).alias("n"))
    else:
        rows = stored(rows, "filter-audit")
        first = rows.groupBy("digest").agg(F.min(F.struct("place", *told)).alias("first")).select("first.*")
        signed = lambda found, n: found.select(*told, F.lit(n).alias("n"))
        copied = signed(rows, 1).unionByName(signed(first, -1)).withColumn("mask", F.col("mask").bitwiseOR(F.lit(copies)))
        rows = copied.unionByName(signed(first, 1))
    sums = [F.sum(F.col(f"of_{c}") * F.col("n")).alias(c) for c in counted]
    return rows.groupBy("part", "mask").agg(F.sum("n").alias("documents"), *sums)


def audit_orders(cells: DataFrame, letters: str, lost: dict[str, str] | None = None) -> DataFrame:
    """The effect of every filter in every order, for each part of ``cells`` (part, mask, documents, ...).

    Bit i of a mask stands for the filter ``letters[i]``. Returns a row per
    part, filter_order and step (from 1; its filter is that letter): kept
    documents after it, removed ones, redundant ones, which fail the filter but
    went before, unique_fails, which fail no other, and shapley, what the
    filter removes summed over all orders. ``lost`` maps columns of ``cells``
    to names for their sums over the removed documents. Steps that remove
    nothing have zeros; without cells there are no rows.
    """
    lost = lost or {}
    steps = stored(fates(cells.sparkSession, letters), "filter-audit")
    sums = {name: F.col(name) * F.col("documents") for name in ("kept", "removed", "redundant")}
    sums["unique_fails"] = F.when(F.col("mask") == F.col("bit"), F.col("documents")).otherwise(0)
    sums |= {name: F.col("removed") * F.col(column) for column, name in lost.items()}
    prefixes = cells.join(steps, "mask").groupBy("part", "applied_filters").agg(*[F.sum(v).alias(k) for k, v in sums.items()])

    orders = steps.where((F.col("step") == len(letters)) & (F.col("mask") == 0)).select(
        F.col("applied_filters").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    )
    orders = orders.withColumn("applied_filters", F.expr("substr(filter_order, 1, step)"))
    audit = prefixes.join(orders, "applied_filters").withColumn("filter", F.substring("applied_filters", -1, 1))
    shares = audit.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return audit.join(shares, ["part", "filter"]).select("part", "filter_order", "step", *sums, "shapley")
