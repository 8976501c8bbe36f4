"""From raw documents to training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm import decontamination, line_dedup, near_dedup, packing, quality, queries
from millstream.llm.storage import stored
from millstream.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, queries.quality_model(docs, sf_dir))


# Of a document with fewer of its characters left, the rest are scraps between passages that stand elsewhere.
LEAST_LEFT = 0.5


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that occur before; documents that consist mostly of such passages go.

    Among these are near copies, of which only scraps around the changed words
    are left, too few to be recognised by the next stage.
    """
    cleaned = line_dedup.remove_repeated_lines(docs.withColumn("chars_before", F.length("text")))
    kept = cleaned.where((F.length("text") > 0) & (F.length("text") >= LEAST_LEFT * F.col("chars_before")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return near_dedup.keep_first(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of test items."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packing.pack_documents(docs, queries.ranks_file())


STAGES = [
    ("quality", keep_quality),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
