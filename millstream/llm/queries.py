"""Named jobs over a folder of corpus tables. Each takes the session and the folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm import (
    chat, collocations, decontamination, filter_audit, line_dedup, line_rules, near_dedup, packing, quality, sharding, url_rules,
    vector_search, warc,
)
from millstream.llm.storage import stored
from millstream.sources.tables import read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents over 16 equal shards by their id, with their places in the shard and their shards out of 17."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(documents, "doc_id", dict.fromkeys(range(16), 1.0))
    placed = sharding.assign_shards(placed, "doc_id", dict.fromkeys(range(17), 1.0), into="grown_shard")
    return sharding.number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_corpus(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of 1,024 tokens, with checksums of the pieces' token ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), ranks_file(tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_model(documents: DataFrame, root: str) -> quality.Discriminant:
    """Learned from the quality labels that are not held out."""
    labels = read_table(documents.sparkSession, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.learn_quality(documents, labels.where(~held_out(F.col("doc_id"))))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = documents.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(F.col("text"), quality_model(documents, root)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of ten words of test items, and which items these are."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, read_table(spark, root, "benchmark")).select("doc_id", "passages.*")
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and the trained text, read back from the formatted ``conversations``."""
    formatted = chat.format_conversations(conversations)
    read = formatted.select(
        "conv_id", chat.training_text(F.col("segments")).alias("formatted"), chat.loss_text(F.col("segments")).alias("trained")
    ).select("*", chat.read_turns(F.col("formatted")).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that occur before it in the corpus, and its lengths before and after."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    cleaned = line_dedup.remove_repeated_lines(documents, least_words=0)
    return cleaned.select("doc_id", "text", "chars_before", F.length("text").alias("chars_after"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates by pairs of words, and whether it is the one to keep."""
    groups = near_dedup.near_duplicates(read_table(spark, root, "documents"), words=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    vectors = vectors.select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, give each record its own gzip member, and read them back by index."""
    pages = warc.with_revisits(read_table(spark, root, "pages"))
    records = warc.read_archives(warc.normalise_archives(warc.write_archives(pages)))
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


# Host, path and verdict of each rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used by its URL's rule or, without one, by those of its other addresses."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_pages(read_table(spark, root, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


# Runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source of documents, in all 120 orders of applying them.

    A fails texts under 200 words, B those with fewer distinct words than half
    of all, C those with over 2 % capitals, D those with any of ``#$%&*|`` and
    E copies. Documents of good quality and toxic ones are counted apart.
    """
    text, words = F.coalesce("text", F.lit("")), F.col("words")
    documents = read_table(spark, root, "documents").select("doc_id", "source", text.alias("text"))
    documents = documents.withColumn("words", F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)))
    capitals = F.length("text") - F.length(F.translate("text", url_rules.CAPITALS, ""))
    filters = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    marked = filter_audit.mark_failures(documents, filters).drop("words")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    cells = filter_audit.count_failures(marked.join(labels, "doc_id", "left"), "source", 1 << len(filters), ("good", "toxic"))
    audit = filter_audit.audit_orders(cells, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
    return audit.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.telling_phrases(read_table(spark, root, "documents"))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word and line counts of every document, and whether it passes the rules on them and on lines common in its source."""
    documents = read_table(spark, root, "documents")
    measured = documents.select("doc_id", F.col("source").alias("host"), line_rules.text_measures(F.col("text")).alias("measures"))
    judged = line_rules.with_common_lines(stored(measured.select("doc_id", "host", "measures.*"), "line-rules"))
    n_words = F.col("n_words")
    failed = (n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~line_rules.is_depleted()).alias("kept"),
    )
