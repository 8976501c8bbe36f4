"""The named jobs over whole tables, also with nulls and repeated rows."""

import corpus_pipeline
import pytest

from millstream.llm import queries


@pytest.mark.parametrize("job", [
    queries.shard_documents, queries.search_vectors, queries.pack_corpus, queries.score_quality, queries.archive_pages,
    queries.judge_urls, queries.find_benchmark_passages, queries.remove_repeated_passages, queries.group_near_duplicates,
])
def test_job_runs(spark, small_root, job):
    assert job(spark, small_root).count() > 0


def test_held_out_labels_are_met(spark, small_root):
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    scored = queries.score_quality(spark, small_root).where("held_out").join(labels, "doc_id")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count() > 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_root)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, small_root).count() > 0


def test_pipeline_without_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_root).count() == 0
