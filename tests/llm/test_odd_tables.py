"""Every corpus job on empty tables and on rows with nulls, repeats and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareflow.llm import queries

DOCUMENT_JOBS = [queries.document_fingerprints, queries.document_secrets, queries.document_licenses,
                 queries.length_buckets, queries.repeated_passages, queries.near_duplicates,
                 queries.document_languages, queries.document_toxicity]
OTHER_JOBS = [queries.benchmark_leaks, queries.page_texts, corpus_pipeline.run]
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def clashing_dir(spark, odd_dir, tmp_path_factory):
    """The odd tables with columns named like those that the jobs use inside."""
    path = str(tmp_path_factory.mktemp("clashing"))
    names = ["row", "key", "kind", "start", "count", "print", "bucket", "spans", "words", "item"]
    for name in TABLES:
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        table.withColumns({n: F.lit(n) for n in names}).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", DOCUMENT_JOBS + OTHER_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_every_odd_row_has_a_result(spark, clashing_dir, job):
    documents = spark.read.parquet(f"{clashing_dir}/documents.parquet")
    got = [r.doc_id for r in job(spark, clashing_dir).select("doc_id").collect()]
    want = [r.doc_id for r in documents.select("doc_id").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("job", OTHER_JOBS, ids=lambda job: job.__name__)
def test_other_jobs_take_odd_rows(spark, clashing_dir, job):
    assert job(spark, clashing_dir).collect()
