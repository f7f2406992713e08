"""Each operator applied to a data folder's tables, with production parameters.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over the whole
``documents`` or ``pages`` table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import (decontaminate, fingerprints, html, language, licenses, packing, repeats,
                          secrets, simhash, toxicity)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of every document and of an edited form of it.

    The edit replaces the second half of a text by the beginning of the next document.
    The likeness to the edited text and to the next document show how far a
    fingerprint tells a partly rewritten text from an unrelated one.
    """
    ordered = fingerprints.with_next_in_order(_documents(spark, data_dir), "doc_id", "text")
    return ordered.mapInArrow(_compare_with_edits, """
        doc_id long, n_chars long, edited_sha256 string, fingerprint string,
        edited_fingerprint string, near_edited double, near_next double""")


def _compare_with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
             pa.float64()]

    def compared(doc_id, text, own, following, theirs) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        changed = fingerprints.order_minhash(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                fingerprints.as_hex(own), fingerprints.as_hex(changed),
                fingerprints.likeness(own, changed), fingerprints.likeness(own, theirs))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    nothing = "", fingerprints.order_minhash("")
    waiting = None
    for batch in batches:
        rows = []
        for doc_id, text, bucket, copy in zip(*batch.columns):
            text, bucket = text.as_py(), bucket.as_py()
            own = fingerprints.order_minhash(text)
            if waiting:
                rows.append(compared(*waiting[1:], *((text, own) if bucket == waiting[0] else nothing)))
            waiting = None if copy.as_py() else (bucket, doc_id.as_py(), text, own)
        yield table(rows)
    if waiting:
        yield table([compared(*waiting[1:], *nothing)])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that stand elsewhere too."""
    return repeats.without_repeats(_documents(spark, data_dir), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return html.with_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"),
        F.length("main_text").cast("bigint").alias("n_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def is_held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """A fixed part of the documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels that aren't held out."""
    documents = _documents(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    model = language.fit_languages(documents.where(~held_out))
    return language.with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language_mixture.language").alias("lang_pred"),
        "language_mixture.score", "language_mixture.languages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labels that aren't held out."""
    documents = _documents(spark, data_dir).select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that the document contains."""
    return decontaminate.find_leaks(_documents(spark, data_dir),
                                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, positions and a digest of the strong kinds."""
    spans = secrets.find_secrets(_documents(spark, data_dir))
    strong = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(kind).alias(f"n_{kind}") for kind in secrets.STRONG]
    return spans.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    found = licenses.find_licenses(_documents(spark, data_dir))
    labels = F.transform("places", lambda p: p["label"])
    more = F.transform("detections", lambda d: d["label"])
    starts = F.transform("places", lambda p: p["start"].cast("bigint"))
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"),
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, more)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0))
        .alias("score"))


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket and batch of every document."""
    packed = packing.pack_batches(_documents(spark, data_dir).select("doc_id", "text"))
    return packed.select("doc_id", "packing.*")
