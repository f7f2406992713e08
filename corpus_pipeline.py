"""Turn raw documents into batches for training a language model.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; ``run`` writes every step's result to the shared folder and
reads it back for the next one, so a lost executor never repeats earlier steps.
All steps but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import decontaminate, language, packing, secrets, simhash
from fareflow.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in which no language can be found, and fill in missing language labels.

    Null and empty texts and those without letters go; without labelled texts all do. Repeated
    rows stay, and texts of any length are read whole.
    """
    model = language.fit_languages(docs)
    found = language.with_language(docs, model, column="_language")
    known = found.where(F.col("_language.language") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_language.language")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest key.

    Null and empty texts are near duplicates of each other, and of fully repeated rows one stays.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark.

    Null and empty texts contain none and stay, as do all repeated rows. An empty benchmark
    drops nothing.
    """
    return decontaminate.remove_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask.

    Every row stays, repeated ones too; null texts stay null, with no number of characters.
    """
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document to a length bucket and a training batch.

    Null texts count as empty. Every row has its own place, repeated ones and ties in length too.
    """
    return packing.pack_batches(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("batches", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
