"""Preparing the feature checkpoint for training: checks, weights, validity, splits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.config import MAX_CATEGORIES, SPLIT_SEED
from fareflow.schema import FEATURE_TABLE_SCHEMA, LABEL
from fareflow.session import new_work_path, shared_dir

SPLIT_NAMES = ("train", "validation", "test")
ROWS_PER_TASK = 100_000


def checkpoint_report(df: DataFrame, expected: T.StructType = FEATURE_TABLE_SCHEMA,
                      label: str = LABEL) -> DataFrame:
    """Expected vs actual type and null count per column of a feature checkpoint.

    ``ok`` is true when both types exist and agree and, for the label, no
    value is null. Null counts come from one aggregation pass.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    names = list(wanted) + [c for c in actual if c not in wanted]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in actual]) if actual else None
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(n, wanted.get(n), actual.get(n)) for n in names],
        "column_name string, expected_type string, actual_type string")
    if nulls is not None:
        stacked = nulls.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls"))
            for c in actual])).alias("r")).select("r.*")
        meta = meta.join(F.broadcast(stacked), on="column_name", how="left")
    else:
        meta = meta.withColumn("nulls", F.lit(None).cast("bigint"))
    ok = (F.col("expected_type").isNotNull() & F.col("actual_type").isNotNull()
          & (F.col("expected_type") == F.col("actual_type"))
          & (F.when(F.col("column_name") == label, F.col("nulls") == 0).otherwise(F.lit(True))))
    return meta.select("column_name", "expected_type", "actual_type", "nulls",
                       F.coalesce(ok, F.lit(False)).alias("ok"))


def require_valid_checkpoint(df: DataFrame, expected: T.StructType = FEATURE_TABLE_SCHEMA,
                             label: str = LABEL) -> None:
    """Fail before training when the checkpoint does not match."""
    bad = checkpoint_report(df, expected, label).filter(~F.col("ok")).collect()
    if bad:
        raise ValueError("feature checkpoint does not match the expected schema: "
                         + ", ".join(f"{r.column_name} ({r.actual_type} vs {r.expected_type},"
                                     f" nulls {r.nulls})" for r in bad))


def class_counts(df: DataFrame, label: str = LABEL) -> dict:
    """Rows per label value (at most a few values reach the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def balanced_weights(df: DataFrame, label: str = LABEL) -> dict[int, float]:
    """total / (2 * class rows) for classes 0 and 1; raises if a class is absent."""
    counts = class_counts(df, label)
    if not counts.get(0) or not counts.get(1):
        raise ValueError(f"both classes are needed for balanced weights; observed counts {counts}")
    total = sum(counts.values())
    return {0: total / (2.0 * counts[0]), 1: total / (2.0 * counts[1])}


def class_weight_table(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per class 0 and 1: n and its balanced weight."""
    counts = class_counts(df, label)
    weights = balanced_weights(df, label)
    return df.sparkSession.createDataFrame(
        [(c, counts[c], weights[c]) for c in (0, 1)], f"{label} int, n bigint, weight double")


def with_class_weight(df: DataFrame, weights: dict[int, float], label: str = LABEL,
                      out: str = "class_weight") -> DataFrame:
    """Attach each row's class weight as a literal-driven expression (no join)."""
    w = F.when(F.col(label) == 1, F.lit(weights[1])).when(F.col(label) == 0, F.lit(weights[0]))
    return df.withColumn(out, w)


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """n and percentage (two decimals, half up) per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # a handful of label values
    return counts.select(label, "n", F.round(F.lit(100.0) * F.col("n") / total, 2).alias("pct"))


def invalid(c: str) -> Column:
    """Null, or NaN for a floating column."""
    x = F.col(c)
    return x.isNull() | F.isnan(x.cast("double"))


def all_valid(features: list[str]) -> Column:
    """Whether none of ``features`` is null or NaN."""
    cond = F.lit(True)
    for c in features:
        cond = cond & ~invalid(c)
    return cond


def valid_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows with no null or NaN among ``features`` (what assembly keeps)."""
    return df.filter(all_valid(features))


def null_report(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: invalid rows, total rows and rows left after skipping invalid ones."""
    any_bad = F.lit(False)
    for c in features:
        any_bad = any_bad | invalid(c)
    wide = df.agg(F.count(F.lit(1)).alias("__total"), F.count_if(~any_bad).alias("__kept"),
                  *[F.count_if(invalid(c)).alias(f"__bad{i}") for i, c in enumerate(features)])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"__bad{i}").alias("invalid_rows"))
                     for i, c in enumerate(features)])
    return wide.select(F.explode(rows).alias("r"), "__total", "__kept").select(
        "r.feature", "r.invalid_rows", F.col("__total").alias("rows_total"),
        F.col("__kept").alias("rows_kept"))


def distinct_value_counts(df: DataFrame, features: list[str],
                          max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Exact distinct values per feature (as double) and whether it is categorical.

    Features are stacked into (feature, value) pairs and reduced to distinct
    pairs with partial aggregation before any shuffle, then counted per feature.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in features])).alias("p")).select("p.*")
    distinct = pairs.distinct()
    counts = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return (names.join(counts, "feature", "left")
            .select("feature", F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                    .alias("distinct_values"))
            .withColumn("is_categorical", F.col("distinct_values") <= max_categories))


def assemble(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    """Feature vector in the given order; rows with a null or NaN feature are skipped."""
    return VectorAssembler(inputCols=features, outputCol=output,
                           handleInvalid="skip").transform(df)


FILE_PLACE = ("_metadata.file_name", "_metadata.row_index")


def row_draw(seed: int, place: Sequence[str] = FILE_PLACE) -> Column:
    """A number from 0 up to 1 that a row's file and place in it fix.

    By default these are those of a table read straight from parquet files; ``place`` names
    columns that hold them instead. A rerun draws the same numbers however the scan is
    partitioned, and repeated rows draw their own.
    """
    return F.pmod(F.xxhash64(*place, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)


def with_split(df: DataFrame, seed: int = SPLIT_SEED, place: Sequence[str] = FILE_PLACE) -> DataFrame:
    """Add ``split``: train for about 70 % of the rows, validation and test for 15 % each."""
    draw = row_draw(seed, place)
    return df.withColumn("split", F.when(draw < 0.70, "train").when(draw < 0.85, "validation")
                         .otherwise("test"))


def per_split(summary: DataFrame, counts: Sequence[str] = ("rows", "surge_rows"),
              names: Sequence[str] = SPLIT_NAMES) -> DataFrame:
    """One row for each split, also for those without rows: their ``counts`` are 0."""
    splits = summary.sparkSession.createDataFrame([(n,) for n in names], "split string")
    joined = splits.join(summary, "split", "left")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared one and read it back.

    Jobs that need the same rows several times read these files, not the plan behind them.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int) -> DataFrame:
    """Deal the ``rows`` rows of ``df`` out evenly, about ``ROWS_PER_TASK`` to a task at most.

    Tables arrive in as few tasks as they have large files. A model that keeps wide rows
    would hold all of such a file in one task. Small tables get few tasks, which start sooner.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(cores, rows // 20_000), math.ceil(rows / ROWS_PER_TASK)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and read it back.

    Training makes many passes over a split; a checkpoint cuts the lineage so
    a lost executor costs a re-read of the files, not a recomputation of the
    split from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
