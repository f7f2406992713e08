"""Model quality reports over scored trips (one row per trip, model and split)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators import evaluate as ev
from fareflow.plans import tables

GROUP = ["model", "split"]


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model and split."""
    return ev.auc(tables.scored(spark, data_dir), GROUP)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted f1, precision, recall per model and split."""
    return ev.classification_metrics(tables.scored(spark, data_dir), GROUP)


def train_validation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training AUC minus validation AUC per model."""
    a = ev.auc(tables.scored(spark, data_dir), GROUP)
    return (a.groupBy("model")
            .agg(F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("train_auc"),
                 F.max(F.when(F.col("split") == "validation", F.col("auc")))
                 .alias("validation_auc"))
            .withColumn("gap", F.col("train_auc") - F.col("validation_auc")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN, TP counts per model and split."""
    return ev.confusion_cells(tables.scored(spark, data_dir), GROUP)


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive and false-negative rates, precision and recall per model and split."""
    return ev.error_rates(tables.scored(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows per model and split."""
    return ev.classification_report(tables.scored(spark, data_dir), GROUP)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score threshold with the best surge-class F1 per model and split."""
    return ev.best_f1_threshold(tables.scored(spark, data_dir), GROUP)


def held_out_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final test-split quality per model; only the test rows are read.

    The test split is meant to be looked at once, after tuning is over. Calling this
    report by name is that request.
    """
    return final_quality(tables.scored(spark, data_dir), tuning_is_over=True)


def final_quality(scored: DataFrame, tuning_is_over: bool = False) -> DataFrame:
    """Test-split quality per model; refused unless ``tuning_is_over`` is set."""
    if not tuning_is_over:
        raise ValueError("held-out test evaluation runs only when explicitly requested")
    test = scored.filter(F.col("split") == "test")
    a = ev.auc(test, ["model"]).select("model", "auc")
    m = ev.classification_metrics(test, ["model"])
    return m.join(a, on="model", how="left").select(
        "model", "rows", "auc", "accuracy", "f1", "weighted_precision", "weighted_recall")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test AUC, test accuracy, f1 and error rates, ranked by test AUC."""
    scored = tables.scored(spark, data_dir)
    a = ev.auc(scored, GROUP)
    aucs = a.groupBy("model").agg(
        F.max(F.when(F.col("split") == "validation", F.col("auc"))).alias("validation_auc"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"))
    test = scored.filter(F.col("split") == "test")
    m = ev.classification_metrics(test, ["model"]).select(
        "model", F.col("accuracy").alias("test_accuracy"), F.col("f1").alias("test_f1"))
    e = ev.error_rates(test, ["model"]).select(
        "model", F.col("fp_rate").alias("test_fp_rate"), F.col("fn_rate").alias("test_fn_rate"))
    models = scored.select("model").distinct()
    out = (models.join(aucs, "model", "left").join(m, "model", "left")
           .join(e, "model", "left"))
    # One row per model: the ranking window sees only as many rows as models.
    rank = F.row_number().over(Window.orderBy(F.col("test_auc").desc_nulls_last(),
                                              F.col("model").asc()))
    return out.select("model", "validation_auc", "test_auc", "test_accuracy", "test_f1",
                      "test_fp_rate", "test_fn_rate", rank.cast("int").alias("rank"))
