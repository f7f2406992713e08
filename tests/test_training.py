"""Laws of the training, encoding and PCA jobs on the small checkpoint."""

import pytest
from pyspark.sql import functions as F

from fareflow.operators import dataset as ds
from fareflow.operators.encode import fit_index, index_report
from fareflow.plans import evaluation, feature_job, tables, training
from fareflow.schema import MANUAL_16


def test_class_weights_balance_the_total(spark, small_dir):
    rows = training.class_weights(spark, small_dir).collect()
    total = tables.features_table(spark, small_dir).count()
    assert sum(r.weight * r.n for r in rows) == pytest.approx(total)
    assert {r.is_surge for r in rows} == {0, 1}


def test_missing_class_is_an_error(spark):
    df = spark.createDataFrame([(0,), (0,)], "is_surge int")
    with pytest.raises(ValueError, match="observed counts"):
        ds.balanced_weights(df)


def test_split_partitions_the_kept_rows(spark, small_dir):
    out = {r.split: r for r in training.train_validation_test_split(spark, small_dir).collect()}
    kept = ds.valid_rows(tables.features_table(spark, small_dir), MANUAL_16)
    n = kept.count()
    assert sum(r.rows for r in out.values()) == n
    assert sum(r.surge_rows for r in out.values()) == kept.filter("is_surge = 1").count()
    for name, p in (("train", 0.70), ("validation", 0.15), ("test", 0.15)):
        assert abs(out[name].rows / n - p) <= 0.005 + 3 * (p * (1 - p) / n) ** 0.5
    again = {r.split: r.rows for r in
             training.train_validation_test_split(spark, small_dir).collect()}
    assert again == {k: v.rows for k, v in out.items()}


def test_tree_job_reports_bounded_metrics(spark, small_dir):
    rows = {r.split: r for r in training.train_decision_tree(spark, small_dir).collect()}
    assert set(rows) == {"train", "validation"}
    for r in rows.values():
        for v in (r.auc, r.accuracy, r.f1, r.weighted_precision, r.weighted_recall):
            assert 0.0 <= v <= 1.0
        assert r.weighted_recall == pytest.approx(r.accuracy)


def test_importances_rank_all_features(spark, small_dir):
    rows = training.feature_importances(spark, small_dir).collect()
    assert len(rows) == 16
    assert sorted(r.rank for r in rows) == list(range(1, 17))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)


def test_scores_are_probabilities(spark, small_dir):
    out = training.score_trips(spark, small_dir)
    kept = ds.valid_rows(tables.features_table(spark, small_dir), MANUAL_16).count()
    assert out.count() == kept
    bad = out.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                     | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_null_report_counts(spark, small_dir):
    rows = training.feature_null_report(spark, small_dir).collect()
    df = tables.features_table(spark, small_dir)
    assert len(rows) == 16
    assert {r.rows_kept for r in rows} == {ds.valid_rows(df, MANUAL_16).count()}
    zs = [r for r in rows if r.feature == "demand_zscore"][0]
    assert zs.invalid_rows == df.filter(F.col("demand_zscore").isNull()
                                        | F.isnan("demand_zscore")).count()


def test_checkpoint_validation_flags_drift(spark, small_dir):
    df = tables.features_table(spark, small_dir)
    assert all(r.ok for r in ds.checkpoint_report(df).collect())
    drifted = df.withColumn("month", F.col("month").cast("bigint")).drop("tips") \
        .withColumn("extra", F.lit(1))
    bad = {r.column_name: r for r in ds.checkpoint_report(drifted).collect() if not r.ok}
    assert set(bad) == {"month", "tips", "extra"}
    assert bad["tips"].actual_type is None and bad["extra"].expected_type is None
    with pytest.raises(ValueError, match="month"):
        ds.require_valid_checkpoint(drifted)


def test_index_ties_go_to_label_text(spark):
    df = spark.createDataFrame([("B",), ("A",), ("C",), ("C",), (None,)], "b string")
    model = fit_index(df, "b", "i", handle_invalid="keep")
    got = {r.b: r.i for r in index_report(df, model, "b", "i", keep_nulls=True).collect()}
    assert got == {"C": 0.0, "A": 1.0, "B": 2.0, None: 3.0}


def test_jobs_hand_over_features_and_model(spark, small_dir, tmp_path, monkeypatch):
    features = feature_job.build_feature_table(spark, small_dir, f"{tmp_path}/surge_features.parquet")
    model = f"{tmp_path}/tree"
    quality = training.train_decision_tree(spark, str(tmp_path), model).collect()
    assert {r.split for r in quality} == {"train", "validation"}

    def fit_again(*args, **kwargs):
        raise AssertionError("the saved model is not used")

    monkeypatch.setattr(training.ml, "fit_tree", fit_again)
    scored = training.score_trips(spark, str(tmp_path), model)
    assert scored.count() == ds.valid_rows(features, MANUAL_16).count()
    ranked = training.feature_importances(spark, str(tmp_path), model).collect()
    assert sorted(ranked) == sorted(spark.read.parquet(f"{model}-importances").collect())


def test_held_out_rows_need_a_request(spark, small_dir):
    with pytest.raises(ValueError, match="explicitly requested"):
        evaluation.final_quality(tables.scored(spark, small_dir))
