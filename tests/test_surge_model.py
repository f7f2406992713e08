"""Laws of the models built from trips, of later periods and of the outlook without fares."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.operators import dataset as ds
from fareflow.operators.baseline import label_surge
from fareflow.operators.features import add_rates, add_time_features
from fareflow.plans import evaluation, surge_model, tables, training
from fareflow.schema import FULL_23, LABEL, MANUAL_16, PLACE
from tests.rows import frame, trip


@pytest.fixture(scope="module")
def from_trips(spark, small_dir, tmp_path_factory):
    work = f"{tmp_path_factory.mktemp('surge')}/model"
    return work, {r.split: r for r in surge_model.surge_model_from_trips(spark, small_dir, work).collect()}


def test_every_valid_trip_is_in_one_split(spark, small_dir, from_trips):
    work, quality = from_trips
    labelled = tables.labelled(spark, small_dir).where(F.col(LABEL).isNotNull())
    features = spark.read.parquet(f"{work}/features")
    valid = ds.valid_rows(features, MANUAL_16)
    assert list(sorted(quality)) == ["test", "train", "validation"]
    for r in quality.values():
        assert (r.checkpoint_rows, r.valid_rows) == (labelled.count(), valid.count())
    assert sum(r.rows for r in quality.values()) == valid.count()
    assert sum(r.surge_rows for r in quality.values()) == valid.where("is_surge = 1").count()
    assert valid.where(F.col("source_file").contains("legacy_trips")).count() == 0
    assert quality["test"].auc is None and quality["test"].rows > 0 and 0.5 < quality["train"].auc <= 1


def test_scores_belong_to_checkpoint_rows(spark, from_trips):
    work, quality = from_trips
    scores, features = (spark.read.parquet(f"{work}/{n}") for n in ("scores", "features"))
    assert features.select(PLACE).distinct().count() == features.count()
    tied = scores.join(features, PLACE)
    assert tied.count() == scores.count() == quality["train"].rows + quality["validation"].rows
    assert tied.where("label != is_surge or split = 'test'").count() == 0
    again = evaluation.ev.auc(scores, ["split"]).collect()
    assert {r.split: r.auc for r in again} == pytest.approx({s: quality[s].auc for s in ("train", "validation")})
    assert spark.read.parquet(f"{work}/importances").count() == 16


def test_reading_in_other_portions_splits_alike(spark, small_dir, from_trips):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    again = surge_model.surge_model_from_trips(spark, small_dir).select("split", "rows", "surge_rows").collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.split: tuple(r) for r in again} == {
        s: (s, r.rows, r.surge_rows) for s, r in from_trips[1].items()}


def test_periods_end_where_their_share_is_reached(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    for counts, want in (([1] * 10, "vt"), ([100, 1, 1], "t"), ([1, 100], ""), ([70, 15, 15], "vt")):
        rows = [(d,) for d, n in zip(days, counts) for _ in range(n)]
        found = surge_model.period_of_dates(spark.createDataFrame(rows, "request_date date")).collect()
        splits = [r.split for r in sorted(found, key=lambda r: r.request_date)]
        total, before, expected = sum(counts), 0, []
        for n in counts:
            expected.append("train" if 100 * before < 70 * total else
                            "validation" if 100 * before < 85 * total else "test")
            before += n
        assert splits == expected and len(set(splits)) == len(want) + 1


def _period_features(spark, zones, later_trips):
    """Trips of two Mondays in training and of later days; made up for the test."""
    start = dt.datetime(2025, 1, 6, 8)
    rows = [trip(request_datetime=start + dt.timedelta(days=7 * w, minutes=m),
                 pickup_datetime=start + dt.timedelta(days=7 * w, minutes=m + 3), PULocationID=z,
                 base_passenger_fare=10.0 + m % 9) for w in range(2) for z in (10, 132) for m in range(0, 60, 4 + w)]
    cleaned = frame(spark, rows + later_trips).transform(add_time_features).transform(add_rates).withColumns({
        "request_year": F.year("request_datetime"), "request_date": F.to_date("request_datetime")})
    labelled = label_surge(cleaned, surge_model.YEARLY_SURGE)
    last = F.lit(dt.date(2025, 1, 13))
    dates = cleaned.select("request_date").distinct().withColumn(
        "split", F.when(F.col("request_date") <= last, "train").otherwise("test"))
    return surge_model.period_features(cleaned, labelled, dates, zones).drop(LABEL)


def test_later_trips_change_no_training_feature(spark, small_dir):
    later = dt.datetime(2025, 1, 20, 8)
    zones = tables.zones(spark, small_dir)
    few, many = (_period_features(spark, zones, [
        trip(request_datetime=later + dt.timedelta(minutes=m), pickup_datetime=later + dt.timedelta(minutes=m),
             PULocationID=10, hvfhs_license_num=name) for m in range(n)])
        for n, name in ((1, "HV0003"), (50, "HV0009")))
    assert sorted(map(str, few.where("split = 'train'").collect())) == sorted(
        map(str, many.where("split = 'train'").collect()))
    unseen = many.where("split = 'test'")
    assert unseen.count() == 50 and unseen.where("license_index != 1 or demand_zscore is null").count() == 0


def test_later_periods_are_rated_apart(spark, small_dir):
    rows = {r.split: r for r in surge_model.future_period_validation(spark, small_dir).collect()}
    order = [rows[s] for s in ("train", "validation", "test")]
    assert all(a.last_date < b.first_date for a, b in zip(order, order[1:]) if a.last_date and b.first_date)
    labelled = tables.labelled(spark, small_dir).where(F.col(LABEL).isNotNull()).count()
    assert sum(r.trips for r in order) == labelled
    assert all(r.rows <= r.trips and r.surge_rows <= r.rows for r in order)


def test_zone_encodings_share_the_rows(spark, small_dir):
    found = {r.encoding: r for r in training.zone_encoding_comparison(spark, small_dir).collect()}
    tree = {r.split: r for r in training.train_decision_tree(spark, small_dir).collect()}
    assert set(found) == {"number", "category", "one_hot"}
    for r in found.values():
        assert (r.train_rows, r.validation_rows) == (tree["train"].rows, tree["validation"].rows)
    assert found["number"].validation_auc == pytest.approx(tree["validation"].auc)
    assert [r.encoding for r in found.values() if r.best] == [
        min(found.values(), key=lambda r: (-r.validation_auc, r.encoding)).encoding]


def test_zone_encodings_bound_the_rows_of_a_task(spark, small_dir, monkeypatch):
    most, fit_tree = [], training.ml.fit_tree

    def fit(rows, **how):
        most.append(max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()))
        return fit_tree(rows, **how, maxDepth=1)

    monkeypatch.setattr(ds, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(training.ml, "fit_tree", fit)
    assert training.zone_encoding_comparison(spark, small_dir).count() == 3
    assert len(most) == 3 and max(most) <= 40


def test_outlook_covers_every_zone_and_hour(spark, small_dir, tmp_path):
    found = surge_model.surge_outlook(spark, small_dir, f"{tmp_path}/forest").toPandas()
    zones = tables.zones(spark, small_dir).count()
    features = tables.features_table(spark, small_dir)
    assert len(found) == zones * 168 == len(found.drop_duplicates(["PULocationID", "hour_of_day", "day_of_week"]))
    assert found.surge_chance.between(0, 1).all() and found.zone.notna().all()
    assert found.observed_trips.sum() == features.where("PULocationID between 1 and 265").count()
    mean = (found.surge_chance * found.observed_trips).sum() / found.observed_trips.sum()
    assert mean == pytest.approx(found.observed_surge_trips.sum() / found.observed_trips.sum(), abs=0.05)
    assert (tmp_path / "forest").exists()


@pytest.fixture
def short_boosting(monkeypatch):
    monkeypatch.setitem(training.ml.BOOST_PARAMS, "maxIter", 3)


def test_search_flags_the_best_setting(spark, small_dir, short_boosting, monkeypatch):
    monkeypatch.setattr(training, "SEARCH_GRID", {
        "learning_rate": [0.05, 0.1], "min_rows_per_leaf": [50], "feature_fraction": [0.7], "row_fraction": [0.8, 0.9]})
    rows = training.hyperparameter_search(spark, small_dir).collect()
    assert len(rows) == 4 and sum(r.best for r in rows) == 1
    assert next(r for r in rows if r.best).validation_auc == max(r.validation_auc for r in rows)


def test_search_needs_no_jobs_for_each_setting(spark, small_dir, short_boosting):
    context = spark.sparkContext
    context.setJobGroup("search", "grid")
    try:
        assert training.hyperparameter_search(spark, small_dir).count() == 81
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("search")) < 81


def test_ablation_and_forest(spark, small_dir):
    rows = {r.feature_set: r for r in training.feature_set_ablation(spark, small_dir).collect()}
    assert {n: r.features for n, r in rows.items()} == {"full23": 23, "no_rates21": 21, "manual16": 16}
    assert len({r.train_rows for r in rows.values()}) == 1
    assert rows["full23"].validation_auc > rows["manual16"].validation_auc and rows["full23"].top_feature in FULL_23
    tree, forest = ({r.split: r.rows for r in job(spark, small_dir).collect()}
                    for job in (training.train_decision_tree, training.train_random_forest))
    assert tree == forest


def test_one_hot_vectors_mark_the_zone(spark, small_dir):
    rows = training.one_hot_zone_encoding(spark, small_dir).limit(200).collect()
    for r in rows:
        for zone, vector in ((r.PULocationID, r.PULocationID_vec), (r.DOLocationID, r.DOLocationID_vec)):
            assert vector.indices.tolist() == [zone] and vector.values.tolist() == [1.0]
