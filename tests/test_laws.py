"""Jobs whose result SQL cannot pin down exactly, checked against their laws."""

import bisect
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from fareflow.operators import evaluate as ev
from fareflow.operators.clean import before_fare_band, fare_per_mile, outlier_bounds
from fareflow.plans import cleaning, explore, loading, surge, tables


def _rank_ok(values, v, p, tol=0.001):
    """Some rank of v (1-based, any among ties) is within tol*n of p*n."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    target = p * n
    nearest = min(max(target, lo), hi)
    return lo <= hi and abs(nearest - target) <= tol * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tail_quantiles_within_rank_error(spark, folder):
    from tests.compare import data_root
    d = str(data_root() / folder)
    trips = tables.trips(spark, d)
    out = loading.fare_tail_quantiles(spark, d).collect()
    assert len(out) == 20
    for col in loading.TAIL_COLUMNS:
        values = [r[0] for r in trips.select(F.col(col).cast("double")).collect()
                  if r[0] is not None]
        for r in (x for x in out if x.column_name == col):
            assert _rank_ok(values, r.value, r.p), (col, r.p, r.value)


def test_tip_and_fare_band_quantiles(spark, small_dir):
    trips = tables.trips(spark, small_dir)
    tips = [r[0] for r in trips.filter(outlier_bounds()).select("tips").collect()
            if r[0] is not None]
    for r in loading.tip_quantiles(spark, small_dir).collect():
        assert _rank_ok(tips, r.value, r.p)
    fpm = [r[0] for r in before_fare_band(trips).select(fare_per_mile()).collect()
           if r[0] is not None]
    for r in cleaning.fare_per_mile_quantiles(spark, small_dir).collect():
        assert _rank_ok(fpm, r.value, r.p)


def test_surge_threshold(spark, small_dir):
    m = [r[0] for r in tables.labelled(spark, small_dir).select("surge_multiplier").collect()
         if r[0] is not None]
    r = surge.surge_threshold_p75(spark, small_dir).first()
    assert r.labelled == len(m)
    assert r.trips_at_or_above == sum(1 for x in m if x >= r.threshold)
    assert _rank_ok(m, r.threshold, 0.75)


@pytest.mark.parametrize("job,cols", [
    (explore.fare_time_scatter_sample, ["trip_time", "base_passenger_fare"]),
    (explore.fare_distance_scatter_sample, ["trip_miles", "base_passenger_fare"]),
])
def test_scatter_samples_are_bernoulli_sub_multisets(spark, job, cols):
    from tests.compare import data_root
    d = str(data_root() / "sf0.01")
    sample = job(spark, d)
    assert sample.columns == cols
    got = [tuple(r) for r in sample.collect()]
    trips = tables.trips(spark, d)
    if cols[0] == "trip_time":
        cond = ((F.col("trip_time") > 0) & (F.col("trip_time") <= 7200)
                & (F.col("base_passenger_fare") > 0) & (F.col("trip_miles") < 100))
    else:
        cond = ((F.col("trip_miles") > 0) & (F.col("trip_miles") < 100)
                & (F.col("base_passenger_fare") > 0))
    pool = {}
    for r in trips.filter(cond).select(*cols).collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    n = sum(pool.values())
    assert abs(len(got) - 0.001 * n) <= 4 * math.sqrt(0.001 * n) + 3
    for row in got:
        assert pool.get(row, 0) > 0
        pool[row] -= 1


def test_auc_and_metrics_agree_with_spark_evaluators(spark, small_dir):
    scored = tables.scored(spark, small_dir)
    ours = {(r.model, r.split): r for r in ev.auc(scored, ["model", "split"]).collect()}
    metrics = {(r.model, r.split): r
               for r in ev.classification_metrics(scored, ["model", "split"]).collect()}
    keys = sorted(ours)[:3]
    for model, split in keys:
        part = scored.filter((F.col("model") == model) & (F.col("split") == split))
        exact = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              numBins=0).evaluate(part)
        assert ours[(model, split)].auc == pytest.approx(exact, abs=1e-9)
        for name, field in [("accuracy", "accuracy"), ("f1", "f1"),
                            ("weightedPrecision", "weighted_precision"),
                            ("weightedRecall", "weighted_recall")]:
            spark_value = MulticlassClassificationEvaluator(
                predictionCol="prediction", labelCol="label", metricName=name).evaluate(part)
            assert getattr(metrics[(model, split)], field) == pytest.approx(spark_value)
        assert metrics[(model, split)].weighted_recall == \
            pytest.approx(metrics[(model, split)].accuracy)


def test_auc_ignores_increasing_score_changes(spark, small_dir):
    scored = tables.scored(spark, small_dir)
    a = {(r.model, r.split): r.auc for r in ev.auc(scored, ["model", "split"]).collect()}
    squeezed = scored.withColumn("score", F.col("score") * F.col("score") * 0.5)
    b = {(r.model, r.split): r.auc for r in ev.auc(squeezed, ["model", "split"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_auc_ties_and_single_class(spark):
    # Made-up scores: one tie across classes, and a split with only negatives.
    rows = [("m", "a", 1.0, 0.9), ("m", "a", 0.0, 0.9), ("m", "a", 0.0, 0.1),
            ("m", "b", 0.0, 0.4), ("m", "b", 0.0, 0.6)]
    df = spark.createDataFrame(rows, "model string, split string, label double, score double")
    got = {r.split: r.auc for r in ev.auc(df, ["model", "split"]).collect()}
    assert got["a"] == pytest.approx(0.75)
    assert got["b"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekday_hour_grid_is_complete(spark, folder):
    from tests.compare import data_root
    d = str(data_root() / folder)
    grid = surge.surge_by_weekday_hour_heatmap(spark, d).collect()
    keyed = [r for r in grid if r.day_of_week is not None]
    assert [(r.day_of_week, r.hour_of_day) for r in keyed] == [
        (dow, h) for dow in range(1, 8) for h in range(24)]
    labelled = (tables.labelled(spark, d).filter(F.col("is_surge").isNotNull())
                .agg(F.count(F.lit(1)).alias("n"), F.sum("is_surge").alias("s")).collect()[0])
    assert sum(r.labelled_trips for r in grid) == labelled.n
    assert sum(r.surge_trips for r in grid) == labelled.s
    for r in keyed:
        assert (r.surge_share is None) == (r.labelled_trips == 0)


def test_demand_episode_surge_counts_add_up_to_the_crosstab(spark, small_dir):
    per_zone = surge.surge_during_demand_episodes(spark, small_dir).collect()
    cells = {(r.is_surge, r.high_demand): r.trips
             for r in surge.high_demand_surge_crosstab(spark, small_dir).collect()}
    assert sum(r.high_demand_surge_trips for r in per_zone) == cells.get((1, 1), 0)
    assert sum(r.high_demand_trips for r in per_zone) == \
        cells.get((1, 1), 0) + cells.get((0, 1), 0)
    assert sum(r.other_surge_trips for r in per_zone) == cells.get((1, 0), 0)
    assert sum(r.other_trips for r in per_zone) == cells.get((1, 0), 0) + cells.get((0, 0), 0)
    assert sum(r.unscored_trips for r in per_zone) == \
        cells.get((1, None), 0) + cells.get((0, None), 0)
    for r in per_zone:
        if r.surge_lift is not None:
            assert abs(r.surge_lift - r.high_demand_surge_share / r.other_surge_share) < 1e-9
