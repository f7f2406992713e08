"""Demand forecasts and feature drift against plain Python and their laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fareflow.operators.drift import feature_drift
from fareflow.operators.forecast import forecast_demand

START = dt.datetime(2025, 1, 1)


def trips(spark, rows):
    return spark.createDataFrame(rows, "PULocationID long, request_datetime timestamp")


@pytest.fixture(scope="module")
def requests():
    """Five weeks of requests, made up for the test: many in the morning in zone 1, few in zone 2."""
    draw = random.Random(1)
    rows = []
    for day in range(35):
        if day == 9:
            continue  # a missing file
        for zone, most in ((1, 12), (2, 2)):
            for _ in range(draw.randint(most // 2, most)):
                hour = draw.choice([8, 8, 8, 8, 9, 17])
                rows.append((zone, START + dt.timedelta(days=day, hours=hour, minutes=draw.randint(0, 59))))
    return rows + [(None, START), (3, START + dt.timedelta(days=34, hours=5)), (4, START)]


def test_forecast_covers_the_last_week_and_beats_simple_guesses(spark, requests):
    found = forecast_demand(trips(spark, requests)).toPandas()
    start = int((START + dt.timedelta(days=28)).replace(tzinfo=dt.timezone.utc).timestamp()) // 900
    assert sorted(found.PULocationID.unique()) == [1, 2, 4] and len(found) == 3 * 672
    assert found.time_bucket.min() == start and found.time_bucket.max() == start + 671
    counts = {}
    for zone, at in requests:
        key = zone, int(at.replace(tzinfo=dt.timezone.utc).timestamp()) // 900
        counts[key] = counts.get(key, 0) + 1
    assert all(r.actual_trips == counts.get((r.PULocationID, r.time_bucket), 0) for r in found.itertuples())
    assert found.forecast_trips.notna().all() and (found.forecast_trips >= 0).all()
    before = [counts.get((r.PULocationID, r.time_bucket - 672), 0) for r in found.itertuples()]
    error = ((found.actual_trips - found.forecast_trips) ** 2).mean()
    assert error < (found.actual_trips ** 2).mean() and error < ((found.actual_trips - before) ** 2).mean()


def test_the_forecast_week_changes_no_forecast(spark, requests):
    end = START + dt.timedelta(days=28)
    other = [r for r in requests if r[1] < end] + [(1, START + dt.timedelta(days=34, hours=1))]
    one, two = (sorted(map(tuple, forecast_demand(trips(spark, rows)).drop("actual_trips").collect()))
                for rows in (requests, other))
    assert one == two


def test_forecast_without_a_past(spark):
    assert forecast_demand(trips(spark, [])).count() == 0
    assert forecast_demand(trips(spark, [(1, START)])).count() == 0


def test_drift_is_the_largest_gap_between_the_distributions(spark):
    draw = random.Random(2)
    old, new = ([(draw.choice([None, float("nan"), *range(9)]), draw.gauss(shift, 1), 1, None)
                 for _ in range(n)] for n, shift in ((300, 0), (450, 0.5)))
    old, new = ([(a if a is None else float(a), *rest) for a, *rest in side] for side in (old, new))
    schema = "few double, many double, same int, none double"
    found = {r.feature: r for r in feature_drift(
        spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["few", "many", "same", "none"]).collect()}
    for i, name in enumerate(("few", "many", "same", "none")):
        sides = [[r[i] for r in side if r[i] is not None and r[i] == r[i]] for side in (old, new)]
        gaps = [abs(sum(v <= x for v in sides[0]) / len(sides[0]) - sum(v <= x for v in sides[1]) / len(sides[1]))
                for x in {*sides[0], *sides[1]}]
        r = found[name]
        assert (r.stored_rows, r.new_rows) == (300, 450)
        assert r.stored_null_share == pytest.approx(1 - len(sides[0]) / 300)
        assert r.new_null_share == pytest.approx(1 - len(sides[1]) / 450)
        assert r.distance == (pytest.approx(max(gaps)) if gaps else None)


def test_drift_ignores_increasing_changes_and_empty_sides(spark):
    old, new = (spark.range(a, b).select(F.col("id").cast("double").alias("x")) for a, b in ((0, 80), (30, 100)))
    plain, changed = (feature_drift(*(side.select(F.expr(e).alias("x")) for side in (old, new)), ["x"]).first().distance
                      for e in ("x", "exp(x / 10)"))
    assert plain == pytest.approx(changed)
    empty = feature_drift(old, new.limit(0), ["x"]).first()
    assert (empty.stored_rows, empty.new_rows, empty.new_null_share, empty.distance) == (80, 0, None, None)
