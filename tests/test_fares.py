"""Expected fares split like trips in half and don't depend on a trip's own fare."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fareflow.operators.fares import with_expected_fare
from fareflow.operators.features import add_time_features
from fareflow.plans import surge
from tests.rows import frame, trip


@pytest.fixture(scope="module")
def rows():
    """Trips whose fare follows distance, platform and chance; made up for the test."""
    draw = random.Random(3)
    found = []
    for i in range(4000):
        miles, name = draw.uniform(0.6, 12), draw.choice(["HV0003", "HV0005"])
        start = dt.datetime(2025, 1, 6) + dt.timedelta(minutes=7 * i)
        fare = (4 + 2 * miles) * (1.3 if name == "HV0005" else 1) * draw.choice([0.8, 0.9, 1.0, 1.1, 1.6])
        found.append(trip(request_datetime=start, pickup_datetime=start, hvfhs_license_num=name, trip_miles=miles,
                          trip_time=int(200 * miles) + 120, base_passenger_fare=fare))
    return found


def expected(spark, rows):
    return with_expected_fare(frame(spark, rows).transform(add_time_features))


def test_half_of_like_trips_cost_more(spark, rows):
    groups = expected(spark, rows).groupBy("hvfhs_license_num", F.col("trip_miles") <= 3).agg(
        F.avg((F.col("base_passenger_fare") > F.col("expected_fare")).cast("int")).alias("dearer")).collect()
    assert len(groups) == 4 and all(abs(g.dearer - 0.5) < 0.12 for g in groups)


def test_a_trips_own_fare_has_no_part(spark, rows):
    one = [dict(rows[5])] * 40 + rows[:300]
    other = [dict(rows[5], base_passenger_fare=99.0)] * 40 + rows[:5] + [dict(rows[5], base_passenger_fare=99.0)] + rows[6:300]
    at = F.col("request_datetime") == F.lit(rows[5]["request_datetime"])
    found = [{r.expected_fare for r in expected(spark, r).where(at).collect()} for r in (one, other)]
    assert len(found[0]) == 1 and found[0] == found[1]


def test_every_trip_has_an_expected_fare(spark, rows, odd_dir):
    assert expected(spark, rows[:1]).first().expected_fare > 0
    fares = surge.expected_fare(spark, odd_dir)
    assert fares.where("expected_fare is null or expected_fare <= 0").count() == 0
    assert fares.count() == surge.label_surge(spark, odd_dir).count()
