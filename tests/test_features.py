"""Per-trip features, fare baseline, surge label and demand scores on hand-made rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fareflow.operators import baseline as bl
from fareflow.operators import demand as dm
from fareflow.operators.features import (add_driver_pay_ratio, add_fee_flags, add_rates,
                                         add_time_features)
from tests.rows import frame, trip


def test_time_features_and_negative_wait(spark):
    rows = [trip(request_datetime=dt.datetime(2025, 1, 4, 23, 59, 59),       # Saturday
                 pickup_datetime=dt.datetime(2025, 1, 4, 23, 50, 0))]
    r = add_time_features(frame(spark, rows)).first()
    assert (r.hour_of_day, r.day_of_week, r.month, r.is_weekend) == (23, 7, 1, 1)
    assert r.wait_time_secs is None
    r = add_time_features(frame(spark, [trip()])).first()
    assert (r.day_of_week, r.is_weekend, r.wait_time_secs) == (2, 0, 300)


def test_rates_pay_ratio_and_flags(spark):
    rows = [trip(base_passenger_fare=30.0, trip_miles=6.0, trip_time=900, driver_pay=75.0,
                 tolls=None, airport_fee=2.5, congestion_surcharge=0.0)]
    r = add_fee_flags(add_driver_pay_ratio(add_rates(frame(spark, rows)))).first()
    assert r.fare_per_mile == 5.0
    assert r.fare_per_min == pytest.approx(2.0)          # 30 over 15 minutes
    assert r.driver_pay_ratio == 2.0                     # 2.5 clipped
    assert (r.has_toll, r.has_airport_fee, r.has_congestion_surcharge) == (None, 1, 0)


def _labelled(spark, rows):
    df = add_rates(add_time_features(frame(spark, rows)))
    return bl.label_surge(df)


def test_median_is_ceil_half_rank_and_null_zone_is_unlabelled(spark):
    fares = [10.0, 12.0, 16.0, 30.0]                     # median = 2nd smallest = 12 / 4
    rows = [trip(base_passenger_fare=f) for f in fares] + [trip(PULocationID=None)]
    out = _labelled(spark, rows).collect()
    medians = {r.median_fare_per_mile for r in out if r.PULocationID is not None}
    assert medians == {3.0}
    by_fare = {r.fare_per_mile: r.is_surge for r in out if r.PULocationID is not None}
    assert by_fare == {2.5: 0, 3.0: 0, 4.0: 1, 7.5: 1}   # 4.0 / 3.0 >= 1.25
    assert [r.is_surge for r in out if r.PULocationID is None] == [None]


def test_median_matches_brute_force_on_random_groups(spark):
    rnd = random.Random(7)
    rows = []
    for zone in range(1, 6):
        for _ in range(rnd.randint(1, 40)):
            rows.append(trip(PULocationID=zone,
                             base_passenger_fare=round(rnd.uniform(8, 90), 2)))
    df = add_rates(add_time_features(frame(spark, rows)))
    got = {r.PULocationID: r.median_fare_per_mile for r in bl.fit_fare_baseline(df).collect()}
    for zone in got:
        values = sorted(r["base_passenger_fare"] / 4.0 for r in rows
                        if r["PULocationID"] == zone)
        assert got[zone] == pytest.approx(values[(len(values) + 1) // 2 - 1])


def test_window_median_equals_joined_baseline(spark, small_dir):
    from fareflow.plans import tables
    trips = tables.cleaned(spark, small_dir)
    joined = bl.apply_fare_baseline(trips, bl.fit_fare_baseline(trips))
    windowed = bl.group_median_window(trips)
    a = joined.select(F.sum(F.coalesce("median_fare_per_mile", F.lit(-1.0)))).first()[0]
    b = windowed.select(F.sum(F.coalesce("group_median", F.lit(-1.0)))).first()[0]
    assert a == pytest.approx(b)
    assert joined.filter(F.col("median_fare_per_mile").isNull()).count() == \
        windowed.filter(F.col("group_median").isNull()).count()


def _bucket_rows(counts_by_week):
    """Trips in zone 7 on Mondays 08:00-08:15, ``n`` trips in week ``w``."""
    rows = []
    for week, n in enumerate(counts_by_week):
        t = dt.datetime(2025, 1, 6, 8, 1) + dt.timedelta(weeks=week)
        rows += [trip(PULocationID=7, request_datetime=t,
                      pickup_datetime=t + dt.timedelta(minutes=2))] * n
    return rows


def test_demand_zscore_and_degenerate_groups(spark):
    rows = _bucket_rows([1, 1, 1, 5])
    scored = dm.demand_signal(add_time_features(frame(spark, rows)))
    z = sorted(r.demand_zscore for r in scored.collect())
    assert z[-1] == pytest.approx((5 - 2) / (4 ** 0.5))          # sample sd of 1,1,1,5 is 2
    assert {r.high_demand for r in scored.collect() if r.trips_in_window == 5} == {1}
    flat = dm.demand_signal(frame(spark, _bucket_rows([2, 2])))
    assert {r.demand_zscore for r in flat.collect()} == {None}      # deviation 0
    single = dm.demand_signal(frame(spark, _bucket_rows([3])))
    assert [(r.std_demand, r.high_demand) for r in single.collect()] == [(None, None)]
    nozone = dm.demand_signal(frame(spark, [trip(PULocationID=None)] * 3))
    assert [(r.avg_demand, r.demand_zscore) for r in nozone.collect()] == [(None, None)]


def test_window_and_joined_demand_baselines_agree(spark, small_dir):
    from fareflow.plans import tables
    trips = tables.cleaned(spark, small_dir)
    counts = dm.bucket_counts(trips)
    joined = dm.score_buckets(counts, dm.fit_demand_baseline(counts))
    windowed = dm.demand_signal(trips)
    cols = ["PULocationID", "time_bucket", "avg_demand", "std_demand", "high_demand"]
    assert _rounded_rows(joined.select(*cols)) == _rounded_rows(windowed.select(*cols))


def _rounded_rows(df):
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def _episodes_brute_force(rows, width=900):
    """Runs of consecutive high buckets per zone, by walking each zone in order."""
    out = []
    by_zone = {}
    for zone, bucket, trips, z, high in rows:
        if high == 1:
            by_zone.setdefault(zone, []).append((bucket, trips, z))
    for zone, items in by_zone.items():
        items.sort()
        run = [items[0]]
        for item in items[1:]:
            if item[0] == run[-1][0] + 1:
                run.append(item)
            else:
                out.append((zone, run))
                run = [item]
        out.append((zone, run))
    return sorted((zone, run[0][0] * width, (run[-1][0] + 1) * width, len(run),
                   sum(t for _, t, _ in run), max(z for _, _, z in run))
                  for zone, run in out)


def test_high_demand_episodes_match_brute_force(spark):
    # Made-up bucket scores: runs broken by gaps, by low buckets and by
    # unscored (null) buckets, a one-bucket run, and a zone without any.
    rows = [(10, 100, 9, 2.0, 1), (10, 101, 12, 3.5, 1), (10, 102, 4, 0.1, 0),
            (10, 103, 8, 1.6, 1), (10, 105, 7, 1.9, 1), (10, 106, 7, 1.7, 1),
            (10, 107, 6, None, None), (10, 108, 9, 2.2, 1),
            (20, 100, 30, 1.5, 1), (20, 101, 31, 1.8, 1), (20, 102, 33, 2.9, 1),
            (30, 100, 5, 0.5, 0), (30, 101, 5, None, None)]
    scored = spark.createDataFrame(
        rows, "PULocationID bigint, time_bucket bigint, trips_in_window bigint, "
              "demand_zscore double, high_demand int").repartition(3)
    got = dm.high_demand_episodes(scored).select(
        "PULocationID", F.unix_seconds("episode_start"), F.unix_seconds("episode_end"),
        "buckets", "trips", "peak_zscore").collect()
    assert sorted(tuple(r) for r in got) == _episodes_brute_force(rows)
    assert len(got) == 5
