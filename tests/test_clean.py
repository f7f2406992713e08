"""Cleaning rules on edge rows: each bound, null values and flag texts."""

from fareflow.operators.clean import clean_trips, cleaning_loss
from fareflow.plans import tables
from tests.plans import plan_text
from tests.rows import frame, trip


def _kept(spark, rows):
    return clean_trips(frame(spark, rows)).count()


def test_bounds_inclusive_and_exclusive(spark):
    assert _kept(spark, [trip(trip_miles=0.5, base_passenger_fare=5.0)]) == 0
    assert _kept(spark, [trip(trip_miles=30.0, base_passenger_fare=100.0)]) == 1
    assert _kept(spark, [trip(trip_time=180)]) == 1
    assert _kept(spark, [trip(trip_time=179)]) == 0
    assert _kept(spark, [trip(trip_time=4500)]) == 1
    assert _kept(spark, [trip(trip_time=4501)]) == 0
    assert _kept(spark, [trip(base_passenger_fare=3.0, trip_miles=1.0)]) == 0
    assert _kept(spark, [trip(base_passenger_fare=110.0, trip_miles=5.0)]) == 1
    assert _kept(spark, [trip(driver_pay=0.0)]) == 0
    assert _kept(spark, [trip(driver_pay=80.0)]) == 1
    assert _kept(spark, [trip(tips=20.0)]) == 1
    assert _kept(spark, [trip(tips=20.01)]) == 0


def test_fare_per_mile_band(spark):
    assert _kept(spark, [trip(base_passenger_fare=8.0, trip_miles=4.0)]) == 1   # 2.0
    assert _kept(spark, [trip(base_passenger_fare=7.9, trip_miles=4.0)]) == 0
    assert _kept(spark, [trip(base_passenger_fare=100.0, trip_miles=4.0)]) == 1  # 25.0
    assert _kept(spark, [trip(base_passenger_fare=100.1, trip_miles=4.0)]) == 0


def test_nulls_and_flag_text(spark):
    assert _kept(spark, [trip(shared_match_flag=None)]) == 0
    assert _kept(spark, [trip(shared_match_flag="Y")]) == 0
    assert _kept(spark, [trip(shared_match_flag="y")]) == 1
    assert _kept(spark, [trip(shared_match_flag=" ")]) == 1
    assert _kept(spark, [trip(tips=None)]) == 0
    assert _kept(spark, [trip(trip_miles=None)]) == 0


def test_zero_distance_is_dropped_without_error(spark):
    assert _kept(spark, [trip(trip_miles=0.0)]) == 0


def test_repeated_rows_stay_repeated(spark):
    assert _kept(spark, [trip(), trip(), trip()]) == 3


def test_loss_report_is_cumulative(spark):
    rows = [trip(), trip(trip_time=10), trip(tips=50.0), trip(shared_match_flag=None),
            trip(base_passenger_fare=4.0, trip_miles=3.9)]
    report = {r.rule: r for r in cleaning_loss(frame(spark, rows)).collect()}
    assert [report[k].rows_remaining for k in
            ("loaded", "outlier_bounds", "tip_cap", "single_rider", "fare_per_mile_band")] \
        == [5, 4, 3, 2, 1]
    assert report["loaded"].rows_removed == 0
    assert sum(r.rows_removed for r in report.values()) == 4


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(clean_trips(tables.trips(spark, small_dir)))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2
    assert all("GreaterThan(trip_miles,0.5)" in line for line in pushed)
    assert all("LessThanOrEqual(tips,20.0)" in line for line in pushed)
