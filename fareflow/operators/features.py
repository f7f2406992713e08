"""Per-trip features: time of request, rates, driver pay ratio and fee flags.

Each function adds columns in one projection and is meant for
``df.transform``; none triggers a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.config import PAY_RATIO_CAP
from fareflow.functions import (clip_upper, epoch_seconds, hour_utc, negative_to_null,
                                positive_flag, ratio, weekday_utc)


def add_time_features(trips: DataFrame) -> DataFrame:
    """hour_of_day, day_of_week (1 = Sunday), month, is_weekend, wait_time_secs.

    All are of request_datetime in UTC. wait_time_secs is pick-up minus request
    in whole epoch seconds, null when the pick-up precedes the request.
    """
    req = F.col("request_datetime")
    dow = weekday_utc(req)
    return trips.withColumns({
        "hour_of_day": hour_utc(req),
        "day_of_week": dow,
        "month": F.month(req).cast("int"),
        "is_weekend": dow.isin(1, 7).cast("int"),
        "wait_time_secs": negative_to_null(
            epoch_seconds("pickup_datetime") - epoch_seconds(req)).cast("bigint"),
    })


def add_rates(trips: DataFrame) -> DataFrame:
    """fare_per_mile and fare_per_min.

    fare_per_min divides the fare by trip minutes (trip_time is in seconds),
    i.e. ``fare / (trip_time / 60)``; a zero distance or time gives null.
    """
    return trips.withColumns({
        "fare_per_mile": ratio("base_passenger_fare", "trip_miles"),
        "fare_per_min": ratio(F.col("base_passenger_fare"), F.col("trip_time") / F.lit(60.0)),
    })


def add_driver_pay_ratio(trips: DataFrame, cap: float = PAY_RATIO_CAP) -> DataFrame:
    """driver_pay / base fare, replaced by ``cap`` above it."""
    return trips.withColumn(
        "driver_pay_ratio", clip_upper(ratio("driver_pay", "base_passenger_fare"), cap))


def add_fee_flags(trips: DataFrame) -> DataFrame:
    """has_toll, has_airport_fee, has_congestion_surcharge: 1 if > 0, 0 if not, null if null."""
    return trips.withColumns({
        "has_toll": positive_flag("tolls"),
        "has_airport_fee": positive_flag("airport_fee"),
        "has_congestion_surcharge": positive_flag("congestion_surcharge"),
    })
