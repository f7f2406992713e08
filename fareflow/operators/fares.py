"""What a trip would normally cost, from like trips.

Short trips cost more a mile than long ones, so a high fare per mile alone is no sign of a
surge price. Here a fare is compared with the median of trips of like distance and duration,
corrected by what is usual for the platform, the zones and the time of the week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.dataset import stored
from fareflow.sources.lookups import small_side

# What a trip is known by without its fare.
IDENTITY = ("hvfhs_license_num", "request_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID",
            "DOLocationID", "trip_miles", "trip_time")
LEAST_TRIPS = 20
# Without any like trip to learn from, a mile counts this much.
FARE_PER_MILE = 4.0
LIKE_TRIPS = (["distance_class", "time_class"], ["distance_class"], [])
USUAL_FOR = (["hvfhs_license_num", "PULocationID"], ["DOLocationID"],
             ["hvfhs_license_num", "hour_of_day", "day_of_week"], ["distance_class"])


def with_expected_fare(trips: DataFrame) -> DataFrame:
    """Add ``expected_fare``: half of like trips cost more, half less.

    Trips are dealt into two halves by place, time and distance, so exact copies stay
    together. Each half's fares are learnt from alone and estimate the other half, so a trip's own fare has
    no part in its estimate. Medians of fewer than ``LEAST_TRIPS`` trips don't count. Their
    tables grow with the classes, zones and hours, not with the trips.
    """
    rows = trips.withColumns({
        "half": F.pmod(F.xxhash64(*IDENTITY), F.lit(2)),
        "distance_class": F.floor(F.log("trip_miles") / 0.1), "time_class": F.floor(F.log("trip_time") / 0.15)})
    flat = F.col("trip_miles") * FARE_PER_MILE

    def medians(value: str, keys: list[str], least: int) -> tuple[DataFrame, DataFrame]:
        """For each half, the medians it gives and those it gets from the other."""
        found = stored(rows.groupBy("half", *keys).agg(
            F.percentile_approx(value, 0.5, 10_000).alias("given"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least).drop("n"), "fare-medians")
        return (small_side(found), small_side(found.withColumnRenamed("given", "got").withColumn("half", 1 - F.col("half"))))

    rows = rows.withColumns({"own": F.lit(None).cast("double"), "expected_fare": F.lit(None).cast("double")})
    for keys in LIKE_TRIPS:
        given, got = medians("base_passenger_fare", keys, LEAST_TRIPS if keys else 1)
        rows = rows.join(given, ["half", *keys], "left").join(got, ["half", *keys], "left").withColumns({
            "own": F.coalesce("own", "given"), "expected_fare": F.coalesce("expected_fare", "got")}).drop("given", "got")
    rows = rows.withColumns({"own": F.coalesce("own", flat), "expected_fare": F.coalesce("expected_fare", flat)})
    for keys in USUAL_FOR:
        rows = rows.withColumn("ratio", F.col("base_passenger_fare") / F.col("own"))
        given, got = medians("ratio", keys, LEAST_TRIPS)
        rows = rows.join(given, ["half", *keys], "left").join(got, ["half", *keys], "left").withColumns({
            "own": F.col("own") * F.coalesce("given", F.lit(1.0)),
            "expected_fare": F.col("expected_fare") * F.coalesce("got", F.lit(1.0))}).drop("given", "got")
    return rows.drop("half", "distance_class", "time_class", "own", "ratio")
