"""Forecast ride requests per zone and quarter hour from their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.config import DEMAND, DemandParams
from fareflow.operators.dataset import stored
from fareflow.operators.demand import bucket_counts

HORIZON_DAYS = 7
HISTORY_DAYS = 56
# A zone's own count at an hour of the week weighs as much as the general pattern once it
# rests on this many expected trips.
PRIOR_TRIPS = 2.0


def forecast_demand(trips: DataFrame, horizon_days: int = HORIZON_DAYS, history_days: int = HISTORY_DAYS,
                    params: DemandParams = DEMAND) -> DataFrame:
    """Expected and actual trips of the last ``horizon_days`` dates, per zone and bucket.

    Only earlier trips are learnt from: those of the last ``history_days`` dates that have
    any, as dates without trips are missing files. What a zone can expect at a time of the
    week is its trips a day spread like those of all zones over the week. Its own trips at
    that time correct this, the more so the more there are. Every zone with an earlier
    trip has all buckets of the horizon, also those without trips.
    """
    day, slots = 86_400 // params.bucket_seconds, horizon_days * 86_400 // params.bucket_seconds
    counts = stored(bucket_counts(trips.where("PULocationID is not null and request_datetime is not null"), params).select(
        "PULocationID", "time_bucket", "trips_in_window", F.floor(F.col("time_bucket") / day).alias("date")), "bucket-counts")
    last = counts.agg(F.max("date")).first()[0]
    start = (last or 0) - horizon_days + 1
    past = counts.where(F.col("date") < start)
    # One row per date: the window is bounded by the length of the history.
    dates = past.select("date").distinct().orderBy(F.desc("date")).limit(history_days)
    recent = past.join(F.broadcast(dates), "date").withColumn("slot", F.pmod("time_bucket", F.lit(7 * day)))
    weekday = F.pmod("date", F.lit(7))
    days = {r.w: r.n for r in dates.groupBy(weekday.alias("w")).agg(F.count("*").alias("n")).collect()}

    total = sum(days.values()) or 1
    pattern = recent.groupBy("slot").agg(F.sum("trips_in_window").alias("all_trips"))
    own = recent.groupBy("PULocationID", "slot").agg(F.sum("trips_in_window").alias("own_trips"))
    rates = past.select("PULocationID").distinct().join(
        recent.groupBy("PULocationID").agg((F.sum("trips_in_window") / total).alias("a_day")), "PULocationID", "left")
    # Days of a slot's weekday; the slots of a weekday none was seen of follow the others' mean.
    seen = F.coalesce(F.get(F.lit([days.get(w, 0) for w in range(7)]),
                            F.floor(F.col("slot") / day).cast("int")), F.lit(0))
    week = trips.sparkSession.range(7 * day).select(F.col("id").alias("slot")).join(
        F.broadcast(pattern), "slot", "left").withColumn("days", seen)
    a_day = F.when(F.col("days") > 0, F.coalesce("all_trips", F.lit(0)) / F.col("days"))
    same_time = Window.partitionBy(F.col("slot") % day)
    shape = week.withColumn("level", F.coalesce(a_day, F.avg(a_day).over(same_time), F.lit(0.0)))
    shape = shape.withColumn("share", F.try_divide(7 * F.col("level"), F.sum("level").over(Window.partitionBy())))

    horizon = trips.sparkSession.range(start * day, start * day + slots).select(
        F.col("id").alias("time_bucket"), F.pmod("id", F.lit(7 * day)).alias("slot")).join(F.broadcast(shape), "slot")
    # Every zone meets every bucket of the horizon; both lists are bounded.
    grid = rates.crossJoin(F.broadcast(horizon)).join(own, ["PULocationID", "slot"], "left").join(
        counts.select("PULocationID", "time_bucket", "trips_in_window"), ["PULocationID", "time_bucket"], "left")
    expected = F.coalesce(F.col("a_day") * F.col("share"), F.lit(0.0))
    # Gamma-Poisson shrinkage: own trips and days, plus the pattern worth PRIOR_TRIPS trips.
    weight = F.try_divide(F.lit(PRIOR_TRIPS), expected)
    blended = F.try_divide(F.coalesce("own_trips", F.lit(0)) + PRIOR_TRIPS, F.col("days") + weight)
    return grid.select("PULocationID", "time_bucket",
                       F.coalesce("trips_in_window", F.lit(0)).cast("bigint").alias("actual_trips"),
                       F.coalesce(blended, expected).alias("forecast_trips"))
