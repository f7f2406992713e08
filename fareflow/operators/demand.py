"""Demand in 15-minute buckets, scored against each zone's own history.

Trips are counted per pick-up zone and bucket; the "normal" demand of a zone
at an hour and weekday is the mean and sample deviation of its non-empty
bucket counts; a bucket's z-score says how unusual it is.

Scale: the bucket table has at most zones x buckets rows (a few tens of
millions for years of data) and is built with partial aggregation, so a hot
zone is spread over its many buckets. The baseline has at most zones x 168
rows and is joined back by AQE as a broadcast. Only the final attach of bucket
scores to trips joins two large sides, on (zone, bucket), a key with no heavy
hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.config import DEMAND, DemandParams
from fareflow.functions import as_int_flag, bucket_of, hour_utc, ratio, weekday_utc

BUCKET_KEYS = ["PULocationID", "time_bucket"]
BASELINE_KEYS = ["PULocationID", "hour_of_day", "day_of_week"]


def add_time_bucket(trips: DataFrame, params: DemandParams = DEMAND) -> DataFrame:
    """time_bucket = floor(request epoch seconds / bucket width)."""
    return trips.withColumn("time_bucket", bucket_of("request_datetime", params.bucket_seconds))


def bucket_counts(trips: DataFrame, params: DemandParams = DEMAND) -> DataFrame:
    """Trips per zone and non-empty bucket, with the bucket start's hour and weekday."""
    if "time_bucket" not in trips.columns:
        trips = add_time_bucket(trips, params)
    counts = trips.groupBy(*BUCKET_KEYS).agg(F.count(F.lit(1)).alias("trips_in_window"))
    start = F.timestamp_seconds(F.col("time_bucket") * params.bucket_seconds)
    return counts.select(*BUCKET_KEYS, hour_utc(start).alias("hour_of_day"),
                         weekday_utc(start).alias("day_of_week"), "trips_in_window")


def fit_demand_baseline(counts: DataFrame) -> DataFrame:
    """Buckets, mean and sample deviation of bucket counts per zone, hour and weekday.

    The deviation of a single bucket is null. A null zone is its own group.
    """
    return counts.groupBy(*BASELINE_KEYS).agg(
        F.count(F.lit(1)).alias("buckets"),
        F.avg("trips_in_window").alias("avg_demand"),
        F.stddev_samp("trips_in_window").alias("std_demand"),
    )


def score_buckets(counts: DataFrame, baseline: DataFrame,
                  params: DemandParams = DEMAND) -> DataFrame:
    """Attach avg/std demand, the z-score and the high-demand flag to buckets.

    z is null when the deviation is null or 0; null-zone buckets match no
    baseline and get nulls.
    """
    base = baseline.select(*BASELINE_KEYS, "avg_demand", "std_demand")
    scored = counts.join(base, on=BASELINE_KEYS, how="left")
    z = ratio(F.col("trips_in_window") - F.col("avg_demand"), F.col("std_demand"))
    return scored.withColumn("demand_zscore", z).withColumn(
        "high_demand", as_int_flag(F.col("demand_zscore") >= params.z_threshold))


def demand_signal(trips: DataFrame, params: DemandParams = DEMAND) -> DataFrame:
    """Bucket counts of ``trips`` scored against their own zone-hour-weekday history.

    Same values as ``score_buckets(counts, fit_demand_baseline(counts))``, but
    the baseline is a window over the bucket table, so the counts are computed
    once and no join is needed. A window group holds the buckets of one zone at
    one hour of the week - about four per week of data - so it stays small even
    for the busiest zone. Null-zone buckets get no baseline.
    """
    counts = bucket_counts(trips, params)
    w = Window.partitionBy(*BASELINE_KEYS)
    known = F.col("PULocationID").isNotNull()
    scored = counts.withColumns({
        "avg_demand": F.when(known, F.avg("trips_in_window").over(w)),
        "std_demand": F.when(known, F.stddev_samp("trips_in_window").over(w)),
    })
    z = ratio(F.col("trips_in_window") - F.col("avg_demand"), F.col("std_demand"))
    return scored.withColumn("demand_zscore", z).withColumn(
        "high_demand", as_int_flag(F.col("demand_zscore") >= params.z_threshold))


def attach_demand(trips: DataFrame, scored: DataFrame,
                  params: DemandParams = DEMAND) -> DataFrame:
    """Left-join each trip's bucket z-score and flag; trips keep their count."""
    if "time_bucket" not in trips.columns:
        trips = add_time_bucket(trips, params)
    side = scored.select(*BUCKET_KEYS, "demand_zscore", "high_demand")
    return trips.join(side, on=BUCKET_KEYS, how="left")


def supply_balance(labelled: DataFrame, params: DemandParams = DEMAND) -> DataFrame:
    """Ride requests against cars set free, per zone and 15-minute bucket.

    Every trip is a request in its pick-up zone and, when it ends, an arrival in its
    drop-off zone, where the car is free again. Both events are counted in one aggregation,
    so a zone's requests and arrivals need no join. A trip without a pick-up zone is an
    arrival only. ``balance`` is arrivals - requests: below 0, demand outpaces supply.
    """
    events = F.array(
        F.struct(F.col("PULocationID").alias("zone_id"),
                 bucket_of("request_datetime", params.bucket_seconds).alias("time_bucket"),
                 F.lit(1).alias("request"), F.coalesce("is_surge", F.lit(0)).alias("surge")),
        F.struct(F.col("DOLocationID").alias("zone_id"),
                 bucket_of("dropoff_datetime", params.bucket_seconds).alias("time_bucket"),
                 F.lit(0).alias("request"), F.lit(0).alias("surge")))
    counted = labelled.select(F.explode(events).alias("e")).select("e.*").where(
        "zone_id is not null and time_bucket is not null").groupBy("zone_id", "time_bucket").agg(
        F.sum("request").alias("requests"), F.count_if(F.col("request") == 0).alias("arrivals"),
        F.sum("surge").cast("bigint").alias("surge_trips"))
    return counted.select("zone_id", "time_bucket", "requests", "arrivals",
                          (F.col("arrivals") - F.col("requests")).alias("balance"), "surge_trips",
                          ratio("surge_trips", "requests").alias("surge_share"))


def demand_tiers(scored: DataFrame, params: DemandParams = DEMAND) -> DataFrame:
    """Grade scored buckets: ``demand_tier`` low, medium or high and ``tier_index`` 0, 1 or 2.

    High demand has a z-score of at least the threshold; scores of exactly that are common,
    so 1e-9 is allowed for rounding. Low demand lies below the average. Buckets without a
    score have no tier.
    """
    z = F.col("demand_zscore")
    index = F.when(z >= params.z_threshold - 1e-9, 2).when(
        z.isNotNull() & (F.col("trips_in_window") < F.col("avg_demand")), 0).when(z.isNotNull(), 1)
    return scored.withColumn("tier_index", index).withColumn(
        "demand_tier", F.get(F.array(*map(F.lit, ("low", "medium", "high"))), F.col("tier_index")))


def zone_profile(scored: DataFrame) -> DataFrame:
    """Per non-null zone: buckets, trips, peak bucket, high and unscored buckets."""
    return (scored.filter(F.col("PULocationID").isNotNull())
            .groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("buckets"),
                 F.sum("trips_in_window").alias("trips"),
                 F.max("trips_in_window").alias("peak_trips"),
                 F.count_if(F.col("high_demand") == 1).alias("high_buckets"),
                 F.count_if(F.col("demand_zscore").isNull()).alias("null_scores")))


def high_demand_episodes(scored: DataFrame, params: DemandParams = DEMAND) -> DataFrame:
    """Runs of consecutive high-demand buckets per pick-up zone.

    Each row is one episode: its zone, start (the first bucket's start), end
    (the last bucket's end), number of buckets, trips and peak z-score. Buckets
    are consecutive when their numbers differ by one; a bucket without trips
    or without a high-demand flag ends the run. Within a zone the high buckets
    are numbered in time order, and ``bucket - number`` is constant along a
    run, so one aggregation on (zone, that difference) collects each run.

    The window sorts each zone's high-demand buckets only: at most one row per
    zone and 15-minute bucket of the whole span, however many trips a zone has.
    """
    width = params.bucket_seconds
    high = scored.filter(F.col("high_demand") == 1).select(
        *BUCKET_KEYS, "trips_in_window", "demand_zscore")
    order = Window.partitionBy("PULocationID").orderBy("time_bucket")
    runs = high.withColumn("run", F.col("time_bucket") - F.row_number().over(order))
    episodes = runs.groupBy("PULocationID", "run").agg(
        F.min("time_bucket").alias("first_bucket"),
        F.max("time_bucket").alias("last_bucket"),
        F.count(F.lit(1)).alias("buckets"),
        F.sum("trips_in_window").alias("trips"),
        F.max("demand_zscore").alias("peak_zscore"))
    return episodes.select(
        "PULocationID",
        F.timestamp_seconds(F.col("first_bucket") * width).alias("episode_start"),
        F.timestamp_seconds((F.col("last_bucket") + 1) * width).alias("episode_end"),
        F.col("buckets").cast("int").alias("buckets"),
        F.col("trips").cast("bigint").alias("trips"),
        "peak_zscore")
