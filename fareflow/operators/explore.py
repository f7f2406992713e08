"""Exploratory reports: demand by time, zone and platform, price and wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.config import EXPLORE, PAY_RATIO_CAP, ExploreBounds
from fareflow.functions import epoch_seconds, hour_utc, month_start, negative_to_null, ratio

# English weekday names by Spark's dayofweek number (1 = Sunday .. 7 = Saturday).
DAY_NAMES = {1: "Sunday", 2: "Monday", 3: "Tuesday", 4: "Wednesday",
             5: "Thursday", 6: "Friday", 7: "Saturday"}


def count_by(df: DataFrame, key: F.Column, name: str, count_col: str = "trip_count") -> DataFrame:
    """Rows per value of an expression, ordered by it."""
    return (df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_col))
            .orderBy(name))


def weekday_names(df: DataFrame, count_col: str = "trip_count") -> DataFrame:
    """Trips per weekday with English names, Monday first (day_order 1..7)."""
    dow = F.dayofweek("request_datetime")
    names = F.create_map(*[x for k, v in DAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    counts = (df.filter(F.col("request_datetime").isNotNull())
              .groupBy(dow.alias("dow")).agg(F.count(F.lit(1)).alias(count_col)))
    return (counts.select(((F.col("dow") + 5) % 7 + 1).cast("int").alias("day_order"),
                          names[F.col("dow")].alias("day_name"), count_col)
            .orderBy("day_order"))


def chart_rates(df: DataFrame, b: ExploreBounds = EXPLORE) -> DataFrame:
    """Trips with a positive fare and distance under the chart cap, fare_per_mile in (0, cap]."""
    fpm = ratio("base_passenger_fare", "trip_miles")
    return (df.filter((F.col("trip_miles") > 0) & (F.col("base_passenger_fare") > 0)
                      & (F.col("trip_miles") < b.max_scatter_miles))
            .withColumn("fare_per_mile", fpm)
            .filter((F.col("fare_per_mile") > 0)
                    & (F.col("fare_per_mile") <= b.max_chart_fare_per_mile)))


def zone_hour_demand_price(df: DataFrame) -> DataFrame:
    """Trips and mean fare per mile per pick-up zone and pick-up hour, in one aggregate."""
    return (df.groupBy("PULocationID", hour_utc("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("fare_per_mile").alias("avg_fare_per_mile")))


def share_of_total(df: DataFrame, count_col: str, out: str = "pct") -> DataFrame:
    """100 * count / total over an already aggregated (small) frame.

    The total is a single-partition window, so use it only on aggregates whose
    row count is bounded (platforms, classes).
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, F.lit(100.0) * F.col(count_col) / total)


def scatter_sample(df: DataFrame, columns: list[str], condition: F.Column,
                   b: ExploreBounds = EXPLORE) -> DataFrame:
    """A Bernoulli sample of qualifying rows' ``columns`` for a scatter plot."""
    return df.filter(condition).select(*columns).sample(
        withReplacement=False, fraction=b.sample_fraction, seed=b.sample_seed)


def negative_waits(df: DataFrame) -> DataFrame:
    """Per licence: trips, trips picked up before the request, share, smallest wait."""
    wait = epoch_seconds("pickup_datetime") - epoch_seconds("request_datetime")
    return (df.groupBy("hvfhs_license_num")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(wait < 0).alias("negative_waits"),
                 F.min(wait).cast("bigint").alias("min_wait_secs"))
            .withColumn("share", F.col("negative_waits") / F.col("trips"))
            .select("hvfhs_license_num", "trips", "negative_waits", "share", "min_wait_secs"))


def monthly_volume(df: DataFrame) -> DataFrame:
    """Trips, fare total and mean fare per request month and licence."""
    return (df.groupBy(month_start("request_datetime").alias("month_start"),
                       "hvfhs_license_num")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("base_passenger_fare").alias("fare_total"),
                 F.avg("base_passenger_fare").alias("avg_fare")))


def borough_flows(df: DataFrame) -> DataFrame:
    """Trips and mean fare per (pick-up borough, drop-off borough)."""
    return (df.groupBy("pu_borough", "do_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("base_passenger_fare").alias("avg_fare")))


def wait_by_zone_hour(df: DataFrame) -> DataFrame:
    """Mean non-negative wait per pick-up zone and request hour."""
    wait = negative_to_null(epoch_seconds("pickup_datetime") - epoch_seconds("request_datetime"))
    return (df.withColumn("wait", wait)
            .groupBy("PULocationID", hour_utc("request_datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("wait").isNull()).alias("null_waits"),
                 F.avg("wait").alias("avg_wait_secs")))


def pay_by_platform(df: DataFrame, cap: float = PAY_RATIO_CAP) -> DataFrame:
    """Mean clipped pay ratio and trips paid over ``cap`` x fare, per licence."""
    r = ratio("driver_pay", "base_passenger_fare")
    return (df.groupBy("hvfhs_license_num")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.when(r > cap, F.lit(float(cap))).otherwise(r)).alias("avg_pay_ratio"),
                 F.count_if(r > cap).alias("over_two")))
