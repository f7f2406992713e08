"""Exploratory reports over all trips: demand by time, zone, platform and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import EXPLORE
from fareflow.functions import hour_utc, weekday_utc
from fareflow.operators import explore as ex
from fareflow.plans import tables
from fareflow.sources.lookups import attach_zone, small_side, zones_are_small


def trips_per_request_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of day of the request."""
    return ex.count_by(tables.trips(spark, data_dir), hour_utc("request_datetime"),
                       "request_hour")


def trips_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday of the request, 1 = Sunday."""
    return ex.count_by(tables.trips(spark, data_dir), weekday_utc("request_datetime"),
                       "day_of_week")


def weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday with English names, Monday to Sunday."""
    return ex.weekday_names(tables.trips(spark, data_dir))


def demand_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per mile per pick-up zone and hour, with zone names.

    One aggregate gives both measures (no self-join of two aggregates); the
    zone names are joined onto the aggregate, not onto the trips.
    """
    agg = ex.zone_hour_demand_price(ex.chart_rates(tables.trips(spark, data_dir)))
    named = attach_zone(agg, tables.zones(spark, data_dir), "PU",
                        {"Zone": "zone", "Borough": "borough"})
    return named.select("PULocationID", "pickup_hour", "trips", "avg_fare_per_mile",
                        "zone", "borough")


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per licence with business name and percentage of all trips."""
    counts = (tables.trips(spark, data_dir).groupBy("hvfhs_license_num")
              .agg(F.count(F.lit(1)).alias("num_trips")))
    names = small_side(tables.platforms(spark, data_dir).dropDuplicates(["hvfhs_license_num"]))
    joined = counts.join(names, on="hvfhs_license_num", how="left").withColumn(
        "business_name", F.coalesce(F.col("business_name"), F.lit("Unknown")))
    return (ex.share_of_total(joined, "num_trips", "pct")
            .select("hvfhs_license_num", "business_name", "num_trips", "pct")
            .orderBy("num_trips", "hvfhs_license_num"))


def fare_time_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-in-a-thousand sample of duration and fare of plausible trips."""
    c = F.col
    cond = ((c("trip_time") > 0) & (c("trip_time") <= EXPLORE.max_scatter_time)
            & (c("base_passenger_fare") > 0) & (c("trip_miles") < EXPLORE.max_scatter_miles))
    return ex.scatter_sample(tables.trips(spark, data_dir),
                             ["trip_time", "base_passenger_fare"], cond)


def fare_distance_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-in-a-thousand sample of distance and fare of plausible trips."""
    c = F.col
    cond = ((c("trip_miles") > 0) & (c("trip_miles") < EXPLORE.max_scatter_miles)
            & (c("base_passenger_fare") > 0))
    return ex.scatter_sample(tables.trips(spark, data_dir),
                             ["trip_miles", "base_passenger_fare"], cond)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare between pick-up and drop-off boroughs."""
    zones = tables.zones(spark, data_dir)
    trips = tables.trips(spark, data_dir).select("PULocationID", "DOLocationID",
                                                 "base_passenger_fare")
    small = zones_are_small(zones)
    trips = attach_zone(trips, zones, "PU", {"Borough": "pu_borough"}, small)
    trips = attach_zone(trips, zones, "DO", {"Borough": "do_borough"}, small)
    return ex.borough_flows(trips)


def wait_time_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-negative wait per pick-up zone and request hour."""
    return ex.wait_by_zone_hour(tables.trips(spark, data_dir))
