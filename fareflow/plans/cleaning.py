"""Cleaning reports and the per-trip features of cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import clean as cl
from fareflow.operators import profile as prof
from fareflow.operators.encode import fit_index, index_report
from fareflow.operators.explore import pay_by_platform
from fareflow.operators.features import add_driver_pay_ratio, add_fee_flags
from fareflow.plans import tables
from fareflow.schema import TRIP_COLUMNS
from fareflow.sources.lookups import attach_zone, zones_are_small

FARE_BAND_PROBABILITIES = [0.001, 0.01, 0.99, 0.999]
CLEAN_PROFILE_COLUMNS = ["base_passenger_fare", "trip_miles", "trip_time", "driver_pay",
                         "tips", "fare_per_mile"]


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible single-rider trips, in the target schema."""
    return cl.clean_trips(tables.trips(spark, data_dir)).select(*TRIP_COLUMNS)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows remaining and removed after each cleaning rule, in order."""
    return cl.cleaning_loss(tables.trips(spark, data_dir))


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min, max of fare, distance, time, pay, tips, fare per mile."""
    return prof.column_profile(tables.cleaned(spark, data_dir), CLEAN_PROFILE_COLUMNS)


def fare_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail quantiles of fare per mile before the fare-per-mile band is applied."""
    trips = cl.before_fare_band(tables.trips(spark, data_dir)) \
        .withColumn("fare_per_mile", cl.fare_per_mile())
    return prof.quantiles(trips, ["fare_per_mile"], FARE_BAND_PROBABILITIES).select("p", "value")


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, month, weekend flag and wait seconds of each cleaned trip."""
    return tables.cleaned(spark, data_dir).select(
        "request_datetime", "pickup_datetime", "hour_of_day", "day_of_week", "month",
        "is_weekend", "wait_time_secs")


def trip_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile and fare per minute of each cleaned trip."""
    return tables.cleaned(spark, data_dir).select(
        "trip_miles", "trip_time", "base_passenger_fare", "fare_per_mile", "fare_per_min")


def driver_pay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver pay over base fare, clipped at 2, for each cleaned trip."""
    return tables.cleaned(spark, data_dir).transform(add_driver_pay_ratio).select(
        "driver_pay", "base_passenger_fare", "driver_pay_ratio")


def fee_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toll, airport fee and congestion surcharge flags of each cleaned trip."""
    return tables.cleaned(spark, data_dir).transform(add_fee_flags).select(
        "tolls", "airport_fee", "congestion_surcharge", "has_toll", "has_airport_fee",
        "has_congestion_surcharge")


def with_boroughs(trips: DataFrame, zones: DataFrame, small: bool | None = None) -> DataFrame:
    """Pick-up and drop-off borough names (PU_Borough, DO_Borough)."""
    if small is None:
        small = zones_are_small(zones)
    trips = attach_zone(trips, zones, "PU", {"Borough": "PU_Borough"}, small)
    return attach_zone(trips, zones, "DO", {"Borough": "DO_Borough"}, small)


def zone_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-up and drop-off borough of each cleaned trip."""
    return with_boroughs(cl.clean_trips(tables.trips(spark, data_dir)),
                         tables.zones(spark, data_dir)).select(
        "PULocationID", "DOLocationID", "PU_Borough", "DO_Borough")


def license_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index of licences over cleaned trips."""
    trips = cl.clean_trips(tables.trips(spark, data_dir)).select("hvfhs_license_num")
    model = fit_index(trips, "hvfhs_license_num", "license_index")
    return index_report(trips, model, "hvfhs_license_num", "license_index")


def borough_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index of pick-up and drop-off boroughs, null reserved last."""
    trips = with_boroughs(cl.clean_trips(tables.trips(spark, data_dir)),
                          tables.zones(spark, data_dir)).select("PU_Borough", "DO_Borough")
    parts = []
    for side in ("PU", "DO"):
        col = f"{side}_Borough"
        model = fit_index(trips, col, f"{side}_borough_index", handle_invalid="keep")
        rep = index_report(trips, model, col, "borough_index", keep_nulls=True)
        parts.append(rep.select(F.lit(side).alias("side"), F.col(col).alias("borough"),
                                "trips", "borough_index"))
    return parts[0].unionByName(parts[1])


def driver_pay_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped pay ratio and trips paid over twice the fare, per licence."""
    return pay_by_platform(cl.clean_trips(tables.trips(spark, data_dir)))
