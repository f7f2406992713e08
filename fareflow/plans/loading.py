"""Loading and data-quality reports over all trip rows, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import CLEANING
from fareflow.operators import profile as prof
from fareflow.operators.clean import outlier_bounds
from fareflow.operators.explore import monthly_volume, negative_waits
from fareflow.plans import tables
from fareflow.schema import PROFILE_COLUMNS
from fareflow.sources.trips import load_trips, schema_drift, source_schema

TAIL_PROBABILITIES = [0.001, 0.01, 0.99, 0.999, 0.9999]
TAIL_COLUMNS = ["trip_miles", "trip_time", "base_passenger_fare", "driver_pay"]
TIP_PROBABILITIES = [0.95, 0.99, 0.999]


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip file of both layouts in the 18-column target schema."""
    return tables.trips(spark, data_dir)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip source and column: source type, target type and load action."""
    return schema_drift(spark, {s: tables.table_path(data_dir, s) for s in tables.TRIP_SOURCES})


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min, max of ten numeric trip columns."""
    return prof.column_profile(tables.trips(spark, data_dir), PROFILE_COLUMNS)


def duplicate_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-up instants shared by several trips, busiest first."""
    return (prof.repeated_values(tables.trips(spark, data_dir), "pickup_datetime", 2)
            .orderBy(F.col("trip_count").desc(), F.col("pickup_datetime").asc()))


def busiest_pickup_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pick-up instants with the most trips."""
    return prof.top_values(tables.trips(spark, data_dir), "pickup_datetime", 5)


def null_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls of the nullable trip columns per source and request month."""
    nullable = {"null_pickup_zone": "PULocationID", "null_congestion": "congestion_surcharge",
                "null_airport_fee": "airport_fee", "null_shared_match": "shared_match_flag"}
    parts = [prof.null_counts_by_month(load_trips(spark, tables.table_path(data_dir, s)),
                                       s, nullable)
             for s in tables.TRIP_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fare_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail quantiles of distance, duration, fare and pay over all trips."""
    return prof.quantiles(tables.trips(spark, data_dir), TAIL_COLUMNS, TAIL_PROBABILITIES)


def tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper quantiles of tips among trips inside the outlier bounds."""
    inside = tables.trips(spark, data_dir).filter(outlier_bounds(CLEANING))
    return prof.quantiles(inside, ["tips"], TIP_PROBABILITIES).select("p", "value")


def negative_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up before their request, per licence."""
    return negative_waits(tables.trips(spark, data_dir))


def monthly_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fare total and mean fare per request month and licence."""
    return monthly_volume(tables.trips(spark, data_dir))


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip source: rows, distinct rows and surplus copies of identical rows.

    Each source is compared in its own columns (not the target schema, which
    drops some), so two rows count as copies only if every column they were
    published with agrees. This is the exact check behind the pick-up-instant
    report, which only hints at duplicates.
    """
    parts = []
    for s in tables.TRIP_SOURCES:
        path = tables.table_path(data_dir, s)
        rows = load_trips(spark, path, target=source_schema(spark, path))
        parts.append(prof.repeated_rows(rows, s))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
