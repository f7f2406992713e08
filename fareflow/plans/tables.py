"""Where the tables of a data folder live, and the shared early stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.baseline import label_surge
from fareflow.operators.clean import clean_trips
from fareflow.operators.features import add_rates, add_time_features
from fareflow.sources.lookups import read_platform_names, read_zones
from fareflow.sources.trips import load_trips

# Trip sources of a data folder: one table per file layout.
TRIP_SOURCES = ("hv_trips", "legacy_trips")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trip_paths(data_dir: str, sources: tuple[str, ...] = TRIP_SOURCES) -> list[str]:
    return [table_path(data_dir, s) for s in sources]


def trips(spark: SparkSession, data_dir: str,
          sources: tuple[str, ...] = TRIP_SOURCES) -> DataFrame:
    """All trip rows of the folder in the target schema."""
    return load_trips(spark, trip_paths(data_dir, sources))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, "taxi_zones"))


def platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_platform_names(spark, table_path(data_dir, "platform_names"))


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "surge_features"))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "scored_trips"))


def cleaned(spark: SparkSession, data_dir: str,
            sources: tuple[str, ...] = TRIP_SOURCES) -> DataFrame:
    """Cleaned trips with time and rate features."""
    return trips(spark, data_dir, sources).transform(clean_trips) \
        .transform(add_time_features).transform(add_rates)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with median, multiplier and surge label."""
    return label_surge(cleaned(spark, data_dir))
