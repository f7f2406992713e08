"""Streaming reports over the current-layout trip files of a data folder.

Each call starts fresh progress and output folders under the shared folder,
processes every file present, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.baseline import fit_fare_baseline
from fareflow.plans import tables
from fareflow.session import new_work_path
from fareflow.streaming import trips as st


def _trips(data_dir: str) -> str:
    """Current-layout trip tables of a data folder, each one file or a folder of files."""
    return f"{data_dir}/hv_trips*.parquet"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_path(spark, name)
    return f"{root}/table", f"{root}/progress"


def streaming_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving trip files appended exactly once to a typed trip table."""
    table, progress = _paths(spark, "trip_ingest")
    return st.ingest(spark, _trips(data_dir), table, progress)


def streaming_bucket_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute zone demand counts kept current as cleaned trips stream in."""
    table, progress = _paths(spark, "bucket_demand")
    return st.maintain_bucket_demand(spark, _trips(data_dir), table, progress)


def streaming_platform_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips, fare and pay totals per licence over the raw stream."""
    table, progress = _paths(spark, "platform_hourly")
    return st.maintain_platform_hourly(spark, _trips(data_dir), table, progress)


def streaming_surge_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge share per zone and 15-minute bucket, kept current as trips stream in.

    The fare baseline comes from all trips known so far and is stored before the stream starts.
    """
    table, progress = _paths(spark, "surge_monitor")
    medians = new_work_path(spark, "surge_monitor_medians")
    fit_fare_baseline(tables.cleaned(spark, data_dir)).write.parquet(medians)
    return st.monitor_surge(spark, _trips(data_dir), medians, table, progress)


def streaming_high_demand_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-demand zone buckets over the streamed bucket counts."""
    table, progress = _paths(spark, "bucket_demand")
    buckets = st.maintain_bucket_demand(spark, _trips(data_dir), table, progress)
    return st.high_demand_buckets(buckets)
