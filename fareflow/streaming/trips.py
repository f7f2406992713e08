"""Streaming jobs over trip files as they arrive in a folder.

Each job reads new files with a declared layout, aligns them to the target
schema, and records progress in a checkpoint folder so a stopped job resumes
where it left off. ``run_until_caught_up`` processes everything present and
stops (``availableNow``); the same queries run continuously with a processing
time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.config import DEMAND
from fareflow.operators.baseline import label_with_medians
from fareflow.operators.clean import clean_trips
from fareflow.operators.demand import (BUCKET_KEYS, add_time_bucket, fit_demand_baseline,
                                       score_buckets)
from fareflow.operators.features import add_rates, add_time_features
from fareflow.functions import hour_utc, weekday_utc
from fareflow.schema import CURRENT_LAYOUT, PLACE_SCHEMA, TRIP_SCHEMA
from fareflow.session import ensure_utc
from fareflow.sources.trips import align_to_schema, group_files_by_schema
from fareflow.streaming.upsert import batch_writer, committed_attempts, read_current


def trip_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                layout: T.StructType = CURRENT_LAYOUT, files_per_batch: int | None = None,
                with_file: bool = False) -> DataFrame:
    """New trip files under ``folder`` (a path or a glob) matching ``file_pattern``, in the target schema.

    Every file is read with the declared ``layout``: a column of another type fails
    the batch, and a column that a file lacks is null. ``with_file`` adds ``source_file``,
    by which ``require_layout`` can refuse such files.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(layout).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.parquet(folder)
    if with_file:
        return align_to_schema(files.withColumn("source_file", F.col("_metadata.file_path")),
                               T.StructType(TRIP_SCHEMA.fields + PLACE_SCHEMA.fields[:1]))
    return align_to_schema(files, TRIP_SCHEMA)


def run_until_caught_up(writer, checkpoint: str):
    """Start a query that processes all available input, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def require_layout(spark: SparkSession, files: list[str], layout: T.StructType = CURRENT_LAYOUT) -> None:
    """Fail if a file lacks a column of ``layout``; only footers are read."""
    wanted = {f.name for f in layout.fields}
    for schema, group in group_files_by_schema(spark, files).values():
        missing = sorted(wanted - {f.name for f in schema.fields})
        if missing:
            raise ValueError(f"{group[0]} lacks the declared columns {missing}")


def ingest(spark: SparkSession, folder: str, table: str, checkpoint: str,
           file_pattern: str = "*.parquet") -> DataFrame:
    """Append arriving trip files to a trip table, each file exactly once; return the table.

    A file that lacks a declared column stops the stream before any row of its batch is
    written: reading it would silently give nulls. Each batch is committed as a whole under
    its number, so a restart neither loses nor repeats rows.
    """
    append = batch_writer(table)

    def checked(batch: DataFrame, batch_id: int) -> None:
        files = [r.source_file for r in batch.select("source_file").distinct().collect()]
        require_layout(batch.sparkSession, files)
        append(batch.drop("source_file"), batch_id)

    stream = trip_stream(spark, folder, file_pattern, with_file=True)
    run_until_caught_up(stream.writeStream.foreachBatch(checked), checkpoint)
    batches = committed_attempts(spark, table)
    return spark.read.schema(TRIP_SCHEMA).parquet(*batches) if batches else spark.createDataFrame([], TRIP_SCHEMA)


def bucket_demand_updates(trips: DataFrame) -> DataFrame:
    """Running trip count per zone and 15-minute bucket of cleaned streamed trips.

    No watermark: a trip is counted in its bucket however late it arrives, so
    state holds one count per (zone, bucket) seen.
    """
    counted = add_time_bucket(clean_trips(trips)).groupBy(*BUCKET_KEYS).agg(
        F.count(F.lit(1)).alias("trips_in_window"))
    return counted.withColumn("bucket_start",
                              F.timestamp_seconds(F.col("time_bucket") * DEMAND.bucket_seconds))


def maintain_bucket_demand(spark: SparkSession, folder: str, table: str, checkpoint: str,
                           file_pattern: str = "*.parquet") -> DataFrame:
    """Keep the bucket count table current; return its latest state."""
    updates = bucket_demand_updates(trip_stream(spark, folder, file_pattern))
    run_until_caught_up(updates.writeStream.outputMode("update")
                        .foreachBatch(batch_writer(table)), checkpoint)
    current = read_current(spark, table, BUCKET_KEYS, ["bucket_start", "trips_in_window"])
    if current is None:
        current = spark.createDataFrame([], "PULocationID bigint, time_bucket bigint, "
                                            "bucket_start timestamp, trips_in_window bigint")
    return current.select("PULocationID", "time_bucket", "bucket_start", "trips_in_window")


def platform_hourly_updates(trips: DataFrame) -> DataFrame:
    """Running trips, fare and driver pay totals per licence and request hour."""
    return (trips.groupBy("hvfhs_license_num",
                          F.date_trunc("hour", "request_datetime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("base_passenger_fare").alias("fare_total"),
                 F.sum("driver_pay").alias("driver_pay_total")))


def maintain_platform_hourly(spark: SparkSession, folder: str, table: str, checkpoint: str,
                             file_pattern: str = "*.parquet") -> DataFrame:
    """Keep hourly platform totals current over the raw stream; return the latest state."""
    updates = platform_hourly_updates(trip_stream(spark, folder, file_pattern))
    run_until_caught_up(updates.writeStream.outputMode("update")
                        .foreachBatch(batch_writer(table)), checkpoint)
    keys = ["hvfhs_license_num", "hour_start"]
    current = read_current(spark, table, keys, ["trips", "fare_total", "driver_pay_total"])
    if current is None:
        current = spark.createDataFrame([], "hvfhs_license_num string, hour_start timestamp, "
                                            "trips bigint, fare_total double, "
                                            "driver_pay_total double")
    return current


def surge_updates(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """Running labelled trips, surge trips and sum of multipliers per zone and bucket.

    ``medians`` is a stored fare baseline; each arriving trip is labelled against it.
    """
    cleaned = clean_trips(trips).transform(add_time_features).transform(add_rates)
    labelled = label_with_medians(cleaned, medians).where(F.col("is_surge").isNotNull())
    return add_time_bucket(labelled).groupBy(*BUCKET_KEYS).agg(
        F.count(F.lit(1)).alias("labelled_trips"), F.sum("is_surge").alias("surge_trips"),
        F.sum("surge_multiplier").alias("multiplier_total"))


def monitor_surge(spark: SparkSession, folder: str, medians: str, table: str, checkpoint: str,
                  file_pattern: str = "*.parquet") -> DataFrame:
    """Keep surge shares per zone and bucket current; return their latest state.

    ``medians`` is where the fare baseline was stored before the stream started. It doesn't
    change while the stream runs, nor when it goes on after a stop, so every trip is
    measured against the same fares. Late trips update their own bucket, however late.
    """
    updates = surge_updates(trip_stream(spark, folder, file_pattern), spark.read.parquet(medians))
    run_until_caught_up(updates.writeStream.outputMode("update")
                        .foreachBatch(batch_writer(table)), checkpoint)
    sums = ["labelled_trips", "surge_trips", "multiplier_total"]
    current = read_current(spark, table, BUCKET_KEYS, sums)
    if current is None:
        current = spark.createDataFrame([], "PULocationID bigint, time_bucket bigint, labelled_trips bigint, "
                                            "surge_trips bigint, multiplier_total double")
    return current.select(
        *BUCKET_KEYS, F.timestamp_seconds(F.col("time_bucket") * DEMAND.bucket_seconds).alias("bucket_start"),
        "labelled_trips", "surge_trips", (F.col("surge_trips") / F.col("labelled_trips")).alias("surge_share"),
        (F.col("multiplier_total") / F.col("labelled_trips")).alias("mean_multiplier"))


def high_demand_buckets(bucket_table: DataFrame) -> DataFrame:
    """Buckets of the maintained table whose z-score against the zone's hour and
    weekday history is at least the high-demand threshold."""
    start = F.col("bucket_start")
    counts = bucket_table.select(*BUCKET_KEYS, hour_utc(start).alias("hour_of_day"),
                                 weekday_utc(start).alias("day_of_week"), "trips_in_window")
    scored = score_buckets(counts, fit_demand_baseline(counts))
    return scored.filter(F.col("high_demand") == 1).select(
        *BUCKET_KEYS, "trips_in_window", "avg_demand", "std_demand", "demand_zscore")
