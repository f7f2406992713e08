"""Fixed schemas: the trip target schema, the feature checkpoint and feature sets."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 trip columns every source is cast to, in output order. Monthly trip
# files drift (integer widths, time zone on timestamps, added and removed
# columns); loading aligns each file to this schema by column name.
TRIP_SCHEMA = T.StructType([
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("bcf", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
])

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Where a trip stands in its source files. Trips have no id of their own, and exact
# copies are common, so this is what tells one row from another.
PLACE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
])
PLACE = [f.name for f in PLACE_SCHEMA.fields]

# The current monthly file layout, as delivered: timestamps without time zone,
# 64-bit zone ids, the newer congestion fee. Streams declare it so every
# arriving file is read with the same types.
CURRENT_LAYOUT = T.StructType([
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampNTZType()),
    T.StructField("on_scene_datetime", T.TimestampNTZType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("bcf", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
    T.StructField("access_a_ride_flag", T.StringType()),
    T.StructField("wav_request_flag", T.StringType()),
    T.StructField("wav_match_flag", T.StringType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
])

# Numeric trip columns that the trip profile describes.
PROFILE_COLUMNS = [
    "trip_miles", "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax",
    "congestion_surcharge", "airport_fee", "tips", "driver_pay",
]

# Columns of the feature checkpoint written by the feature job, with types.
FEATURE_TABLE_SCHEMA = T.StructType([
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("wait_time_secs", T.LongType()),
    T.StructField("fare_per_mile", T.DoubleType()),
    T.StructField("fare_per_min", T.DoubleType()),
    T.StructField("is_surge", T.IntegerType()),
    T.StructField("high_demand", T.IntegerType()),
    T.StructField("demand_zscore", T.DoubleType()),
    T.StructField("driver_pay_ratio", T.DoubleType()),
    T.StructField("license_index", T.DoubleType()),
    T.StructField("has_toll", T.IntegerType()),
    T.StructField("has_airport_fee", T.IntegerType()),
    T.StructField("has_congestion_surcharge", T.IntegerType()),
    T.StructField("PU_borough_index", T.DoubleType()),
    T.StructField("DO_borough_index", T.DoubleType()),
])

LABEL = "is_surge"

# Model feature sets, in vector order.
MANUAL_16 = [
    "PULocationID", "DOLocationID", "PU_borough_index", "DO_borough_index",
    "license_index", "trip_time", "has_toll", "has_airport_fee",
    "has_congestion_surcharge", "hour_of_day", "day_of_week", "month",
    "is_weekend", "wait_time_secs", "demand_zscore", "high_demand",
]
FULL_23 = [
    "PULocationID", "DOLocationID", "PU_borough_index", "DO_borough_index",
    "license_index", "trip_miles", "trip_time", "base_passenger_fare", "tips",
    "driver_pay", "fare_per_mile", "fare_per_min", "driver_pay_ratio", "has_toll",
    "has_airport_fee", "has_congestion_surcharge", "hour_of_day", "day_of_week",
    "month", "is_weekend", "wait_time_secs", "demand_zscore", "high_demand",
]
NO_RATES_21 = [c for c in FULL_23 if c not in ("fare_per_mile", "fare_per_min")]

FEATURE_SETS = {"full23": FULL_23, "no_rates21": NO_RATES_21, "manual16": MANUAL_16}
