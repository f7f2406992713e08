"""Zone and platform lookups: small dimension tables joined onto trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions import zone_id

# Zone lookup as published: every column is text, as read from a CSV with a
# header and no type inference.
ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.StringType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Dimensions are broadcast only while they stay under this many rows; the
# zone lookup has 265 and the platform list a handful, so the check is cheap.
MAX_BROADCAST_ROWS = 100_000


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a CSV with header or from parquet."""
    if path.lower().endswith(".csv"):
        return spark.read.schema(ZONE_SCHEMA).option("header", True).csv(path)
    return spark.read.parquet(path).select(*[F.col(f.name).cast("string")
                                             for f in ZONE_SCHEMA.fields])


def read_platform_names(spark: SparkSession, path: str) -> DataFrame:
    """Licence code to business name."""
    return spark.read.parquet(path).select("hvfhs_license_num", "business_name")


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension for broadcast after checking it is small.

    Counting at most ``max_rows + 1`` rows bounds the check itself. A larger
    table is returned unmarked, so the planner (with AQE) picks the join.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def zone_attributes(zones: DataFrame, prefix: str, columns: dict[str, str]) -> DataFrame:
    """Zone id (as integer) plus renamed attributes, ready to join on ``prefix`` id.

    ``columns`` maps lookup column to output name. Ids that are not numbers
    cannot match any trip and are left out; one row is kept per id, so a join
    never multiplies trips.
    """
    key = f"{prefix}LocationID"
    out = zones.select(zone_id("LocationID").alias(key),
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    return out.filter(F.col(key).isNotNull()).dropDuplicates([key])


def zones_are_small(zones: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether the zone lookup (distinct numeric ids) is small enough to broadcast.

    Every ``zone_attributes`` projection of one lookup has the same rows, so a
    job joining several of them checks once and passes the answer on.
    """
    return is_small(zone_attributes(zones, "", {}), max_rows)


def attach_zone(trips: DataFrame, zones: DataFrame, prefix: str,
                columns: dict[str, str], small: bool | None = None) -> DataFrame:
    """Left-join zone attributes onto trips by ``{prefix}LocationID``.

    Never adds or removes trip rows: the lookup key is unique, and a null or
    unknown id gives null attributes. ``small`` is the answer of
    ``zones_are_small`` when the caller has it; otherwise the lookup is checked
    here. Only a small lookup is broadcast.
    """
    side = zone_attributes(zones, prefix, columns)
    if small is None:
        small = zones_are_small(zones)
    return trips.join(F.broadcast(side) if small else side, on=f"{prefix}LocationID",
                      how="left")
