"""Surge label reports: baseline, labels and where and when surges happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.config import SURGE
from fareflow.functions import month_start
from fareflow.operators import alternatives
from fareflow.operators import baseline as bl
from fareflow.operators.demand import attach_demand, demand_signal
from fareflow.operators.explore import DAY_NAMES
from fareflow.operators.fares import with_expected_fare
from fareflow.operators.features import add_driver_pay_ratio
from fareflow.plans import tables
from fareflow.sources.lookups import attach_zone, zones_are_small


def fare_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fare per mile and trips per licence, zone, request hour and weekday."""
    return bl.fit_fare_baseline(tables.cleaned(spark, data_dir)).select(
        "hvfhs_license_num", "PULocationID", "hour_of_day", "day_of_week", "trips",
        "median_fare_per_mile")


def label_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trip with its group median, surge multiplier and 0/1 label."""
    return tables.labelled(spark, data_dir).select(
        "hvfhs_license_num", "PULocationID", "request_datetime", "hour_of_day",
        "day_of_week", "fare_per_mile", "median_fare_per_mile", "surge_multiplier",
        "is_surge")


def fare_median_baseline_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trip with its own group's median fare per mile.

    Computed as aggregate + join (the same values a per-group window gives,
    see ``group_median_window``) so a group holding a large share of all trips
    is aggregated partially rather than sorted in one task.
    """
    trips = tables.cleaned(spark, data_dir)
    with_median = bl.apply_fare_baseline(trips, bl.fit_fare_baseline(trips))
    return with_median.select("hvfhs_license_num", "PULocationID", "hour_of_day",
                              "day_of_week", "fare_per_mile",
                              F.col("median_fare_per_mile").alias("group_median"))


def surge_threshold_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 75th percentile of the surge multiplier and how many trips reach it."""
    return bl.multiplier_threshold(tables.labelled(spark, data_dir), 0.75)


def _labelled_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.labelled(spark, data_dir).filter(F.col("is_surge").isNotNull())


def surge_rate_by_platform_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of surge-priced trips per licence, pick-up zone and request hour."""
    return (_labelled_only(spark, data_dir)
            .groupBy("hvfhs_license_num", "PULocationID", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("is_surge") == 1).alias("surge_trips"))
            .withColumn("surge_rate", F.col("surge_trips") / F.col("trips")))


def hourly_surge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, surge and unlabelled trips and the surge share per request hour."""
    return (tables.labelled(spark, data_dir).groupBy("hour_of_day")
            .agg(F.count("is_surge").alias("labelled"),
                 F.count_if(F.col("is_surge") == 1).alias("surge_trips"),
                 F.count_if(F.col("is_surge").isNull()).alias("unlabelled"))
            .withColumn("surge_share", F.try_divide(F.col("surge_trips"), F.col("labelled")))
            .orderBy("hour_of_day"))


def _surge_with_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = tables.cleaned(spark, data_dir)
    return attach_demand(bl.label_surge(trips), demand_signal(trips))


def high_demand_surge_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (is_surge, high_demand) pair, nulls included."""
    return (_surge_with_demand(spark, data_dir).groupBy("is_surge", "high_demand")
            .agg(F.count(F.lit(1)).alias("trips")))


def combined_surge_demand_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trip: surge label, high-demand flag and their three-valued AND."""
    return bl.combined_label(_surge_with_demand(spark, data_dir)).select(
        "request_datetime", "PULocationID", "is_surge", "high_demand", "surge_and_demand")


def expected_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trip's fare against that of like trips, and whether either measure calls it a surge."""
    trips = with_expected_fare(tables.labelled(spark, data_dir)).withColumn(
        "fare_ratio", F.col("base_passenger_fare") / F.col("expected_fare"))
    return trips.select(
        "hvfhs_license_num", "PULocationID", "DOLocationID", "request_datetime", "trip_miles", "trip_time",
        "base_passenger_fare", "expected_fare", "fare_ratio",
        (F.col("fare_ratio") >= SURGE.threshold).cast("int").alias("surge_by_fare"),
        F.col("is_surge").alias("surge_by_mile"))


def surge_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often riders could have avoided a surge price by switching platform or waiting."""
    return alternatives.surge_alternatives(tables.labelled(spark, data_dir))


def top_surge_zones(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pick-up zones with the most surge trips, with share, name and borough."""
    per_zone = (_labelled_only(spark, data_dir).groupBy("PULocationID")
                .agg(F.count_if(F.col("is_surge") == 1).alias("surge_trips"),
                     F.count(F.lit(1)).alias("labelled_trips"))
                .filter(F.col("surge_trips") > 0))
    order = [F.col("surge_trips").desc(), F.col("PULocationID").asc()]
    top = per_zone.orderBy(*order).limit(n)
    named = attach_zone(top, tables.zones(spark, data_dir), "PU",
                        {"Zone": "zone_name", "Borough": "borough"})
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "PULocationID", "zone_name", "borough", "surge_trips", "labelled_trips",
        (F.col("surge_trips") / F.col("labelled_trips")).alias("surge_share"))


def borough_surge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up borough: labelled trips, surge trips and share, mean multiplier."""
    trips = attach_zone(_labelled_only(spark, data_dir), tables.zones(spark, data_dir),
                        "PU", {"Borough": "borough"})
    return (trips.groupBy("borough")
            .agg(F.count(F.lit(1)).alias("labelled_trips"),
                 F.count_if(F.col("is_surge") == 1).alias("surge_trips"),
                 F.avg("surge_multiplier").alias("mean_multiplier"))
            .select("borough", "labelled_trips", "surge_trips",
                    (F.col("surge_trips") / F.col("labelled_trips")).alias("surge_share"),
                    "mean_multiplier"))


def _surge_counts(trips: DataFrame, *keys: str) -> DataFrame:
    return (trips.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("labelled_trips"),
                 F.count_if(F.col("is_surge") == 1).alias("surge_trips"),
                 F.avg("surge_multiplier").alias("mean_multiplier")))


def surge_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge share per pick-up and drop-off borough pair.

    Shows whether surge pricing follows the direction of travel (into the
    airports, out of Manhattan, ...). The zone lookup is joined by broadcast on
    both ends, then the map side pre-aggregates to at most one row per borough
    pair, so only a few dozen rows per task are shuffled. A zone id missing
    from the lookup gives a null borough, kept as its own group.
    """
    zones = tables.zones(spark, data_dir)
    small = zones_are_small(zones)
    trips = attach_zone(_labelled_only(spark, data_dir), zones, "PU", {"Borough": "pu_borough"},
                        small)
    trips = attach_zone(trips, zones, "DO", {"Borough": "do_borough"}, small)
    return (_surge_counts(trips, "pu_borough", "do_borough")
            .select("pu_borough", "do_borough", "labelled_trips", "surge_trips",
                    (F.col("surge_trips") / F.col("labelled_trips")).alias("surge_share"),
                    "mean_multiplier"))


def surge_by_weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 7 x 24 grid of surge share by request weekday and hour.

    One row per (day_of_week, hour_of_day) cell, 168 in all, Sunday = 1 as in
    the features; cells without a labelled trip show zero trips and a null
    share, so the grid is complete for a heat map. The cells come from a
    168-row range joined to the aggregate on both keys; the join is outer so
    trips without a request time still appear, as a row with null keys. Both
    sides hold at most 169 rows by construction.
    """
    counts = _surge_counts(_labelled_only(spark, data_dir), "day_of_week", "hour_of_day")
    cells = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"))
    names = F.create_map(*[x for k, v in DAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    grid = cells.join(counts, ["day_of_week", "hour_of_day"], "full")
    return (grid.select(
        "day_of_week", names[F.col("day_of_week")].alias("day_name"), "hour_of_day",
        F.coalesce("labelled_trips", F.lit(0)).cast("bigint").alias("labelled_trips"),
        F.coalesce("surge_trips", F.lit(0)).cast("bigint").alias("surge_trips"),
        F.try_divide(F.col("surge_trips"), F.col("labelled_trips")).alias("surge_share"),
        "mean_multiplier")
        .orderBy("day_of_week", "hour_of_day"))


def surge_driver_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform and surge label: fares, driver pay and the drivers' share.

    Answers whether drivers share in surge prices: pay_share is total driver
    pay over total fare; mean_pay_ratio averages the per-trip ratio, capped as
    in the features.
    """
    trips = _labelled_only(spark, data_dir).transform(add_driver_pay_ratio)
    return (trips.groupBy("hvfhs_license_num", "is_surge")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("base_passenger_fare").alias("mean_fare"),
                 F.avg("driver_pay").alias("mean_driver_pay"),
                 F.avg("driver_pay_ratio").alias("mean_pay_ratio"),
                 F.sum("driver_pay").alias("__pay"),
                 F.sum("base_passenger_fare").alias("__fare"))
            .select("hvfhs_license_num", "is_surge", "trips", "mean_fare", "mean_driver_pay",
                    "mean_pay_ratio",
                    F.try_divide(F.col("__pay"), F.col("__fare")).alias("pay_share")))


def monthly_surge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips, surge trips and surge share per platform and request month."""
    return (_labelled_only(spark, data_dir)
            .groupBy("hvfhs_license_num", month_start("request_datetime").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("labelled_trips"),
                 F.count_if(F.col("is_surge") == 1).alias("surge_trips"))
            .withColumn("surge_share", F.col("surge_trips") / F.col("labelled_trips"))
            .orderBy("hvfhs_license_num", "month_start"))


def surge_by_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up service zone (airports, core, outer ...): surge share and multiplier.

    Airport pick-ups are priced differently from street pick-ups; this splits
    the surge share along the lookup's service-zone classes. An id missing from
    the lookup gives a null service zone, kept as its own row.
    """
    trips = attach_zone(_labelled_only(spark, data_dir), tables.zones(spark, data_dir),
                        "PU", {"service_zone": "service_zone"})
    return (_surge_counts(trips, "service_zone")
            .select("service_zone", "labelled_trips", "surge_trips",
                    (F.col("surge_trips") / F.col("labelled_trips")).alias("surge_share"),
                    "mean_multiplier"))


def surge_during_demand_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up zone: surge share inside and outside high-demand buckets.

    A trip is inside an episode when its zone's 15-minute request bucket is
    flagged high demand. surge_lift is the inside share over the outside share,
    so a value above 1 means surge pricing follows the zone's demand spikes.
    Trips in buckets that could not be scored are counted apart. The trip to
    bucket join is the same one the features use; the per-zone counts are
    partial aggregations, so a busy zone is pre-counted in every task.
    """
    trips = _surge_with_demand(spark, data_dir).filter(F.col("is_surge").isNotNull())
    high, low, surge = (F.col("high_demand") == 1), (F.col("high_demand") == 0), \
        (F.col("is_surge") == 1)
    counts = trips.groupBy("PULocationID").agg(
        F.count_if(high).alias("high_demand_trips"),
        F.count_if(high & surge).alias("high_demand_surge_trips"),
        F.count_if(low).alias("other_trips"),
        F.count_if(low & surge).alias("other_surge_trips"),
        F.count_if(F.col("high_demand").isNull()).alias("unscored_trips"))
    inside = F.try_divide(F.col("high_demand_surge_trips"), F.col("high_demand_trips"))
    outside = F.try_divide(F.col("other_surge_trips"), F.col("other_trips"))
    return counts.select(
        "PULocationID", "high_demand_trips", "high_demand_surge_trips",
        inside.alias("high_demand_surge_share"), "other_trips", "other_surge_trips",
        outside.alias("other_surge_share"), "unscored_trips",
        F.try_divide(inside, outside).alias("surge_lift"))
