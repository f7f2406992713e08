"""Cleaning rules that keep plausible single-rider trips.

The rules are one ordered list of named predicates. ``clean_trips`` applies
them as a single filter that Catalyst pushes into the parquet scan, and
``cleaning_loss`` counts the survivors of every prefix of the list in one
aggregation pass instead of one job per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.config import CLEANING, CleaningBounds
from fareflow.functions import ratio


def fare_per_mile(fare: str = "base_passenger_fare", miles: str = "trip_miles") -> Column:
    """Base fare per mile; null when miles is 0 or null."""
    return ratio(fare, miles)


def outlier_bounds(b: CleaningBounds = CLEANING) -> Column:
    """Distance, duration, fare and driver pay inside their plausible ranges."""
    c = F.col
    return ((c("trip_miles") > b.min_miles_exclusive) & (c("trip_miles") <= b.max_miles)
            & (c("trip_time") >= b.min_time) & (c("trip_time") <= b.max_time)
            & (c("base_passenger_fare") > b.min_fare_exclusive)
            & (c("base_passenger_fare") <= b.max_fare)
            & (c("driver_pay") > b.min_pay_exclusive) & (c("driver_pay") <= b.max_pay))


def tip_cap(b: CleaningBounds = CLEANING) -> Column:
    return F.col("tips") <= b.max_tips


def single_rider(b: CleaningBounds = CLEANING) -> Column:
    """Not matched into a shared ride; exact text compare, a null flag fails."""
    return F.col("shared_match_flag") != b.shared_match_value


def fare_per_mile_band(b: CleaningBounds = CLEANING) -> Column:
    fpm = fare_per_mile()
    return (fpm >= b.min_fare_per_mile) & (fpm <= b.max_fare_per_mile)


def cleaning_rules(b: CleaningBounds = CLEANING) -> list[tuple[str, Column]]:
    """The rules in the order they are applied."""
    return [
        ("outlier_bounds", outlier_bounds(b)),
        ("tip_cap", tip_cap(b)),
        ("single_rider", single_rider(b)),
        ("fare_per_mile_band", fare_per_mile_band(b)),
    ]


def _all_of(preds: list[Column]) -> Column:
    cond = preds[0]
    for pred in preds[1:]:
        cond = cond & pred
    return cond


def clean_trips(trips: DataFrame, b: CleaningBounds = CLEANING) -> DataFrame:
    """Rows passing every cleaning rule; columns and repeated rows unchanged.

    A rule on a null value is unknown, and a filter drops unknown rows, so a
    null in any tested column removes the trip. The plain comparisons reach
    the parquet reader as pushed filters.
    """
    return trips.filter(_all_of([pred for _, pred in cleaning_rules(b)]))


def before_fare_band(trips: DataFrame, b: CleaningBounds = CLEANING) -> DataFrame:
    """Rows passing the bounds, the tip cap and the single-rider rule.

    This is the population whose fare-per-mile tails set the band.
    """
    return trips.filter(_all_of([pred for _, pred in cleaning_rules(b)[:3]]))


LOSS_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("rule", T.StringType()),
    T.StructField("rows_remaining", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
])


def cleaning_loss(trips: DataFrame, b: CleaningBounds = CLEANING) -> DataFrame:
    """Rows left after each cumulative cleaning step and rows each step removed.

    One aggregation computes every step's survivors (map-side partial counts,
    no shuffle of rows); the per-step rows are then derived from that one row.
    ``count_if`` counts only rows where the cumulative rule is true, so a null
    in a tested column fails that rule.
    """
    rules = cleaning_rules(b)
    aggs = [F.count(F.lit(1)).alias("s0")]
    cond = F.lit(True)
    for i, (_, pred) in enumerate(rules, start=1):
        cond = cond & pred
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    counts = trips.agg(*aggs)
    names = ["loaded"] + [name for name, _ in rules]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("rule"),
                 F.col(f"s{i}").alias("rows_remaining"),
                 (F.col(f"s{i - 1}") - F.col(f"s{i}") if i else F.lit(0)).cast("bigint")
                 .alias("rows_removed"))
        for i, n in enumerate(names)
    ])).alias("r")).select("r.*")
    return stacked.select(F.col("step").cast("int"), "rule",
                          F.col("rows_remaining").cast("bigint"),
                          F.col("rows_removed").cast("bigint"))
