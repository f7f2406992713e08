"""Frozen thresholds of the cleaning rules, the surge label and the demand signal."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningBounds:
    """Plausibility bounds for a single-rider trip.

    Lower bounds marked ``_exclusive`` are strict; all upper bounds are
    inclusive, as are the time and fare-per-mile lower bounds.
    """
    min_miles_exclusive: float = 0.5
    max_miles: float = 30.0
    min_time: int = 180
    max_time: int = 4500
    min_fare_exclusive: float = 3.0
    max_fare: float = 110.0
    min_pay_exclusive: float = 0.0
    max_pay: float = 80.0
    max_tips: float = 20.0
    shared_match_value: str = "Y"
    min_fare_per_mile: float = 2.0
    max_fare_per_mile: float = 25.0


@dataclass(frozen=True)
class SurgeParams:
    """A trip is surge-priced when fare per mile >= threshold x its group median."""
    threshold: float = 1.25
    median_accuracy: int = 25_000
    group_keys: tuple[str, ...] = ("hvfhs_license_num", "PULocationID",
                                   "hour_of_day", "day_of_week")


@dataclass(frozen=True)
class DemandParams:
    """15-minute demand buckets scored against the zone's hour-and-weekday history."""
    bucket_seconds: int = 900
    z_threshold: float = 1.5


@dataclass(frozen=True)
class ExploreBounds:
    """Looser filters used by the exploratory charts."""
    max_scatter_time: int = 7200
    max_scatter_miles: float = 100.0
    max_chart_fare_per_mile: float = 50.0
    sample_fraction: float = 0.001
    sample_seed: int = 24


CLEANING = CleaningBounds()
SURGE = SurgeParams()
DEMAND = DemandParams()
EXPLORE = ExploreBounds()

# Driver pay above this multiple of the fare is clipped in the pay-ratio feature.
PAY_RATIO_CAP = 2.0
# A feature with at most this many distinct values is treated as categorical.
MAX_CATEGORIES = 300
# Train / validation / test proportions and the seed of the split.
SPLIT_SEED = 42
