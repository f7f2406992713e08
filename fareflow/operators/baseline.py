"""The fare baseline that defines surge pricing, and the surge label.

Surge is not a column of the data. A trip is surge-priced when its fare per
mile is at least ``threshold`` times the median fare per mile of its group:
same platform licence, pick-up zone, request hour and weekday.

Fitting and applying are separate so the baseline can be fitted on training
rows only. The fit is an aggregation with map-side partial aggregation
(``percentile_approx`` keeps a bounded quantile summary per group), so a hot
zone never sends its rows to one task. The baseline has at most
licences x zones x 168 rows; it is written once, counted and then broadcast, so
the trips are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.config import SURGE, SurgeParams
from fareflow.functions import as_int_flag, ratio
from fareflow.operators.dataset import stored
from fareflow.session import new_work_path
from fareflow.sources.lookups import small_side

# Above the largest baseline (4 licences x 265 zones x 168 hours of the week).
MAX_BROADCAST_GROUPS = 500_000


def fit_fare_baseline(trips: DataFrame, params: SurgeParams = SURGE) -> DataFrame:
    """Median fare per mile and trip count per group.

    ``trips`` needs ``fare_per_mile`` and the group keys. A null zone forms its
    own group. The median is the ceil(n/2)-th smallest value of the group, exact
    for groups of up to ``median_accuracy`` rows and within n/accuracy ranks
    beyond.
    """
    keys = list(params.group_keys)
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_per_mile", 0.5, params.median_accuracy)
        .alias("median_fare_per_mile"),
    )


def apply_fare_baseline(trips: DataFrame, baseline: DataFrame,
                        params: SurgeParams = SURGE) -> DataFrame:
    """Attach the group median, the surge multiplier and the 0/1 surge label.

    Keys are matched by equality, so trips with a null key (a missing pick-up
    zone) get no median and a null label. The medians are written to the shared
    folder first; a baseline of more than ``MAX_BROADCAST_GROUPS`` groups isn't
    broadcast.
    """
    keys = list(params.group_keys)
    path = new_work_path(trips.sparkSession, "fare-medians")
    baseline.select(*keys, "median_fare_per_mile").write.parquet(path)
    return label_with_medians(trips, trips.sparkSession.read.parquet(path), params)


def label_with_medians(trips: DataFrame, baseline: DataFrame, params: SurgeParams = SURGE) -> DataFrame:
    """``apply_fare_baseline`` with medians that are stored already; ``trips`` may be a stream."""
    keys = list(params.group_keys)
    medians = small_side(baseline.select(*keys, "median_fare_per_mile"), MAX_BROADCAST_GROUPS)
    labelled = trips.join(medians, on=keys, how="left")
    return labelled.withColumns({
        "surge_multiplier": ratio("fare_per_mile", "median_fare_per_mile"),
    }).withColumn("is_surge", as_int_flag(F.col("surge_multiplier") >= params.threshold))


def label_surge(trips: DataFrame, params: SurgeParams = SURGE) -> DataFrame:
    """Fit the baseline on ``trips`` and label the same trips."""
    return apply_fare_baseline(trips, fit_fare_baseline(trips, params), params)


def group_median_window(trips: DataFrame, params: SurgeParams = SURGE,
                        out: str = "group_median") -> DataFrame:
    """The group median as a window over each trip's own group.

    Equal to the joined baseline, including a null median for trips whose
    zone is null. Each group is evaluated in one task, so for data with very
    large groups prefer ``fit_fare_baseline`` + ``apply_fare_baseline``, which
    aggregate partially before any shuffle.
    """
    keys = list(params.group_keys)
    w = Window.partitionBy(*keys)
    median = F.percentile_approx("fare_per_mile", 0.5, params.median_accuracy).over(w)
    all_keys = F.lit(True)
    for k in keys:
        all_keys = all_keys & F.col(k).isNotNull()
    return trips.withColumn(out, F.when(all_keys, median))


def combined_label(trips: DataFrame, params: SurgeParams = SURGE) -> DataFrame:
    """surge_and_demand: surge-priced and in a high-demand bucket (three-valued AND)."""
    surge = F.col("surge_multiplier") >= params.threshold
    return trips.withColumn("surge_and_demand",
                            as_int_flag(surge & (F.col("high_demand") == 1)))


def multiplier_threshold(labelled: DataFrame, p: float = 0.75,
                         accuracy: int = 10_000) -> DataFrame:
    """A data-driven surge threshold: the p-quantile of the surge multiplier.

    One row: threshold, trips_at_or_above (multipliers >= threshold) and
    labelled (non-null multipliers). The multipliers are written once and read
    twice: for the quantile (a single number, read back as a literal) and the counts.
    """
    m = stored(labelled.select("surge_multiplier").filter(F.col("surge_multiplier").isNotNull()), "multipliers")
    threshold = m.agg(F.percentile_approx("surge_multiplier", p, accuracy)).first()[0]
    t = F.lit(threshold).cast("double")
    return m.agg(
        t.alias("threshold"),
        F.count_if(F.col("surge_multiplier") >= t).alias("trips_at_or_above"),
        F.count(F.lit(1)).alias("labelled"),
    )
