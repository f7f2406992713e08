"""The feature job: from raw trip files to the training checkpoint.

Stages: load both file layouts -> clean -> time and rate features -> surge
label (fare baseline) -> demand z-score of the trip's zone and 15-minute
bucket -> driver pay ratio and fee flags -> licence and borough indexes ->
drop unlabelled rows -> write parquet.

The cleaned trips are written once. The fare baseline, the demand counts, the indexes
and the features are all built from those files, so the raw files are scanned once.

Shuffles: the fare baseline and bucket counts are partial aggregations; the
baseline, demand baseline and zone lookup are small and joined by broadcast;
only the bucket scores are joined to trips on (zone, bucket), a key without
heavy hitters. The three indexes are fitted together in one pass over a narrow
projection (licence and zone ids joined with the lookup), so fitting never
re-runs the joined plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.baseline import label_surge
from fareflow.operators.clean import clean_trips
from fareflow.operators.dataset import stored
from fareflow.operators.demand import attach_demand, demand_signal
from fareflow.operators.drift import feature_drift
from fareflow.operators.encode import fit_indexes
from fareflow.operators.features import (add_driver_pay_ratio, add_fee_flags, add_rates,
                                         add_time_features)
from fareflow.plans import tables
from fareflow.plans.cleaning import with_boroughs
from fareflow.schema import FEATURE_TABLE_SCHEMA, LABEL
from fareflow.sources.lookups import zones_are_small
from fareflow.session import new_work_path


def build_features(trips: DataFrame, zones: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All model features of cleaned, labelled trips, in the checkpoint schema.

    ``keep`` names trip columns to carry along in front of them.
    """
    cleaned = stored(trips.transform(clean_trips).transform(add_time_features).transform(add_rates), "cleaned-trips")
    labelled = label_surge(cleaned)
    with_demand = attach_demand(labelled, demand_signal(cleaned))
    x = with_demand.transform(add_driver_pay_ratio).transform(add_fee_flags)

    # One pass fits the licence and both borough indexes. Unmatched zones get
    # the reserved borough index; a trip without licence is an error.
    small = zones_are_small(zones)
    keys = with_boroughs(cleaned.select("hvfhs_license_num", "PULocationID", "DOLocationID"),
                         zones, small)
    model = fit_indexes(keys, ["hvfhs_license_num", "PU_Borough", "DO_Borough"],
                        ["license_index", "PU_borough_index", "DO_borough_index"])
    x = model.transform(with_boroughs(x, zones, small)).withColumn(
        "license_index",
        F.when(F.col("hvfhs_license_num").isNull(),
               F.raise_error(F.lit("trip without platform licence"))
               ).otherwise(F.col("license_index")))

    x = x.filter(F.col(LABEL).isNotNull())
    return x.select(*(keep or []), *[F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in FEATURE_TABLE_SCHEMA.fields])


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the checkpoint; refuses to overwrite an existing table."""
    features.write.mode("errorifexists").parquet(path)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the stored checkpoint lies from one built from the present trips."""
    present = build_features(tables.trips(spark, data_dir), tables.zones(spark, data_dir))
    return feature_drift(tables.features_table(spark, data_dir), present, FEATURE_TABLE_SCHEMA.fieldNames())


def build_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Run the whole feature job and return the written checkpoint, read back.

    ``path`` is where to write it, by default a new path in the shared folder. The
    training jobs read a checkpoint named ``surge_features.parquet`` in their folder.
    """
    path = path or new_work_path(spark, "feature_table")
    write_feature_table(build_features(tables.trips(spark, data_dir),
                                       tables.zones(spark, data_dir)), path)
    return spark.read.parquet(path)
