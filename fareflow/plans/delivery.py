"""Take new deliveries of trip files into the labelled trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import SURGE
from fareflow.functions import month_start
from fareflow.operators import baseline as bl
from fareflow.plans import tables
from fareflow.session import new_work_path

KEPT = [*SURGE.group_keys, "request_month", "fare_per_mile"]


def start_labels(trips: DataFrame, folder: str) -> None:
    """Store the fare baseline and the labels of a first set of cleaned trips in ``folder``.

    The labels keep what later baselines need, so the trip files aren't read again.
    """
    spark = trips.sparkSession
    kept = trips.withColumn("request_month", month_start("request_datetime")).select(KEPT)
    bl.fit_fare_baseline(kept).write.parquet(f"{folder}/baseline")
    bl.label_with_medians(kept, spark.read.parquet(f"{folder}/baseline")).select(*KEPT, "is_surge").write.parquet(
        f"{folder}/labels")


def add_delivery(trips: DataFrame, folder: str, renewed: str) -> None:
    """Write the baseline and labels of ``folder`` with newly delivered trips to ``renewed``.

    Only groups that the delivery has trips of get a new median; all others keep theirs.
    ``surge_before`` is the label a trip had until now, null for new trips.
    """
    spark = trips.sparkSession
    keys = list(SURGE.group_keys)
    earlier, old = (spark.read.parquet(f"{folder}/{n}") for n in ("labels", "baseline"))
    new = trips.withColumn("request_month", month_start("request_datetime")).select(KEPT)
    both = earlier.withColumnRenamed("is_surge", "surge_before").withColumn("is_new", F.lit(False)).unionByName(
        new.withColumns({"surge_before": F.lit(None).cast("int"), "is_new": F.lit(True)}))
    touched = new.select(keys).distinct()
    same = [F.col(f"b.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    refitted = bl.fit_fare_baseline(both.alias("b").join(touched.alias("t"), same, "left_semi"))
    untouched = old.alias("b").join(touched.alias("t"), same, "left_anti")
    refitted.unionByName(untouched).write.parquet(f"{renewed}/baseline")
    bl.label_with_medians(both, spark.read.parquet(f"{renewed}/baseline")).select(
        *KEPT, "is_new", "surge_before", "is_surge").write.parquet(f"{renewed}/labels")


def trip_delivery_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the current-layout trips change about the labels of the older ones.

    The older trips are labelled and stored first, then the newer ones are added. Per
    platform and request month: trips of both, surge labels before, lost and gained as the
    medians moved, and surge trips among the new.
    """
    folder = new_work_path(spark, "labelled-trips")
    start_labels(tables.cleaned(spark, data_dir, ("legacy_trips",)), f"{folder}/1")
    add_delivery(tables.cleaned(spark, data_dir, ("hv_trips",)), f"{folder}/1", f"{folder}/2")
    counts = {"earlier_trips": "not is_new", "new_trips": "is_new", "surge_before": "surge_before = 1",
              "surge_lost": "surge_before = 1 and is_surge = 0", "surge_gained": "surge_before = 0 and is_surge = 1",
              "new_surge_trips": "is_new and is_surge = 1"}
    return spark.read.parquet(f"{folder}/2/labels").groupBy("hvfhs_license_num", "request_month").agg(
        *[F.count_if(F.expr(condition)).alias(name) for name, condition in counts.items()])
