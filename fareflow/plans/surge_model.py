"""Surge models built straight from trips or for use without a fare.

``surge_model_from_trips`` is the whole path from raw trip files to a saved model and its
scores. ``future_period_validation`` asks whether such a model holds for later weeks, and
``surge_outlook`` predicts surge where nothing but place and time is known.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.config import DEMAND, SURGE
from fareflow.operators import baseline as bl
from fareflow.operators import dataset as ds
from fareflow.operators import demand as dm
from fareflow.operators import models as ml
from fareflow.operators.encode import fit_indexes
from fareflow.operators.features import add_fee_flags
from fareflow.plans import tables
from fareflow.plans.cleaning import with_boroughs
from fareflow.plans.feature_job import build_features, write_feature_table
from fareflow.schema import LABEL, MANUAL_16, PLACE
from fareflow.session import new_work_path
from fareflow.sources.lookups import small_side, zone_attributes, zones_are_small
from fareflow.sources.trips import load_trips

# Fares rise over the years, so later trips are compared with their own year's medians.
YEARLY_SURGE = replace(SURGE, group_keys=("request_year", *SURGE.group_keys))
# The older files have no airport fee.
PERIOD_FEATURES = [c for c in MANUAL_16 if c != "has_airport_fee"]
# Percent of the trips by which the training and the validation period end.
PERIOD_ENDS = {"train": 70, "validation": 85}
OUTLOOK_FOREST = {"numTrees": 40, "maxDepth": 8, "maxBins": 512, "minInstancesPerNode": 100,
                  "featureSubsetStrategy": "0.7", "seed": 42}


def surge_model_from_trips(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """From raw trips to a saved surge model: quality per split of the checkpoint it was fitted on.

    ``work_dir`` (by default a new folder in the shared one) then holds ``features``, the
    checkpoint; ``tree``, the model; ``importances``; and ``scores`` of the training and
    validation rows. Checkpoint rows and scores carry the trip's place in its source file,
    which ties them together. The split depends on that place alone, so a rerun splits alike.
    Test rows stay unscored until tuning ends.
    """
    work = work_dir or new_work_path(spark, "surge_model")
    trips = load_trips(spark, tables.trip_paths(data_dir), with_place=True)
    write_feature_table(build_features(trips, tables.zones(spark, data_dir), keep=PLACE), f"{work}/features")
    checkpoint = spark.read.parquet(f"{work}/features")
    weighted = ds.with_class_weight(ds.with_split(checkpoint, place=PLACE), ds.balanced_weights(checkpoint))
    rows = ds.materialize(ds.assemble(ml.with_label(weighted), MANUAL_16).select(
        *PLACE, "split", LABEL, "label", "class_weight", "features"))

    ml.fit_tree(rows.where("split = 'train'")).write().save(f"{work}/tree")
    model = DecisionTreeClassificationModel.load(f"{work}/tree")
    ml.importances(spark, model, MANUAL_16).write.parquet(f"{work}/importances")
    ml.score(model, rows.where("split != 'test'")).select(
        *PLACE, "split", "label", "score", "prediction").write.parquet(f"{work}/scores")

    quality = ml.quality(spark.read.parquet(f"{work}/scores"), ["split"]).drop("rows")
    counts = ds.per_split(rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("surge_rows")))
    return counts.join(quality, "split", "left").select(
        "split", F.lit(checkpoint.count()).cast("bigint").alias("checkpoint_rows"),
        F.lit(rows.count()).cast("bigint").alias("valid_rows"), "rows", "surge_rows", "auc", "accuracy",
        "f1", "weighted_precision", "weighted_recall")


def period_of_dates(trips: DataFrame) -> DataFrame:
    """Each request date with its trips and its ``split``: training, validation or test period.

    A period ends with the first date by which its share of all trips is reached, so no date
    is in two of them. The window runs over one row per date, however many trips there are.
    """
    days = trips.groupBy("request_date").agg(F.count(F.lit(1)).alias("trips"))
    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy("request_date").rowsBetween(Window.unboundedPreceding, -1)
    before = 100 * F.coalesce(F.sum("trips").over(earlier), F.lit(0))
    total = F.sum("trips").over(everything)
    split = F.when(before < PERIOD_ENDS["train"] * total, "train").when(
        before < PERIOD_ENDS["validation"] * total, "validation").otherwise("test")
    return days.withColumn("split", split)


def period_features(cleaned: DataFrame, labelled: DataFrame, dates: DataFrame, zones: DataFrame) -> DataFrame:
    """The model's features of labelled trips, with whatever is learnt from training dates alone.

    This holds for the demand history and for the licence and borough indexes. A licence or
    borough that training dates lack has the index reserved for unknown ones.
    """
    known = labelled.join(small_side(dates.select("request_date", "split")), "request_date")
    counts = dm.bucket_counts(cleaned)
    day = F.to_date(F.timestamp_seconds(F.col("time_bucket") * DEMAND.bucket_seconds))
    history = counts.withColumn("request_date", day).join(
        small_side(dates.where("split = 'train'").select("request_date")), "request_date", "left_semi")
    scored = dm.score_buckets(counts, dm.fit_demand_baseline(history))
    rows = with_boroughs(dm.attach_demand(known, scored), zones, zones_are_small(zones)).transform(add_fee_flags)
    keys = with_boroughs(known.where("split = 'train'").select(
        "hvfhs_license_num", "PULocationID", "DOLocationID"), zones, zones_are_small(zones))
    indexes = fit_indexes(keys, ["hvfhs_license_num", "PU_Borough", "DO_Borough"],
                          ["license_index", "PU_borough_index", "DO_borough_index"])
    return indexes.transform(rows).select("request_date", "split", LABEL, *PERIOD_FEATURES)


def future_period_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of a surge model on later periods than the one it was trained on.

    Trips count as surge-priced against the medians of their own year. The earliest dates
    with 70 % of the trips train the tree, the next 15 % validate and the rest test it.
    """
    cleaned = ds.stored(tables.cleaned(spark, data_dir).withColumns({
        "request_year": F.year("request_datetime"), "request_date": F.to_date("request_datetime")}),
        "cleaned-trips")
    labelled = bl.label_surge(cleaned, YEARLY_SURGE).where(F.col(LABEL).isNotNull())
    dates = ds.stored(period_of_dates(labelled), "dates")
    features = period_features(cleaned, labelled, dates, tables.zones(spark, data_dir))
    valid = ds.stored(ml.with_label(ds.valid_rows(features, PERIOD_FEATURES)), "period-features")
    train = valid.where("split = 'train'")
    weighted = ds.with_class_weight(train, ds.balanced_weights(train))
    model = ml.fit_tree(ds.materialize(ds.assemble(weighted, PERIOD_FEATURES).select(
        "label", "class_weight", "features")))
    scored = ds.stored(ml.score(model, ds.assemble(valid, PERIOD_FEATURES)).select(
        "split", "label", "score", "prediction"), "period-scores")

    periods = dates.groupBy("split").agg(
        F.min("request_date").alias("first_date"), F.max("request_date").alias("last_date"),
        F.sum("trips").alias("trips"))
    surges = scored.groupBy("split").agg(F.count_if(F.col("label") == 1).alias("surge_rows"))
    found = periods.join(ml.quality(scored, ["split"]), "split", "left").join(surges, "split", "left")
    return ds.per_split(found, ["trips", "rows", "surge_rows"]).select(
        "split", "first_date", "last_date", "trips", "rows", "surge_rows", "auc", "accuracy", "f1")


def _with_place_and_time(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Cells with the borough and the weekend flag that follow from their zone and weekday."""
    boroughs = small_side(zone_attributes(zones, "PU", {"Borough": "borough_name"}))
    return cells.join(boroughs, "PULocationID", "left").withColumn(
        "weekend", F.col("day_of_week").isin(1, 7).cast("int"))


def surge_outlook(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The chance of surge pricing for every pick-up zone, hour and weekday, before any fare is known.

    The forest sees nothing but place and time. It is fitted on two rows per zone, hour and
    weekday, one for each label, weighted by their trips: as many rows at any number of trips.
    Without class weights its votes are real chances. Cells without a trip get the
    chance of those like them. The model, with its encoding, is saved at ``model_path``, by default a new path in
    the shared folder.
    """
    cell = ["PULocationID", "hour_of_day", "day_of_week"]
    zones = tables.zones(spark, data_dir)
    places = zone_attributes(zones, "PU", {"Zone": "zone", "Borough": "borough"})
    counts = ds.stored(tables.features_table(spark, data_dir).groupBy(*cell, LABEL).agg(
        F.count(F.lit(1)).alias("trips")), "trips-per-cell")
    known = _with_place_and_time(ml.with_label(counts.where(F.col(LABEL).isNotNull())), zones)
    categories = {"PULocationID": "zone_index", "borough_name": "borough_index", "day_of_week": "day_index"}
    indexes = fit_indexes(known, list(categories), list(categories.values()))
    forest = RandomForestClassifier(labelCol="label", weightCol="trips", **OUTLOOK_FOREST)
    forest.setMaxBins(max(forest.getMaxBins(), 1 + max(map(len, indexes.labelsArray))))
    features = VectorAssembler(inputCols=[*categories.values(), "hour_of_day", "weekend"], outputCol="features")
    path = model_path or new_work_path(spark, "surge_outlook")
    PipelineModel([indexes, features, forest.fit(features.transform(indexes.transform(known)))]).write().save(path)

    hours = spark.range(7 * 24).select((F.col("id") % 24).cast("int").alias("hour_of_day"),
                                       (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"))
    # Every zone meets the 168 hours of the week.
    grid = places.crossJoin(F.broadcast(hours))
    scored = PipelineModel.load(path).transform(_with_place_and_time(grid, zones))
    observed = counts.groupBy(*cell).agg(
        F.sum("trips").alias("observed_trips"),
        F.sum(F.when(F.col(LABEL) == 1, F.col("trips")).otherwise(0)).alias("observed_surge_trips"))
    return scored.join(observed, cell, "left").select(
        *cell, "zone", "borough", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("observed_trips", "observed_surge_trips")],
        vector_to_array("probability")[1].alias("surge_chance"))
