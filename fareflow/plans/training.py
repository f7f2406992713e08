"""Training jobs that start from the feature checkpoint.

The checkpoint is the contract between the feature job and training: it is
validated on read, classes are weighted by their balance over all checkpoint
rows, rows with an invalid feature are skipped at assembly, and the
assembled rows are split 70 / 15 / 15 by their place in the checkpoint's files.
What the models need of them is written to the shared folder once before fitting, so
that the many passes a tree fit makes read files, not the lineage.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators import boosting, boosting_grid
from fareflow.operators import dataset as ds
from fareflow.operators import evaluate as ev
from fareflow.operators import models as ml
from fareflow.operators.encode import ZONE_COLUMNS, fit_indexes, one_hot_zones
from fareflow.plans import tables
from fareflow.plans.reduce import fit_components
from fareflow.schema import FEATURE_SETS, FULL_23, LABEL, MANUAL_16
from fareflow.session import new_work_path

COMPONENTS = 18
CATEGORY_BINS = 512
# Boosting settings searched on the manual feature set.
SEARCH_GRID = {
    "learning_rate": [0.01, 0.05, 0.1],
    "min_rows_per_leaf": [50, 100, 200],
    "feature_fraction": [0.6, 0.7, 0.8],
    "row_fraction": [0.7, 0.8, 0.9],
}


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per surge label in the checkpoint."""
    return ds.class_balance(tables.features_table(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight per class: total rows / (2 x class rows)."""
    return ds.class_weight_table(tables.features_table(spark, data_dir))


def class_weight_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checkpoint row's label and balanced class weight."""
    df = tables.features_table(spark, data_dir)
    return ds.with_class_weight(df, ds.balanced_weights(df)).select(LABEL, "class_weight")


def feature_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-or-NaN rows per manual feature and rows surviving assembly."""
    return ds.null_report(tables.features_table(spark, data_dir), MANUAL_16)


def categorical_feature_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each manual feature among assembled rows; <= 300 is categorical."""
    valid = ds.valid_rows(tables.features_table(spark, data_dir), MANUAL_16)
    return ds.distinct_value_counts(valid, MANUAL_16)


def feature_checkpoint_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column check of the checkpoint against its expected schema."""
    return ds.checkpoint_report(tables.features_table(spark, data_dir))


def one_hot_zone_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint rows with one-hot vectors of pick-up and drop-off zone."""
    df = tables.features_table(spark, data_dir)
    return one_hot_zones(df).select("PULocationID", "DOLocationID", "PULocationID_vec",
                                    "DOLocationID_vec", LABEL)


def prepared_splits(spark: SparkSession, data_dir: str,
                    features: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validated, weighted, assembled and split checkpoint rows."""
    raw = tables.features_table(spark, data_dir)
    ds.require_valid_checkpoint(raw)
    weighted = ml.with_label(ds.with_class_weight(ds.with_split(raw), ds.balanced_weights(raw)))
    weighted = weighted.withColumn("row_key", F.xxhash64(*ds.FILE_PLACE))
    rows = ds.materialize(ds.assemble(weighted, features).select(
        "split", LABEL, "label", "class_weight", "row_key", "features"))
    return tuple(rows.where(F.col("split") == name).drop("split") for name in ds.SPLIT_NAMES)


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and surge rows of the 70 / 15 / 15 split of assembled checkpoint rows."""
    splits = prepared_splits(spark, data_dir, MANUAL_16)
    parts = [s.select(F.lit(n).alias("split"), LABEL) for n, s in zip(ds.SPLIT_NAMES, splits)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return ds.per_split(union.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.count_if(F.col(LABEL) == 1).alias("surge_rows")))


def _scored_splits(model, named: dict[str, DataFrame]) -> DataFrame:
    parts = [ml.score(model, df).select(F.lit(n).alias("split"), "label", "score",
                                        "prediction")
             for n, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _train_job(spark: SparkSession, data_dir: str, fit, model_path: str) -> DataFrame:
    train, validation, _ = prepared_splits(spark, data_dir, MANUAL_16)
    model = fit(train)
    model.write().save(model_path)
    ml.importances(spark, model, MANUAL_16).write.parquet(f"{model_path}-importances")
    return ds.per_split(ml.quality(_scored_splits(model, {"train": train, "validation": validation}),
                                   ["split"]), ["rows"], ds.SPLIT_NAMES[:2])


def train_decision_tree(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Weighted depth-15 tree on the manual features; train and validation quality.

    The model is saved at ``model_path`` (by default a new path in the shared folder)
    and the importance of each feature beside it, in ``{model_path}-importances``.
    """
    return _train_job(spark, data_dir, ml.fit_tree,
                      model_path or new_work_path(spark, "decision_tree"))


def train_random_forest(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Weighted ten-tree forest on the manual features; train and validation quality.

    The model and the importances are saved as ``train_decision_tree`` does.
    """
    return _train_job(spark, data_dir, ml.fit_forest,
                      model_path or new_work_path(spark, "random_forest"))


def _tree(spark: SparkSession, data_dir: str, model_path: str | None):
    """The saved tree, or a newly fitted one where no path is given."""
    if model_path:
        return DecisionTreeClassificationModel.load(model_path)
    train, _, _ = prepared_splits(spark, data_dir, MANUAL_16)
    return ml.fit_tree(train)


def feature_importances(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Importance and rank of the manual features in the weighted tree.

    ``model_path`` names a tree that ``train_decision_tree`` saved; without it one is fitted.
    """
    return ml.importances(spark, _tree(spark, data_dir, model_path), MANUAL_16)


def score_trips(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every assembled checkpoint row with the tree's chance of surge and 0/1 prediction.

    ``model_path`` names a tree that ``train_decision_tree`` saved; without it one is fitted.
    """
    model = _tree(spark, data_dir, model_path)
    rows = ds.assemble(tables.features_table(spark, data_dir), MANUAL_16)
    scored = ml.score(model, rows)
    return scored.select(LABEL, F.col("score").alias("probability"),
                         (F.col("score") > 0.5).cast("double").alias("prediction"))


def feature_set_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of the weighted tree on the full, no-rate and manual feature sets.

    The rows are checked, split and written once, with one vector for each feature set.
    """
    raw = tables.features_table(spark, data_dir)
    ds.require_valid_checkpoint(raw)
    weighted = ml.with_label(ds.with_class_weight(ds.with_split(raw), ds.balanced_weights(raw)))
    for name, features in FEATURE_SETS.items():
        weighted = VectorAssembler(inputCols=features, outputCol=name, handleInvalid="keep").transform(
            weighted.withColumn(f"{name}_valid", ds.all_valid(features)))
    flags = [f"{n}_valid" for n in FEATURE_SETS]
    prepared = ds.materialize(weighted.select("split", "label", "class_weight", *FEATURE_SETS, *flags))

    def rate(name: str) -> tuple:
        rows = prepared.where(f"{name}_valid").withColumnRenamed(name, "features")
        model = ml.fit_tree(rows.where("split = 'train'"))
        scored = ml.score(model, rows.where("split != 'test'")).select("split", "label", "score")
        found = {r.split: r for r in ev.auc(scored, ["split"]).collect()}
        train, validation = (found.get(split) for split in ds.SPLIT_NAMES[:2])
        top = ml.importances(spark, model, FEATURE_SETS[name]).filter(F.col("rank") == 1).first()
        return (name, len(FEATURE_SETS[name]), train.positives + train.negatives, train.auc,
                validation and validation.auc, top.feature)

    return spark.createDataFrame(
        ml.fit_many(rate, [{"name": n} for n in FEATURE_SETS], len(FEATURE_SETS)),
        "feature_set string, features int, train_rows bigint, train_auc double, "
        "validation_auc double, top_feature string")


def zone_encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted tree with zones as numbers, as categories and as one-hot indicators.

    All three see the same rows and the same split. A number lets the tree cut the zones
    only where their ids happen to lie; as categories it groups them by their surge share,
    which their index tells it to by its metadata. Zones unseen in training share a category
    of their own and lose no row.
    """
    raw = tables.features_table(spark, data_dir)
    ds.require_valid_checkpoint(raw)
    weighted = ml.with_label(ds.with_class_weight(ds.with_split(raw), ds.balanced_weights(raw)))
    rows = ds.assemble(weighted, MANUAL_16, "number")
    others = [c for c in MANUAL_16 if c not in ZONE_COLUMNS]
    categories = [f"{c}_category" for c in ZONE_COLUMNS]
    indexes = fit_indexes(rows.where("split = 'train'"), list(ZONE_COLUMNS), categories)
    most = 1 + max(map(len, indexes.labelsArray))
    rows = indexes.transform(rows)
    rows = ds.assemble(one_hot_zones(ds.assemble(rows, categories + others, "category")),
                       [f"{c}_vec" for c in ZONE_COLUMNS] + others, "one_hot")
    encodings = {"category": {"maxBins": max(CATEGORY_BINS, most)}, "number": {}, "one_hot": {}}
    # A tree keeps a number for each indicator of each row, so no task may get too many rows.
    rows = ds.materialize(ds.spread(rows.select("split", "label", "class_weight", *encodings), raw.count()))

    def rate(encoding: str) -> tuple:
        named = rows.withColumnRenamed(encoding, "features")
        model = ml.fit_tree(named.where("split = 'train'"), **encodings[encoding])
        scored = ml.score(model, named.where("split != 'test'")).select("split", "label", "score")
        found = {r.split: (r.positives + r.negatives, r.auc) for r in ev.auc(scored, ["split"]).collect()}
        train, validation = (found.get(name, (0, None)) for name in ds.SPLIT_NAMES[:2])
        return encoding, train[0], validation[0], train[1], validation[1]

    found = ml.fit_many(rate, [{"encoding": e} for e in encodings], len(encodings))
    known = [r for r in found if r[4] is not None]
    best = min(known, key=lambda r: (-r[4], r[0]))[0] if known else None
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in found], "encoding string, train_rows bigint, validation_rows bigint, "
        "train_auc double, validation_auc double, best boolean")


def train_boosted_trees(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        how: boosting.Boosting = boosting.Boosting()) -> DataFrame:
    """Boosted trees on the full set, the manual set and the first 18 principal components.

    Each model stops when the loss on the validation rows no longer falls. Trees take rows
    that lack a feature; the components can't be computed for those, so ``pca18`` skips them.
    The models are saved below ``model_path`` (by default a new path in the shared folder),
    each under the name of its feature set.
    """
    path = model_path or new_work_path(spark, "boosted_trees")
    raw = tables.features_table(spark, data_dir)
    ds.require_valid_checkpoint(raw)
    rows = ml.with_label(ds.with_class_weight(ds.with_split(raw), ds.balanced_weights(raw)))
    rows = rows.withColumns({"row_key": F.xxhash64(*ds.FILE_PLACE), "complete": ds.all_valid(FULL_23)})
    sets = {"full23": FULL_23, "manual16": MANUAL_16}
    for name, features in sets.items():
        rows = VectorAssembler(inputCols=features, outputCol=name, handleInvalid="keep").transform(rows)
    rows = rows.select("split", "label", "class_weight", "row_key", "complete", *sets)
    rows = ds.materialize(ds.spread(rows, raw.count()))

    def rate(name: str) -> DataFrame:
        source = name if name in sets else "full23"
        named, width = rows.withColumnRenamed(source, "features"), len(sets[source])
        if name not in sets:
            named = named.where("complete")
            train = named.where("split = 'train'")
            # One row has no components, but neither does a model learn from it.
            if len(train.take(2)) == 2:
                project = fit_components(train, COMPONENTS, output="features")
                named, width = project.transform(named.withColumnRenamed("features", "raw_features")), COMPONENTS
        model = boosting.fit(named, width, how)
        model.save(spark, f"{path}/{name}")
        # Every tree rates every row, so the scores are written once for all metrics.
        scored = ds.materialize(model.score(named).select("split", "label", "score", "prediction"))
        rated = ds.per_split(ml.quality(scored, ["split"]), ["rows"])
        return rated.select(F.lit(name).alias("feature_set"), "split", "rows", "auc", "accuracy", "f1",
                            F.lit(model.rounds).alias("best_iteration"))

    names = [*sets, "pca18"]
    return reduce(DataFrame.unionByName, ml.fit_many(rate, [{"name": n} for n in names], len(names)))


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of boosted trees over the 81-point grid; the best point flagged.

    The models grow level by level, as those of ``pyspark.ml`` do, and all in the same passes
    over the rows: fitted one by one they would need tens of thousands of passes.
    """
    train, validation, _ = prepared_splits(spark, data_dir, MANUAL_16)
    settings = [boosting_grid.Setting(*point) for point in product(*(SEARCH_GRID[f] for f in
                                                                     boosting_grid.Setting._fields))]
    how = ml.BOOST_PARAMS
    cuts, models = boosting_grid.fit_all(train, validation, len(MANUAL_16), settings, how["maxIter"],
                                         how["maxDepth"], how["validationTol"], how["seed"])
    # Every tree rates every row, so the scores are written once for the passes of the AUC.
    scored = ds.materialize(boosting_grid.score_all(validation, cuts, models))
    aucs = {r.model: r.auc for r in ev.auc(scored, ["model"]).collect()}
    df = spark.createDataFrame(
        [(*s, aucs.get(i)) for i, s in enumerate(settings)],
        "learning_rate double, min_rows_per_leaf int, feature_fraction double, "
        "row_fraction double, validation_auc double")
    # 81 grid points: the ranking window is bounded by the grid size.
    order = Window.orderBy(F.col("validation_auc").desc_nulls_last(), "learning_rate",
                           "min_rows_per_leaf", "feature_fraction", "row_fraction")
    return df.withColumn("best", F.row_number().over(order) == 1)
