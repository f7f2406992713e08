"""Frequency-ranked indexes of categorical columns, and zone one-hot vectors.

Indexes use ``pyspark.ml.feature.StringIndexer`` (most frequent label -> 0,
equal counts ordered by label text). Fitting is one distributed count per
label; only the distinct labels - a handful of licences or boroughs - reach
the driver, as the fitted model.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_index(df: DataFrame, column: str, output: str,
              handle_invalid: str = "error") -> StringIndexerModel:
    """Fit a frequency index of ``column`` (nulls are not labels).

    ``handle_invalid="keep"`` maps nulls and unseen labels to the number of
    labels; ``"error"`` raises on them at transform time.
    """
    return StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc",
                         handleInvalid=handle_invalid).fit(df)


def fit_indexes(df: DataFrame, columns: list[str], outputs: list[str],
                handle_invalid: str = "keep") -> StringIndexerModel:
    """Fit frequency indexes of several columns in one pass over ``df``."""
    return StringIndexer(inputCols=columns, outputCols=outputs, stringOrderType="frequencyDesc",
                         handleInvalid=handle_invalid).fit(df)


def index_labels(spark: SparkSession, model: StringIndexerModel,
                 label_col: str, index_col: str) -> DataFrame:
    """The fitted label -> index mapping as a small DataFrame."""
    labels = model.labelsArray[0]
    schema = T.StructType([T.StructField(label_col, T.StringType()),
                           T.StructField(index_col, T.DoubleType())])
    return spark.createDataFrame([(lab, float(i)) for i, lab in enumerate(labels)], schema)


def index_report(df: DataFrame, model: StringIndexerModel, column: str,
                 index_col: str, count_col: str = "trips",
                 keep_nulls: bool = False) -> DataFrame:
    """Rows per label with its index; with ``keep_nulls`` one extra row for null.

    The null row carries the reserved index (the number of labels) that
    ``handleInvalid="keep"`` assigns.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    if not keep_nulls:
        counts = counts.filter(F.col(column).isNotNull())
    labels = index_labels(df.sparkSession, model, column, index_col)
    n = float(len(model.labelsArray[0]))
    return (counts.join(F.broadcast(labels), on=column, how="left")
            .withColumn(index_col, F.coalesce(F.col(index_col), F.lit(n)))
            .select(column, count_col, index_col))


ZONE_COLUMNS = ("PULocationID", "DOLocationID")


def one_hot_zones(df: DataFrame, columns: tuple[str, ...] = ZONE_COLUMNS) -> DataFrame:
    """Sparse one-hot vectors ``{col}_vec`` for zone id columns.

    Zone ids are used directly as category numbers, so vector slot k stands
    for zone k. The vector length is learned from the data (largest id + 1,
    one distributed max per column) plus one slot for ids larger than any seen
    while fitting. No category is dropped, so every zone keeps its own slot.
    Ids must be non-negative and non-null.
    """
    tmp = [f"__{c}_code" for c in columns]
    out = [f"{c}_vec" for c in columns]
    coded = df.withColumns({t: F.col(c).cast("double") for t, c in zip(tmp, columns)})
    encoder = OneHotEncoder(inputCols=tmp, outputCols=out, dropLast=False,
                            handleInvalid="keep")
    return encoder.fit(coded).transform(coded).drop(*tmp)
