"""How far the distribution of each feature has moved between two checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.dataset import stored
from fareflow.operators.evaluate import running_sums


def feature_drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, shares of null or NaN values and distance between both sides, per column.

    ``distance`` is the largest difference between the shares of values at or below any
    point (the two-sample Kolmogorov-Smirnov statistic); null if a side has no values left.
    Equal values of a column are counted before anything is sorted, and the running sums
    go over blocks of values, so no task holds a whole column.
    """
    def values(side: DataFrame, is_new: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("score"))
                          for c in columns])
        return side.select(F.explode(pairs).alias("p"), F.lit(is_new).alias("new")).select("p.*", "new")

    counts = stored(values(old, 0).union(values(new, 1)).groupBy("feature", "score").agg(
        F.count_if(F.col("new") == 0).alias("old_n"), F.count_if(F.col("new") == 1).alias("new_n")), "value-counts")
    known = F.col("score").isNotNull() & ~F.isnan("score")
    totals = counts.groupBy("feature").agg(*[
        F.sum(F.when(condition, F.col(f"{side}_n")).otherwise(0)).alias(f"{side}_{name}")
        for side in ("old", "new") for name, condition in (("rows", F.lit(True)), ("known", known))])
    sums = running_sums(counts.where(known), ["feature"], ["old_n", "new_n"]).join(F.broadcast(totals), "feature")
    gap = F.abs((F.col("before_old_n") + F.col("old_n")) / F.col("old_known")
                - (F.col("before_new_n") + F.col("new_n")) / F.col("new_known"))
    distances = sums.where("old_known > 0 and new_known > 0").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = old.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    rows = {side: F.coalesce(F.col(f"{side}_rows"), F.lit(0)) for side in ("old", "new")}
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", rows["old"].alias("stored_rows"), rows["new"].alias("new_rows"),
        *[F.try_divide(rows[side] - F.col(f"{side}_known"), rows[side]).alias(name)
          for side, name in (("old", "stored_null_share"), ("new", "new_null_share"))], "distance")
