"""Quality of scored predictions, computed as DataFrame aggregations.

Input rows carry group columns (for example model and split), a 0/1 ``label``,
a ``score`` in [0, 1] (the predicted chance of label 1) and a 0/1
``prediction``. All 0/1 metrics come from one aggregation of four counts per
group. Curve-based metrics (exact AUC, the best-F1 threshold) need running
sums over score levels; those are computed in two steps - totals of score
blocks, then running sums inside each block. The blocks are cut at quantiles of
the levels, so no task ever holds most of them, however close scores lie together.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The score levels are cut into this many blocks of about the same size.
SCORE_BLOCKS = 1024


def score_levels(df: DataFrame, group_cols: list[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score value."""
    return (df.groupBy(*group_cols, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def score_block(levels: DataFrame, blocks: int = SCORE_BLOCKS) -> DataFrame:
    """Add ``__block``: the number of the quantile range that a level's score lies in."""
    shares = [i / blocks for i in range(1, blocks)]
    cuts = levels.agg(F.percentile_approx("score", shares, 10 * blocks)).first()[0] or []
    # Bucketizer needs three limits at least.
    limits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    return Bucketizer(splits=limits, inputCol="score", outputCol="__block",
                      handleInvalid="keep").transform(levels)


def running_sums(levels: DataFrame, group_cols: list[str], value_cols: list[str],
                 descending: bool = False, blocks: int = SCORE_BLOCKS) -> DataFrame:
    """Add ``before_<c>``: the sum of ``c`` over levels strictly before this one.

    "Before" means lower score, or higher with ``descending``. Block totals
    (at most ``blocks`` rows per group) give each block's offset; a window per
    (group, block) adds the sums of earlier levels of the same block.
    """
    lv = score_block(levels, blocks)
    order_block = F.col("__block").desc() if descending else F.col("__block").asc()
    totals = lv.groupBy(*group_cols, "__block").agg(
        *[F.sum(c).alias(f"__bt_{c}") for c in value_cols])
    wb = (Window.partitionBy(*group_cols).orderBy(order_block)
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "__block",
                            *[F.coalesce(F.sum(f"__bt_{c}").over(wb), F.lit(0))
                              .alias(f"__off_{c}") for c in value_cols])
    order_score = F.col("score").desc() if descending else F.col("score").asc()
    wl = (Window.partitionBy(*group_cols, "__block").orderBy(order_score)
          .rowsBetween(Window.unboundedPreceding, -1))
    inner = lv.select("*", *[F.coalesce(F.sum(c).over(wl), F.lit(0)).alias(f"__in_{c}")
                             for c in value_cols])
    joined = inner.join(offsets, on=[*group_cols, "__block"], how="inner")
    return joined.select(
        *[c for c in levels.columns],
        *[(F.col(f"__off_{c}") + F.col(f"__in_{c}")).alias(f"before_{c}") for c in value_cols])


def auc(df: DataFrame, group_cols: list[str], label: str = "label",
        score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group, ties counted as one half.

    Equals P(score of a random positive > score of a random negative) + half
    the tie probability; every distinct score is its own threshold. Null when
    a group has no positives or no negatives.
    """
    levels = running_sums(score_levels(df, group_cols, label, score), group_cols, ["neg"])
    credit = F.col("pos").cast("double") * (F.col("before_neg") + F.lit(0.5) * F.col("neg"))
    out = levels.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(credit).alias("__credit"))
    value = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("__credit") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*group_cols, F.col("positives").cast("bigint"),
                      F.col("negatives").cast("bigint"), value.alias("auc"))


def binary_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """rows, tn, fp, fn, tp per group in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def _safe(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def class_stats(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, f1 and support columns from the four counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    cols = {
        "precision_0": _safe(tn, tn + fn), "recall_0": _safe(tn, tn + fp),
        "precision_1": _safe(tp, tp + fp), "recall_1": _safe(tp, tp + fn),
        "support_0": tn + fp, "support_1": tp + fn,
    }
    out = counts.withColumns(cols)
    return out.withColumns({
        "f1_0": _f1(F.col("precision_0"), F.col("recall_0")),
        "f1_1": _f1(F.col("precision_1"), F.col("recall_1")),
    })


def _weighted(stat: str) -> Column:
    return _safe(F.col(f"{stat}_0") * F.col("support_0") + F.col(f"{stat}_1") * F.col("support_1"),
                 F.col("rows"))


def classification_metrics(df: DataFrame, group_cols: list[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """rows, accuracy and label-frequency weighted f1, precision and recall."""
    s = class_stats(binary_counts(df, group_cols, label, prediction))
    return s.select(*group_cols, "rows",
                    _safe(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                    _weighted("f1").alias("f1"),
                    _weighted("precision").alias("weighted_precision"),
                    _weighted("recall").alias("weighted_recall"))


def confusion_cells(df: DataFrame, group_cols: list[str], label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Four rows per group (label, prediction, cell name, rows), zero cells included."""
    counts = binary_counts(df, group_cols, label, prediction)
    cells = F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"),
                 F.lit(name).alias("cell"), F.col(col).alias("rows"))
        for lab, pred, name, col in [(0.0, 0.0, "TN", "tn"), (0.0, 1.0, "FP", "fp"),
                                     (1.0, 0.0, "FN", "fn"), (1.0, 1.0, "TP", "tp")]])
    return counts.select(*group_cols, F.explode(cells).alias("c")).select(*group_cols, "c.*")


def error_rates(df: DataFrame, group_cols: list[str], label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """False-positive and false-negative rates, precision and recall of class 1.

    A rate with a zero denominator is null.
    """
    c = binary_counts(df, group_cols, label, prediction)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return c.select(*group_cols,
                    F.try_divide(fp, fp + tn).alias("fp_rate"),
                    F.try_divide(fn, fn + tp).alias("fn_rate"),
                    F.try_divide(tp, tp + fp).alias("precision"),
                    F.try_divide(tp, tp + fn).alias("recall"))


def classification_report(df: DataFrame, group_cols: list[str],
                          class_names: tuple[str, str] = ("No Surge", "Surge"),
                          label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class, accuracy, macro and weighted rows of precision, recall, f1, support."""
    s = class_stats(binary_counts(df, group_cols, label, prediction))
    acc = _safe(F.col("tp") + F.col("tn"), F.col("rows"))
    null = F.lit(None).cast("double")

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"),
                        r.alias("recall"), f.alias("f1"), sup.cast("bigint").alias("support"))

    macro = [(F.col(f"{m}_0") + F.col(f"{m}_1")) / 2 for m in ("precision", "recall", "f1")]
    rows = F.array(
        row(class_names[0], F.col("precision_0"), F.col("recall_0"), F.col("f1_0"),
            F.col("support_0")),
        row(class_names[1], F.col("precision_1"), F.col("recall_1"), F.col("f1_1"),
            F.col("support_1")),
        row("accuracy", null, null, acc, F.col("rows")),
        row("macro avg", *macro, F.col("rows")),
        row("weighted avg", _weighted("precision"), _weighted("recall"), _weighted("f1"),
            F.col("rows")),
    )
    return s.select(*group_cols, F.explode(rows).alias("r")).select(*group_cols, "r.*")


def best_f1_threshold(df: DataFrame, group_cols: list[str], label: str = "label",
                      score: str = "score") -> DataFrame:
    """The score threshold (predict 1 when score >= it) with the highest class-1 F1.

    Candidates are the distinct scores; ties go to the lowest threshold. Null
    threshold and metrics for a group without positives.
    """
    base = score_levels(df, group_cols, label, score)
    levels = running_sums(base, group_cols, ["pos", "neg"], descending=True)
    totals = base.groupBy(*group_cols).agg(F.sum("pos").alias("positives"))
    curve = levels.join(totals, on=group_cols, how="inner").select(
        *group_cols, "score",
        (F.col("before_pos") + F.col("pos")).alias("tp"),
        (F.col("before_neg") + F.col("neg")).alias("fp_"),
        "positives")
    curve = curve.withColumns({
        "precision": _safe(F.col("tp"), F.col("tp") + F.col("fp_")),
        "recall": _safe(F.col("tp"), F.col("positives")),
        # One division, so thresholds with the same counts tie exactly.
        "f1": _safe(2 * F.col("tp"), F.col("positives") + F.col("tp") + F.col("fp_")),
    })
    best = curve.groupBy(*group_cols).agg(
        F.max("positives").alias("positives"),
        F.max_by(F.struct("score", "precision", "recall", "f1"),
                 F.struct(F.col("f1"), -F.col("score"))).alias("b"))
    has_pos = F.col("positives") > 0
    return best.select(*group_cols,
                       *[F.when(has_pos, F.col(f"b.{c}")).alias(n) for c, n in
                         [("score", "threshold"), ("precision", "precision"),
                          ("recall", "recall"), ("f1", "f1")]])
