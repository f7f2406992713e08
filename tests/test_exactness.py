"""Results that must stay exact: F1 ties, medians of large groups, folder-stored streams."""

import os

from pyspark.sql import functions as F

from fareflow.config import SURGE
from fareflow.operators.evaluate import auc, best_f1_threshold, running_sums, score_block
from fareflow.plans import streams


def test_equal_f1_goes_to_the_lowest_threshold(spark):
    # At 0.9: tp 1 of 5 positives, no false one; at 0.5: tp 2, 5 false ones. Both F1 = 1/3.
    rows = [(0.9, 1.0), (0.5, 1.0)] + [(0.5, 0.0)] * 5 + [(0.1, 1.0)] * 3 + [(0.1, 0.0)] * 90
    scored = spark.createDataFrame(rows, "score double, label double").withColumn("model", F.lit("m"))
    assert best_f1_threshold(scored, ["model"]).first().threshold == 0.5


def test_auc_of_separated_scores_is_one(spark):
    scored = spark.createDataFrame([(0.9, 1.0), (0.1, 0.0)], "score double, label double")
    assert auc(scored, []).first().auc == 1.0


def test_median_is_exact_up_to_ten_thousand_rows(spark):
    sizes = [5001, 7500, 10000]
    rows = spark.range(0, 10000, 1, 4).select(
        F.explode(F.array(*map(F.lit, sizes))).alias("n"),
        ((F.col("id") * 7919) % 10007).cast("double").alias("x"), "id").where("id < n")
    got = {r.n: r.m for r in rows.groupBy("n").agg(
        F.percentile_approx("x", 0.5, SURGE.median_accuracy).alias("m")).collect()}
    for n in sizes:
        values = sorted(float(i * 7919 % 10007) for i in range(n))
        assert got[n] == values[(n + 1) // 2 - 1]


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    trips = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "hv_trips.parquet"))
    trips.repartition(3).write.parquet(str(tmp_path / "hv_trips.parquet"))
    assert streams.streaming_trip_ingest(spark, str(tmp_path)).count() == trips.count()


def test_close_scores_are_spread_over_blocks(spark):
    """Nearly all scores lie in one thousandth of the range."""
    levels = spark.range(20_000).selectExpr(
        "if(id < 19900, 0.5 + id / 2e7, id / 20000) as score", "1 as pos", "1 as neg")
    sizes = [r["count"] for r in score_block(levels, 64).groupBy("__block").count().collect()]
    assert len(sizes) > 50 and max(sizes) < 2 * 20_000 / 64
    sums = running_sums(levels, [], ["neg"], blocks=64).orderBy("score").select("before_neg").collect()
    assert [r.before_neg for r in sums] == list(range(20_000))
