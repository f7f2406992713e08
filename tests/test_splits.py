"""Splits of the feature checkpoint don't depend on how it is scanned."""

from pyspark.sql import functions as F

from fareflow.operators.dataset import with_split


def test_every_row_has_one_stable_split(spark, tmp_path):
    spark.range(8000).selectExpr("id", "id % 3 as x").repartition(4).write.parquet(f"{tmp_path}/rows")
    found = []
    for size in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append({r.id: r.split for r in with_split(
            spark.read.parquet(f"{tmp_path}/rows")).select("id", "split").collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(found[0]) == 8000
    shares = [sum(s == name for s in found[0].values()) / 8000
              for name in ("train", "validation", "test")]
    assert all(abs(a - b) < 0.03 for a, b in zip(shares, (0.70, 0.15, 0.15)))


def test_repeated_rows_are_placed_apart(spark, tmp_path):
    spark.range(2000).select(F.lit(1).alias("x")).write.parquet(f"{tmp_path}/same")
    assert with_split(spark.read.parquet(f"{tmp_path}/same")).select("split").distinct().count() == 3
