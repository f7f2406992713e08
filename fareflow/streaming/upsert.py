"""A keyed table kept current from a stateful streaming aggregation.

An update-mode aggregation emits, per micro-batch, the new value of every key
it touched. ``foreachBatch`` appends those rows under the batch id; a reader
keeps, per key, the row of the latest batch. Writes are idempotent across
restarts: a batch whose output was committed (``_SUCCESS`` present) is not
written again, and an interrupted attempt is ignored by readers because a
new attempt folder is used. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def _committed(spark: SparkSession, attempt: str) -> bool:
    fs, p = _fs(spark, f"{attempt}/_SUCCESS")
    return bool(fs.exists(p))


def committed_attempts(spark: SparkSession, table: str) -> list[str]:
    """One committed attempt folder per batch id (the first in name order)."""
    chosen = []
    for batch in _subfolders(spark, table):
        if not batch.rstrip("/").rsplit("/", 1)[-1].startswith("batch_id="):
            continue
        done = [a for a in _subfolders(spark, batch) if _committed(spark, a)]
        if done:
            chosen.append(done[0])
    return chosen


def batch_writer(table: str):
    """A ``foreachBatch`` function appending each batch's rows under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{table}/batch_id={batch_id:020d}"
        if any(_committed(spark, a) for a in _subfolders(spark, folder)):
            return
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}"))
    return write


def read_current(spark: SparkSession, table: str, keys: list[str],
                 values: list[str]) -> DataFrame | None:
    """The latest value of every key: one aggregation, no driver-side merge."""
    paths = committed_attempts(spark, table)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
