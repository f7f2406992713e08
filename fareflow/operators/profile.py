"""Data-quality and profiling operators over loaded trips.

Every profile is one aggregation pass whose wide result row is turned into
long rows with ``stack``-style explosion, instead of one job per column or
statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions import month_start


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """n (non-null), mean, sample stddev, min, max per column, as double.

    stddev is null for fewer than two values; all statistics are null for none.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                 F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(columns)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def quantiles(df: DataFrame, columns: list[str], probabilities: list[float],
              relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles ``(column_name, p, value)`` in one pass.

    Rank error is at most ``relative_error * n``. The accuracy handed to
    ``percentile_approx`` is additionally raised so that a tail probability p is
    resolved to within a tenth of its distance to 0 or 1: with a coarse error a
    p = 0.001 request would otherwise return the minimum by construction.
    ``relative_error=0`` is exact.
    """
    tightest = min(min(p, 1 - p) for p in probabilities)
    err = relative_error if relative_error > 0 else 0.0
    if err > 0 and tightest > 0:
        err = min(err, tightest / 10)
    accuracy = 2_147_483_647 if err == 0 else max(int(1 / err), 1)
    parr = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(F.col(c).cast("double"), parr, accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                 F.col(f"q{i}")[j].alias("value"))
        for i, c in enumerate(columns) for j, p in enumerate(probabilities)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def repeated_values(df: DataFrame, column: str, min_count: int = 2,
                    count_col: str = "trip_count") -> DataFrame:
    """Values of ``column`` held by at least ``min_count`` rows, with the count."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) >= min_count))


def top_values(df: DataFrame, column: str, n: int = 5,
               count_col: str = "trip_count") -> DataFrame:
    """The ``n`` values with the most rows, ties to the smaller value, ranked 1..n.

    ``orderBy().limit()`` is planned as a distributed top-k (each partition
    keeps n candidates), so only n x partitions rows move.
    """
    counts = repeated_values(df, column, 1, count_col)
    top = counts.orderBy(F.col(count_col).desc(), F.col(column).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(column).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, count_col)


def null_counts_by_month(df: DataFrame, source: str, columns: dict[str, str]) -> DataFrame:
    """Rows and null counts per request month for one source.

    ``columns`` maps output name to the column whose nulls it counts.
    """
    return (df.groupBy(month_start("request_datetime").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()])
            .select(F.lit(source).alias("source_table"), "*"))


def repeated_rows(df: DataFrame, source: str) -> DataFrame:
    """Rows identical in every column: one summary row for ``source``.

    trip_rows counts all rows, distinct_rows the different rows,
    surplus_copies the rows a de-duplication would remove, repeated_groups the
    rows present more than once and max_copies the largest number of copies of
    one row. Nulls compare equal, as in ``dropDuplicates``.

    The grouping key is the whole row, so the shuffle carries every column; the
    map side pre-counts each group, so a row repeated very many times moves
    once per task, not once per copy.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.sum("copies").alias("trip_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_groups"),
        F.max("copies").alias("max_copies"),
    ).select(F.lit(source).alias("source_table"),
             F.coalesce("trip_rows", F.lit(0)).cast("bigint").alias("trip_rows"),
             F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
             (F.coalesce("trip_rows", F.lit(0)) - F.col("distinct_rows"))
             .cast("bigint").alias("surplus_copies"),
             F.col("repeated_groups").cast("bigint").alias("repeated_groups"),
             F.coalesce("max_copies", F.lit(0)).cast("bigint").alias("max_copies"))
