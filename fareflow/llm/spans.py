"""Where patterns match in a text, with built-in Spark functions only.

Spark returns matches without their positions. The pieces between the matches
have known lengths too, and running sums over pieces and matches give every
position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def occurrences(text: Column, pattern: Column,
                measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches: an array of (i, gap, size, match).

    ``gap`` measures the piece since the match before, and ``size`` the match. The
    pattern must not match the empty string.
    """
    pairs = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                       lambda m, piece: F.struct(m.alias("match"), measure(piece).alias("gap")))
    found = F.filter(pairs, lambda x: x["match"].isNotNull())
    return F.transform(found, lambda x, i: F.struct(
        i.alias("i"), x["gap"].alias("gap"), measure(x["match"]).alias("size"),
        x["match"].alias("match")))


def with_positions(found: DataFrame, *group: str) -> DataFrame:
    """Add ``start`` and ``end`` to exploded occurrences of each pattern in each text.

    ``group`` names the columns that identify the text and the pattern. The rows of
    one text stand together, and their number is bounded by its length.
    """
    so_far = Window.partitionBy(*group).orderBy("i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
