"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` (any order, repeats allowed). The
    result has one row per node with at least one link to another node:
    ``node`` and ``root``. Large-star and small-star steps alternate until the
    links no longer change, which takes a number of steps that grows with the
    logarithm of the longest chain. Each step aggregates before it joins, so a
    node with very many links isn't gathered in one task, and each step's links
    are written to the shared folder.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        links = stored(
            small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(roots.select("node", F.col("node").alias("root"))))


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    digest = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())
