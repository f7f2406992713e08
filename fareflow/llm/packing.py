"""Length buckets with the least padding, and batches of a fixed token budget.

Texts trained together are padded to the longest one in their batch. Sorting
documents into length buckets keeps that padding small. The bucket limits come
from the number of documents of each length: dynamic programming finds the limits with the
least padding overall. Batches then form inside each bucket.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import stored

BUCKETS = 16
TOKEN_BUDGET = 65_536
CHUNK_ROWS = 50_000


def byte_tokens(text: Column) -> Column:
    """The length of a text for a byte-level model: its UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, sums: np.ndarray,
                  buckets: int = BUCKETS) -> tuple[list[int], int]:
    """The bucket limits with the least padding, and that padding.

    Each cell has a length, its number of documents (at least one) and the sum of their
    lengths; cells are in ascending order of length. Each limit is the length of some cell.

    The padded tokens of a bucket from cell i to a limit x are a line in x for each i.
    Only lines on the lower hull can be the least, so each bucket takes one pass.
    """
    cells = len(lengths)
    if not cells:
        return [], 0
    limit = [int(n) for n in lengths]
    rows = [0, *(int(n) for n in np.cumsum(counts))]
    total = int(np.sum(sums))
    # least[j]: fewest padded tokens when the first j cells are in the buckets so far.
    least = [0, *[math.inf] * cells]
    origins = []
    for _ in range(min(buckets, cells)):
        now, origin = least.copy(), [-1] * (cells + 1)
        hull: list[int] = []
        at = 0
        for j, x in enumerate(limit, 1):
            new = j - 1
            if least[new] < math.inf:
                while len(hull) - at > 1 and (
                        (least[new] - least[hull[-2]]) * (rows[hull[-1]] - rows[hull[-2]])
                        <= (least[hull[-1]] - least[hull[-2]]) * (rows[new] - rows[hull[-2]])):
                    hull.pop()
                hull.append(new)
            while at + 1 < len(hull) and (least[hull[at + 1]] - rows[hull[at + 1]] * x
                                          < least[hull[at]] - rows[hull[at]] * x):
                at += 1
            cost = least[hull[at]] + (rows[j] - rows[hull[at]]) * x
            if cost < now[j]:
                now[j], origin[j] = cost, hull[at]
        least = now
        origins.append(origin)
    limits, j = [], cells
    for origin in reversed(origins):
        if origin[j] >= 0:
            limits.append(limit[j - 1])
            j = origin[j]
    return limits[::-1], least[cells] - total


def pack_batches(documents: DataFrame, tokens: Column | None = None, text: str = "text",
                 buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assign every document to a length bucket and a batch within it.

    ``tokens`` gives each document's length; by default it is that of a byte-level
    model. The result has all columns of ``documents`` and one more, ``packing``:
    ``n_tokens``, ``bucket`` (from 0), ``padded_tokens`` (the bucket's limit) and
    ``batch`` (from 0 within the bucket). A batch holds as many documents as fit the
    budget at their padded length; a document longer than the budget is a batch of
    its own. Every row is kept, repeated, null and empty ones included.

    A bucket may hold a large part of all rows, so its rows are numbered in chunks
    of about ``chunk_rows``, and the chunks' sizes give each its first number.
    """
    n_tokens = byte_tokens(F.col(text)) if tokens is None else tokens.cast("bigint")
    lengths = documents.select(n_tokens.alias("n_tokens"))
    # One row for each length that occurs: no more than the longest text has tokens.
    cells = lengths.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    each, counts = (cells[c].to_numpy() for c in ("n_tokens", "count"))
    limits, _ = bucket_limits(each, counts, each * counts, buckets)
    edges = F.lit(limits or [0]).cast("array<bigint>")
    chunks = max(1, -(-int(counts.sum()) // chunk_rows))

    placed = documents.withColumn("_n", n_tokens).withColumn(
        "_bucket", F.size(F.filter(edges, lambda e: e < F.col("_n")))).withColumn(
        "_draw", F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns])).withColumn(
        "_chunk", F.pmod("_draw", F.lit(chunks)))
    sizes = stored(placed.groupBy("_bucket", "_chunk").count(), "chunk-sizes")
    before = Window.partitionBy("_bucket").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", "_chunk",
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_bucket", "_chunk").orderBy("_n", "_draw")
    number = F.col("_before") + F.row_number().over(within) - 1
    padded = F.get(edges, F.col("_bucket"))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.lit(1), padded)))
    return placed.join(offsets, ["_bucket", "_chunk"]).withColumn("packing", F.struct(
        F.col("_n").alias("n_tokens"), F.col("_bucket").alias("bucket"),
        padded.alias("padded_tokens"),
        F.floor(number / per_batch).alias("batch"))).drop(
        "_n", "_bucket", "_draw", "_chunk", "_before")
