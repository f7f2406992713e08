"""Document fingerprints that are sensitive to edit distance (Order MinHash).

A plain MinHash compares sets of k-mers and so can't tell a text from one with
the same parts in another order. Here each of many hash functions selects the few
smallest k-mers of a text, where repeats of a k-mer are numbered and count as
different ones. The selected k-mers are put back into text order and hashed
together. Two texts agree in such a value only if they share the k-mers and their
order, which becomes unlikely as the edit distance grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import mix

KMER_CHARS = 12
SKETCHES = 64
SELECTED = 2
_BLOCK = 1 << 13
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _numbered_kmers(text: str, size: int) -> np.ndarray:
    """A 64-bit hash of each k-mer and of how many equal ones stand before it."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    size = max(1, min(size, len(chars)))
    count = len(chars) - size + 1 if len(chars) else 0
    hashes = np.zeros(count, np.uint64)
    for k in range(size if count else 0):
        hashes = hashes * _STEP + chars[k:k + count] + np.uint64(1)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.ones(count, np.bool_)
    first[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(count)
    number = np.empty(count, np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return mix(mix(hashes) + number * _STEP)


def order_minhash(text: str, kmer_chars: int = KMER_CHARS, sketches: int = SKETCHES,
                  selected: int = SELECTED) -> np.ndarray:
    """The signature of a text: ``sketches`` values of 32 bits.

    A text with fewer k-mers than ``selected`` uses those it has, a text shorter than
    a k-mer is a single one, and the signature of an empty text is all zeros.
    """
    kmers = _numbered_kmers(text, kmer_chars)
    if not len(kmers):
        return np.zeros(sketches, np.uint32)
    factors = mix(np.arange(1, sketches + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    rows = np.arange(sketches)
    values = np.empty((sketches, 0), np.uint64)
    places = np.empty((sketches, 0), np.int64)
    for first in range(0, len(kmers), _BLOCK):
        ranks = kmers[first:first + _BLOCK] * factors[:, None]
        for _ in range(min(selected, ranks.shape[1])):
            at = ranks.argmin(axis=1)
            values = np.column_stack([values, ranks[rows, at]])
            places = np.column_stack([places, at + first])
            ranks[rows, at] = np.iinfo(np.uint64).max
        best = np.argsort(values, axis=1, kind="stable")[:, :selected]
        values = np.take_along_axis(values, best, 1)
        places = np.take_along_axis(places, best, 1)
    signature = np.zeros(sketches, np.uint64)
    for place in np.sort(places, axis=1).T:
        signature = mix(signature * _STEP + kmers[place])
    return (signature >> np.uint64(32)).astype(np.uint32)


def as_hex(signature: np.ndarray) -> str:
    """A signature as text, eight hexadecimal digits for each value."""
    return signature.astype(">u4").tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal values in two signatures, from 0 to 1."""
    return float(np.mean(one == other))


def fingerprint(text: Column, kmer_chars: int = KMER_CHARS, sketches: int = SKETCHES,
                selected: int = SELECTED) -> Column:
    """The fingerprint of a text column, as a hexadecimal string; null counts as empty."""

    @F.arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([as_hex(order_minhash(t.as_py() or "", kmer_chars, sketches, selected))
                            for t in texts], pa.string())

    return fingerprints(text)


def with_next_in_order(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Sort documents so that each is followed by its successor within its partition.

    Returns ``key``, ``text``, ``bucket`` and ``copy``. Buckets are ranges of keys with
    about equal numbers of rows, four for each shuffle partition, and each stands in one
    piece in one partition. A bucket ends with a copy of the next one's first row (the
    last bucket: of the very first), marked by ``copy``. Null texts become empty, rows
    with a null key stand first, and rows with the same key are ordered by text.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = rows.agg(F.percentile_approx(
        "key", [i / buckets for i in range(1, buckets)], 100 * buckets)).first()[0] or []
    limits = F.lit(sorted(set(edges))).cast("array<bigint>")
    placed = rows.withColumn("bucket", F.size(F.filter(limits, lambda e: e < F.col("key"))))
    # At most one row for each bucket.
    heads = sorted(tuple(r) for r in placed.where("key is not null").groupBy("bucket").agg(
        F.min("key")).collect())
    before = F.lit([h[0] for h in heads[-1:] + heads[:-1]]).cast("array<int>")
    at = F.array_position(F.lit([h[1] for h in heads]).cast("array<bigint>"), F.col("key"))
    copies = F.when(at > 0, F.array(F.struct(F.col("bucket"), F.lit(False).alias("copy")),
                                    F.struct(F.get(before, (at - 1).cast("int")).alias("bucket"),
                                             F.lit(True).alias("copy"))))
    return placed.select("key", "text", F.explode(F.coalesce(
        copies, F.array(F.struct("bucket", F.lit(False).alias("copy"))))).alias("p")).select(
        F.col("key").alias(key), F.col("text").alias(text), "p.bucket", "p.copy").repartition(
        "bucket").sortWithinPartitions("bucket", "copy", key, text)
