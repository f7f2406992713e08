"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Each bit is the majority vote of that bit in the
hashes of the text's word shingles, so similar texts have fingerprints that
differ in few bits. To find all pairs within a few bits without comparing every
pair, each fingerprint is cut into segments: two fingerprints that are close
must be very close in at least one segment. Looking up a small Hamming ball of
segment values in a table of all segments therefore finds every close pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components
from fareflow.llm.tables import row_key, stored

BITS = 64
HASH_SEED = 42
VOTE_ROWS = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text column, as a bigint.

    Words are runs of characters other than ASCII white space, after lower-casing
    A to Z. Every shingle of ``shingle_words`` words counts as often as it occurs;
    a shorter text is one shingle. The fingerprint of a null text or one without
    words is 0.
    """

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((_simhash(t.as_py(), shingle_words)
                            for t in pc.fill_null(texts, "").cast(pa.binary())),
                           pa.int64(), size=len(texts))

    return fingerprints(text)


def _simhash(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    size = min(size, len(words))
    starts = [0, *(spaces + 1).tolist()][:len(words) - size + 1]
    ends = [*spaces.tolist(), len(joined)][size - 1:]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for first in range(0, len(starts), VOTE_ROWS):
        last = first + VOTE_ROWS
        hashes = np.array([digest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[first:last], ends[first:last])], np.uint64)
        votes += _bit_counts(hashes)
    bits = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 255):  # 255 flags add up within one byte
        part = hashes[first:first + 255].astype("<u8").view(np.uint8)
        flags = np.unpackbits(part, bitorder="little").view(np.uint64).reshape(-1, BITS // 8)
        counts += flags.sum(axis=0, dtype=np.uint64).view(np.uint8)
    return counts


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = 2,
               bucket_rows: int = 64) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one row per distinct fingerprint in the column ``print``. The
    result has the columns ``a`` and ``b``. Every link joins two fingerprints
    within ``max_bits``, and any two such fingerprints are connected by links,
    directly or through others.

    Fingerprints look up the Hamming ball around their value of each segment in
    the table of segment values. Where more than ``bucket_rows`` fingerprints
    share a segment value, listing the matches would grow with the square of the
    group. All fingerprints that look up such a value are linked by balls around
    the whole fingerprint instead: two are close exactly if their balls meet, and
    each meeting point then adds one link per fingerprint.
    """
    width = -(-BITS // segments)
    radius, spare = divmod(max_bits, segments)
    parts = [(F.shiftrightunsigned("print", i * width).bitwiseAND(
        F.lit((1 << min(width, BITS - i * width)) - 1 if segments > 1 else -1)),
        min(width, BITS - i * width), radius if i <= spare else radius - 1)
        for i in range(segments)]
    table = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), value.alias("value"))
        for i, (value, _, _) in enumerate(parts)])).alias("s")).select("print", "s.*")

    def ball(part: int, value: Column, bits: int, r: int) -> Column:
        return F.transform(_masks(bits, r), lambda m: F.struct(
            F.lit(part).alias("part"), value.bitwiseXOR(m).alias("value")))

    probes = prints.select("print", F.explode(F.concat(*[
        ball(i, *part) for i, part in enumerate(parts) if part[-1] >= 0])).alias("s")).select(
        "print", "s.*")
    large = stored(table.groupBy("part", "value").count()
                   .where(F.col("count") > bucket_rows).drop("count"), "large-buckets")
    few = table.join(large, ["part", "value"], "left_anti")
    pairs = (probes.withColumnRenamed("print", "a").join(
        few.withColumnRenamed("print", "b"), ["part", "value"])
        .where((F.col("a") != F.col("b"))
               & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b"))
    if large.isEmpty():
        return pairs
    crowded = probes.join(large, ["part", "value"], "left_semi").select("print").distinct()
    return pairs.union(_ball_links(crowded, max_bits))


def _ball_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links through shared points of Hamming balls whose radii add up to ``max_bits``."""
    inner = max_bits // 2
    points = prints.select("print", F.explode(F.transform(
        _masks(BITS, max_bits - inner),
        lambda m: F.struct(F.col("print").bitwiseXOR(m).alias("point"),
                           (F.bit_count(m) <= inner).alias("inner")))).alias("p"))
    centre = points.where("p.inner").groupBy("p.point").agg(F.min("print").alias("b"))
    return (points.select("p.point", F.col("print").alias("a")).join(centre, "point")
            .where("a != b").select("a", "b"))


def _masks(width: int, radius: int) -> Column:
    """All values of ``width`` bits with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1)
             for bits in combinations(range(width), r)]
    return F.lit([m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]).cast("array<bigint>")


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint every row and label it with its group of near duplicates.

    Returns ``key``, ``fingerprint`` (bigint) and ``component_id``, the smallest
    key among the rows it can reach through links of at most ``max_bits`` bits.
    Null and empty texts share the fingerprint 0 and are linked like any other.
    Repeated rows and null keys stay; ``component_id`` is null only where all
    keys of a group are. An empty table gives an empty result.
    """
    prints = stored(documents.select(F.col(key).alias("key"),
                                     simhash(F.col(text), shingle_words).alias("print")), "prints")
    return prints.join(_groups(prints, max_bits), "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``group`` (a fingerprint that names it) and ``component_id`` of each fingerprint."""
    classes = stored(prints.groupBy("print").agg(F.min("key").alias("low")), "classes")
    roots = connected_components(near_links(classes.select("print"), max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "low", F.coalesce("root", "print").alias("group"))
    lowest = rooted.groupBy("group").agg(F.min("low").alias("component_id"))
    return rooted.join(lowest, "group").select("print", "group", "component_id")


def keep_one_per_group(documents: DataFrame, text: str = "text", key: str = "doc_id",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, unchanged.

    The row with the smallest key stays (a null key only where the group has no
    other), and a single one of fully repeated rows.
    """
    row = row_key(F.col(key), F.col(text))
    prints = stored(documents.select(
        F.col(key).alias("key"), row.alias("row"),
        simhash(F.col(text), shingle_words).alias("print")), "prints")
    grouped = prints.join(_groups(prints, max_bits), "print")
    kept = stored(grouped.groupBy("group").agg(
        F.min(F.struct(F.col("key").isNull().alias("last"), "key", "row")).alias("first"))
        .select("first.row"), "kept")
    repeated = stored(prints.groupBy("row").count().where("count > 1").select("row")
                      .join(kept, "row", "left_semi"), "repeated")
    marked = documents.withColumn("_row", row)
    single = marked.join(kept.join(repeated, "row", "left_anti").withColumnRenamed("row", "_row"),
                         "_row", "left_semi")
    copies = marked.join(repeated.withColumnRenamed("row", "_row"), "_row", "left_semi")
    return single.union(copies.dropDuplicates(["_row"])).drop("_row")
