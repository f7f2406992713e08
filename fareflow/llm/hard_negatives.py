"""Mine hard negatives: rows of another label that score nearly as high as a positive.

The search for high inner products works on blocks of anchors and buckets of
vectors of similar length, longest first. A bucket keeps its vectors sorted by each
coordinate. The score that an anchor still has to beat bounds the angle to any
useful vector, and thereby the values which that vector may have in the anchor's
largest coordinates, its focus. Only vectors inside all of these ranges are scored.
Where no range excludes anything, the whole bucket is scored as one matrix product.

Buckets are searched in rounds, each several times as large as all before it. What
was found so far raises the bar for the next round, so few matches leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tables import stored

BUCKET_ROWS = 4096
BLOCK_ROWS = 1024
FOCUS = 3
ROUND_GROWTH = 8
SLACK = 1e-9

_PACKED = "part int, keys array<long>, labels array<long>, vectors array<double>"
_FOUND = "block long, anchor array<int>, slot array<int>, score array<double>, key array<long>"


class Pack(NamedTuple):
    """Some vectors with their keys and hashed labels."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Matches(NamedTuple):
    """Matches of a block's anchors. A slot is one of the searches an anchor makes."""

    anchor: np.ndarray
    slot: np.ndarray
    score: np.ndarray
    key: np.ndarray

    def best(self, count: int) -> Matches:
        """The first ``count`` of each anchor and slot: highest score, then smallest key."""
        order = np.lexsort((self.key, -self.score, self.slot, self.anchor))
        sorted_ = Matches(*(column[order] for column in self))
        new = np.ones(len(order), np.bool_)
        new[1:] = (np.diff(sorted_.anchor) != 0) | (np.diff(sorted_.slot) != 0)
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        return Matches(*(column[np.arange(len(order)) - first < count] for column in sorted_))


def _joined(parts: list[Matches]) -> Matches:
    kinds = np.int64, np.int64, np.float64, np.int64
    return Matches(*(np.concatenate([np.empty(0, kind), *columns]).astype(kind)
                     for kind, columns in zip(kinds, zip(*parts) if parts else [()] * 4)))


def _array(row: pa.RecordBatch, name: str, at: int, kind: type) -> np.ndarray:
    values = row.column(name)[at].values
    return np.empty(0, kind) if values is None else values.to_numpy(zero_copy_only=False).astype(kind)


def _pack_of(batch: pa.RecordBatch, at: int, prefix: str = "") -> Pack:
    keys = _array(batch, f"{prefix}keys", at, np.int64)
    return Pack(keys, _array(batch, f"{prefix}labels", at, np.int64),
                _array(batch, f"{prefix}vectors", at, np.float64).reshape(len(keys), -1))


def packed(rows: DataFrame, most: int) -> DataFrame:
    """Pack the rows of each partition, in its order, into rows of up to ``most`` vectors.

    ``rows`` has the columns part, key, label and vector, and ``pack`` numbers the
    result. Vectors of a pack that are shorter than others are filled up with zeros.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), most):
                some = batch.slice(first, most)
                vectors = some.column("vector")
                ends = np.cumsum([0, *(len(v) for v in vectors)])
                flat = vectors.flatten().to_numpy(zero_copy_only=False)
                width = int(np.diff(ends).max())
                full = np.zeros((len(some), width))
                row = np.repeat(np.arange(len(some)), np.diff(ends))
                full[row, np.arange(len(flat)) - ends[row]] = flat
                yield pa.RecordBatch.from_pydict({
                    "part": some.column("part")[:1],
                    "keys": pa.array([some.column("key").to_numpy()], pa.list_(pa.int64())),
                    "labels": pa.array([some.column("label").to_numpy()], pa.list_(pa.int64())),
                    "vectors": pa.array([full.ravel()], pa.list_(pa.float64()))})

    return stored(rows.select("part", "key", "label", "vector").mapInArrow(pack, _PACKED).withColumn(
        "pack", F.monotonically_increasing_id()), "packed-vectors")


class Bucket:
    """Vectors of similar length, each coordinate of their directions sorted."""

    def __init__(self, rows: Pack) -> None:
        self.rows, vectors = rows, rows.vectors
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0)
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, bar: np.ndarray) -> list[np.ndarray | None]:
        """Which vectors may reach each anchor's ``bar``; None stands for all of them."""
        length = np.linalg.norm(anchors, axis=1)
        reach = length * self.longest
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where((bar > 0) & (reach > 0), bar / reach, np.where(bar > 0, np.inf, -1.0))
            turn = np.arccos(np.clip(cosine - SLACK, -1, 1))
            unit = np.where(length[:, None] > 0, anchors / length[:, None], 0)
        focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        low = np.cos(np.minimum(angle + turn[:, None], np.pi)) - SLACK
        high = np.cos(np.maximum(angle - turn[:, None], 0)) + SLACK

        found: list[np.ndarray | None] = []
        for at in range(len(anchors)):
            if cosine[at] > 1 + SLACK:
                found.append(np.empty(0, np.int64))
                continue
            ranges = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right"), f)
                      for f, a, b in zip(focus[at], low[at], high[at])]
            narrow = sorted((r for r in ranges if r[1] - r[0] < len(self.order)), key=lambda r: r[1] - r[0])
            sets = [self.order[a:b, f] for a, b, f in narrow]
            found.append(reduce(lambda x, y: x[np.isin(x, y)], sets) if sets else None)
        return found


def _search(block: Pack, inside: Bucket, low: np.ndarray, high: np.ndarray, so_far: Matches,
            count: int, same_label: bool, percent: int) -> Matches:
    """New matches of a block's anchors in a bucket.

    ``high`` has a row for each anchor and a column for each slot. A match of a slot
    scores at most ``high`` and at least ``percent`` hundredths of ``low``.
    """
    anchors, vectors, bucket = block.vectors, inside.vectors, inside.rows
    worst = np.full(high.shape, -np.inf)
    full = so_far.best(count)
    if len(full.anchor):
        held = np.zeros(high.shape, np.int64)
        np.add.at(held, (full.anchor, full.slot), 1)
        least = np.full(high.shape, np.inf)
        np.minimum.at(least, (full.anchor, full.slot), full.score)
        worst = np.where(held >= count, least, -np.inf)
    bars = np.maximum(worst, low * percent / 100)
    bars = np.where(np.isneginf(high), np.inf, bars)

    def select(rows: np.ndarray, columns: np.ndarray) -> list[Matches]:
        scores = anchors[rows] @ vectors[columns].T
        fits = ((bucket.labels[columns] == block.labels[rows, None]) == same_label) \
            & (bucket.keys[columns] != block.keys[rows, None])
        chosen = []
        for slot in range(high.shape[1]):
            ok = (fits & (scores <= high[rows, slot, None]) & (scores >= worst[rows, slot, None])
                  & (100 * scores >= percent * low[rows, slot, None]))
            if len(columns) > count:
                kept = np.where(ok, scores, -np.inf)
                ok &= kept >= np.partition(kept, -count, axis=1)[:, -count, None]
            a, b = np.nonzero(ok)
            chosen.append(Matches(rows[a], np.full(len(a), slot), scores[a, b],
                                  bucket.keys[columns[b]]).best(count))
        return chosen

    found: list[Matches] = []
    everywhere = []
    for at, some in enumerate(inside.candidates(anchors, bars.min(axis=1))):
        if some is None:
            everywhere.append(at)
        elif len(some):
            found += select(np.array([at]), some)
    for first in range(0, len(everywhere), 256):
        found += select(np.array(everywhere[first:first + 256]), np.arange(len(vectors)))
    return _joined(found)


def _found_batch(block: int, found: Matches) -> pa.RecordBatch:
    kinds = pa.int32(), pa.int32(), pa.float64(), pa.int64()
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64())} | {
        name: pa.array([column], pa.list_(kind))
        for name, kind, column in zip(Matches._fields, kinds, found)})


def _matches_of(batch: pa.RecordBatch, at: int) -> Matches:
    return Matches(*(_array(batch, name, at, kind) for name, kind in
                     zip(Matches._fields, (np.int64, np.int64, np.float64, np.int64))))


def best_matches(blocks: DataFrame, buckets: DataFrame, count: int, same_label: bool,
                 percent: int = 100) -> DataFrame:
    """The ``count`` best matches of every anchor and slot: one row of lists per block.

    ``blocks`` are packed anchors with lists ``low`` and ``high``, as ``_search`` reads
    them; ``buckets`` are packed vectors, whose ``part`` numbers rise as lengths fall.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, bucket = None, None
        for batch in batches:
            for at in range(len(batch)):
                if batch.column("pack")[at].as_py() != number:
                    number, bucket = batch.column("pack")[at].as_py(), Bucket(_pack_of(batch, at))
                block = _pack_of(batch, at, "a_")
                low, high = (_array(batch, name, at, np.float64).reshape(len(block.keys), -1)
                             for name in ("low", "high"))
                yield _found_batch(batch.column("block")[at].as_py(), _search(
                    block, bucket, low, high, _matches_of(batch, at), count, same_label, percent))

    def merge(found: pa.Table) -> pa.Table:
        every = _joined([_matches_of(batch, at) for batch in found.to_batches()
                         for at in range(len(batch))])
        return pa.Table.from_batches([_found_batch(found.column("block")[0].as_py(), every.best(count))])

    anchors = blocks.select(F.col("pack").alias("block"), "low", "high", *[
        F.col(c).alias(f"a_{c}") for c in ("keys", "labels", "vectors")])
    found = blocks.sparkSession.createDataFrame([], _FOUND)
    last = buckets.agg(F.max("part")).first()[0]
    first, size = 0, 1
    while last is not None and first <= last:
        some = buckets.where(F.col("part").between(first, first + size - 1)).drop("part")
        # The stated queries meet all rows in blocks: each row here is a bucket or a block.
        new = some.crossJoin(anchors.join(found, "block", "left")).mapInArrow(search, _FOUND)
        found = stored(new.union(found).groupBy("block").applyInArrow(merge, _FOUND), "matches")
        first, size = first + size, (first + size) * ROUND_GROWTH
    return found


def _usable(vector: Column) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    An anchor's positives are the ``positives`` other rows of its label that score highest.
    The negatives for a positive are the ``negatives`` rows of other labels that score
    highest among those from ``percent`` hundredths of the positive's score up to that score.
    A score is the inner product with the anchor, exact for whole numbers while it is below
    2^46; equal scores are taken by smaller key. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if key, label or vector is null or a component is null or not finite.
    Shorter vectors count as filled up with zeros. Rows that share a key are never each
    other's positive or negative. Anchors without positives or negatives have no rows.
    """
    values = F.col(vector).cast("array<double>")
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & _usable(values)).select(
        F.col(key).cast("long").alias("key"), F.xxhash64(F.col(label)).alias("label"),
        values.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x).alias("length"))
    rows = stored(rows, "vectors")
    total, asked, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0.0), F.lit(width or 0) - F.size("vector"))))
    by_length = rows.repartitionByRange(-(-total // BUCKET_ROWS) or 1, F.desc("length"), "key")
    buckets = packed(by_length.sortWithinPartitions(F.desc("length"), "key").withColumn(
        "part", F.spark_partition_id()), BUCKET_ROWS)
    blocks = packed(rows.where("anchor").repartition(-(-asked // BLOCK_ROWS) or 1, "key").withColumn(
        "part", F.spark_partition_id()), BLOCK_ROWS)

    def every(value: str) -> Column:
        return F.transform("keys", lambda k: F.lit(float(value)))

    near = best_matches(blocks.withColumns({"low": every("-inf"), "high": every("inf")}),
                        buckets, positives, same_label=True)

    def as_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The positives of a block's anchors, each a slot in the search for negatives."""
        for batch in batches:
            for at in range(len(batch)):
                size, found = len(batch.column("keys")[at]), _matches_of(batch, at)
                score, chosen = np.full((size, positives), -np.inf), np.zeros((size, positives), np.int64)
                rank = np.arange(len(found.anchor)) - np.searchsorted(found.anchor, found.anchor)
                score[found.anchor, rank], chosen[found.anchor, rank] = found.score, found.key
                yield pa.RecordBatch.from_pydict({
                    "pack": pa.array([batch.column("block")[at].as_py()], pa.int64()),
                    "high": pa.array([score.ravel()], pa.list_(pa.float64())),
                    "positive": pa.array([chosen.ravel()], pa.list_(pa.int64()))})

    slots = blocks.select(F.col("pack").alias("block"), "keys").join(near, "block").mapInArrow(
        as_slots, "pack long, high array<double>, positive array<long>")
    asked_for = blocks.join(stored(slots, "positives"), "pack")
    hard = best_matches(asked_for.withColumn("low", F.col("high")), buckets, negatives,
                        same_label=False, percent=percent)

    def as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                found, keys = _matches_of(batch, at), _array(batch, "keys", at, np.int64)
                place = found.anchor * positives + found.slot
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": keys[found.anchor], "positive_id": _array(batch, "positive", at, np.int64)[place],
                    "rank": (np.arange(len(place)) - np.searchsorted(place, place) + 1).astype(np.int32),
                    "negative_id": found.key, "positive_score": _array(batch, "high", at, np.float64)[place],
                    "negative_score": found.score})

    return asked_for.select(F.col("pack").alias("block"), "keys", "high", "positive").join(
        hard, "block").mapInArrow(as_rows, """anchor_id long, positive_id long, rank int, negative_id long,
        positive_score double, negative_score double""")
