"""Benchmark decontamination: find short test items inside long documents.

An item counts as leaked into a document if the document holds at least a given
share of the item's distinct word shingles. Items are partitioned by size. For
each partition the containment limit fixes how many of an item's shingles a
document may lack, and the item is represented by one more minimum hash than
that. A document that holds enough of the item must hold at least one of these
minima, however long it is, so looking up a document's shingles among the minima
misses nothing. Every item found this way is then verified on all its shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fareflow.llm.text import shingle_hashes, slices, span_hashes, word_spans

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BLOCK_ITEMS = 20_000
_FILTER_BITS = 22

# Letters (after lower-casing), digits and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


class ItemIndex(NamedTuple):
    """The minimum hashes of a block of items, and all their shingles."""

    minima: np.ndarray
    minima_item: np.ndarray
    shingles: np.ndarray
    shingles_item: np.ndarray
    sizes: np.ndarray
    maybe: np.ndarray


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Shingle hashes, the row of each, and the first row, slice by slice."""
    for part in slices(texts):
        starts, ends, owner = word_spans(part.data, part.offsets, WORD_BYTES)
        hashes, owner = shingle_hashes(span_hashes(part.data, starts, ends), owner, size)
        yield hashes, owner, part


def index_items(texts: list[str], size: int = SHINGLE_WORDS,
                min_containment: float = MIN_CONTAINMENT) -> ItemIndex:
    """Index some items, given in lower case. Items of fewer words than ``size`` match nothing."""
    found = [(h, o + part.first) for h, o, part in _shingles(pa.array(texts, pa.string()), size)]
    hashes = np.concatenate([h for h, _ in found] or [np.empty(0, np.uint64)])
    items = np.concatenate([o for _, o in found] or [np.empty(0, np.int64)])
    order = np.lexsort((hashes, items))
    hashes, items = hashes[order], items[order]
    new = np.ones(len(hashes), np.bool_)
    new[1:] = (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1])
    hashes, items = hashes[new], items[new]
    sizes = np.bincount(items, minlength=len(texts))
    # The largest size in each partition, a power of two, sets its number of minima.
    largest = np.array([1 << max(0, int(n) - 1).bit_length() for n in sizes], np.int64)
    minima = np.array([n - math.ceil(min_containment * n - 1e-9) + 1 for n in largest.tolist()],
                      np.int64)
    rank = np.arange(len(items)) - np.searchsorted(items, items)
    low = rank < minima[items]
    by_hash = np.argsort(hashes[low], kind="stable")
    every = np.argsort(hashes, kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, np.bool_)
    maybe[hashes[low] >> np.uint64(64 - _FILTER_BITS)] = True
    return ItemIndex(hashes[low][by_hash], items[low][by_hash], hashes[every], items[every],
                     sizes, maybe)


def _matches(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (position in hashes, position in the sorted keys) with equal values."""
    first = np.searchsorted(keys, hashes, side="left")
    count = np.searchsorted(keys, hashes, side="right") - first
    left = np.repeat(np.arange(len(hashes)), count)
    within = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
    return left, np.repeat(first, count) + within


def _leaks(texts: pa.Array, index: ItemIndex, size: int,
           min_containment: float) -> list[list[tuple[int, float]]]:
    found: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
    for hashes, owner, part in _shingles(texts, size):
        likely = index.maybe[hashes >> np.uint64(64 - _FILTER_BITS)]
        at, hit = _matches(hashes[likely], index.minima)
        rows = owner[likely][at]
        if not len(rows):
            continue
        items = len(index.sizes)
        candidates = np.unique(rows * items + index.minima_item[hit])
        rows = np.unique(rows)
        theirs = np.isin(owner, rows)
        pairs = np.unique(np.stack([owner[theirs].astype(np.uint64), hashes[theirs]]), axis=1)
        at, hit = _matches(pairs[1], index.shingles)
        pair, held = np.unique(pairs[0][at].astype(np.int64) * items + index.shingles_item[hit],
                               return_counts=True)
        keep = np.isin(pair, candidates)
        for p, n in zip(pair[keep].tolist(), held[keep].tolist()):
            row, item = divmod(p, items)
            if n >= min_containment * index.sizes[item] - 1e-9:
                found[part.first + row].append((item, n / int(index.sizes[item])))
    return found


def leaked_items(text: Column, index, size: int = SHINGLE_WORDS,
                 min_containment: float = MIN_CONTAINMENT) -> Column:
    """The items inside a text: an array of (item: number in its block, containment).

    ``index`` is a broadcast variable holding an ``ItemIndex``.
    """

    @F.arrow_udf("array<struct<item: int, containment: double>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int32()), ("containment", pa.float64())]))
        for texts in batches:
            found = _leaks(texts, index.value, size, min_containment)
            yield pa.array([[{"item": i, "containment": c} for i, c in row] for row in found], kind)

    return leaks(F.lower(text))


def _blocks(items: DataFrame, item_text: str, item_key: str, block_items: int) -> Iterator[list]:
    """The items in blocks of bounded size, read one partition at a time."""
    block = []
    for row in items.select(item_key, F.lower(item_text)).toLocalIterator():
        block.append(row)
        if len(block) == block_items:
            yield block
            block = []
    if block:
        yield block


def find_leaks(documents: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
               item_text: str = "text", item_key: str = "item_id",
               size: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """All pairs of a document and a test item that it contains, with the containment.

    Returns ``key``, ``item_key`` and ``containment``. Items are searched for in
    blocks of ``block_items``, each broadcast and looked up in one pass over the
    documents, so memory is bounded however many items there are. Null and empty
    texts and items of fewer than ``size`` words are in no pair; repeated rows
    each have their own pairs. Without documents or items the result is empty.
    """
    spark = documents.sparkSession
    numbered = StructType([StructField("item", IntegerType()), items.schema[item_key]])
    result = None
    for block in _blocks(items, item_text, item_key, block_items):
        index = spark.sparkContext.broadcast(
            index_items([t for _, t in block], size, min_containment))
        keys = spark.createDataFrame([(i, k) for i, (k, _) in enumerate(block)], numbered)
        found = documents.select(F.col(key), F.explode(
            leaked_items(F.col(text), index, size, min_containment)).alias("leak")).select(
            key, "leak.*").join(F.broadcast(keys), "item").select(key, item_key, "containment")
        result = found if result is None else result.union(found)
    if result is None:
        result = documents.where(F.lit(False)).select(
            key, F.lit(None).cast(items.schema[item_key].dataType).alias(item_key),
            F.lit(0.0).alias("containment"))
    return result


def remove_leaked(documents: DataFrame, items: DataFrame, text: str = "text",
                  item_text: str = "text", item_key: str = "item_id",
                  size: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT,
                  block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The documents that contain none of the test items, unchanged."""
    for block in _blocks(items, item_text, item_key, block_items):
        index = documents.sparkSession.sparkContext.broadcast(
            index_items([t for _, t in block], size, min_containment))
        documents = documents.where(
            F.size(leaked_items(F.col(text), index, size, min_containment)) == 0)
    return documents
