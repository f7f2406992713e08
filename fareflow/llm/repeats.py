"""Remove passages that stand more than once in a corpus, to the byte.

A byte goes if any string of a given length that covers it also starts somewhere
else. Comparing all strings of that length would take a row for every byte of the
corpus. Instead each string is assigned to an anchor: the place in it where the hash
of a short piece is smallest. Equal strings have their anchors at the same offset,
so only strings with the same offset need to be compared, and neighbours with the
same anchor are compared together as one cell:

* what all strings of a cell have in common, its core, must stand elsewhere too, or
  none of them is repeated;
* if all that they cover, the cell's span, stands elsewhere, all of them are.

Only strings of the few cells between the two, at the ends of repeated passages, are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tables import stored
from fareflow.llm.text import Slice, slices, span_hashes

LENGTH = 400
PIECE = 40
CELL = 32


def _anchors(data: np.ndarray, length: int, piece: int) -> np.ndarray:
    """For each string of ``length`` bytes, the place of its smallest piece (the first of equals)."""
    places = np.arange(len(data) - piece + 1, dtype=np.uint64)
    width = length - piece + 1
    ranks = span_hashes(data, places.astype(np.int64), places.astype(np.int64) + piece)
    ranks = (ranks & np.uint64(0xFFFFFFFF00000000)) | places
    # Minima over windows from minima over blocks of the window's width, from both ends.
    blocks = np.full(-(-len(ranks) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(ranks)] = ranks
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    least = np.minimum(back[:count], ahead[width - 1:width - 1 + count])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _texts(part: Slice) -> Iterator[tuple[int, np.ndarray]]:
    for row in range(part.rows):
        yield part.first + row, part.data[part.offsets[row]:part.offsets[row + 1]]


def _lists(rows: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    """A list column from one two-dimensional array (a line for each field) per row."""
    sizes = [0 if r is None else r.shape[1] for r in rows]
    full = [r for r in rows if r is not None]
    values = np.concatenate(full, axis=1) if full else np.empty((kind.num_fields, 0), np.int64)
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
        pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(kind)))


def cells(text: Column, length: int = LENGTH, piece: int = PIECE, cell: int = CELL) -> Column:
    """The cells of a text: an array of (core, span: hashes, anchor, step: distance in cells)."""
    kind = pa.struct([(n, pa.int64()) for n in ("core", "span", "anchor", "step")])

    def of(data: np.ndarray) -> np.ndarray | None:
        if len(data) < length:
            return None
        anchors = _anchors(data, length, piece)
        steps = (anchors - np.arange(len(anchors))) // cell
        new = np.ones(len(anchors), np.bool_)
        new[1:] = (anchors[1:] != anchors[:-1]) | (steps[1:] != steps[:-1])
        anchors, steps = anchors[new], steps[new]
        last = anchors - steps * cell
        first = last - cell + 1
        core = span_hashes(data, last, first + length) + steps.astype(np.uint64)
        # Where the text cuts a span off, only spans cut at the same places are like it.
        ahead, behind = np.maximum(0, -first), np.maximum(0, last + length - len(data))
        span = span_hashes(data, first + ahead, last + length - behind)
        span += (ahead * length + behind).astype(np.uint64)
        return np.stack([core.view(np.int64), span.view(np.int64), anchors, steps])

    @F.arrow_udf("array<struct<core: long, span: long, anchor: long, step: long>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _lists([of(data) for part in slices(texts) for _, data in _texts(part)], kind)

    return found(text)


def strings(text: Column, within: Column, length: int = LENGTH, cell: int = CELL) -> Column:
    """Hashes of single strings: an array of (core, string: hash, start).

    ``within`` lists the cells to take them from, as (core, anchor, step).
    """
    kind = pa.struct([(n, pa.int64()) for n in ("core", "string", "start")])

    def of(data: np.ndarray, wanted: list[dict]) -> np.ndarray | None:
        core, anchor, step = (np.array([w[n] for w in wanted], np.int64)
                              for n in ("core", "anchor", "step"))
        starts = ((anchor - step * cell)[:, None] - np.arange(cell)).ravel()
        core, place = np.repeat(core, cell), np.tile(np.arange(cell, dtype=np.uint64), len(core))
        inside = (starts >= 0) & (starts + length <= len(data))
        starts, core, place = starts[inside], core[inside], place[inside]
        # Two cells may share a string; its place in the cell keeps it from matching itself.
        hashes = span_hashes(data, starts, starts + length) + place
        return np.stack([core, hashes.view(np.int64), starts])

    @F.arrow_udf("array<struct<core: long, string: long, start: long>>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            yield _lists([of(data, lists[row].as_py()) for part in slices(texts)
                          for row, data in _texts(part)], kind)

    return found(text, within)


def cut(text: Column, runs: Column, length: int = LENGTH) -> Column:
    """Remove the strings that start in given runs: (n_bytes, n_removed, n_spans, kept: binary).

    ``runs`` lists the first and last start of each run, in any order.
    """
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept", pa.binary())])

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def left(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            rows = []
            for part in slices(texts):
                for row, data in _texts(part):
                    depth = np.zeros(len(data) + 1, np.int64)
                    for run in lists[row].as_py() or ():
                        depth[max(0, run["first"])] += 1
                        depth[min(len(data), run["last"] + length)] -= 1
                    gone = np.cumsum(depth[:-1]) > 0
                    begins = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                    rows.append((len(data), int(gone.sum()), begins, data[~gone].tobytes()))
            yield pa.array([dict(zip([f.name for f in kind], r)) for r in rows], kind)

    return left(text, runs)


def repeated_runs(documents: DataFrame, length: int = LENGTH, piece: int = PIECE,
                  cell: int = CELL) -> DataFrame:
    """Where repeated strings start in each text: ``row`` and ``runs`` of (first, last).

    ``documents`` has the columns ``row`` and ``text``. Rows without any are left out.
    """
    # Finding the cells twice takes less than writing them all: most are not repeated.
    every = documents.select("row", F.explode(cells(F.col("text"), length, piece, cell)).alias("c")).select(
        "row", "c.*")
    cores = stored(every.groupBy("core").agg(F.count("*").alias("all")).where("`all` > 1"), "cores")
    shared = stored(every.join(cores, "core"), "shared-cells")
    spans = stored(shared.groupBy("core", "span").agg(
        F.count("*").alias("n"), F.first("all").alias("all"),
        F.min(F.struct("row", "anchor", "step")).alias("one")), "spans")

    # Cells that are repeated as a whole.
    first = F.col("anchor") - (F.col("step") + 1) * cell + 1
    runs = shared.join(spans.where("n > 1").select("core", "span"), ["core", "span"], "left_semi").select(
        "row", first.alias("first"), (first + cell - 1).alias("last"))

    # One cell of each kind whose core has several kinds, string by string.
    wanted = spans.where("n < `all`").select("core", "one.*").groupBy("row").agg(
        F.collect_list(F.struct("core", "anchor", "step")).alias("wanted"))
    tried = stored(documents.join(wanted, "row").select("row", F.explode(
        strings(F.col("text"), F.col("wanted"), length, cell)).alias("s")).select("row", "s.*"), "strings")
    again = stored(tried.groupBy("core", "string").count().where("count > 1").drop("count"), "again")
    more = tried.join(again, ["core", "string"], "left_semi").select(
        "row", F.col("start").alias("first"), F.col("start").alias("last"))
    return runs.union(more).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))


def without_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id",
                    length: int = LENGTH) -> DataFrame:
    """What is left of each text without the bytes that repeated strings cover.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes. All copies of a passage go, and strings never cross from one text
    into the next. Null texts count as empty, and every row has its own result: copies
    of a row repeat each other. An empty table gives an empty result.
    """
    rows = documents.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = stored(repeated_runs(rows.select("row", "text"), length), "runs")
    return rows.join(runs, "row", "left").select(
        F.col("key").alias(key), cut(F.col("text"), F.col("runs"), length).alias("c")).select(key, "c.*")
