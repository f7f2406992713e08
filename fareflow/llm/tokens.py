"""Count the tokens of each document in flat token files.

Such files hold the tokens of many documents one after another, each document
closed by an end-of-document identifier, and have no index. Files are searched
block by block. A document may begin in one block and end in another, even several
blocks or files later, so running sums and maxima over the blocks' summaries (a
prefix scan) carry on what each block leaves open.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import stored

BLOCK_TOKENS = 1 << 22
MAX_TASKS = 10_000
COMPRESSED = r"\.(gz|bz2|lz4|zst)$"


def separators(content: Column, eod: int, dtype: str = "<u2",
               block_tokens: int = BLOCK_TOKENS) -> Column:
    """The blocks of a binary column: an array of (block, n: tokens, ends: places of ``eod``)."""
    layout = pa.struct([("block", pa.int64()), ("n", pa.int64()), ("ends", pa.list_(pa.int64()))])

    @F.arrow_udf("array<struct<block: long, n: long, ends: array<long>>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = np.dtype(dtype).itemsize
        for contents in batches:
            found = []
            for content in contents:
                data = np.frombuffer(content.as_buffer() or b"", np.uint8)
                if len(data) % width:
                    raise ValueError(f"{len(data)} bytes don't hold whole tokens of type {dtype}")
                tokens = data.view(dtype)
                blocks = [tokens[at:at + block_tokens] for at in range(0, len(tokens), block_tokens)]
                found.append([{"block": i, "n": len(b), "ends": np.flatnonzero(b == eod)}
                              for i, b in enumerate(blocks)])
            yield pa.array(found, pa.list_(layout))

    return search(content)


def _place(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _read(path: str, start: int, size: int) -> bytes:
    store, name = _place(path)
    with store.open_input_file(name) as file:
        data = file.read_at(size, start)
    if len(data) != size:
        raise ValueError(f"{path} ends before byte {start + size}")
    return data


def separators_in_compressed_files(files: DataFrame, eod: int, dtype: str = "<u2",
                                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The blocks of compressed files given by ``path``: (path, block, n, ends).

    Such a file can only be read from its start, so it is one task's work. No more than a
    block of it is in memory at once.
    """
    layout = pa.schema([("path", pa.string()), ("block", pa.int64()), ("n", pa.int64()),
                        ("ends", pa.list_(pa.int64()))])
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = _place(path)
            with store.open_input_stream(name) as file:
                content = io.BufferedReader(file)
                for block, data in enumerate(iter(lambda: content.read(block_tokens * width), b"")):
                    if len(data) % width:
                        raise ValueError(f"{path} doesn't hold whole tokens of type {dtype}")
                    tokens = np.frombuffer(data, dtype)
                    yield pa.RecordBatch.from_pylist([{
                        "path": path, "block": block, "n": len(tokens),
                        "ends": np.flatnonzero(tokens == eod)}], layout)

    return files.select("path").mapInArrow(search, "path string, block long, n long, ends array<long>")


def separators_in_files(files: DataFrame, eod: int, dtype: str = "<u2",
                        block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The blocks of files given by ``path`` and ``length``: (path, block, n, ends).

    Each block is read on its own, so tasks share a large file unless it is compressed.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width

    @F.arrow_udf("struct<n: long, ends: array<long>>")
    def search(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for path, start, length in zip(*(column.to_pylist() for column in batch)):
                if length % width:
                    raise ValueError(f"{path}: {length} bytes don't hold whole tokens of type {dtype}")
                tokens = np.frombuffer(_read(path, start, min(size, length - start)), dtype)
                found.append({"n": len(tokens), "ends": np.flatnonzero(tokens == eod)})
            yield pa.array(found, pa.struct([("n", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    filled = files.where("length > 0").select("path", "length")
    packed = F.col("path").rlike(COMPRESSED)
    count, archives = filled.agg(F.sum(F.when(~packed, F.ceil(F.col("length") / size))),
                                 F.count_if(packed)).first()
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(size)))
    # A number of partitions keeps Spark from joining these small rows into one task.
    blocks = filled.where(~packed).select("path", "length", starts.alias("start")).repartition(
        min(int(count or 1), MAX_TASKS))
    found = blocks.select("path", F.expr(f"start div {size}").alias("block"),
                          search("path", "start", "length").alias("b")).select("path", "block", "b.*")
    if not archives:
        return found
    whole = filled.where(packed).repartition(min(archives, MAX_TASKS))
    return found.union(separators_in_compressed_files(whole, eod, dtype, block_tokens))


def count_tokens(files: DataFrame, eod: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in a stream of token files.

    ``files`` has the columns ``path`` and ``length``, as Spark's ``binaryFile`` source
    gives them, for files of any size in a store that Arrow reads (local or shared folders,
    HDFS, S3, Google Cloud Storage). Files named ``.gz``, ``.bz2``, ``.lz4`` or ``.zst`` are
    unpacked as they are read. Small files may come with their ``content`` instead, as it is.
    The stream goes through them in order of path.
    Returns ``document`` (its number, from 0), ``first_token`` (its place in the stream)
    and ``n_tokens``, without the identifier that ends it. Tokens after the last
    identifier form a last document. Empty documents count; null and empty files add
    nothing, and no files give no rows.
    """
    if "content" in files.columns:
        found = files.select("path", F.explode(separators(
            F.col("content"), eod, dtype, block_tokens)).alias("b")).select("path", "b.*")
    else:
        found = separators_in_files(files, eod, dtype, block_tokens)
    blocks = stored(found, "separators")

    # Scan the blocks of each file, then the files, which are one row each.
    in_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select("path", "block", "n", F.size("ends").alias("found"),
                         F.array_max("ends").alias("last")).withColumn(
        "start", F.coalesce(F.sum("n").over(in_file), F.lit(0)))
    sums = sums.withColumns({
        "number": F.coalesce(F.sum("found").over(in_file), F.lit(0)),
        "open": F.max(F.col("start") + F.col("last") + 1).over(in_file)})
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored(sums.groupBy("path").agg(
        F.sum("n").alias("n"), F.sum("found").alias("found"),
        F.max(F.col("start") + F.col("last") + 1).alias("last")), "token-files")
    bases = totals.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select(
        "path", "base", F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.col("base") + F.col("last")).over(earlier), F.lit(0)).alias("before"))
    placed = sums.join(bases, "path").select(
        "path", "block", (F.col("base") + F.col("start")).alias("start"),
        (F.col("documents") + F.col("number")).alias("number"),
        F.coalesce(F.col("base") + F.col("open"), "before").alias("open"))

    end = F.col("start") + F.col("end")
    first = F.when(F.col("i") == 0, F.col("open")).otherwise(F.col("start") + F.col("previous") + 1)
    closed = blocks.join(placed, ["path", "block"]).select(
        "start", "number", "open", "ends", F.posexplode("ends").alias("i", "end")).withColumn(
        "previous", F.get("ends", F.col("i") - 1)).select(
        (F.col("number") + F.col("i")).alias("document"), first.alias("first_token"),
        (end - first).alias("n_tokens"))
    rest = totals.agg(F.sum("found").alias("document"), F.sum("n").alias("all")).crossJoin(
        bases.join(totals, "path").agg(F.max(F.greatest(
            "before", F.col("base") + F.col("last"))).alias("first_token")))
    return closed.union(rest.where("`all` > first_token").select(
        "document", "first_token", F.col("all") - F.col("first_token")))
