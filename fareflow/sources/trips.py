"""Loading monthly trip files whose schemas drift into one fixed schema.

Trip files from different years disagree on column order, integer widths,
whether timestamps carry a time zone, and which columns exist. Spark's
``mergeSchema`` refuses such a mix, and one scan per file would give a plan
with a union branch per month. Instead files are grouped by their footer
schema and each group is read by one scan with that schema, then aligned to
the target schema by column name; the groups are unioned by name. A folder of
seven years of monthly files therefore becomes a handful of scans, each of
which keeps parquet column pruning and filter pushdown.
"""

from __future__ import annotations

import json
from collections import OrderedDict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from fareflow.schema import PLACE_SCHEMA, TRIP_SCHEMA
from fareflow.session import ensure_utc

FOOTERS_AT_ONCE = 32


def discover_parquet_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """All parquet files under ``paths`` (files, folders or glob patterns).

    Listing goes through the Hadoop file system of each path, so it works the
    same on local disk, HDFS or object stores. Hidden and metadata files
    (``_SUCCESS``, ``.crc``) are skipped. Only names are listed; no data is read.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    found: list[str] = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        statuses = fs.globStatus(path) or []
        for status in statuses:
            if status.isDirectory():
                it = fs.listFiles(status.getPath(), True)
                while it.hasNext():
                    f = it.next().getPath()
                    if _is_data_file(f.getName()):
                        found.append(f.toString())
            elif _is_data_file(status.getPath().getName()):
                found.append(status.getPath().toString())
    return sorted(set(found))


def _is_data_file(name: str) -> bool:
    return name.endswith(".parquet") and not name.startswith(("_", "."))


def group_files_by_schema(spark: SparkSession,
                          files: list[str]) -> "OrderedDict[str, tuple[T.StructType, list[str]]]":
    """Group files whose footers declare the same schema.

    Each file's schema comes from its footer only. The footers of a few files are read by
    one Spark call each, all at once; those of more files by the tasks of a single job.
    Returns ``{schema_json: (schema, [files])}`` in first-seen order.
    """
    groups: OrderedDict[str, tuple[T.StructType, list[str]]] = OrderedDict()
    if len(files) > FOOTERS_AT_ONCE and _arrow_reads(files[0]):
        schemas = _schemas_read_in_tasks(spark, files)
    else:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            schemas = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    for f, schema in zip(files, schemas):
        key = schema.json()
        if key not in groups:
            groups[key] = (schema, [])
        groups[key][1].append(f)
    return groups


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@%"))


def _arrow_reads(path: str) -> bool:
    """Whether the path's store is one that Arrow knows; Spark knows more."""
    try:
        return _open(path)[0] is not None
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return False


def _schemas_read_in_tasks(spark: SparkSession, files: list[str]) -> list[T.StructType]:
    """The Spark schema of each file, in order; only these come back to the driver."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    schema = pq.read_schema(file).remove_metadata()
                found.append(_nullable(from_arrow_schema(schema, prefer_timestamp_ntz=True)).json())
            yield pa.RecordBatch.from_pydict({"path": batch.column("path"), "schema": found})

    paths = spark.createDataFrame([(f,) for f in files], "path string")
    tasks = -(-len(files) // FOOTERS_AT_ONCE)
    rows = paths.repartition(tasks, "path").mapInArrow(read, "path string, schema string").collect()
    known = {r.path: r.schema for r in rows}
    parsed = {text: T.StructType.fromJson(json.loads(text)) for text in set(known.values())}
    return [parsed[known[f]] for f in files]


def _nullable(schema: T.StructType) -> T.StructType:
    """Files read by Spark have nullable columns, whatever their footer says."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def align_to_schema(df: DataFrame, target: T.StructType = TRIP_SCHEMA,
                    strict: bool = False) -> DataFrame:
    """One projection that casts ``df`` to ``target`` by column name.

    Source columns outside the target are dropped. A target column the source
    lacks becomes a typed null, or raises ``ValueError`` when ``strict``. Strings
    are passed through untouched (no trimming or re-casing). A timestamp without
    time zone is read as a UTC wall-clock time.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in target.fields if f.name not in present]
    if missing and strict:
        raise ValueError(f"source lacks target columns {missing}")
    cols = []
    for field in target.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def source_schema(spark: SparkSession, paths: list[str] | str) -> T.StructType:
    """Every column any trip file under ``paths`` declares, first-seen type and order.

    Loading with this as the target keeps each source in its own columns, which
    is what row-level checks such as exact duplicates compare.
    """
    if isinstance(paths, str):
        paths = [paths]
    files = discover_parquet_files(spark, paths)
    if not files:
        raise ValueError(f"no parquet trip files found under {paths}")
    fields: OrderedDict[str, T.StructField] = OrderedDict()
    for schema, _ in group_files_by_schema(spark, files).values():
        for f in schema.fields:
            fields.setdefault(f.name, T.StructField(f.name, f.dataType, True))
    return T.StructType(list(fields.values()))


def load_trips(spark: SparkSession, paths: list[str] | str,
               target: T.StructType = TRIP_SCHEMA, strict: bool = False,
               with_place: bool = False) -> DataFrame:
    """Load every trip file under ``paths`` into one DataFrame in ``target``.

    Files are discovered, grouped by footer schema, scanned once per group with
    that schema, aligned by name and unioned by name. Repeated rows are kept.
    ``with_place`` adds each row's file and its number in it, which stay the same
    on every reading. Raises ``ValueError`` when no parquet file is found.
    """
    ensure_utc(spark)
    if isinstance(paths, str):
        paths = [paths]
    files = discover_parquet_files(spark, paths)
    if not files:
        raise ValueError(f"no parquet trip files found under {paths}")
    if with_place:
        target = T.StructType(target.fields + PLACE_SCHEMA.fields)

    def scan(schema: T.StructType, group: list[str]) -> DataFrame:
        rows = spark.read.schema(schema).parquet(*group)
        return rows.withColumns({"source_file": F.col("_metadata.file_path"),
                                 "source_row": F.col("_metadata.row_index")}) if with_place else rows

    frames = [align_to_schema(scan(schema, group), target, strict)
              for schema, group in group_files_by_schema(spark, files).values()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def drift_rows(source: str, source_schema: T.StructType,
               target: T.StructType = TRIP_SCHEMA) -> list[tuple]:
    """How one source schema differs from the target, column by column.

    Returns ``(source, column, source_type, target_type, action)`` tuples where
    action is ``keep`` (same type), ``cast`` (both present, types differ),
    ``drop`` (not in the target) or ``fill_null`` (missing in the source).
    Names compare exactly.
    """
    src = OrderedDict((f.name, f.dataType) for f in source_schema.fields)
    tgt = OrderedDict((f.name, f.dataType) for f in target.fields)
    rows = []
    for name in list(tgt) + [n for n in src if n not in tgt]:
        s, t = src.get(name), tgt.get(name)
        if s is None:
            action = "fill_null"
        elif t is None:
            action = "drop"
        elif s == t:
            action = "keep"
        else:
            action = "cast"
        rows.append((source, name, s.simpleString() if s else None,
                     t.simpleString() if t else None, action))
    return rows


DRIFT_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("target_type", T.StringType()),
    T.StructField("action", T.StringType()),
])


def schema_drift(spark: SparkSession, sources: dict[str, str],
                 target: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Per source and column, the source type, target type and load action.

    ``sources`` maps a source name to its path. The report is built from file
    footers only (schemas, never rows). Where files of one source differ in a
    column, its row lists all their types, and the action is the one that changes
    most: a cast, else filling with nulls.
    """
    found: dict[tuple[str, str], list[tuple]] = {}
    for name, path in sources.items():
        files = discover_parquet_files(spark, [path])
        for schema, _ in group_files_by_schema(spark, files).values():
            for row in drift_rows(name, schema, target):
                found.setdefault(row[:2], []).append(row[2:])
    rows = []
    for key, ways in found.items():
        types = sorted({source for source, _, _ in ways if source})
        action = min((way[2] for way in ways), key=["cast", "fill_null", "drop", "keep"].index)
        rows.append((*key, ", ".join(types) or None, ways[0][1], action))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
