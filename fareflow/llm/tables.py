"""Intermediate tables of a run, written to the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.session import new_work_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: what is computed from the result survives the loss of
    executors without repeating the work before it.
    """
    path = new_work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def row_key(*columns: Column) -> Column:
    """A 128-bit key in hex; only rows that are equal in all the columns share it."""
    return F.md5(F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(columns)])))
