"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["hv_trips", "legacy_trips", "taxi_zones", "platform_names", "surge_features",
          "scored_trips"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    for ra, rb in zip(a, b):
        for va, vb, c in zip(ra, rb, cols):
            if isinstance(va, float) and isinstance(vb, (float, int)):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-6), (c, ra, rb)
            else:
                assert va == vb or str(va) == str(vb), (c, ra, rb)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
