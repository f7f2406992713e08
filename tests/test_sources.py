"""Loading drifted trip files into the target schema."""

import datetime as dt
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareflow.schema import TRIP_SCHEMA
from fareflow.operators.profile import repeated_rows
from fareflow.sources import trips as trip_sources
from fareflow.sources.lookups import read_zones
from fareflow.sources.trips import (discover_parquet_files, group_files_by_schema,
                                    load_trips, schema_drift, source_schema)
from tests.plans import plan_text


def _base_columns(n=3):
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    return {
        "hvfhs_license_num": ["HV0003", "HV0005", " hv0004"][:n],
        "request_datetime": [t0 + dt.timedelta(minutes=i) for i in range(n)],
        "pickup_datetime": [t0 + dt.timedelta(minutes=i + 3) for i in range(n)],
        "dropoff_datetime": [t0 + dt.timedelta(minutes=i + 20) for i in range(n)],
        "PULocationID": [1, 2, None][:n],
        "DOLocationID": [4, 5, 6][:n],
        "trip_miles": [1.5, 2.5, 3.5][:n],
        "trip_time": [600, 700, 800][:n],
        "base_passenger_fare": [10.0, 11.0, -3.0][:n],
        "tolls": [0.0, 6.94, 0.0][:n],
        "bcf": [0.3, 0.3, 0.3][:n],
        "sales_tax": [0.9, 1.0, -0.3][:n],
        "congestion_surcharge": [2.75, None, 0.0][:n],
        "airport_fee": [0.0, 2.5, None][:n],
        "tips": [0.0, 1.0, 0.0][:n],
        "driver_pay": [8.0, 9.0, 1.0][:n],
        "shared_request_flag": ["N", "Y", "N"][:n],
        "shared_match_flag": ["N", "Y", " "][:n],
    }


def _write(folder, name, columns, types):
    fields = [pa.field(c, types.get(c, _default_type(c))) for c in columns]
    table = pa.table({c: pa.array(v, type=f.type) for (c, v), f in zip(columns.items(), fields)})
    pq.write_table(table, f"{folder}/{name}.parquet")


def _default_type(c):
    if c.endswith("datetime"):
        return pa.timestamp("us")
    if c in ("PULocationID", "DOLocationID", "trip_time"):
        return pa.int64()
    if c in ("hvfhs_license_num", "shared_request_flag", "shared_match_flag",
             "dispatching_base_num", "originating_base_num", "access_a_ride_flag"):
        return pa.string()
    return pa.float64()


@pytest.fixture(scope="module")
def drift_folder():
    folder = tempfile.mkdtemp(prefix="fareflow-drift-")
    base = _base_columns()
    early = dict(base, dispatching_base_num=["B1", "b2 ", "B3"],
                 access_a_ride_flag=["N", " ", "N"])
    _write(folder, "early", early, {"PULocationID": pa.int32(), "DOLocationID": pa.int32(),
                                    "trip_time": pa.int32(),
                                    **{c: pa.timestamp("us", tz="UTC") for c in base
                                       if c.endswith("datetime")}})
    _write(folder, "wide", base, {"PULocationID": pa.float64(), "DOLocationID": pa.float64()})
    _write(folder, "y2025", dict(base, cbd_congestion_fee=[0.0, 1.5, 0.75]), {})
    shuffled = dict(reversed(list(base.items())))
    _write(folder, "shuffled", shuffled, {})
    short = {k: v for k, v in base.items() if k != "airport_fee"}
    _write(folder, "short", short, {})
    return folder


def test_load_aligns_every_variant(spark, drift_folder):
    df = load_trips(spark, drift_folder)
    assert df.schema == TRIP_SCHEMA
    assert df.count() == 15
    # Zone-less and UTC timestamps describe the same wall clock.
    assert df.select("request_datetime").distinct().count() == 3
    assert df.filter(F.col("PULocationID").isNull()).count() == 5
    # Missing airport_fee in the short file becomes null; strings keep spaces.
    assert df.filter(F.col("airport_fee").isNull()).count() == 4 + 3
    assert df.filter(F.col("hvfhs_license_num") == " hv0004").count() == 5


def test_one_scan_per_footer_schema(spark, drift_folder):
    files = discover_parquet_files(spark, [drift_folder])
    assert len(files) == 5
    assert len(group_files_by_schema(spark, files)) == 5
    plan = plan_text(load_trips(spark, drift_folder))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 5


def test_strict_load_refuses_missing_columns(spark, drift_folder):
    with pytest.raises(ValueError, match="airport_fee"):
        load_trips(spark, drift_folder, strict=True)


def test_empty_folder_is_an_error(spark):
    with pytest.raises(ValueError, match="no parquet"):
        load_trips(spark, tempfile.mkdtemp(prefix="fareflow-empty-"))


def test_drift_report_actions(spark, drift_folder):
    rows = {(r.source_table, r.column_name): r for r in schema_drift(spark, {
        "early": f"{drift_folder}/early.parquet", "short": f"{drift_folder}/short.parquet",
        "y2025": f"{drift_folder}/y2025.parquet"}).collect()}
    assert rows[("early", "PULocationID")].action == "cast"
    assert rows[("early", "PULocationID")].source_type == "int"
    assert rows[("early", "request_datetime")].action == "keep"
    assert rows[("early", "dispatching_base_num")].action == "drop"
    assert rows[("short", "airport_fee")].action == "fill_null"
    assert rows[("short", "airport_fee")].source_type is None
    assert rows[("y2025", "cbd_congestion_fee")].target_type is None
    assert rows[("y2025", "request_datetime")].action == "cast"
    assert rows[("y2025", "request_datetime")].source_type == "timestamp_ntz"


def test_source_schema_keeps_every_published_column(spark, drift_folder):
    schema = source_schema(spark, drift_folder)
    names = schema.fieldNames()
    assert len(names) == len(set(names))
    for extra in ("dispatching_base_num", "access_a_ride_flag", "cbd_congestion_fee"):
        assert extra in names
    rows = load_trips(spark, drift_folder, target=schema)
    assert rows.count() == 15
    assert rows.filter(F.col("cbd_congestion_fee").isNotNull()).count() == 3


def test_repeated_rows_matches_brute_force(spark):
    # Made-up rows: exact copies, copies with nulls and NaN, rows differing
    # only in one column, and one row repeated far more than the others.
    base = ("HV0003", dt.datetime(2025, 1, 1, 8), 10, 4.0, "N")
    rows = ([base] * 40
            + [("HV0003", dt.datetime(2025, 1, 1, 8), 10, 4.0, "Y")]
            + [("HV0005", None, None, float("nan"), None)] * 3
            + [("HV0005", None, None, None, None)] * 2
            + [("HV0004", dt.datetime(2025, 1, 2, 9), 11, 1.0, " ")])
    df = spark.createDataFrame(rows, "lic string, t timestamp_ntz, zone int, miles double, "
                                     "flag string").repartition(5)
    got = repeated_rows(df, "made_up").collect()[0]
    counts = {}
    for r in rows:
        key = tuple("nan" if isinstance(v, float) and v != v else v for v in r)
        counts[key] = counts.get(key, 0) + 1
    assert got.source_table == "made_up"
    assert got.trip_rows == len(rows) == 47
    assert got.distinct_rows == len(counts) == 5
    assert got.surplus_copies == len(rows) - len(counts)
    assert got.repeated_groups == sum(1 for c in counts.values() if c > 1) == 3
    assert got.max_copies == max(counts.values()) == 40


def test_repeated_rows_of_no_rows(spark):
    df = spark.createDataFrame([], "a string, b int")
    got = repeated_rows(df, "empty").collect()[0]
    assert (got.trip_rows, got.distinct_rows, got.surplus_copies, got.repeated_groups,
            got.max_copies) == (0, 0, 0, 0, 0)


def test_drift_report_has_one_row_per_column_of_a_mixed_folder(spark, drift_folder):
    rows = schema_drift(spark, {"all": drift_folder}).collect()
    found = {r.column_name: r for r in rows}
    assert len(found) == len(rows)
    assert (found["PULocationID"].source_type, found["PULocationID"].action) == ("bigint, double, int", "cast")
    assert (found["airport_fee"].source_type, found["airport_fee"].action) == ("double", "fill_null")
    assert found["tips"].action == "keep" and found["cbd_congestion_fee"].action == "drop"


def test_zones_from_csv(spark, small_dir, tmp_path):
    stored = read_zones(spark, f"{small_dir}/taxi_zones.parquet")
    stored.toPandas().to_csv(f"{tmp_path}/zones.csv", index=False)
    assert sorted(read_zones(spark, f"{tmp_path}/zones.csv").collect()) == sorted(stored.collect())


def test_many_footers_are_read_in_tasks(spark, drift_folder, monkeypatch):
    files = discover_parquet_files(spark, [drift_folder])
    few = group_files_by_schema(spark, files)
    monkeypatch.setattr(trip_sources, "FOOTERS_AT_ONCE", 2)
    many = group_files_by_schema(spark, files)
    assert list(many.items()) == list(few.items())
    assert load_trips(spark, drift_folder).count() == 15
