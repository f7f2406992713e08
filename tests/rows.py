"""Hand-made trip rows for edge-case tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fareflow.schema import TRIP_SCHEMA

BASE = dict(
    hvfhs_license_num="HV0003",
    request_datetime=dt.datetime(2025, 1, 6, 8, 0, 0),
    pickup_datetime=dt.datetime(2025, 1, 6, 8, 5, 0),
    dropoff_datetime=dt.datetime(2025, 1, 6, 8, 25, 0),
    PULocationID=10, DOLocationID=20, trip_miles=4.0, trip_time=1200,
    base_passenger_fare=20.0, tolls=0.0, bcf=0.5, sales_tax=1.5,
    congestion_surcharge=2.75, airport_fee=0.0, tips=1.0, driver_pay=15.0,
    shared_request_flag="N", shared_match_flag="N",
)


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in TRIP_SCHEMA.fields) for r in rows],
                                 TRIP_SCHEMA)
