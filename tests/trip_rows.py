"""Small raw-trip tables built by the tests; every trip here is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from meterline import schema as S

_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
TRIP_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in S.TRIP_RECORD_COLUMNS])

PICKUP = dt.datetime(2022, 1, 2, 8, 0, 0)  # a Sunday


def trip(secs=600, passengers=1.0, distance=2.5, fare=10.0, pickup=PICKUP, payment=1, flag="N", tip=1.0):
    """One raw trip; ``secs`` None gives a missing drop-off."""
    dropoff = None if secs is None else pickup + dt.timedelta(seconds=secs)
    return (
        1, pickup, dropoff, passengers, distance, 1.0, flag, 161, 236, payment, fare,
        0.0, 0.5, tip, 0.0, 1.0, fare + 1.5, 2.5, 0.0,
    )


def trips_frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
