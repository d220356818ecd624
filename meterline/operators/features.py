"""Derived trip columns: duration in minutes and the pickup calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline import schema as S
from meterline.functions import trip_time


def project(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*columns)


def drop_derived(df: DataFrame) -> DataFrame:
    """Drop whichever derived columns exist, so the derivation can run again."""
    return df.drop(*S.DERIVED_COLUMNS)


def with_duration(df: DataFrame, start: str = S.PICKUP, end: str = S.DROPOFF) -> DataFrame:
    """Add ``duration_minutes`` (see ``trip_time.duration_minutes``), replacing any old one."""
    return df.withColumn(S.DURATION, trip_time.duration_minutes(start, end))


def with_time_features(df: DataFrame, ts: str = S.PICKUP) -> DataFrame:
    """Add ``pickuphour`` (0-23), ``dayof_week`` (1 Sunday-7 Saturday) and ``month``."""
    return df.withColumns(
        {
            S.HOUR: trip_time.pickup_hour(ts),
            S.WEEKDAY: trip_time.pickup_weekday(ts),
            S.MONTH: trip_time.pickup_month(ts),
        }
    )


def derive_trip_features(df: DataFrame) -> DataFrame:
    """Raw trips plus the four derived columns, appended in a fixed order; no filtering.

    Running it on its own output replaces the four columns with equal values.
    """
    base = drop_derived(df)
    return base.select(
        *base.columns,
        trip_time.duration_minutes(S.PICKUP, S.DROPOFF).alias(S.DURATION),
        trip_time.pickup_hour(S.PICKUP).alias(S.HOUR),
        trip_time.pickup_weekday(S.PICKUP).alias(S.WEEKDAY),
        trip_time.pickup_month(S.PICKUP).alias(S.MONTH),
    )
