"""Duration and calendar fields of a trip, from its pickup and drop-off times."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_minutes(start: str, end: str) -> Column:
    """Minutes between two times, each first cut to whole seconds, half-up to 2 decimals.

    ``unix_timestamp`` floors each end to a second before subtracting, so 0.9 s to
    60.1 s is a full minute.  On ``TIMESTAMP_NTZ`` columns it counts wall-clock
    seconds, so no time zone or clock change applies; on ``TIMESTAMP`` columns it
    counts elapsed seconds.  NULL when either end is NULL; negative when the trip
    ends before it starts.
    """
    seconds = F.unix_timestamp(F.col(end)) - F.unix_timestamp(F.col(start))
    return F.round(seconds / F.lit(60.0), 2)


def pickup_hour(ts: str) -> Column:
    return F.hour(F.col(ts)).cast("int")


def pickup_weekday(ts: str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(F.col(ts)).cast("int")


def pickup_month(ts: str) -> Column:
    return F.month(F.col(ts)).cast("int")
