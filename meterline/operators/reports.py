"""The serving reports: mean duration by pickup hour, trips and duration by payment type,
and the prediction-log monitor.

Means of durations are rounded exactly (see ``functions.rounding``): each group keeps
an integer sum of hundredths and a count, which also makes the aggregate mergeable
across streaming batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.functions import missing, rounding


def duration_sums(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: ``trips`` and ``duration_hundredths``, the exact sum of durations."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum(rounding.hundredths(F.col(S.DURATION))).cast("decimal(38,0)").alias("duration_hundredths"),
        F.count(F.col(S.DURATION)).cast("bigint").alias("durations"),
    )


def _rounded_mean() -> Column:
    return rounding.rounded_mean_from_hundredths(F.col("duration_hundredths"), F.col("durations"), 1)


def hourly_report_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        F.col(S.HOUR).cast("int").alias(S.HOUR), _rounded_mean().alias("avgduration")
    ).orderBy(S.HOUR)


def trips_and_mean(sums: DataFrame, key: str, name: str) -> DataFrame:
    """``(<name>, total_trips, avg_duration)`` from the sums per ``key``."""
    return sums.select(
        F.col(key).cast("bigint").alias(name),
        F.col("trips").alias("total_trips"),
        _rounded_mean().alias("avg_duration"),
    )


def payment_report_from_sums(sums: DataFrame) -> DataFrame:
    return trips_and_mean(sums, S.PAYMENT, S.PAYMENT)


def avg_duration_by_hour(silver: DataFrame) -> DataFrame:
    """``(pickuphour, avgduration)``, hours with trips only, ascending; mean to 1 decimal."""
    return hourly_report_from_sums(duration_sums(silver, S.HOUR))


def payment_analysis(silver: DataFrame) -> DataFrame:
    """``(payment_type, total_trips, avg_duration)``; NULL is its own group; no order."""
    return payment_report_from_sums(duration_sums(silver, S.PAYMENT))


def prediction_log_by_version(log: DataFrame) -> DataFrame:
    """Per model version: predictions, mean prediction (NaN skipped), first and last time."""
    return log.groupBy("model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("predictions"),
        F.avg(missing.present_double("predicted_duration")).alias("avg_predicted"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


PICKUP_ZONE = "pu_location_id"


def zone_duration_report(silver: DataFrame, zone: str = PICKUP_ZONE) -> DataFrame:
    """``(pu_location_id, trips, avg_duration, trip_share)`` per pickup zone.

    The zone key is heavily skewed (an airport zone holds about a tenth of all
    trips); the grouped sums are partial aggregates, so each task collapses its own
    share of a hot zone before the shuffle.  The share divides by the total over the
    aggregated result, one row per zone.
    """
    sums = duration_sums(silver, zone)
    total = F.sum("trips").over(Window.partitionBy())
    return sums.select(
        F.col(zone).cast("bigint").alias(zone),
        "trips",
        _rounded_mean().alias("avg_duration"),
        (F.col("trips") / total).alias("trip_share"),
    )
