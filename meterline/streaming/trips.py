"""Streaming clean of raw trips and the running reports over it.

- ``start_silver_ingest``: derive and filter new rows as the scheduled clean does
  and append them to a silver folder through the file sink, whose commit log makes
  each row appear exactly once across restarts.  Late rows are ordinary rows.
- ``start_hourly_report`` / ``start_payment_report`` / ``start_anomaly_audit``:
  running aggregates with their state in the checkpoint.  They keep integer sums
  of hundredths and counts per group (a bounded number of groups: 24 hours, a few
  payment codes, one audit row), so no watermark is needed and a late trip still
  counts toward its group.  Each batch commits the small result table as a new
  version (``sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline import schema as S
from meterline.functions import rules
from meterline.operators import features, reports
from meterline.plans import silver as silver_plans
from meterline.sources import tables, versions, workspace
from meterline.streaming import common


def _clean(stream: DataFrame) -> DataFrame:
    return silver_plans.standard_silver(stream)


def start_silver_ingest(
    spark: SparkSession, source_path: str, silver_out: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = common.stream_parquet(spark, source_path, max_files_per_trigger)
    writer = (
        _clean(stream).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", silver_out)
    )
    return common.with_trigger(writer, available_now, processing_time).start()


def _start_aggregate(
    spark: SparkSession, source_path: str, aggregate, result_path: str, checkpoint: str,
    available_now: bool, processing_time: str | None, max_files_per_trigger: int | None,
) -> StreamingQuery:
    stream = common.stream_parquet(spark, source_path, max_files_per_trigger)
    writer = (
        aggregate(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(common.version_each_batch(result_path))
    )
    return common.with_trigger(writer, available_now, processing_time).start()


def _duration_sums(key: str):
    return lambda stream: reports.duration_sums(_clean(stream), key)


def start_hourly_report(spark, source_path, result_path, checkpoint, available_now=True,
                        processing_time=None, max_files_per_trigger=None) -> StreamingQuery:
    """Running ``(pickuphour, trips, duration_hundredths, durations)`` of the clean rows."""
    return _start_aggregate(spark, source_path, _duration_sums(S.HOUR), result_path, checkpoint,
                            available_now, processing_time, max_files_per_trigger)


def start_payment_report(spark, source_path, result_path, checkpoint, available_now=True,
                         processing_time=None, max_files_per_trigger=None) -> StreamingQuery:
    """Running ``(payment_type, trips, duration_hundredths, durations)`` of the clean rows."""
    return _start_aggregate(spark, source_path, _duration_sums(S.PAYMENT), result_path, checkpoint,
                            available_now, processing_time, max_files_per_trigger)


def _audit_counts(stream: DataFrame) -> DataFrame:
    derived = features.with_duration(stream)
    return derived.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        F.count_if(rules.standard_rule()).cast("bigint").alias("rows_after"),
    )


def start_anomaly_audit(spark, source_path, result_path, checkpoint, available_now=True,
                        processing_time=None, max_files_per_trigger=None) -> StreamingQuery:
    """Running rows seen and rows kept by the standard rule."""
    return _start_aggregate(spark, source_path, _audit_counts, result_path, checkpoint,
                            available_now, processing_time, max_files_per_trigger)


def read_hourly_report(spark: SparkSession, result_path: str) -> DataFrame:
    return reports.hourly_report_from_sums(versions.read_latest(spark, result_path))


def read_payment_report(spark: SparkSession, result_path: str) -> DataFrame:
    return reports.payment_report_from_sums(versions.read_latest(spark, result_path))


def read_anomaly_audit(spark: SparkSession, result_path: str) -> DataFrame:
    counts = versions.read_latest(spark, result_path)
    return counts.select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed")
    )


def _run(spark: SparkSession, tables_dir: str, job: str, start, read) -> DataFrame:
    run = workspace.stream_dir(spark, tables_dir, job)
    source = tables.table_path(tables_dir, tables.TRIPS)
    common.run_to_end(start(spark, source, f"{run}/result", f"{run}/checkpoint"))
    return read(spark, f"{run}/result")


def silver_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``trip_records`` into a lasting silver folder and returns it.

    A later run appends only the trips that arrived since.
    """
    run = workspace.stream_dir(spark, tables_dir, "silver_stream_ingest")
    source = tables.table_path(tables_dir, tables.TRIPS)
    common.run_to_end(start_silver_ingest(spark, source, f"{run}/silver", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/silver")


def hourly_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration by hour, kept current as ``trip_records`` streams in."""
    return _run(spark, tables_dir, "hourly_report_stream", start_hourly_report, read_hourly_report)


def payment_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration by payment type, kept current as trips stream in."""
    return _run(spark, tables_dir, "payment_report_stream", start_payment_report, read_payment_report)


def anomaly_audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running audit of the standard rule over streamed trips."""
    return _run(spark, tables_dir, "anomaly_audit_stream", start_anomaly_audit, read_anomaly_audit)
