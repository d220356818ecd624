"""Streaming scoring of duration requests and exactly-once prediction logging.

- ``start_scoring``: every arriving row (retries included) is validated and scored
  on its own, with the model loaded once.  Results and quarantined (invalid) rows
  go to two folders through Spark's file sink, whose commit log keeps each row
  exactly once across restarts.
- ``start_logging``: keyed state remembers each request id's first arrival, valid or not, and
  every id in older logs.  A micro-batch logs the valid ones among the ids it sees for the
  first time; a retry hours later, corrected or not, adds nothing.  A batch is appended
  under its own name, so one that is replayed after a stop is not logged again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline import schema as S
from meterline.operators import modeling
from meterline.operators import requests as req
from meterline.plans import training
from meterline.sources import prediction_log, tables, workspace
from meterline.streaming import common

RESULT_COLUMNS = ("request_id", "received_at", "estimated_duration", "errors")


def _score_rows(model, batch: DataFrame) -> DataFrame:
    validated = req.validate_requests(batch)
    return req.estimates(req.predict_requests(model, validated))


def start_scoring(
    spark: SparkSession, source_path: str, model_path: str, out_dir: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Two queries over the same stream: scored results, and the invalid rows with errors."""
    model = modeling.load_model(model_path)
    stream = common.stream_parquet(spark, source_path, max_files_per_trigger)
    scored = _score_rows(model, stream).select(*RESULT_COLUMNS)
    invalid = req.validate_requests(stream).filter(F.size("errors") > 0)
    queries = []
    for name, frame in (("results", scored), ("quarantine", invalid)):
        writer = (
            frame.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}").option("path", f"{out_dir}/{name}")
        )
        queries.append(common.with_trigger(writer, available_now, processing_time).start())
    return queries


def read_scoring_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/results").select(*RESULT_COLUMNS)


def new_requests(requests: DataFrame, logged: list[DataFrame]) -> DataFrame:
    """The first arrival of each request id that no earlier batch and no stream in ``logged`` holds.

    ``requests`` and ``logged`` (with ``id``) are streams.  The state is one row of typed fields
    for each id.  Within a batch the earliest-received row counts.
    """
    rows = req.arrivals(requests).withColumn("known", F.lit(False))
    for log in logged:
        rows = rows.unionByName(log.select(F.col("id").alias("request_id"), F.lit(True).alias("known")), allowMissingColumns=True)
    # All rows of a batch have the same current time, so ids seen at one time only are new.
    seen = rows.withColumn("at", F.current_timestamp()).groupBy("request_id").agg(
        F.min_by("fields", "arrival").alias("first"), F.max("known").alias("known"), F.min("at").alias("since"), F.max("at").alias("last")
    )
    return seen.filter("since = last AND NOT known").select("request_id", "first.*")


def start_logging(
    spark: SparkSession, source_path: str, model_path: str, log_path: str, staging_root: str, checkpoint: str,
    prior_logs: tuple[str, ...] = (), model_version: str = S.MODEL_VERSION,
    available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Log the predictions of arriving requests once per id.

    Other jobs may append to the same log: their rows are checked in each batch, the stream's
    own ones are known from its state.  ``prior_logs`` are read as streams, all of it at first.
    """
    model = modeling.load_model(model_path)
    stream_name = f"stream-{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prediction_log.log_rows(req.predict_requests(model, batch), model_version)
        prediction_log.append_new(spark, rows, log_path, staging_root, name=f"{stream_name}{batch_id}", remembered=stream_name)

    stream = common.stream_parquet(spark, source_path, max_files_per_trigger)
    new = new_requests(stream, [common.stream_parquet(spark, prior) for prior in prior_logs])
    writer = new.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return common.with_trigger(writer, available_now, processing_time).start()


def score_requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores ``eta_requests`` as a stream, row by row; returns the results of all runs.

    A later run resumes where the last one stopped.
    """
    model_path = training.quick_model_path(spark, tables_dir)
    run = workspace.stream_dir(spark, tables_dir, "score_requests_stream")
    source = tables.table_path(tables_dir, tables.REQUESTS)
    for query in start_scoring(spark, source, model_path, run, f"{run}/checkpoint"):
        common.run_to_end(query)
    return read_scoring_results(spark, run)


def prediction_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs streamed requests once per id; returns the log of all runs.

    A later run resumes where the last one stopped.
    """
    model_path = training.quick_model_path(spark, tables_dir)
    run = workspace.stream_dir(spark, tables_dir, "prediction_log_stream")
    source = tables.table_path(tables_dir, tables.REQUESTS)
    log_path = f"{run}/prediction_log"
    prior = (tables.table_path(tables_dir, tables.PREDICTION_LOG),)
    common.run_to_end(start_logging(spark, source, model_path, log_path, f"{run}/staging", f"{run}/checkpoint", prior))
    return prediction_log.read_log(spark, log_path)
