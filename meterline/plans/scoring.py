"""Scoring duration requests with the saved model, and logging each prediction once.

A batch run validates every row, collapses retries to the earliest-received row per request id, scores valid requests in the same pass (invalid ones get NULL), writes the
scored table once, and derives the quarantine and the log append from that table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.operators import modeling
from meterline.operators import requests as req
from meterline.plans import training
from meterline.sources import prediction_log, tables, workspace


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.REQUESTS)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received request row parsed into typed fields and a list of failing fields."""
    return req.validate_requests(_requests(spark, tables_dir))


def unique_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id: first arrival, its body and the number of copies."""
    return req.unique_requests(_requests(spark, tables_dir))


def request_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests failing validation, per failing field."""
    validated = req.validate_requests(req.first_arrivals(_requests(spark, tables_dir)))
    return req.request_error_counts(validated)


def request_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: rows received, new requests, resent rows and invalid new requests."""
    return req.arrivals_by_hour(_requests(spark, tables_dir))


SCORED_COLUMNS = ("request_id", "estimated_duration", "errors")


def score_first_arrivals(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Per request id: validated fields, errors, unrounded prediction and estimate."""
    return req.estimates(req.predict_requests(model, req.first_validated(requests)))


def run_score_batch(
    spark: SparkSession,
    requests: DataFrame,
    model_path: str,
    out_dir: str,
    log_path: str,
    prior_logs: tuple[str, ...] = (),
    model_version: str = S.MODEL_VERSION,
) -> DataFrame:
    """Score, write results and quarantine, append new predictions to the log.

    Returns ``(request_id, estimated_duration, errors)`` read from the written table.
    """
    model = modeling.load_model(model_path)
    scored = tables.write_and_reread(spark, score_first_arrivals(model, requests), f"{out_dir}/scored")
    tables.write_parquet(scored.filter(F.size("errors") > 0).select("request_id", "received_at", "errors"),
                         f"{out_dir}/quarantine")
    prediction_log.append_new(
        spark, prediction_log.log_rows(scored, model_version), log_path, f"{out_dir}/staging", prior_logs
    )
    return scored.select(*SCORED_COLUMNS)


def _log_setup(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str, tuple[str, ...]]:
    """A run folder, the job's lasting log, and the given prediction log as prior history."""
    run = workspace.new_run_dir(spark, tables_dir, job)
    return run, f"{workspace.workspace_for(spark, tables_dir)}/prediction_logs/{job}", (tables.table_path(tables_dir, tables.PREDICTION_LOG),)


def score_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores ``eta_requests`` with the saved quick model."""
    model_path = training.quick_model_path(spark, tables_dir)
    run, log_path, prior = _log_setup(spark, tables_dir, "score_requests_batch")
    return run_score_batch(spark, _requests(spark, tables_dir), model_path, run, log_path, prior)


def run_append_prediction_log(
    spark: SparkSession,
    requests: DataFrame,
    model_path: str,
    log_path: str,
    staging_root: str,
    prior_logs: tuple[str, ...] = (),
    model_version: str = S.MODEL_VERSION,
) -> DataFrame:
    """Append one log row per valid, not yet logged request id; return the appended rows."""
    model = modeling.load_model(model_path)
    scored = score_first_arrivals(model, requests)
    rows = prediction_log.log_rows(scored, model_version)
    return prediction_log.append_new(spark, rows, log_path, staging_root, prior_logs)


def append_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs the valid requests of ``eta_requests`` not yet in ``prediction_log``."""
    model_path = training.quick_model_path(spark, tables_dir)
    run, log_path, prior = _log_setup(spark, tables_dir, "append_prediction_log")
    return run_append_prediction_log(
        spark, _requests(spark, tables_dir), model_path, log_path, f"{run}/staging", prior
    )


# DuckDB SQL stating the request results above, over the view eta_requests.
_INT_TYPES = "('UBIGINT', 'BIGINT')"


def _integer_sql(j: str, field: str) -> str:
    kind = f"json_type({j}, '$.{field}')"
    text = f"json_extract_string({j}, '$.{field}')"
    as_double = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"CASE WHEN {kind} IN {_INT_TYPES} THEN TRY_CAST({text} AS INTEGER) "
        f"WHEN {kind} = 'DOUBLE' AND {as_double} = floor({as_double}) "
        f"AND {as_double} BETWEEN -2147483648 AND 2147483647 THEN CAST({as_double} AS INTEGER) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    )


def _decimal_sql(j: str, field: str) -> str:
    kind = f"json_type({j}, '$.{field}')"
    text = f"json_extract_string({j}, '$.{field}')"
    return (
        f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )


def _validated_sql(source: str) -> str:
    payment_kind = "json_type(j, '$.payment_type')"
    return f"""
SELECT request_id, received_at,
       CASE WHEN is_obj THEN trip_distance END AS trip_distance,
       CASE WHEN is_obj THEN passenger_count END AS passenger_count,
       CASE WHEN is_obj THEN pickuphour END AS pickuphour,
       CASE WHEN is_obj THEN dayof_week END AS dayof_week,
       CASE WHEN is_obj THEN month END AS month,
       CASE WHEN is_obj THEN payment_type END AS payment_type,
       CASE WHEN is_obj THEN list_sort(list_filter([
              CASE WHEN trip_distance IS NULL THEN 'trip_distance' END,
              CASE WHEN passenger_count IS NULL THEN 'passenger_count' END,
              CASE WHEN pickuphour IS NULL THEN 'pickuphour' END,
              CASE WHEN dayof_week IS NULL THEN 'dayof_week' END,
              CASE WHEN month IS NULL THEN 'month' END,
              CASE WHEN payment_type IS NULL THEN 'payment_type' END], lambda x: x IS NOT NULL))
            ELSE ['body'] END AS errors
FROM (
  SELECT request_id, received_at, is_obj,
         {_decimal_sql('j', 'trip_distance')} AS trip_distance,
         {_integer_sql('j', 'passenger_count')} AS passenger_count,
         {_integer_sql('j', 'pickuphour')} AS pickuphour,
         {_integer_sql('j', 'dayof_week')} AS dayof_week,
         {_integer_sql('j', 'month')} AS month,
         CASE WHEN {payment_kind} IS NULL OR {payment_kind} = 'NULL' THEN 1
              ELSE {_integer_sql('j', 'payment_type')} END AS payment_type
  FROM (SELECT request_id, received_at, j, coalesce(json_type(j) = 'OBJECT', false) AS is_obj
        FROM (SELECT request_id, received_at, try(json(body)) AS j FROM {source})))
"""


VALIDATED_REQUESTS_SQL = _validated_sql("eta_requests")

FIRST_ARRIVALS_SQL = """
SELECT request_id, min(received_at) AS received_at, first(body ORDER BY received_at, body) AS body,
       count(*) AS copies
FROM eta_requests GROUP BY request_id
"""

FAILING_FIELD_COUNTS_SQL = f"""
SELECT field, count(*) AS requests
FROM (SELECT unnest(errors) AS field FROM ({_validated_sql(f"({FIRST_ARRIVALS_SQL})")}))
GROUP BY field
"""

ARRIVALS_BY_HOUR_SQL = f"""
WITH firsts AS ({_validated_sql(f"({FIRST_ARRIVALS_SQL})")}),
received AS (
  SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS arrival_hour, count(*) AS received
  FROM eta_requests GROUP BY 1),
new AS (
  SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS arrival_hour, count(*) AS requests,
         count_if(len(errors) > 0) AS invalid
  FROM firsts GROUP BY 1)
SELECT r.arrival_hour, r.received, coalesce(n.requests, 0) AS requests,
       r.received - coalesce(n.requests, 0) AS resent, coalesce(n.invalid, 0) AS invalid
FROM received r LEFT JOIN new n ON n.arrival_hour = r.arrival_hour
"""
