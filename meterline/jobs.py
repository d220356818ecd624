"""Names of the runnable jobs, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import experiments, exploration, monitoring, profiles, refresh, scoring, silver, statistics, training
from meterline.streaming import requests as request_streams
from meterline.streaming import trips as trip_streams

_MODULES = (silver, profiles, statistics, training, refresh, exploration, scoring, monitoring, experiments, trip_streams, request_streams)

JOB_NAMES = (
    "bronze_to_silver", "silver_imputed", "publish_serving_table", "nightly_refresh",
    "bronze_schema_check", "missing_profile", "float_fill_means", "impute_by_type", "deduplicate_trips",
    "duplicate_audit", "derive_trip_features", "anomaly_audit", "filter_plausible_trips", "rejected_trips",
    "cleaning_rule_overlap", "layer_row_counts",
    "avg_duration_by_hour", "payment_analysis", "zone_duration_report", "prediction_log_by_version", "schema_profile", "summary_stats",
    "summary_stats_approx", "duration_histogram", "duration_density", "distance_duration_grid",
    "correlation_matrix", "box_stats_by_hour", "box_stats_by_hour_approx", "box_stats_overall",
    "iqr_outliers_by_hour", "iqr_outliers_overall", "preview_rows", "sample_trips", "train_test_split",
    "feature_scaler_stats", "standardize_features",
    "train_quick_model", "train_scaled_model", "compare_linear_boosted", "linear_fit", "assemble_training_rows",
    "evaluate_saved_model", "eda_report",
    "validate_requests", "unique_requests", "request_error_counts", "request_arrivals_by_hour",
    "score_requests_batch",
    "append_prediction_log",
    "prediction_drift", "score_and_check_drift", "prediction_log_audit", "request_feature_drift", "refresh_reports",
    "rescore_logged_predictions", "retrain_on_drift", "tune_duration_model",
    "backtest_duration_model", "compare_silver_recipes", "try_route_history", "feature_importance",
    "silver_stream_ingest", "hourly_report_stream", "payment_report_stream", "anomaly_audit_stream",
    "score_requests_stream", "prediction_log_stream",
)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``."""
    if name not in JOB_NAMES:
        raise KeyError(f"unknown job {name!r}")
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(f"job {name!r} has no function")
