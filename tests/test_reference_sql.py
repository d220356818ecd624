"""Each job with a fully determined result equals its DuckDB reference SQL."""

import pytest

import oracle
from meterline.plans import profiles, scoring, silver, statistics, training
from meterline.streaming import trips as trip_streams

CASES = [
    (statistics.avg_duration_by_hour, statistics.HOURLY_MEAN_DURATION_SQL),
    (statistics.payment_analysis, statistics.PAYMENT_TYPE_TRIPS_SQL),
    (statistics.zone_duration_report, statistics.ZONE_TRIPS_SQL),
    (statistics.prediction_log_by_version, statistics.LOG_VOLUME_BY_VERSION_SQL),
    (statistics.schema_profile, statistics.SILVER_COLUMN_PROFILE_SQL),
    (statistics.summary_stats, statistics.SILVER_SUMMARY_EXACT_SQL),
    (statistics.box_stats_by_hour, statistics.HOURLY_DURATION_BOX_SQL),
    (statistics.box_stats_overall, statistics.OVERALL_DURATION_DISTANCE_BOX_SQL),
    (statistics.iqr_outliers_by_hour, statistics.HOURLY_DURATION_OUTLIERS_SQL),
    (statistics.iqr_outliers_overall, statistics.OVERALL_OUTLIERS_SQL),
    (statistics.duration_histogram, statistics.DURATION_HISTOGRAM_SQL),
    (statistics.duration_density, statistics.DURATION_DENSITY_SQL),
    (statistics.distance_duration_grid, statistics.DISTANCE_DURATION_CELLS_SQL),
    (statistics.correlation_matrix, statistics.PAIRWISE_PEARSON_SQL),
    (statistics.preview_rows, statistics.FIRST_FIVE_SILVER_SQL),
    (statistics.feature_scaler_stats, statistics.SCALER_STATISTICS_SQL),
    (statistics.standardize_features, statistics.STANDARDISED_FEATURES_SQL),
    (silver.bronze_to_silver, silver.STANDARD_SILVER_SQL),
    (silver.silver_imputed, profiles.IMPUTED_SILVER_SQL),
    (profiles.missing_profile, profiles.RAW_MISSING_COUNTS_SQL),
    (profiles.float_fill_means, profiles.FLOAT_FILL_VALUES_SQL),
    (profiles.bronze_schema_check, profiles.REQUIRED_COLUMN_CHECK_SQL),
    (profiles.impute_by_type, profiles.TYPE_FILLED_TRIPS_SQL),
    (profiles.deduplicate_trips, profiles.DISTINCT_TRIPS_SQL),
    (profiles.duplicate_audit, profiles.REPEATED_ROWS_SQL),
    (profiles.derive_trip_features, profiles.DERIVED_TRIPS_SQL),
    (profiles.anomaly_audit, profiles.STANDARD_RULE_AUDIT_SQL),
    (profiles.filter_plausible_trips, profiles.PLAUSIBLE_TRIPS_SQL),
    (profiles.cleaning_rule_overlap, profiles.RULE_OVERLAP_SQL),
    (profiles.rejected_trips, profiles.STANDARD_RULE_REJECTS_SQL),
    (profiles.layer_row_counts, profiles.LAYER_COUNTS_SQL),
    (training.assemble_training_rows, training.QUICK_TRAINING_ROWS_SQL),
    (scoring.validate_requests, scoring.VALIDATED_REQUESTS_SQL),
    (scoring.unique_requests, scoring.FIRST_ARRIVALS_SQL),
    (scoring.request_error_counts, scoring.FAILING_FIELD_COUNTS_SQL),
    (scoring.request_arrivals_by_hour, scoring.ARRIVALS_BY_HOUR_SQL),
    (trip_streams.hourly_report_stream, statistics.HOURLY_MEAN_DURATION_SQL),
    (trip_streams.payment_report_stream, statistics.PAYMENT_TYPE_TRIPS_SQL),
    (trip_streams.anomaly_audit_stream, profiles.STANDARD_RULE_AUDIT_SQL),
    (trip_streams.silver_stream_ingest, silver.STANDARD_SILVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_equals_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    problems = oracle.compare(job(spark, tables_dir), tables_dir, sql)
    assert not problems, problems
