"""Watching the duration model in service: drift, reconciliation, re-scoring and retraining.

These jobs compare what the model predicted, what callers sent and what trips now look
like.  Each compares whole tables through grouped aggregates and joins on the request id.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.functions import missing
from meterline.operators import modeling, order_stats, reports, reshape
from meterline.operators import requests as req
from meterline.plans import reference_sql, scoring, training
from meterline.plans.silver import silver_path, silver_trips
from meterline.sources import prediction_log, tables, versions, workspace

MAX_GAP_MINUTES = 1.0
TUNED_DEPTHS = (3, 5, 7)
FOLDS = 3


def drift_by_hour(log: DataFrame, silver: DataFrame) -> DataFrame:
    """Mean logged prediction against mean silver duration per pickup hour.

    ``drift`` is positive where the model predicts too long.  Both inputs are stacked and
    grouped once, so an hour found in only one of them, or a NULL hour, still has its row.
    """
    predicted = log.select(
        F.col(S.HOUR).cast("int").alias(S.HOUR), F.lit(1).alias("prediction"), F.lit(0).alias("trip"),
        missing.present_double("predicted_duration").alias("predicted"), F.lit(None).cast("double").alias("duration"),
    )
    driven = silver.select(
        F.col(S.HOUR).cast("int").alias(S.HOUR), F.lit(0).alias("prediction"), F.lit(1).alias("trip"),
        F.lit(None).cast("double").alias("predicted"), missing.present_double(S.DURATION).alias("duration"),
    )
    return (
        predicted.unionByName(driven)
        .groupBy(S.HOUR)
        .agg(
            F.sum("prediction").alias("predictions"), F.avg("predicted").alias("mean_predicted"),
            F.sum("trip").alias("trips"), F.avg("duration").alias("mean_duration"),
        )
        .withColumn("drift", F.col("mean_predicted") - F.col("mean_duration"))
    )


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged predictions against current durations per pickup hour: is retraining due?"""
    log = tables.read_table(spark, tables_dir, tables.PREDICTION_LOG)
    return drift_by_hour(log, silver_trips(spark, tables_dir))


def run_service_day(
    spark: SparkSession, requests: DataFrame, silver: DataFrame, model_path: str, log_path: str, staging_root: str,
    prior_logs: tuple[str, ...] = (),
) -> DataFrame:
    """Log the predictions of ``requests`` to the log that all jobs share, then measure drift on that log.

    Returns ``drift_by_hour`` over the whole log, its rows split into ``logged_before`` and
    ``logged_now``.  Rows that other runs append meanwhile count with the earlier ones.
    """
    appended = scoring.run_append_prediction_log(spark, requests, model_path, log_path, staging_root, prior_logs)
    log = prediction_log.read_log(spark, log_path)
    for prior in prior_logs:
        log = log.unionByName(spark.read.parquet(prior).select(*log.columns))
    now = appended.groupBy(F.col(S.HOUR).alias("_hour")).agg(F.count(F.lit(1)).alias("_now"))
    logged_now = F.coalesce("_now", F.lit(0))
    return drift_by_hour(log, silver).join(now, F.col(S.HOUR).eqNullSafe(F.col("_hour")), "left").select(
        S.HOUR, (F.col("predictions") - logged_now).alias("logged_before"), logged_now.alias("logged_now"),
        "mean_predicted", "trips", "mean_duration", "drift",
    )


def score_and_check_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily service run over ``eta_requests``; a second run finds its requests logged."""
    run = workspace.new_run_dir(spark, tables_dir, "score_and_check_drift")
    return run_service_day(
        spark, tables.read_table(spark, tables_dir, tables.REQUESTS), silver_trips(spark, tables_dir),
        training.quick_model_path(spark, tables_dir), f"{workspace.workspace_for(spark, tables_dir)}/prediction_log",
        f"{run}/staging", (tables.table_path(tables_dir, tables.PREDICTION_LOG),),
    )


LOG_STATUSES = ("logged", "missing", "rejected", "logged_invalid", "no_request")


def reconcile_log(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct ids per status: one row for each of ``LOG_STATUSES``, zeros included."""
    judged = req.validate_requests(req.first_arrivals(requests)).select(
        F.col("request_id").alias("id"), (F.size("errors") == 0).alias("valid")
    )
    logged = log.select("id").distinct().withColumn("in_log", F.lit(True))
    in_log = F.col("in_log").isNotNull()
    status = (
        F.when(F.col("valid").isNull(), "no_request")
        .when(F.col("valid"), F.when(in_log, "logged").otherwise("missing"))
        .otherwise(F.when(in_log, "logged_invalid").otherwise("rejected"))
    )
    counts = judged.join(logged, "id", "full").groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("ids"))
    statuses = log.sparkSession.createDataFrame([(s,) for s in LOG_STATUSES], "status string")
    return statuses.join(counts, "status", "left").select("status", F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"))


def prediction_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the prediction log holds, lacks, or holds without a valid request."""
    requests = tables.read_table(spark, tables_dir, tables.REQUESTS)
    return reconcile_log(requests, tables.read_table(spark, tables_dir, tables.PREDICTION_LOG))


def feature_shift(requests: DataFrame, trips: DataFrame, features=S.QUICK_FEATURES) -> DataFrame:
    """Per feature, the largest gap between the cumulative shares of requests and of trips.

    0 means both sides have the same distribution, 1 that they do not overlap; NULL when a
    side is empty.  Both sides are reduced to counts per distinct value first.
    """
    cols = list(features)
    sides = reshape.long_values(requests, cols).withColumn("request", F.lit(1)).unionByName(
        reshape.long_values(trips, cols).withColumn("request", F.lit(0))
    )
    counts = sides.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("request").alias("requests")
    )
    ranked = order_stats.running_sums(counts, ["column_name"], ["cnt", "requests"], len(cols))
    trips_upto, trips_total = F.col("cnt_upto") - F.col("requests_upto"), F.col("cnt_total") - F.col("requests_total")
    gap = F.abs(F.try_divide("requests_upto", "requests_total") - F.try_divide(trips_upto, trips_total))
    shifts = ranked.groupBy("column_name").agg(
        F.max("requests_total").alias("requests"), F.max(trips_total).alias("trips"), F.max(gap).alias("shift")
    )
    names = requests.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(shifts, "column_name", "left").select(
        F.col("column_name").alias("feature"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "trips")],
        "shift",
    )


def request_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the valid requests' inputs lie from the trips the model learns from."""
    requests = tables.read_table(spark, tables_dir, tables.REQUESTS)
    valid = req.validate_requests(req.first_arrivals(requests)).filter(F.size("errors") == 0)
    return feature_shift(valid, training.eligible_quick(silver_trips(spark, tables_dir)))


def service_reports(silver: DataFrame) -> DataFrame:
    """``(report, group_value, total_trips, avg_duration)`` by pickup hour and by payment type."""
    by_hour, by_payment = [
        reports.trips_and_mean(reports.duration_sums(silver, key), key, "group_value").select(F.lit(name).alias("report"), "*")
        for name, key in (("hour", S.HOUR), ("payment", S.PAYMENT))
    ]
    return by_hour.unionByName(by_payment)


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both service reports over the stored silver table; fails when none was written."""
    return service_reports(versions.read_latest(spark, silver_path(spark, tables_dir)))


def rescore(model: PipelineModel, log: DataFrame, requests: DataFrame) -> DataFrame:
    """Every log row with the prediction ``model`` makes now and its change.

    Distance, passengers and hour come from the log; the inputs the log does not keep come
    from the request's first arrival.  Rows without a valid request or with a missing
    logged input get NULL.  Requests that were never logged are left out before parsing.
    """
    wanted = requests.join(log.select(F.col("id").alias("request_id")), "request_id", "left_semi")
    sent = req.validate_requests(req.first_arrivals(wanted)).select(
        F.col("request_id").alias("id"), "dayof_week", "month", "payment_type", "errors"
    )
    joined = log.withColumn("trip_distance", missing.present_double("trip_distance")).join(sent, "id", "left")
    complete = F.col("errors").isNotNull()
    for c in ("trip_distance", "passenger_count", "pickuphour"):
        complete = complete & F.col(c).isNotNull()
    usable = joined.withColumn("errors", F.when(complete, F.col("errors")).otherwise(F.array(F.lit("inputs"))))
    scored = req.predict_requests(model, usable)
    return scored.select(
        "id", "model_version", "predicted_duration", F.col("prediction").alias("rescored_duration"),
        (F.col("prediction") - F.col("predicted_duration")).alias("change"),
    )


def rescore_logged_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged predictions scored again with the saved quick model."""
    model = modeling.load_model(training.quick_model_path(spark, tables_dir))
    log = tables.read_table(spark, tables_dir, tables.PREDICTION_LOG)
    return rescore(model, log, tables.read_table(spark, tables_dir, tables.REQUESTS))


RETRAIN_SCHEMA = (
    "mean_gap double, retrained boolean, test_rows bigint, current_rmse double, candidate_rmse double, promoted boolean"
)


def run_retrain(silver: DataFrame, log: DataFrame, model_path: str, max_gap: float = MAX_GAP_MINUTES) -> DataFrame:
    """Train a candidate when the mean absolute drift exceeds ``max_gap`` minutes.

    The saved model and the candidate are measured on the candidate's hold-out rows, and
    the candidate replaces the saved model only with the smaller error.
    """
    current = modeling.load_model(model_path)
    mean_gap = drift_by_hour(log, silver).agg(F.avg(F.abs("drift"))).first()[0]
    outcome = (mean_gap, False, None, None, None, False)
    if mean_gap is not None and mean_gap > max_gap:
        fitted = training.fit_quick(silver)
        held_out = fitted.split.filter(F.col("split") == "test")
        before, after = [
            modeling.regression_metrics(model.transform(held_out), S.DURATION).first() for model in (current, fitted.model)
        ]
        promoted = after["rmse"] < before["rmse"]
        if promoted:
            modeling.save_model(fitted.model, model_path)
        outcome = (mean_gap, True, after["rows"], before["rmse"], after["rmse"], promoted)
    return silver.sparkSession.createDataFrame([outcome], RETRAIN_SCHEMA)


def retrain_on_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrains the saved quick model when logged predictions drift from current trips."""
    log = tables.read_table(spark, tables_dir, tables.PREDICTION_LOG)
    return run_retrain(silver_trips(spark, tables_dir), log, training.quick_model_path(spark, tables_dir))


TUNING_SCHEMA = "max_depth int, eligible_rows bigint, mean_rmse double, mean_r2 double, best boolean"


def run_tuning(silver: DataFrame, experiments_path: str, depths=TUNED_DEPTHS, trees: int = training.QUICK_TREES) -> DataFrame:
    """Cross-validate the quick model's tree depth; append the outcome to the experiment table.

    Every depth sees the same three folds, drawn once and checkpointed.
    """
    spark = silver.sparkSession
    workspace.shared_dir(spark)
    rows = training.eligible_quick(silver).select(*S.QUICK_FEATURES, S.DURATION).hint("rebalance")
    folds = rows.withColumn("fold", F.floor(F.rand(training.SEED) * FOLDS)).checkpoint(eager=True)
    eligible = folds.count()
    results = []
    for depth in depths:
        settings = modeling.gbt(trees, seed=training.SEED, max_depth=depth)
        errors = []
        for fold in range(FOLDS):
            model = modeling.fit_trees(folds.filter(F.col("fold") != fold), S.QUICK_FEATURES, settings)
            scored = model.transform(folds.filter(F.col("fold") == fold))
            errors.append(modeling.regression_metrics(scored, S.DURATION).first())
        results.append((depth, eligible, *[sum(e[name] for e in errors) / FOLDS for name in ("rmse", "r2")]))
    best = min(results, key=lambda r: (r[2], r[0]))
    outcome = spark.createDataFrame([(*r, r is best) for r in results], TUNING_SCHEMA)
    run = outcome.select(F.lit(uuid.uuid4().hex).alias("run"), F.current_timestamp().alias("finished_at"), "*")
    run.coalesce(1).write.mode("append").parquet(experiments_path)
    return outcome


def tune_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chooses the quick model's tree depth by cross-validation; the saved model stays."""
    experiments = f"{workspace.workspace_for(spark, tables_dir)}/experiments/tree_depth"
    return run_tuning(silver_trips(spark, tables_dir), experiments)


# DuckDB SQL stating the results above, over trip_records and prediction_log.
_PREDICTED = reference_sql.present("predicted_duration")

HOURLY_DRIFT_SQL = reference_sql.with_silver(f"""
SELECT pickuphour, predictions, mean_predicted, trips, mean_duration, mean_predicted - mean_duration AS drift
FROM (
  SELECT pickuphour, count(*) FILTER (logged) AS predictions, avg(predicted) AS mean_predicted,
         count(*) FILTER (NOT logged) AS trips, avg(duration) AS mean_duration
  FROM (SELECT pickuphour, true AS logged, CASE WHEN {_PREDICTED} THEN predicted_duration END AS predicted,
               NULL::DOUBLE AS duration FROM prediction_log
        UNION ALL SELECT pickuphour, false, NULL, duration_minutes FROM silver)
  GROUP BY pickuphour)
""")

SERVICE_REPORTS_SQL = reference_sql.with_silver(" UNION ALL ".join(
    f"""
SELECT '{report}' AS report, CAST({key} AS BIGINT) AS group_value, count(*) AS total_trips,
       {reference_sql.rounded_mean_sql(f"sum({reference_sql.HUNDREDTHS_SQL})", "count(*)")} AS avg_duration
FROM silver GROUP BY {key}"""
    for report, key in (("hour", S.HOUR), ("payment", S.PAYMENT))
))
