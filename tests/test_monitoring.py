"""Drift, reconciliation, re-scoring and retraining, with values worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import oracle
from meterline.operators import modeling
from meterline.plans import monitoring, silver, training
from meterline.sources import versions

NAN = float("nan")
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LOG = (
    "id bigint, trip_distance double, passenger_count int, pickuphour int, predicted_duration double, model_version string"
)

FULL_LOG = LOG.replace("id bigint,", "id bigint, timestamp timestamp,")


def request(number, received=0, **fields):
    """A made-up duration request for the tests."""
    body = {"trip_distance": 3.5, "passenger_count": 2, "pickuphour": 9, "dayof_week": 2, "month": 3, **fields}
    return number, T0 + dt.timedelta(minutes=received), json.dumps(body)


def requests_frame(spark, *rows):
    return spark.createDataFrame(list(rows), "request_id bigint, received_at timestamp, body string")


def trips(spark, n=400):
    """Made-up trips that take four minutes a mile, plus five in the morning rush."""
    return spark.range(n).select(
        (F.col("id") % 40 / 4 + 0.5).alias("trip_distance"), (F.col("id") % 4 + 1).cast("double").alias("passenger_count"),
        (F.col("id") % 24).cast("int").alias("pickuphour"), (F.col("id") % 7 + 1).cast("int").alias("dayof_week"),
        F.lit(3).alias("month"), F.lit(1).cast("bigint").alias("payment_type"),
    ).withColumn("duration_minutes", F.col("trip_distance") * 4 + F.when(F.col("pickuphour").between(7, 9), 5.0).otherwise(0.0))


def test_drift_by_hour_keeps_hours_of_either_side(spark):
    log = spark.createDataFrame([(8, 10.0), (8, NAN), (8, 14.0), (27, 5.0), (None, None)], "pickuphour int, predicted_duration double")
    current = spark.createDataFrame([(8, 9.0), (8, 10.0), (3, 7.0)], "pickuphour int, duration_minutes double")
    rows = {r[0]: tuple(r[1:]) for r in monitoring.drift_by_hour(log, current).collect()}
    assert rows == {
        8: (3, 12.0, 2, 9.5, 2.5), 27: (1, 5.0, 0, None, None), 3: (0, None, 1, 7.0, None), None: (1, None, 0, None, None),
    }


def test_reconciliation_judges_each_request_by_its_first_arrival(spark):
    sent = requests_frame(
        spark, request(1), request(2), request(3, month="x"), request(3, received=5), request(4, month="x"), request(1, received=9)
    )
    log = spark.createDataFrame([(1,), (4,), (9,), (9,)], "id bigint")
    rows = dict(tuple(r) for r in monitoring.reconcile_log(sent, log).collect())
    assert rows == {"logged": 1, "missing": 1, "rejected": 1, "logged_invalid": 1, "no_request": 1}
    empty = monitoring.reconcile_log(sent.limit(0), log.limit(0)).collect()
    assert len(empty) == 5 and all(r["ids"] == 0 for r in empty)


def test_feature_shift_is_the_largest_gap_between_cumulative_shares(spark):
    sent = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 2.0), (27, 2.0)], "a int, b double")
    driven = spark.createDataFrame([(1.0, 2), (3.0, 2)], "a double, b int")
    rows = {r["feature"]: tuple(r)[1:] for r in monitoring.feature_shift(sent, driven, ("a", "b")).collect()}
    assert rows == {"a": (4, 2, 0.25), "b": (4, 2, 0.0)}
    one_side = monitoring.feature_shift(sent, driven.limit(0), ("a",)).first()
    assert tuple(one_side) == ("a", 4, 0, None)


def test_reports_of_stored_silver(spark, small_dir, scratch):
    with pytest.raises(FileNotFoundError):
        monitoring.refresh_reports(spark, f"{scratch}/no_tables")
    stored = versions.write_version(silver.silver_trips(spark, small_dir), f"{scratch}/silver")
    found = monitoring.service_reports(spark.read.parquet(stored))
    assert not oracle.compare(found, small_dir, monitoring.SERVICE_REPORTS_SQL)


def test_hourly_drift_equals_reference_sql(spark, odd_dir):
    assert not oracle.compare(monitoring.prediction_drift(spark, odd_dir), odd_dir, monitoring.HOURLY_DRIFT_SQL)


def test_rescoring_takes_logged_inputs_and_first_arrivals(spark):
    model = training.fit_quick(trips(spark), trees=3).model
    log = spark.createDataFrame(
        [(1, 3.5, 2, 9, 20.0, "v1"), (2, 3.5, 2, 9, None, "v1"), (3, 3.5, 2, 9, 1.0, "v1"), (4, 3.5, 2, 9, 1.0, "v1"), (5, NAN, 2, 9, 1.0, "v1")],
        LOG,
    )
    sent = requests_frame(spark, request(1), request(1, received=3, month="x"), request(2, trip_distance=9.0), request(3, month="x"), request(5))
    rows = {r["id"]: r for r in monitoring.rescore(model, log, sent).collect()}
    assert len(rows) == 5
    assert rows[1]["rescored_duration"] == rows[2]["rescored_duration"] is not None
    assert rows[1]["change"] == rows[1]["rescored_duration"] - 20.0 and rows[2]["change"] is None
    assert all(rows[i]["rescored_duration"] is None for i in (3, 4, 5))


def test_retraining_promotes_only_a_better_model(spark, scratch):
    path = f"{scratch}/model"
    with pytest.raises(modeling.ModelNotLoaded, match="Model not loaded"):
        monitoring.run_retrain(trips(spark), spark.createDataFrame([], LOG), path)
    slower = trips(spark).withColumn("duration_minutes", F.col("duration_minutes") + 30)
    modeling.save_model(training.fit_quick(slower, trees=3).model, path)
    saved = versions.latest(spark, path)
    log = trips(spark).select("pickuphour", (F.col("duration_minutes") + 30).alias("predicted_duration"))
    calm = monitoring.run_retrain(trips(spark), log, path, max_gap=31.0).first()
    assert abs(calm["mean_gap"] - 30) < 1e-9 and tuple(calm)[1:] == (False, None, None, None, False)
    assert versions.latest(spark, path) == saved
    drifted = monitoring.run_retrain(trips(spark), log, path).first()
    assert drifted["retrained"] and drifted["promoted"] and drifted["candidate_rmse"] < drifted["current_rmse"]
    assert versions.latest(spark, path) != saved


def test_tuning_keeps_a_record_of_each_run(spark, scratch):
    rows = monitoring.run_tuning(trips(spark), f"{scratch}/runs", depths=(1, 3), trees=2).collect()
    assert [r["max_depth"] for r in rows] == [1, 3] and all(r["eligible_rows"] == 400 for r in rows)
    assert [r["best"] for r in rows] == [r["mean_rmse"] == min(x["mean_rmse"] for x in rows) for r in rows]
    monitoring.run_tuning(trips(spark), f"{scratch}/runs", depths=(1,), trees=2)
    record = spark.read.parquet(f"{scratch}/runs")
    assert record.count() == 3 and record.select("run").distinct().count() == 2


def test_a_service_day_counts_its_own_predictions(spark, scratch):
    modeling.save_model(training.fit_quick(trips(spark), trees=3).model, f"{scratch}/model")
    spark.createDataFrame([(1, None, 3.5, 2, 9, 20.0, "v1"), (9, None, 3.5, 2, None, 4.0, "v1")], FULL_LOG).write.parquet(f"{scratch}/prior")
    sent = requests_frame(spark, request(1), request(2), request(3), request(3, received=5), request(4, pickuphour=27), request(5, month="x"))
    silver_rows = spark.createDataFrame([(9, 10.0), (9, 14.0), (8, 3.0)], "pickuphour int, duration_minutes double")
    day = lambda: monitoring.run_service_day(spark, sent, silver_rows, f"{scratch}/model", f"{scratch}/log", f"{scratch}/stage", (f"{scratch}/prior",))
    rows = {r["pickuphour"]: r for r in day().collect()}
    assert {h: (r["logged_before"], r["logged_now"], r["trips"]) for h, r in rows.items()} == {9: (1, 2, 2), 8: (0, 0, 1), 27: (0, 1, 0), None: (1, 0, 0)}
    assert rows[9]["mean_duration"] == 12.0 and rows[9]["drift"] == rows[9]["mean_predicted"] - 12.0 and rows[27]["drift"] is None
    again = {r["pickuphour"]: (r["logged_before"], r["logged_now"]) for r in day().collect()}
    assert again == {9: (3, 0), 8: (0, 0), 27: (1, 0), None: (1, 0)}
