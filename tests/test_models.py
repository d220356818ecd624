"""Feature assembly, scaling, the least-squares fit, boosted trees and saved models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.operators import modeling
from meterline.plans import scoring, training
from meterline.plans.silver import silver_trips


def synthetic(spark, n=600, seed=1):
    """Made-up trips whose duration depends on distance and rush hour, for fitting."""
    rng = np.random.default_rng(seed)
    dist = np.round(rng.exponential(3, n) + 0.1, 2)
    pax = rng.integers(1, 5, n).astype(float)
    hour = rng.integers(0, 24, n)
    dow = rng.integers(1, 8, n)
    month = np.full(n, 3)
    rush = np.isin(hour, [7, 8, 9, 16, 17, 18])
    dur = np.round(3 + 4 * dist + 5 * rush + rng.normal(0, 1, n), 2)
    rows = [
        (float(d), float(p), int(h), int(w), int(m), float(u), 1)
        for d, p, h, w, m, u in zip(dist, pax, hour, dow, month, dur)
    ]
    schema = "trip_distance double, passenger_count double, pickuphour int, dayof_week int, month int, duration_minutes double, payment_type bigint"
    return spark.createDataFrame(rows, schema), (dist, pax, hour, dow, month, dur)


def test_linear_fit_matches_numpy_least_squares(spark):
    df, (dist, pax, hour, dow, month, dur) = synthetic(spark)
    df = df.withColumn("month", (F.col("pickuphour") % 5).cast("int"))
    month = hour % 5
    terms = {r["term"]: r for r in training.fit_linear_terms(df).collect()}
    x = np.column_stack([np.ones_like(dist), dist, pax, hour, dow, month])
    coef, *_ = np.linalg.lstsq(x, dur, rcond=None)
    names = ["intercept", *S.SCALED_FEATURES]
    for name, c in zip(names, coef):
        assert math.isclose(terms[name]["coefficient"], c, rel_tol=1e-6, abs_tol=1e-6)
    resid = dur - x @ coef
    r2 = 1 - (resid @ resid) / ((dur - dur.mean()) @ (dur - dur.mean()))
    assert math.isclose(terms["intercept"]["train_r2"], r2, rel_tol=1e-9)


def test_standardize_gives_mean_zero_and_unit_spread(spark):
    df, _ = synthetic(spark)
    scaled = modeling.standardize(df)
    stats = scaled.agg(*[F.avg(f"{c}_scaled").alias(f"m_{c}") for c in S.SCALED_FEATURES],
                       *[F.stddev_samp(f"{c}_scaled").alias(f"s_{c}") for c in S.SCALED_FEATURES]).first()
    for c in S.SCALED_FEATURES:
        if c == "month":
            assert scaled.filter(F.col("month_scaled") != 0).count() == 0
        else:
            assert abs(stats[f"m_{c}"]) < 1e-9 and math.isclose(stats[f"s_{c}"], 1.0, rel_tol=1e-9)


def test_trees_learn_from_bins_what_all_rows_teach(spark):
    """Made-up trips, each many times over: the trees see no more rows, and predict as if they had."""
    df, _ = synthetic(spark, 2000)
    df = df.withColumn("trip_distance", F.round("trip_distance")).filter("trip_distance < 20")
    many = df.crossJoin(spark.range(5).select(F.col("id").alias("copy")))
    seen, trees = [], modeling.gbt(3)
    fit = type(trees).fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(trees), "fit", lambda self, rows, *more: seen.append(rows.count()) or fit(self, rows, *more))
        model = modeling.fit_trees(many, S.SCALED_FEATURES, trees, scale=True)
    assert seen == [df.select(*S.SCALED_FEATURES).distinct().count()]
    plain = modeling.model_stages(S.SCALED_FEATURES, trees, scale=True).fit(df)
    got, want = ([r["prediction"] for r in m.transform(df).collect()] for m in (model, plain))
    assert np.allclose(got, want, rtol=0.02)


def test_rows_take_the_nearest_bin_value(spark):
    df = spark.range(1001).select(F.col("id").cast("double").alias("x"), (F.col("id") % 3).alias("few"))
    values = modeling.bin_values(df, ["x", "few"], 4)
    assert values["few"] == [0, 1, 2] and np.allclose(values["x"], [125, 375, 625, 875], atol=2)
    rows = df.select("x", modeling.nearest(F.col("x"), [0.0, 10.0, 30.0]).alias("near")).collect()
    assert all(r["near"] == (0 if r["x"] <= 5 else 10 if r["x"] <= 20 else 30) for r in rows)


def test_metrics_agree_with_numpy(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 4.0)]
    df = spark.createDataFrame(rows, "duration_minutes double, prediction double")
    m = modeling.regression_metrics(df).first()
    y, p = np.array([1, 2, 3, 4.0]), np.array([1.5, 1, 3.5, 4])
    assert math.isclose(m["rmse"], math.sqrt(((y - p) ** 2).mean()))
    assert math.isclose(m["r2"], 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert m["rows"] == 4 and math.isclose(m["mean_prediction"], 2.5)


def test_boosted_trees_beat_the_mean_and_reload_identically(spark, scratch):
    df, _ = synthetic(spark, n=800)
    fitted = training.fit_quick(df.withColumn("vendor_id", F.lit(1)), trees=10)
    eligible, train_rows, test_rows, rmse, r2 = training.split_metrics(fitted.split, fitted.model)
    assert eligible == 800 and train_rows + test_rows == 800
    assert r2 > 0
    path = f"{scratch}/model"
    modeling.save_model(fitted.model, path)
    reloaded = modeling.load_model(path)
    test = fitted.split.filter(F.col("split") == "test")
    a = [r["prediction"] for r in fitted.model.transform(test).orderBy(*S.QUICK_FEATURES, S.DURATION).collect()]
    b = [r["prediction"] for r in reloaded.transform(test).orderBy(*S.QUICK_FEATURES, S.DURATION).collect()]
    assert a == b


def test_missing_model_fails_with_message(spark, scratch):
    with pytest.raises(modeling.ModelNotLoaded, match="Model not loaded"):
        modeling.load_model(f"{scratch}/no_model")


def test_quick_model_on_the_trip_tables(spark, medium_dir, scratch):
    out = training.run_train_quick(silver_trips(spark, medium_dir), f"{scratch}/quick").first()
    n = out["eligible_rows"]
    assert out["train_rows"] + out["test_rows"] == n
    assert abs(out["test_rows"] - 0.2 * n) <= 2 * math.sqrt(n) + 1
    assert out["r2"] > 0 and out["rmse"] > 0
    evaluated = training.evaluate_model(modeling.load_model(f"{scratch}/quick"), silver_trips(spark, medium_dir)).first()
    assert evaluated["rows"] == n


def test_batch_scoring_estimates_and_errors(spark, small_dir, scratch):
    from meterline.sources import tables

    model_path = f"{scratch}/quick"
    training.run_train_quick(silver_trips(spark, small_dir), model_path)
    requests = tables.read_table(spark, small_dir, tables.REQUESTS)
    prior = (tables.table_path(small_dir, tables.PREDICTION_LOG),)
    out = scoring.run_score_batch(spark, requests, model_path, f"{scratch}/run", f"{scratch}/log", prior)
    rows = out.collect()
    assert len(rows) == requests.select("request_id").distinct().count()
    assert all((r["estimated_duration"] is None) == (len(r["errors"]) > 0) for r in rows)
    assert all(r["estimated_duration"] is None or round(r["estimated_duration"], 2) == r["estimated_duration"] for r in rows)
    log = spark.read.parquet(f"{scratch}/log")
    logged = log.count()
    assert log.select("id").distinct().count() == logged
    already = spark.read.parquet(prior[0]).select("id")
    assert log.join(already, "id").count() == 0
    again = scoring.run_score_batch(spark, requests, model_path, f"{scratch}/run2", f"{scratch}/log", prior)
    assert again.count() == len(rows)
    assert spark.read.parquet(f"{scratch}/log").count() == logged


def test_scaled_trainer_scales_with_train_statistics(spark, small_dir):
    silver = silver_trips(spark, small_dir)
    fitted = training.fit_scaled(silver, trees=10)
    train = fitted.split.filter(F.col("split") == "train")
    scaler = fitted.model.stages[1]
    means = train.agg(*[F.avg(c) for c in S.SCALED_FEATURES]).first()
    stds = train.agg(*[F.stddev_samp(c) for c in S.SCALED_FEATURES]).first()
    assert np.allclose(scaler.mean.toArray(), list(means), rtol=1e-9)
    assert np.allclose(scaler.std.toArray(), list(stds), rtol=1e-9)
    eligible, train_rows, test_rows, rmse, r2 = training.split_metrics(fitted.split, fitted.model)
    assert train_rows + test_rows == eligible and r2 > 0


def test_model_comparison_shares_one_split(spark, small_dir):
    from meterline.plans.silver import imputed_silver
    from meterline.sources import tables

    rows = {r["model"]: r for r in training.run_compare(imputed_silver(tables.read_table(spark, small_dir, tables.TRIPS)), trees=10).collect()}
    assert rows["linear"]["test_rows"] == rows["boosted"]["test_rows"] > 0
    assert rows["linear"]["train_r2"] >= 0 and rows["boosted"]["train_r2"] is None
    assert rows["boosted"]["r2"] > 0
