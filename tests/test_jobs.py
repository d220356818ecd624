"""Whole jobs over the small table set: refresh reruns, idempotent cleaning, publishing."""

from pyspark.sql import functions as F

from meterline.operators import cleaning, features
from meterline.plans import silver
from meterline.sources import serving, tables


def test_standard_clean_is_idempotent(spark, odd_dir):
    once = silver.silver_trips(spark, odd_dir)
    twice = silver.standard_silver(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_rejected_plus_silver_is_every_trip(spark, odd_dir):
    derived = features.with_duration(tables.read_table(spark, odd_dir, tables.TRIPS))
    rejected = cleaning.rejected_by_standard_rule(derived).count()
    kept = silver.silver_trips(spark, odd_dir).count()
    assert rejected + kept == derived.count()


def test_imputed_silver_has_no_repeats_and_no_missing_floats(spark, odd_dir):
    out = silver.imputed_silver(tables.read_table(spark, odd_dir, tables.TRIPS))
    assert out.count() == out.distinct().count()
    floats = [c for c, t in out.dtypes if t == "double"]
    missing = out.select(*[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in floats]).first()
    assert all(v == 0 for v in missing)


def test_publish_serving_job_caps_and_keeps_silver_rows(spark, medium_dir):
    served = silver.publish_serving_table(spark, medium_dir)
    silver_rows = silver.silver_trips(spark, medium_dir)
    assert served.count() == min(50000, silver_rows.count())
    assert served.exceptAll(serving.nan_to_null(silver_rows)).count() == 0


def test_exploration_report_writes_every_section(spark, small_dir, scratch):
    from meterline.plans import exploration

    bronze = tables.read_table(spark, small_dir, tables.TRIPS)
    index = {r["section"]: r for r in exploration.run_eda(spark, bronze, f"{scratch}/eda", trees=10).collect()}
    expected = {
        "anomaly_audit": 1, "summary": 6, "duration_histogram": 50, "duration_density": 200,
        "box_by_hour": None, "box_overall": 2, "correlations": 25, "model_comparison": 2,
        "distance_duration_grid": None,
    }
    assert set(index) == set(expected)
    for name, rows in expected.items():
        assert spark.read.parquet(index[name]["location"]).count() == index[name]["rows"]
        if rows is not None:
            assert index[name]["rows"] == rows, name


def test_zone_report_shares_and_totals(spark, medium_dir):
    from meterline.plans import statistics

    rows = statistics.zone_duration_report(spark, medium_dir).collect()
    assert abs(sum(r["trip_share"] for r in rows) - 1.0) < 1e-9
    assert sum(r["trips"] for r in rows) == silver.silver_trips(spark, medium_dir).count()
    assert len({r["pu_location_id"] for r in rows}) == len(rows)
