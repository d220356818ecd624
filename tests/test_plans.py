"""Physical plans: pushed filters, pruned columns, no needless shuffle, no Python UDFs."""

import pytest

from meterline.plans import profiles, scoring, statistics
from meterline.plans.silver import standard_silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_scan_pushes_fare_and_distance_and_does_not_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    raw = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    plan = plan_text(standard_silver(raw))
    assert "GreaterThan(fare_amount,0.0)" in plan and "GreaterThan(trip_distance,0.0)" in plan
    assert "Exchange" not in plan


def test_report_reads_only_the_columns_it_needs(spark, small_dir):
    plan = plan_text(statistics.avg_duration_by_hour(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    for unused in ("vendor_id", "tip_amount", "store_and_fwd_flag", "airport_fee"):
        assert unused not in scan


@pytest.mark.parametrize(
    "job",
    [
        statistics.summary_stats,
        statistics.box_stats_by_hour,
        statistics.correlation_matrix,
        statistics.payment_analysis,
        profiles.duplicate_audit,
        scoring.validate_requests,
        scoring.request_error_counts,
    ],
)
def test_no_python_udf_in_plans(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
