"""Derived columns, the two cleaning rules, imputation and deduplication on small rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.operators import cleaning, features, profiling
from meterline.plans import silver as silver_plans
from trip_rows import trip, trips_frame

NAN = float("nan")

# case, secs, passengers, distance, fare, duration, standard keeps, plausible keeps
BOUNDARY = [
    ("ordinary", 600, 1.0, 2.5, 10.0, 10.0, True, True),
    ("under a minute", 59, 1.0, 2.5, 10.0, 0.98, False, True),
    ("one minute", 60, 1.0, 2.5, 10.0, 1.0, True, True),
    ("four hours", 14400, 1.0, 2.5, 10.0, 240.0, True, True),
    ("over four hours", 14401, 1.0, 2.5, 10.0, 240.02, False, True),
    ("zero duration", 0, 1.0, 2.5, 10.0, 0.0, False, False),
    ("reversed times", -120, 1.0, 2.5, 10.0, -2.0, False, False),
    ("no dropoff", None, 1.0, 2.5, 10.0, None, False, False),
    ("zero fare", 600, 1.0, 2.5, 0.0, 10.0, False, True),
    ("zero distance", 600, 1.0, 0.0, 10.0, 10.0, False, False),
    ("200 miles", 600, 1.0, 200.0, 10.0, 10.0, True, True),
    ("over 200 miles", 600, 1.0, 200.01, 10.0, 10.0, True, False),
    ("NaN distance", 600, 1.0, NAN, 10.0, 10.0, True, False),
    ("no riders", 600, 0.0, 2.5, 10.0, 10.0, True, False),
    ("unknown riders", 600, None, 2.5, 10.0, 10.0, True, False),
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [trip(secs=s, passengers=p, distance=d, fare=f) for _, s, p, d, f, *_ in BOUNDARY]
    return features.derive_trip_features(trips_frame(spark, rows))


def test_derived_columns(boundary):
    got = boundary.select(S.DURATION, S.HOUR, S.WEEKDAY, S.MONTH).collect()
    for (case, *_, duration, _, _), row in zip(BOUNDARY, got):
        assert row[S.DURATION] == duration, case
        assert (row[S.HOUR], row[S.WEEKDAY], row[S.MONTH]) == (8, 1, 1)


def test_standard_and_plausible_rules(spark, boundary):
    labelled = boundary.withColumn("i", F.monotonically_increasing_id())
    ids = [r["i"] for r in labelled.orderBy("i").collect()]
    names = dict(zip(ids, [c[0] for c in BOUNDARY]))
    std = {names[r["i"]] for r in cleaning.filter_anomalies(labelled).collect()}
    plaus = {names[r["i"]] for r in cleaning.filter_plausible(labelled).collect()}
    assert std == {c[0] for c in BOUNDARY if c[6]}
    assert plaus == {c[0] for c in BOUNDARY if c[7]}


def test_rejected_reasons_cover_every_rejected_row(boundary):
    rejected = cleaning.rejected_by_standard_rule(boundary).collect()
    assert len(rejected) == sum(1 for c in BOUNDARY if not c[6])
    assert all(len(r["reasons"]) >= 1 for r in rejected)
    by_duration = {r[S.DURATION]: r["reasons"] for r in rejected if r[S.FARE] != 0.0 and r[S.DISTANCE] != 0.0}
    assert by_duration[0.98] == ["duration"]
    zero_fare = [r for r in rejected if r[S.FARE] == 0.0][0]
    assert zero_fare["reasons"] == ["fare"]


def test_duration_cuts_each_end_to_whole_seconds(spark):
    start = dt.datetime(2024, 3, 1, 10, 0, 0, 900000)
    end = dt.datetime(2024, 3, 1, 10, 1, 0, 100000)
    df = trips_frame(spark, [trip(pickup=start)]).withColumn(S.DROPOFF, F.lit(end).cast("timestamp_ntz"))
    assert features.with_duration(df).first()[S.DURATION] == 1.0


def test_wall_clock_duration_across_spring_change(spark):
    start = dt.datetime(2024, 3, 10, 1, 30)
    df = trips_frame(spark, [trip(secs=100 * 60, pickup=start)])
    assert features.with_duration(df).first()[S.DURATION] == 100.0


def test_derivation_reruns_to_same_values(spark, boundary):
    again = features.derive_trip_features(boundary)
    assert again.columns == boundary.columns
    assert sorted(map(str, again.collect())) == sorted(map(str, boundary.collect()))


def test_impute_by_type(spark):
    rows = [trip(passengers=1.0, tip=NAN, flag=None, payment=None), trip(passengers=None, tip=3.0, flag="")]
    df = trips_frame(spark, rows + [trip(passengers=3.0, tip=None)])
    out = cleaning.impute_by_type(df).collect()
    assert [r[S.PASSENGERS] for r in out] == [1.0, 2.0, 3.0]
    assert [r["tip_amount"] for r in out] == [3.0, 3.0, 3.0]
    assert [r["store_and_fwd_flag"] for r in out] == ["Unknown", "", "N"]
    assert [r[S.PAYMENT] for r in out] == [-1, 1, 1]
    assert cleaning.impute_by_type(df).dtypes == df.dtypes


def test_all_missing_float_column_stays(spark):
    df = trips_frame(spark, [trip(tip=None), trip(tip=NAN)])
    out = cleaning.impute_by_type(df).collect()
    assert out[0]["tip_amount"] is None and math.isnan(out[1]["tip_amount"])


def test_timestamps_keep_nulls(spark):
    df = trips_frame(spark, [trip(secs=None), trip()])
    assert cleaning.impute_by_type(df).filter(F.col(S.DROPOFF).isNull()).count() == 1


def test_deduplicate_treats_null_and_nan_as_equal(spark):
    a = trip(passengers=None, tip=NAN)
    df = trips_frame(spark, [a, a, a, trip(flag="n"), trip(flag="N")])
    out = cleaning.deduplicate(df)
    assert out.count() == 3
    assert cleaning.deduplicate(out).count() == 3
    audit = profiling.duplicate_audit(df).first().asDict()
    assert audit == dict(input_rows=5, distinct_rows=3, removed_rows=2, repeated_groups=1, max_copies=3)


def test_duplicate_audit_of_empty_table(spark):
    audit = profiling.duplicate_audit(trips_frame(spark, [])).first()
    assert audit["input_rows"] == 0 and audit["max_copies"] == 0


def test_missing_profile_counts_nan_only_in_floats(spark):
    df = trips_frame(spark, [trip(tip=NAN, flag=""), trip(tip=None, flag=None), trip()])
    prof = profiling.missing_profile(df).first()
    assert prof["tip_amount"] == 2 and prof["store_and_fwd_flag"] == 1
    empty = profiling.missing_profile(trips_frame(spark, [])).first()
    assert all(v == 0 for v in empty)


def test_missing_required_column_fails_the_clean(spark):
    df = trips_frame(spark, [trip()]).drop(S.FARE)
    with pytest.raises(profiling.BronzeSchemaError):
        silver_plans.standard_silver(df)
    check = {r["column_name"]: r for r in profiling.bronze_schema_check(df).collect()}
    assert check[S.FARE]["data_type"] == "missing" and check[S.FARE]["ok"] is False
    assert check[S.FARE]["non_null"] == 0


def test_mistyped_required_column_fails_the_clean(spark):
    df = trips_frame(spark, [trip()]).withColumn(S.PAYMENT, F.col(S.PAYMENT).cast("double"))
    with pytest.raises(profiling.BronzeSchemaError):
        silver_plans.standard_silver(df)


def test_unreadable_input_fails(spark, scratch):
    with pytest.raises(Exception):
        silver_plans.standard_silver(spark.read.parquet(f"{scratch}/no_such_table"))
