"""Request-body validation, retries and the prediction log."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterline.operators import requests as req
from meterline.sources import prediction_log

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
# A made-up request body for the tests.
GOOD = '{"trip_distance": 7.25, "passenger_count": 4, "pickuphour": 21, "dayof_week": 6, "month": 11}'


def validate(spark, bodies):
    rows = [(i, T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    return req.validate_requests(df).orderBy("request_id").collect()


def test_valid_request_and_payment_default(spark):
    row = validate(spark, [GOOD])[0]
    assert row["errors"] == [] and row["payment_type"] == 1
    assert (row["trip_distance"], row["passenger_count"], row["pickuphour"], row["dayof_week"], row["month"]) == (
        7.25, 4, 21, 6, 11,
    )


@pytest.mark.parametrize(
    "body,errors,field,value",
    [
        (GOOD.replace('"month": 11', '"month": 11, "payment_type": null'), [], "payment_type", 1),
        (GOOD.replace('"month": 11', '"month": 11, "payment_type": 2.0'), [], "payment_type", 2),
        (GOOD.replace('"month": 11', '"month": 11, "payment_type": "x"'), ["payment_type"], "payment_type", None),
        (GOOD.replace('"passenger_count": 4', '"passenger_count": 2.5'), ["passenger_count"], "passenger_count", None),
        (GOOD.replace('"passenger_count": 4', '"passenger_count": 2.0'), [], "passenger_count", 2),
        (GOOD.replace('"passenger_count": 4', '"passenger_count": "two"'), ["passenger_count"], "passenger_count", None),
        (GOOD.replace('"passenger_count": 4', '"passenger_count": "-3"'), [], "passenger_count", -3),
        (GOOD.replace('"passenger_count": 4', '"passenger_count": "2.0"'), ["passenger_count"], "passenger_count", None),
        (GOOD.replace('"passenger_count": 4', '"passenger_count": true'), ["passenger_count"], "passenger_count", None),
        (GOOD.replace('"pickuphour": 21', '"pickuphour": "14"'), [], "pickuphour", 14),
        (GOOD.replace('"pickuphour": 21', '"pickuphour": 27'), [], "pickuphour", 27),
        (GOOD.replace('"pickuphour": 21', '"pickuphour": 3000000000'), ["pickuphour"], "pickuphour", None),
        (GOOD.replace('"trip_distance": 7.25', '"trip_distance": "3.1"'), [], "trip_distance", 3.1),
        (GOOD.replace('"trip_distance": 7.25', '"trip_distance": -4'), [], "trip_distance", -4.0),
        (GOOD.replace('"trip_distance": 7.25', '"trip_distance": null'), ["trip_distance"], "trip_distance", None),
        (GOOD.replace('"trip_distance": 7.25', '"trip_distance": "far"'), ["trip_distance"], "trip_distance", None),
        (GOOD.replace('"passenger_count": 4', '"passenger_count": "9\\n"'), ["passenger_count"], "passenger_count", None),
        (GOOD.replace('"trip_distance": 7.25', '"trip_distance": "1.9\\n"'), ["trip_distance"], "trip_distance", None),
        (GOOD.replace('"month": 11', '"Month": 5'), ["month"], "month", None),
        (GOOD.replace('"month": 11', '"month": 11, "note": "北 ß — long text"'), [], "month", 11),
    ],
)
def test_field_rules(spark, body, errors, field, value):
    row = validate(spark, [body])[0]
    assert row["errors"] == errors
    assert row[field] == value


def test_braces_inside_strings_are_not_structure(spark):
    body = GOOD.replace('"month": 11', '"month": 11, "note": "} {\\"x\\": [1]} ]["')
    assert validate(spark, [body, GOOD + "\n  "])[0]["errors"] == []
    assert validate(spark, [GOOD + "\n  "])[0]["errors"] == []


def test_long_free_text_fields_parse(spark):
    # Made-up free text for the test, several KB with escapes and non-ASCII letters.
    note = ("ride \\\"north\\\" — 北 ß " * 800)
    body = GOOD.replace('"month": 11', '"month": 11, "note": "' + note + '"')
    assert validate(spark, [body])[0]["errors"] == []


def test_errors_sorted_and_other_fields_still_filled(spark):
    row = validate(spark, ['{"trip_distance": "x", "passenger_count": 1, "pickuphour": "y", "dayof_week": 2}'])[0]
    assert row["errors"] == ["month", "pickuphour", "trip_distance"]
    assert row["passenger_count"] == 1 and row["dayof_week"] == 2


@pytest.mark.parametrize(
    "body",
    [
        '{"trip_distance": 7.25, "passen',
        "[1, 2]",
        "42",
        "",
        "null",
        GOOD + " xyz",
        GOOD + ",",
        GOOD + '{"month": 4}',
        GOOD + " 5",
        GOOD + "]",
        GOOD + "}",
        GOOD + " xyz }",
        GOOD + ' xyz {"a": 1}',
        GOOD + ', "b": 2}',
        GOOD + "], [1",
    ],
)
def test_body_must_be_one_object(spark, body):
    row = validate(spark, [body])[0]
    assert row["errors"] == ["body"]
    assert all(row[c] is None for c in req.FIELD_COLUMNS)


def test_unique_requests_keep_first_arrival(spark):
    rows = [
        (7, T0 + dt.timedelta(hours=6), GOOD),
        (7, T0, GOOD),
        (7, T0, GOOD),
        (8, T0, "{}"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    got = {r["request_id"]: r for r in req.unique_requests(df).collect()}
    assert got[7]["copies"] == 3 and got[7]["received_at"] == T0.replace(tzinfo=None) and got[7]["body"] == GOOD
    counts = {r["field"]: r["requests"] for r in req.request_error_counts(req.validate_requests(req.first_arrivals(df))).collect()}
    assert counts == {"trip_distance": 1, "passenger_count": 1, "pickuphour": 1, "dayof_week": 1, "month": 1}


def _log_rows(spark, ids):
    rows = [(i, 1.0 + i, 1, 8, 10.0 + i, []) for i in ids]
    scored = spark.createDataFrame(
        rows, "request_id bigint, trip_distance double, passenger_count int, pickuphour int, prediction double, errors array<string>"
    )
    return prediction_log.log_rows(scored, "v1.0")


def test_prediction_log_appends_each_id_once(spark, scratch):
    prior = f"{scratch}/prior"
    _log_rows(spark, [1, 2]).write.parquet(prior)
    log = f"{scratch}/log"
    first = prediction_log.append_new(spark, _log_rows(spark, [2, 3, 4]), log, f"{scratch}/stage", (prior,))
    assert sorted(r["id"] for r in first.collect()) == [3, 4]
    again = prediction_log.append_new(spark, _log_rows(spark, [2, 3, 4, 5]), log, f"{scratch}/stage", (prior,))
    assert [r["id"] for r in again.collect()] == [5]
    ids = [r["id"] for r in prediction_log.read_log(spark, log).collect()]
    assert sorted(ids) == [3, 4, 5]
    rerun = prediction_log.append_new(spark, _log_rows(spark, [3, 4, 5]), log, f"{scratch}/stage", (prior,))
    assert rerun.count() == 0
    assert prediction_log.read_log(spark, f"{scratch}/never").count() == 0


def test_invalid_requests_are_not_logged(spark):
    scored = spark.createDataFrame(
        [(1, None, None, None, None, ["trip_distance"])],
        "request_id bigint, trip_distance double, passenger_count int, pickuphour int, prediction double, errors array<string>",
    )
    assert prediction_log.log_rows(scored, "v1.0").count() == 0


def test_records_become_requests(spark):
    from meterline.sources.request_records import requests_frame

    # Made-up requests for the test.
    df = requests_frame(spark, [(1, {"trip_distance": 7.25, "passenger_count": 4, "pickuphour": 21,
                                     "dayof_week": 6, "month": 11}), (2, {"month": 11})])
    rows = {r["request_id"]: r for r in req.validate_requests(df).collect()}
    assert rows[1]["errors"] == [] and rows[1]["payment_type"] == 1
    assert rows[2]["errors"] == ["dayof_week", "passenger_count", "pickuphour", "trip_distance"]


def test_every_job_name_resolves():
    from meterline import jobs

    for name in jobs.JOB_NAMES:
        assert callable(jobs.job(name))


def test_repeated_ids_in_the_log_count_once(spark, scratch):
    prior = f"{scratch}/prior"
    _log_rows(spark, [1, 2, 2, 2]).write.parquet(prior)
    log = f"{scratch}/log"
    first = prediction_log.append_new(spark, _log_rows(spark, [2, 3, 4]), log, f"{scratch}/stage", (prior,))
    assert sorted(r["id"] for r in first.collect()) == [3, 4]
    assert prediction_log.append_new(spark, _log_rows(spark, [3, 4]), log, f"{scratch}/stage", (prior,)).count() == 0


def test_an_unreadable_log_fails_instead_of_counting_as_empty(spark, scratch):
    with open(f"{scratch}/log", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        prediction_log.append_new(spark, _log_rows(spark, [1]), f"{scratch}/log", f"{scratch}/stage")


def test_a_uri_names_one_workspace_from_any_folder(spark, scratch, monkeypatch):
    from meterline.sources import workspace

    here = workspace.workspace_for(spark, "s3://bucket/tables")
    monkeypatch.chdir(scratch)
    assert workspace.workspace_for(spark, "s3://bucket/tables") == here


def test_runs_at_the_same_time_log_each_id_once(spark, scratch):
    with ThreadPoolExecutor(4) as pool:
        ids = [range(0, 6), range(3, 9), range(0, 9), range(5, 12)]
        runs = [pool.submit(prediction_log.append_new, spark, _log_rows(spark, list(i)), f"{scratch}/log", f"{scratch}/stage") for i in ids]
        returned = [row["id"] for run in runs for row in run.result().collect()]
    logged = [row["id"] for row in prediction_log.read_log(spark, f"{scratch}/log").collect()]
    assert sorted(logged) == sorted(returned) == list(range(12))


def test_an_append_with_a_known_name_adds_nothing(spark, scratch):
    append = lambda ids: prediction_log.append_new(spark, _log_rows(spark, ids), f"{scratch}/log", f"{scratch}/stage", name="batch-7")
    assert [sorted(row["id"] for row in append(ids).collect()) for ids in ([1, 2], [2, 3])] == [[1, 2], [1, 2]]
    assert prediction_log.read_log(spark, f"{scratch}/log").count() == 2
