"""Duration requests: validation, collapsing retries, error counts and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.functions import request_body

FIELD_COLUMNS = (S.DISTANCE, S.PASSENGERS, S.HOUR, S.WEEKDAY, S.MONTH, S.PAYMENT)


def validate_requests(requests: DataFrame, keep=("request_id", "received_at")) -> DataFrame:
    """One row per received row: the ``keep`` columns, typed fields and sorted ``errors``.

    Staged projections: parse the body once, look each field up once, find its JSON
    type once, then type and test the fields.  Parsing dominates the cost, so it must not be repeated for
    every test that mentions a field.  The intermediate columns are computed by
    ``_``-prefixed stages that later stages read.
    """
    keep = list(keep)
    parsed = requests.select(
        *keep,
        F.try_parse_json("body").alias("_body"),
        request_body.single_value_text(F.col("body")).alias("_single"),
    )
    body = F.col("_body")
    looked_up = parsed.select(
        *keep,
        request_body.is_object(body, F.col("_single")).alias("_object"),
        *[request_body.field_value(body, n).alias(f"_v_{n}") for n in request_body.ALL_FIELDS],
    )
    kinds = looked_up.select(
        *keep,
        "_object",
        *[F.col(f"_v_{n}") for n in request_body.ALL_FIELDS],
        *[request_body.json_kind(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in request_body.ALL_FIELDS],
    )
    typed = kinds.select(
        *keep,
        "_object",
        *[F.col(f"_v_{n}") for n in request_body.ALL_FIELDS],
        *[F.col(f"_k_{n}") for n in request_body.ALL_FIELDS],
        *[
            request_body.typed_field(n, F.col(f"_v_{n}"), F.col(f"_k_{n}")).alias(f"_t_{n}")
            for n in request_body.ALL_FIELDS
        ],
    )
    obj = F.col("_object")
    failures = [
        F.when(request_body.field_failed(n, F.col(f"_v_{n}"), F.col(f"_k_{n}"), F.col(f"_t_{n}")), F.lit(n))
        for n in request_body.ALL_FIELDS
    ]
    errors = F.when(obj, F.array_sort(F.array_compact(F.array(*failures)))).otherwise(F.array(F.lit("body")))
    types = {S.DISTANCE: "double"}
    return typed.select(
        *keep,
        *[F.when(obj, F.col(f"_t_{n}")).cast(types.get(n, "int")).alias(n) for n in FIELD_COLUMNS],
        errors.alias("errors"),
    )


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: earliest ``received_at``, that row's body, and ``copies``.

    ``min_by`` and ``count`` aggregate partially in each task, so a request resent
    a million times is collapsed before the shuffle.  Among equally early rows with
    different bodies the smallest body wins, which keeps the result reproducible.
    """
    return requests.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("body", F.struct("received_at", "body")).alias("body"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )


def first_arrivals(requests: DataFrame) -> DataFrame:
    """The earliest-received row of each request id, with its ``received_at`` and ``body``."""
    return unique_requests(requests).select("request_id", "received_at", "body")


def arrivals(requests: DataFrame) -> DataFrame:
    """Every received row as ``request_id``, its place ``arrival`` among the copies, and its validated ``fields``."""
    typed = validate_requests(requests.withColumn("_tie", F.xxhash64("body")), ("request_id", "received_at", "_tie"))
    return typed.select(
        "request_id", F.struct("received_at", "_tie").alias("arrival"), F.struct("received_at", *FIELD_COLUMNS, "errors").alias("fields")
    )


def first_validated(requests: DataFrame) -> DataFrame:
    """The validated fields of each request's earliest-received row.

    Rows are validated first, so that retries are collapsed on a few typed fields and the
    bodies, which may be long, are never shuffled.  Of several earliest rows with different
    bodies one is taken by a hash, the same in every run.
    """
    first = arrivals(requests).groupBy("request_id").agg(F.min_by("fields", "arrival").alias("first"))
    return first.select("request_id", "first.*")


def request_error_counts(validated: DataFrame) -> DataFrame:
    """``(field, requests)``: rows (one per request) whose errors name each field."""
    return (
        validated.select("request_id", F.explode("errors").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    )


def predict_requests(model: PipelineModel, validated: DataFrame, features=S.QUICK_FEATURES) -> DataFrame:
    """Adds ``prediction`` (unrounded) for valid rows; NULL where ``errors`` is not empty.

    The saved model reads the features by name and rejects NULLs, so invalid rows get
    zeros for the model call and their fields and prediction are NULL again after it.
    Valid rows have every feature, so their values pass through unchanged.  One model
    call for all rows, no shuffle.
    """
    valid = F.size("errors") == 0
    types = dict(validated.dtypes)
    filled = validated.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in features})
    scored = model.transform(filled)
    restored = scored.withColumns({c: F.when(valid, F.col(c)) for c in features})
    return restored.select(*validated.columns, F.when(valid, F.col("prediction")).alias("prediction"))


def estimates(predicted: DataFrame) -> DataFrame:
    """Adds ``estimated_duration``: the prediction half-up to 2 decimals, NULL if invalid."""
    return predicted.withColumn("estimated_duration", F.round(F.col("prediction"), 2))


def arrival_hour(ts: str = "received_at"):
    """The UTC hour an instant falls in, as an instant; the session time zone plays no part."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600)) * F.lit(3600))


def arrivals_by_hour(requests: DataFrame) -> DataFrame:
    """``(arrival_hour, received, requests, resent, invalid)`` per UTC hour of arrival.

    ``received`` counts rows; ``requests`` the request ids first received in that
    hour; ``resent`` the rows that repeat an id already received (retries and
    resends, ``received - requests``); ``invalid`` the first arrivals whose body
    fails validation.  Both sides are grouped aggregates with partial steps, one row
    per hour, joined on the hour.
    """
    received = requests.groupBy(arrival_hour().alias("arrival_hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("received")
    )
    firsts = validate_requests(first_arrivals(requests)).groupBy(arrival_hour().alias("arrival_hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.size("errors") > 0).cast("bigint").alias("invalid"),
    )
    joined = received.join(firsts, "arrival_hour", "left")
    requests_col = F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
    return joined.select(
        "arrival_hour",
        "received",
        requests_col.alias("requests"),
        (F.col("received") - requests_col).cast("bigint").alias("resent"),
        F.coalesce(F.col("invalid"), F.lit(0)).cast("bigint").alias("invalid"),
    )
