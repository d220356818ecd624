"""Duration requests handed over as records, for scoring outside the received-requests table."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"


def requests_frame(spark: SparkSession, records, received_at: dt.datetime | None = None) -> DataFrame:
    """``(request_id, received_at, body)`` from ``(request_id, dict)`` pairs.

    Each dict becomes the JSON body exactly as a caller would send it, so records go
    through the same validation as received requests.  Meant for small hand-offs;
    large batches belong in a table that the batch or stream jobs read.
    """
    when = received_at or dt.datetime.now(dt.timezone.utc)
    rows = [(int(rid), when, json.dumps(body)) for rid, body in records]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)
