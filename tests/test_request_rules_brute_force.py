"""The Spark request validator against a plain-Python statement of the same rules."""

import datetime as dt
import json
import re

import numpy as np

from meterline.operators import requests as req

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")
REQUIRED_INTS = ("passenger_count", "pickuphour", "dayof_week", "month")


def as_decimal(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.fullmatch(v):
        return float(v)
    return None


def as_integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(v, float):
        return int(v) if v.is_integer() and INT_MIN <= v <= INT_MAX else None
    if isinstance(v, str) and INTEGER_TEXT.fullmatch(v):
        n = int(v)
        return n if INT_MIN <= n <= INT_MAX else None
    return None


def expected(body: str):
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {"errors": ["body"]}
    out, errors = {}, []
    out["trip_distance"] = as_decimal(obj.get("trip_distance"))
    for name in REQUIRED_INTS:
        out[name] = as_integer(obj.get(name))
    for name, value in out.items():
        if value is None:
            errors.append(name)
    raw = obj.get("payment_type")
    if raw is None:
        out["payment_type"] = 1
    else:
        out["payment_type"] = as_integer(raw)
        if out["payment_type"] is None:
            errors.append("payment_type")
    out["errors"] = sorted(errors)
    return out


def random_value(rng):
    kind = rng.integers(0, 12)
    if kind == 0:
        return int(rng.integers(-50, 50))
    if kind == 1:
        return int(rng.choice([INT_MAX, INT_MAX + 1, INT_MIN, INT_MIN - 1, 10**12]))
    if kind == 2:
        return float(rng.integers(-20, 20))
    if kind == 3:
        return round(float(rng.normal(3, 5)), int(rng.integers(0, 4)))
    if kind == 4:
        return str(int(rng.integers(-30, 30)))
    if kind == 5:
        return rng.choice(["+7", "007", "2.0", "3.1", ".5", "5.", "1e3", " 4", "two", "", "-0", "9" * 12])
    if kind == 6:
        return None
    if kind == 7:
        return bool(rng.integers(0, 2))
    if kind == 8:
        return [1, 2]
    if kind == 9:
        return {"v": 1}
    if kind == 10:
        return float(rng.choice([1e16, 2.5e1, 1.5]))
    return int(rng.integers(0, 24))


FIELDS = ("trip_distance", "passenger_count", "pickuphour", "dayof_week", "month", "payment_type", "note")


def random_body(rng):
    """A made-up request body: random fields, values and malformed texts."""
    roll = rng.random()
    if roll < 0.04:
        return rng.choice(["[1, 2]", "42", '"text"', "null", "", "{", '{"month": 3', "{}"])
    fields = [f for f in FIELDS if rng.random() < 0.85]
    rng.shuffle(fields)
    obj = {f: random_value(rng) for f in fields}
    return json.dumps(obj, ensure_ascii=bool(rng.integers(0, 2)))


def test_validator_agrees_with_python_rules(spark):
    rng = np.random.default_rng(2024)
    bodies = [random_body(rng) for _ in range(3000)]
    t0 = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame([(i, t0, b) for i, b in enumerate(bodies)], "request_id bigint, received_at timestamp, body string")
    got = {r["request_id"]: r for r in req.validate_requests(df).collect()}
    mismatches = []
    for i, body in enumerate(bodies):
        want = expected(body)
        row = got[i]
        if row["errors"] != want["errors"]:
            mismatches.append((body, row["errors"], want["errors"]))
            continue
        for name, value in want.items():
            if name != "errors" and row[name] != value:
                mismatches.append((body, name, row[name], value))
    assert not mismatches, mismatches[:10]
