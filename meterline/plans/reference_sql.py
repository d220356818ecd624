"""Building blocks of the DuckDB SQL that states what the trip jobs return.

Each job module keeps, beside its code, SQL constants (named for what they compute)
over the views ``trip_records``, ``eta_requests`` and ``prediction_log``; the tests
run them in DuckDB and compare with the Spark result.  This module holds the shared
pieces: the derived trips, the two cleaning rules and the exact-mean rounding.
"""

from meterline import schema as S

RAW_COLUMNS = tuple(name for name, _ in S.TRIP_RECORD_COLUMNS)
SILVER_COLUMN_NAMES = tuple(name for name, _ in S.SILVER_COLUMNS)
FLOAT_COLUMNS = tuple(name for name, t in S.TRIP_RECORD_COLUMNS if t == "double")


def is_nan(col: str) -> str:
    """NaN test that survives Parquet statistics.

    DuckDB's statistics of a Parquet column leave NaN out, and its optimizer folds a
    plain ``isnan(col)`` to false from them; testing the value's text is not folded.
    """
    return f"isnan(CAST(CAST({col} AS VARCHAR) AS DOUBLE))"


def present(col: str, kind: str = "double") -> str:
    """SQL test that a value is present: not NULL, and not NaN when floating."""
    if kind == "double":
        return f"({col} IS NOT NULL AND NOT {is_nan(col)})"
    return f"({col} IS NOT NULL)"


def derived_from(source: str) -> str:
    """``source`` rows plus duration (whole seconds, minutes, 2 decimals) and calendar fields."""
    return f"""
SELECT src.*,
       round((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0, 2)
           AS duration_minutes,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickuphour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dayof_week,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM {source} src
"""


STANDARD_RULE_SQL = "(duration_minutes BETWEEN 1 AND 240 AND fare_amount > 0 AND trip_distance > 0)"
PLAUSIBLE_RULE_SQL = (
    "(trip_distance > 0 AND trip_distance <= 200 AND duration_minutes > 0 AND passenger_count > 0)"
)

DERIVED_TRIPS_SQL = derived_from("trip_records")
STANDARD_SILVER_SQL = f"SELECT * FROM ({DERIVED_TRIPS_SQL}) d WHERE {STANDARD_RULE_SQL}"


def with_silver(body: str) -> str:
    """``body`` with ``silver`` bound to the standard silver rows."""
    return f"WITH silver AS ({STANDARD_SILVER_SQL}) {body}"


def rounded_mean_sql(hundredths: str, count: str) -> str:
    """Exact half-away-from-zero rounding to 1 decimal of a mean of two-decimal values."""
    return (
        f"CASE WHEN {count} > 0 THEN sign({hundredths}) * "
        f"CAST((2 * abs({hundredths}) + 10 * {count}) // (20 * {count}) AS DOUBLE) / 10 END"
    )


HUNDREDTHS_SQL = "CAST(round(duration_minutes * 100) AS HUGEINT)"
