"""The two trip cleaning rules and the reasons a trip fails the standard one.

Both rules follow SQL comparison semantics: a NULL operand rejects the row, and NaN
compares above every number, so a NaN distance passes ``> 0`` but fails ``<= 200``.

The rules are plain conjunctions, which ``DataFrame.filter`` splits so the column
tests reach the Parquet reader; wrap one in ``flag`` to use it as a true/false value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline import schema as S


def standard_rule(
    min_minutes: float = S.MIN_MINUTES,
    max_minutes: float = S.MAX_MINUTES,
    min_fare: float = S.MIN_FARE,
) -> Column:
    """True when ``min_minutes <= duration <= max_minutes``, fare > ``min_fare`` and distance > 0."""
    rule = (
        F.col(S.DURATION).between(F.lit(min_minutes), F.lit(max_minutes))
        & (F.col(S.FARE) > F.lit(min_fare))
        & (F.col(S.DISTANCE) > F.lit(0))
    )
    return rule


def flag(rule: Column) -> Column:
    """The rule as a value: NULL (an unknown operand) becomes false."""
    return F.coalesce(rule, F.lit(False))


def plausible_rule(max_miles: float = S.MAX_MILES) -> Column:
    """True when ``0 < distance <= max_miles``, duration > 0 and at least one rider."""
    rule = (
        (F.col(S.DISTANCE) > F.lit(0))
        & (F.col(S.DISTANCE) <= F.lit(max_miles))
        & (F.col(S.DURATION) > F.lit(0))
        & (F.col(S.PASSENGERS) > F.lit(0))
    )
    return rule


def positive_duration_rule() -> Column:
    return F.col(S.DURATION) > F.lit(0)


def standard_rule_reasons(
    min_minutes: float = S.MIN_MINUTES,
    max_minutes: float = S.MAX_MINUTES,
    min_fare: float = S.MIN_FARE,
) -> Column:
    """Array of 'duration', 'fare', 'distance', in that order, for each failed test.

    A NaN distance or fare is not a reason, matching the rule it explains.
    """
    duration = F.col(S.DURATION)
    fare = F.col(S.FARE)
    distance = F.col(S.DISTANCE)
    return F.array_compact(
        F.array(
            F.when(
                duration.isNull() | (duration < F.lit(min_minutes)) | (duration > F.lit(max_minutes)),
                F.lit("duration"),
            ),
            F.when(fare.isNull() | (fare <= F.lit(min_fare)), F.lit("fare")),
            F.when(distance.isNull() | (distance <= F.lit(0)), F.lit("distance")),
        )
    )
