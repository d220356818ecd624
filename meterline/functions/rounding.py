"""Exact half-away-from-zero rounding of means of values that carry two decimals.

A mean of doubles can land a hair below a tie (x.x5) and round the wrong way.  The
durations carry two decimals, so each is an exact count of hundredths: summing those
as integers and dividing with integer arithmetic rounds the exact mean.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(col: Column) -> Column:
    """A two-decimal double as an exact integer count of hundredths."""
    return F.round(col * F.lit(100)).cast("decimal(38,0)")


def rounded_mean_from_hundredths(total: Column, count: Column, decimals: int = 1) -> Column:
    """Round ``total / (100 * count)`` half away from zero to ``decimals`` places, exactly.

    ``total`` is a sum of hundredths (decimal(38,0)); NULL when ``count`` is 0.
    """
    unit = 10 ** (2 - decimals)  # hundredths per output step
    magnitude = F.abs(total)
    numerator = magnitude * F.lit(2) + count.cast("decimal(38,0)") * F.lit(unit)
    denominator = count.cast("decimal(38,0)") * F.lit(2 * unit)
    # Integer division: the remainder is exact, so the quotient is an exact integer.
    steps = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(total < 0, -steps).otherwise(steps)
    return F.when(count > 0, (signed.cast("double") / F.lit(float(10**decimals))))
