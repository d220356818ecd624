"""What counts as a missing value: NULL, or NaN in floating columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING_TYPES = (T.DoubleType, T.FloatType)
INTEGER_TYPES = (T.IntegerType, T.LongType)


def is_floating(field: T.StructField) -> bool:
    return isinstance(field.dataType, FLOATING_TYPES)


def is_missing(field: T.StructField) -> Column:
    """NULL, or NaN when the column is floating."""
    col = F.col(field.name)
    if is_floating(field):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_present(field: T.StructField) -> Column:
    return ~is_missing(field)


def present_value(field: T.StructField) -> Column:
    """The value when present, else NULL; feeds aggregates that must skip NaN."""
    return F.when(is_present(field), F.col(field.name))


def count_missing(field: T.StructField) -> Column:
    return F.count_if(is_missing(field)).cast("bigint")


def count_present(field: T.StructField) -> Column:
    return F.count_if(is_present(field)).cast("bigint")


def present_double(name: str) -> Column:
    """A double column with NaN turned to NULL, so aggregates skip both."""
    col = F.col(name).cast("double")
    return F.when(~F.isnan(col), col)
