"""Row filters, imputation and deduplication of trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schema as S
from meterline.functions import missing, rules


def filter_anomalies(
    df: DataFrame,
    min_minutes: float = S.MIN_MINUTES,
    max_minutes: float = S.MAX_MINUTES,
    min_fare: float = S.MIN_FARE,
) -> DataFrame:
    """Standard rule: keep trips of 1 to 240 minutes with positive fare and distance."""
    return df.filter(rules.standard_rule(min_minutes, max_minutes, min_fare))


def filter_plausible(df: DataFrame, max_miles: float = S.MAX_MILES) -> DataFrame:
    """Plausibility rule: distance in (0, 200], positive duration, at least one rider."""
    return df.filter(rules.plausible_rule(max_miles))


def filter_positive_duration(df: DataFrame) -> DataFrame:
    return df.filter(rules.positive_duration_rule())


def drop_incomplete(df: DataFrame, subset: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column of ``subset`` (all columns by default)."""
    if subset is None:
        return df.dropna(how="any")
    return df.dropna(how="any", subset=list(subset))


def rejected_by_standard_rule(df: DataFrame) -> DataFrame:
    """Derived trips the standard rule rejects, with the ``reasons`` they failed."""
    return df.filter(~rules.flag(rules.standard_rule())).withColumn("reasons", rules.standard_rule_reasons())


def profile_and_means(df: DataFrame) -> tuple[dict[str, int], dict[str, float | None]]:
    """Missing counts of every column and fill means of floating ones, from one scan."""
    fields = df.schema.fields
    floats = [f for f in fields if missing.is_floating(f)]
    row = df.agg(
        *[missing.count_missing(f).alias(f"m{i}") for i, f in enumerate(fields)],
        *[F.avg(missing.present_value(f)).alias(f"a{i}") for i, f in enumerate(floats)],
    ).first()
    counts = {f.name: row[f"m{i}"] for i, f in enumerate(fields)}
    means = {f.name: row[f"a{i}"] for i, f in enumerate(floats)}
    return counts, means


def fill_means(df: DataFrame) -> dict[str, float | None]:
    """Mean of the present (non-NULL, non-NaN) values of each floating column.

    One aggregate over all columns; the single result row is the only thing collected.
    """
    names = [f.name for f in df.schema.fields if missing.is_floating(f)]
    if not names:
        return {}
    fields = [f for f in df.schema.fields if f.name in names]
    row = df.agg(*[F.avg(missing.present_value(f)).alias(f.name) for f in fields]).first()
    return {name: row[name] for name in names}


def impute_by_type(
    df: DataFrame,
    means: dict[str, float | None] | None = None,
    integer_fill: int = -1,
    string_fill: str = "Unknown",
) -> DataFrame:
    """Fill floating gaps (NULL, NaN) with the column mean, integers with -1, strings with 'Unknown'.

    A floating column without any present value stays as it is; timestamps and other
    types keep their NULLs; empty strings are not gaps.  ``means`` defaults to
    ``fill_means(df)``.  One projection, same columns, order and types.
    """
    if means is None:
        means = fill_means(df)
    out = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if missing.is_floating(field) and means.get(field.name) is not None:
            fill = F.lit(means[field.name]).cast(field.dataType)
            out.append(F.when(missing.is_missing(field), fill).otherwise(col).alias(field.name))
        elif isinstance(field.dataType, missing.INTEGER_TYPES):
            out.append(F.coalesce(col, F.lit(integer_fill).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.coalesce(col, F.lit(string_fill)).alias(field.name))
        else:
            out.append(col)
    return df.select(*out)


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL and NaN equals NaN.

    A hash aggregate on all columns with a map-side partial step, so a row repeated
    millions of times collapses in each task before the shuffle.
    """
    return df.dropDuplicates()
