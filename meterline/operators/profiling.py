"""Profiles and audits of trip tables: each is one aggregate pass, reshaped afterwards.

Per-column results are computed as one wide single-row aggregate and turned into
rows with ``stack``, so a profile of any number of columns reads the data once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schema as S
from meterline.functions import missing, rules
from meterline.operators import reshape


def missing_profile(df: DataFrame) -> DataFrame:
    """One row with, per column, the count of missing values (NULL, or NaN if floating)."""
    return df.agg(*[missing.count_missing(f).alias(f.name) for f in df.schema.fields])


def float_fill_means(df: DataFrame) -> DataFrame:
    """Per floating column, in schema order: present and missing counts and the fill mean."""
    fields = [f for f in df.schema.fields if missing.is_floating(f)]
    wide = df.agg(
        *[
            agg
            for i, f in enumerate(fields)
            for agg in (
                missing.count_present(f).alias(f"p{i}"),
                missing.count_missing(f).alias(f"m{i}"),
                F.avg(missing.present_value(f)).cast("double").alias(f"a{i}"),
            )
        ]
    )
    rows = [[F.lit(f.name), F.col(f"p{i}"), F.col(f"m{i}"), F.col(f"a{i}")] for i, f in enumerate(fields)]
    return reshape.rows_from_columns(wide, rows, ["column_name", "present", "missing", "fill_mean"])


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark SQL type and count of present values."""
    fields = df.schema.fields
    wide = df.agg(*[missing.count_present(f).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [
        [F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"n{i}")]
        for i, f in enumerate(fields)
    ]
    return reshape.rows_from_columns(wide, rows, ["position", "column_name", "data_type", "non_null"])


def _type_ok(data_type: T.DataType, family: str) -> bool:
    integer = isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if family == "timestamp":
        return isinstance(data_type, (T.TimestampType, T.TimestampNTZType))
    if family == "number":
        return integer or isinstance(data_type, (T.FloatType, T.DoubleType))
    if family == "integer":
        return integer
    raise ValueError(family)


def required_column_status(schema: T.StructType) -> list[tuple[str, str, bool]]:
    """(name, type string or 'missing', ok) for each required raw-trip column; schema only."""
    by_name = {f.name: f for f in schema.fields}
    status = []
    for name, family in S.REQUIRED_BRONZE_COLUMNS:
        field = by_name.get(name)
        if field is None:
            status.append((name, "missing", False))
        else:
            status.append((name, field.dataType.simpleString(), _type_ok(field.dataType, family)))
    return status


class BronzeSchemaError(ValueError):
    """The raw trip table lacks a required column or has an unusable type."""


def require_bronze_columns(df: DataFrame) -> DataFrame:
    """Raise ``BronzeSchemaError`` unless every required column exists with a usable type."""
    bad = [(n, t) for n, t, ok in required_column_status(df.schema) if not ok]
    if bad:
        detail = ", ".join(f"{n} ({t})" for n, t in bad)
        raise BronzeSchemaError(f"raw trips are missing or mistyped: {detail}")
    return df


def bronze_schema_check(df: DataFrame) -> DataFrame:
    """Per required column: found type, whether it is usable, and its non-NULL count."""
    status = required_column_status(df.schema)
    present = [name for name, dtype, _ in status if dtype != "missing"]
    wide = df.agg(*[F.count(F.col(n)).alias(f"n{i}") for i, n in enumerate(present)]) if present else None
    rows = []
    for name, dtype, ok in status:
        count = F.col(f"n{present.index(name)}") if name in present else F.lit(0).cast("bigint")
        rows.append([F.lit(name), F.lit(dtype), F.lit(ok), count])
    base = wide if wide is not None else df.sparkSession.range(1)
    return reshape.rows_from_columns(base, rows, ["column_name", "data_type", "ok", "non_null"])


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Rows, distinct rows, rows removed by deduplication, repeated groups, largest group.

    Counting per distinct row is a hash aggregate with a map-side partial step, so a
    hot group of copies is summed inside each task before it is shuffled.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("removed_rows"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("repeated_groups"),
        F.coalesce(F.max("copies"), F.lit(0)).cast("bigint").alias("max_copies"),
    )


def anomaly_audit(derived: DataFrame) -> DataFrame:
    """Rows before and after the standard rule, and how many it removes."""
    return derived.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        F.count_if(rules.standard_rule()).cast("bigint").alias("rows_after"),
    ).withColumn("rows_removed", (F.col("rows_before") - F.col("rows_after")).cast("bigint"))


def cleaning_rule_overlap(derived: DataFrame) -> DataFrame:
    """Rows per combination of the standard and the plausibility rule that occurs."""
    return derived.groupBy(
        rules.flag(rules.standard_rule()).alias("kept_standard"),
        rules.flag(rules.plausible_rule()).alias("kept_plausible"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def row_count(df: DataFrame, label: str, label_column: str = "layer") -> DataFrame:
    """One row: ``label`` and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(label).alias(label_column), "rows"
    )
