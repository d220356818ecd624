"""Reshaping small aggregate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_from_columns(df: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn each input row into ``len(rows)`` output rows; each inner list is one row.

    Used to lay a one-row wide aggregate out as one row per column or per pair.
    """
    structs = [F.struct(*[c.alias(n) for c, n in zip(row, names)]) for row in rows]
    return df.select(F.inline(F.array(*structs)))


def long_values(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """``(column_name, value)`` for each row and column, skipping NULL and NaN values."""
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns
    ]
    long = df.select(F.inline(F.array(*pairs)))
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
