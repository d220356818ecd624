"""Reading corpus tables, and cutting long plans at points that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.workspace import shared_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
