"""Reading and writing the Parquet layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources import versions

TRIPS = "trip_records"
REQUESTS = "eta_requests"
PREDICTION_LOG = "prediction_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the schema stored in it.

    A missing or unreadable path raises instead of yielding an empty table.
    """
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(tables_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a new table at ``path``; fails if something is already there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reread(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and return the table, so later steps read, not recompute."""
    write_parquet(df, path)
    return scan_parquet(spark, path)


def write_version_and_reread(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``root`` and return that version."""
    return scan_parquet(spark, versions.write_version(df, root))
