"""The two cleaning recipes that turn raw trips into a silver table.

- ``standard_silver`` (scheduled clean): derive duration and calendar fields, keep
  the standard rule.  No imputation, no deduplication, no shuffle: scan, project,
  filter, so fare and distance tests reach the Parquet reader.
- ``imputed_silver`` (notebook clean): impute by type, drop repeated rows, derive
  duration, keep the plausibility rule, add calendar fields.  One aggregate for the
  means, one shuffle for the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import cleaning, features, profiling
from meterline.plans import reference_sql
from meterline.sources import serving, tables, versions, workspace


def standard_silver(bronze: DataFrame) -> DataFrame:
    """Raw trips to silver by the standard rule; fails on missing or mistyped columns."""
    profiling.require_bronze_columns(bronze)
    return cleaning.filter_anomalies(features.derive_trip_features(bronze))


def imputed_silver(bronze: DataFrame, means: dict[str, float | None] | None = None) -> DataFrame:
    """Raw trips to silver by imputation, deduplication and the plausibility rule."""
    profiling.require_bronze_columns(bronze)
    filled = cleaning.impute_by_type(bronze, means)
    distinct = cleaning.deduplicate(filled)
    with_duration = features.with_duration(features.drop_derived(distinct))
    kept = cleaning.filter_plausible(with_duration)
    return features.with_time_features(kept)


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trips of ``tables_dir``.

    The scan is not repartitioned: cleaning and the statistics are light per row, so
    re-shuffling every raw column costs more than the parallelism it buys; large
    tables arrive in many splits anyway.
    """
    return tables.read_table(spark, tables_dir, tables.TRIPS)


def derived_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trip with the four derived columns, unfiltered."""
    return features.derive_trip_features(read_trips(spark, tables_dir))


def silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard silver rows of the raw trips in ``tables_dir`` (lazy, not written)."""
    return standard_silver(read_trips(spark, tables_dir))


def silver_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{workspace.workspace_for(spark, tables_dir)}/silver"


def serving_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{workspace.workspace_for(spark, tables_dir)}/serving/silver_taxi_trips"


def run_bronze_to_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_out: str,
    serving_target: serving.ServingTarget,
    max_served: int | None = serving.DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Scheduled clean: check, derive, filter, write silver, publish.

    Silver is written as a new committed version of the table at ``silver_out``,
    which replaces the previous version for every reader.  The serving copy is
    taken from the silver just written, not recomputed from raw.  Returns the
    written silver table.
    """
    bronze = tables.scan_parquet(spark, bronze_path)
    silver = standard_silver(bronze)
    written = tables.write_version_and_reread(spark, silver, silver_out)
    serving.publish_table(written, serving_target, max_served)
    return written


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled clean of ``trip_records``: writes silver and the serving table."""
    return run_bronze_to_silver(
        spark,
        tables.table_path(tables_dir, tables.TRIPS),
        silver_path(spark, tables_dir),
        serving.ServingTarget.parquet(serving_path(spark, tables_dir)),
    )


def run_silver_imputed(spark: SparkSession, bronze_path: str, out_dir: str) -> DataFrame:
    """Notebook clean: writes the missing-value profile of the input, then silver.

    Both are new committed versions of the tables ``missing_profile`` and
    ``silver_imputed`` under ``out_dir``.
    """
    bronze = tables.scan_parquet(spark, bronze_path)
    # One scan gives both the profile to write and the means to fill with.
    counts, means = cleaning.profile_and_means(bronze)
    profile = spark.createDataFrame([tuple(counts.values())], ", ".join(f"`{c}` bigint" for c in counts))
    versions.write_version(profile, f"{out_dir}/missing_profile")
    return tables.write_version_and_reread(spark, imputed_silver(bronze, means), f"{out_dir}/silver_imputed")


def silver_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook clean of ``trip_records`` into its own silver table."""
    return run_silver_imputed(
        spark,
        tables.table_path(tables_dir, tables.TRIPS),
        workspace.workspace_for(spark, tables_dir),
    )


def publish_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the serving table with at most 50,000 silver rows; returns what was written."""
    target = serving.ServingTarget.parquet(serving_path(spark, tables_dir))
    serving.publish_table(silver_trips(spark, tables_dir), target, serving.DEFAULT_MAX_ROWS)
    return serving.scan_table(spark, target)


# DuckDB SQL stating the silver rows, over the view trip_records.
STANDARD_SILVER_SQL = reference_sql.STANDARD_SILVER_SQL
