"""The exploration report: audit, summaries, plot numbers, correlations and models.

Each section is computed by its own operator on Spark and written as a table under
one report folder; the returned frame indexes the sections with their row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import schema as S
from meterline.operators import distributions, features, profiling
from meterline.plans import silver as silver_plans
from meterline.plans import training
from meterline.sources import tables, versions, workspace

REPORT_SCHEMA = "section string, rows bigint, location string"


def run_eda(spark: SparkSession, bronze: DataFrame, out_dir: str, trees: int = training.SCALED_TREES) -> DataFrame:
    """Writes every section below ``out_dir``, which must be a new folder."""
    derived = features.derive_trip_features(bronze)
    silver = tables.write_and_reread(spark, silver_plans.standard_silver(bronze), f"{out_dir}/silver")
    imputed = tables.write_and_reread(spark, silver_plans.imputed_silver(bronze), f"{out_dir}/silver_imputed")
    sections = {
        "anomaly_audit": profiling.anomaly_audit(derived),
        "summary": distributions.summary_stats(silver),
        "duration_histogram": distributions.histogram(silver, S.DURATION, 50),
        "duration_density": distributions.density(silver, S.DURATION, 200),
        "distance_duration_grid": distributions.scatter_grid(silver, S.DISTANCE, S.DURATION, 50),
        "box_by_hour": distributions.box_stats_by(silver, S.DURATION, S.HOUR),
        "box_overall": distributions.box_stats_columns(silver),
        "correlations": distributions.correlation_matrix(silver),
        "model_comparison": training.run_compare(imputed, trees),
    }
    index = []
    for name, frame in sections.items():
        location = f"{out_dir}/{name}"
        written = tables.write_and_reread(spark, frame, location)
        index.append((name, written.count(), location))
    return spark.createDataFrame(index, REPORT_SCHEMA)


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration report over ``trip_records``: a new report version in the working folder."""
    bronze = tables.read_table(spark, tables_dir, tables.TRIPS)
    root = f"{workspace.workspace_for(spark, tables_dir)}/eda_report"
    name, path = versions.new_version(root)
    index = run_eda(spark, bronze, path)
    versions.commit(spark, root, name, path)
    return index
