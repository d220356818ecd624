"""Duration-model training and evaluation jobs.

Each trainer labels its eligible rows train/test once and checkpoints them to the
shared folder (``DataFrame.checkpoint``), so both halves come from one fixed draw,
the boosting iterations read a materialised table rather than recomputing silver,
and lineage stays short if an executor is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.operators import cleaning, modeling, sampling
from meterline.plans import profiles, reference_sql
from meterline.plans.silver import imputed_silver, silver_path, silver_trips
from meterline.sources import tables, versions, workspace

SEED = 42
TEST_FRACTION = 0.2
QUICK_TREES = 10
SCALED_TREES = 100


@dataclass(frozen=True)
class Fitted:
    model: PipelineModel
    split: DataFrame  # eligible rows with a 'split' column, checkpointed


def quick_model_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{workspace.workspace_for(spark, tables_dir)}/models/duration_quick"


def scaled_model_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{workspace.workspace_for(spark, tables_dir)}/models/duration_scaled"


def labelled_split(df: DataFrame) -> DataFrame:
    """Eligible rows with a fixed train/test label, checkpointed to the shared folder."""
    workspace.shared_dir(df.sparkSession)
    return sampling.with_split(df.hint("rebalance"), TEST_FRACTION, SEED).checkpoint(eager=True)


def split_metrics(split: DataFrame, model: PipelineModel) -> tuple:
    """(eligible, train, test rows, rmse, r2 of the model on the test rows); two one-row aggregates."""
    counts = split.agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible_rows"),
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("test_rows"),
    ).first()
    scored = model.transform(split.filter(F.col("split") == "test"))
    metrics = modeling.regression_metrics(scored, S.DURATION).first()
    return (counts["eligible_rows"], counts["train_rows"], counts["test_rows"], metrics["rmse"], metrics["r2"])


def eligible_quick(silver: DataFrame) -> DataFrame:
    """Positive duration and no NULL or NaN in any column."""
    return profiles.eligible_for_quick_model(silver)


def eligible_scaled(silver: DataFrame) -> DataFrame:
    """The standard rule again, then complete features and label."""
    again = cleaning.filter_anomalies(silver)
    return cleaning.drop_incomplete(again, (*S.SCALED_FEATURES, S.DURATION))


def fit_quick(silver: DataFrame, trees: int = QUICK_TREES) -> Fitted:
    """10 boosted trees on the six quick features, fitted on the train rows only."""
    split = labelled_split(eligible_quick(silver).select(*S.QUICK_FEATURES, S.DURATION))
    model = modeling.fit_trees(split.filter(F.col("split") == "train"), S.QUICK_FEATURES, modeling.gbt(trees, seed=SEED))
    return Fitted(model, split)


def fit_scaled(silver: DataFrame, trees: int = SCALED_TREES) -> Fitted:
    """Five features scaled with the train statistics, then 100 boosted trees."""
    split = labelled_split(eligible_scaled(silver).select(*S.SCALED_FEATURES, S.DURATION))
    train = split.filter(F.col("split") == "train")
    model = modeling.fit_trees(train, S.SCALED_FEATURES, modeling.gbt(trees, seed=SEED), scale=True)
    return Fitted(model, split)


def run_train_quick(silver: DataFrame, model_path: str) -> DataFrame:
    """Fit, evaluate on the hold-out, then save (replacing the previous model)."""
    fitted = fit_quick(silver)
    metrics = split_metrics(fitted.split, fitted.model)
    modeling.save_model(fitted.model, model_path)
    return silver.sparkSession.createDataFrame([metrics], split_metrics_schema())


def split_metrics_schema() -> str:
    return "eligible_rows bigint, train_rows bigint, test_rows bigint, rmse double, r2 double"


def train_quick_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled trainer over the standard silver of ``tables_dir``; saves the model."""
    return run_train_quick(silver_trips(spark, tables_dir), quick_model_path(spark, tables_dir))


def run_train_scaled(spark: SparkSession, silver_root: str, model_path: str) -> DataFrame:
    """Standalone trainer: reads the current silver (none readable raises), fits, saves."""
    silver = versions.read_latest(spark, silver_root)
    fitted = fit_scaled(silver)
    metrics = split_metrics(fitted.split, fitted.model)
    modeling.save_model(fitted.model, model_path)
    return spark.createDataFrame([metrics], split_metrics_schema())


def train_scaled_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standalone trainer over the stored silver of ``tables_dir``; fails when none was written."""
    return run_train_scaled(spark, silver_path(spark, tables_dir), scaled_model_path(spark, tables_dir))


def evaluate_model(model: PipelineModel, silver: DataFrame) -> DataFrame:
    """rows, rmse, r2 and mean prediction of ``model`` over all eligible silver rows."""
    scored = model.transform(eligible_quick(silver))
    return modeling.regression_metrics(scored, S.DURATION)


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the saved quick model once and measures it on the current silver."""
    model = modeling.load_model(quick_model_path(spark, tables_dir))
    return evaluate_model(model, silver_trips(spark, tables_dir))


def assemble_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays and labels the scheduled trainer learns from, before its split."""
    return modeling.assemble_training_rows(eligible_quick(silver_trips(spark, tables_dir)))


LINEAR_SCHEMA = "term string, coefficient double, train_r2 double"


def fit_linear_terms(df: DataFrame, features=S.SCALED_FEATURES) -> DataFrame:
    """Ordinary least squares of duration on ``features`` with intercept: terms and R^2.

    The normal-equation solver aggregates X'X and X'y in one distributed pass; only
    the 6 x 6 system reaches the driver.
    """
    rows = modeling.complete_features(df, features).select(*features, S.DURATION)
    model = modeling.model_stages(features, modeling.linear()).fit(rows)
    lr = model.stages[-1]
    r2 = lr.summary.r2
    terms = [("intercept", float(lr.intercept), float(r2))]
    terms += [(name, float(c), float(r2)) for name, c in zip(features, lr.coefficients.toArray())]
    return df.sparkSession.createDataFrame(terms, LINEAR_SCHEMA)


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of duration on five unscaled silver features."""
    return fit_linear_terms(silver_trips(spark, tables_dir))


COMPARE_SCHEMA = "model string, test_rows bigint, rmse double, r2 double, train_r2 double"


def run_compare(silver_imputed_rows: DataFrame, trees: int = SCALED_TREES) -> DataFrame:
    """Linear fit and boosted trees on one shared, train-standardised split."""
    clean = cleaning.filter_anomalies(silver_imputed_rows)
    split = labelled_split(clean.select(*S.SCALED_FEATURES, S.DURATION))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    results = []
    linear_model = modeling.model_stages(S.SCALED_FEATURES, modeling.linear(), scale=True).fit(train)
    boosted_model = modeling.fit_trees(train, S.SCALED_FEATURES, modeling.gbt(trees, seed=SEED), scale=True)
    for name, model in (("linear", linear_model), ("boosted", boosted_model)):
        m = modeling.regression_metrics(model.transform(test), S.DURATION).first()
        train_r2 = None
        if name == "linear":
            train_r2 = modeling.regression_metrics(model.transform(train), S.DURATION).first()["r2"]
        results.append((name, m["rows"], m["rmse"], m["r2"], train_r2))
    return silver_imputed_rows.sparkSession.createDataFrame(results, COMPARE_SCHEMA)


def compare_linear_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration model comparison over the imputed silver of ``tables_dir``."""
    bronze = tables.read_table(spark, tables_dir, tables.TRIPS)
    return run_compare(imputed_silver(bronze))


# DuckDB SQL stating the scheduled trainer's rows before the split, over trip_records.
_ALL_PRESENT = " AND ".join(reference_sql.present(c, t) for c, t in S.SILVER_COLUMNS)

QUICK_TRAINING_ROWS_SQL = (
    "SELECT ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in S.QUICK_FEATURES)
    + f"] AS features, duration_minutes AS label FROM ({reference_sql.STANDARD_SILVER_SQL}) s "
    + f"WHERE duration_minutes > 0 AND {_ALL_PRESENT}"
)
