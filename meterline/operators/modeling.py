"""Duration models on Spark MLlib: feature assembly, scaling, fits, metrics, persistence."""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schema as S
from meterline.functions import missing
from meterline.operators import reshape
from meterline.sources import versions, workspace

FEATURES_VECTOR = "features"
RAW_VECTOR = "features_raw"
WEIGHT = "_trips"
# Steps in which quantiles are taken to choose the values that stand for a feature's bins.
QUANTILE_STEPS = 2000


class ModelNotLoaded(RuntimeError):
    """No saved model exists where scoring or evaluation expects one."""

    def __init__(self, path: str):
        super().__init__(f"Model not loaded: no saved model at {path}")


def assembler(features, output: str = FEATURES_VECTOR) -> VectorAssembler:
    """Packs numeric columns into a vector, in order; a NULL raises."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def gbt(max_iter: int, label: str = S.DURATION, features_col: str = FEATURES_VECTOR, step_size: float = 0.1,
        seed: int = 42, max_depth: int = 5, max_bins: int = 32) -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss."""
    return GBTRegressor(
        featuresCol=features_col, labelCol=label, maxIter=max_iter, stepSize=step_size, seed=seed,
        maxDepth=max_depth, maxBins=max_bins, lossType="squared",
    )


def linear(label: str = S.DURATION, features_col: str = FEATURES_VECTOR) -> LinearRegression:
    """Least squares with an intercept and no penalty, solved from the normal equations."""
    return LinearRegression(
        featuresCol=features_col, labelCol=label, fitIntercept=True, regParam=0.0, elasticNetParam=0.0,
        solver="normal", standardization=False,
    )


def model_stages(features, estimator, scale: bool = False):
    """Assembler, optional standard scaler (train mean, sample stddev) and the estimator."""
    if not scale:
        return Pipeline(stages=[assembler(features), estimator])
    scaler = StandardScaler(inputCol=RAW_VECTOR, outputCol=FEATURES_VECTOR, withMean=True, withStd=True)
    return Pipeline(stages=[assembler(features, RAW_VECTOR), scaler, estimator])


def bin_values(df: DataFrame, features, bins: int) -> dict[str, list[float]]:
    """Up to ``bins`` values of each feature, ascending: all common ones if they are few, else quantiles."""
    found = df.approxQuantile(list(features), [i / QUANTILE_STEPS for i in range(QUANTILE_STEPS + 1)], 0.25 / QUANTILE_STEPS)
    values = {}
    for name, steps in zip(features, found):
        values[name] = sorted(set(steps))
        if len(values[name]) > bins:
            values[name] = sorted({steps[(2 * i + 1) * QUANTILE_STEPS // (2 * bins)] for i in range(bins)})
    return values


def nearest(value: Column, values: list[float]) -> Column:
    """The one of ``values`` (ascending) that is nearest to ``value``, the lower one in the middle."""
    if len(values) < 2:
        return F.lit(values[0]) if values else value
    chosen = F
    for low, high in zip(values, values[1:]):
        chosen = chosen.when(value <= (low + high) / 2, low)
    return chosen.otherwise(values[-1])


def fit_trees(df: DataFrame, features, trees: GBTRegressor, scale: bool = False) -> PipelineModel:
    """Boosted trees for ``df``, fitted on one weighted row for all rows that share their bins.

    Trees tell rows apart only by the bins of their features, and squared loss needs only the number
    and mean label of the rows in each combination.  There are at most as many combinations as the
    bins allow, so boosting takes no longer when the table grows.  A bin's rows take the value nearest
    to them, so that the trees' thresholds, midway between values, part all rows as they part the bins.
    """
    label = trees.getLabelCol()
    prepared = Pipeline(stages=model_stages(features, trees, scale).getStages()[:-1]).fit(df)
    values = bin_values(df, features, trees.getMaxBins())
    binned = df.select(*(nearest(F.col(c).cast("double"), values[c]).alias(c) for c in features), F.col(label).cast("double").alias(label))
    cells = binned.groupBy(*features).agg(F.avg(label).alias(label), F.count("*").cast("double").alias(WEIGHT))
    workspace.shared_dir(df.sparkSession)
    fitted = trees.copy().setWeightCol(WEIGHT).fit(prepared.transform(cells.hint("rebalance").checkpoint()))
    return PipelineModel([*prepared.stages, fitted])


def assemble_training_rows(df: DataFrame, features=S.QUICK_FEATURES, label: str = S.DURATION) -> DataFrame:
    """``(features ARRAY<DOUBLE>, label)`` exactly as the assembler feeds the trees."""
    vec = assembler(features).transform(df.select(*features, label))
    return vec.select(vector_to_array(FEATURES_VECTOR).alias("features"), F.col(label).cast("double").alias("label"))


def feature_stats(df: DataFrame, features=S.SCALED_FEATURES) -> DataFrame:
    """``(position, feature, rows, mean, stddev)``: what a standard scaler stores."""
    cols = list(features)
    wide = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    )
    rows = [[F.lit(i + 1), F.lit(c), F.col("rows"), F.col(f"m{i}"), F.col(f"s{i}")] for i, c in enumerate(cols)]
    return reshape.rows_from_columns(wide, rows, ["position", "feature", "rows", "mean", "stddev"])


def complete_features(df: DataFrame, features=S.SCALED_FEATURES) -> DataFrame:
    """Rows whose listed features are all neither NULL nor NaN."""
    return df.dropna(how="any", subset=list(features))


def standardize(df: DataFrame, features=S.SCALED_FEATURES, keep=(S.DURATION,)) -> DataFrame:
    """``<feature>_scaled`` = (v - mean) / sample stddev, 0 when the stddev is 0.

    The statistics come from one aggregate (collected as one row); the scaling is a
    plain projection that stays in generated code.
    """
    cols = list(features)
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    out = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or s is None or s == 0:
            out.append(F.lit(0.0).alias(f"{c}_scaled"))
        else:
            out.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"{c}_scaled"))
    return df.select(*out, *keep)


def regression_metrics(scored: DataFrame, label: str = S.DURATION, prediction: str = "prediction") -> DataFrame:
    """One row: rows, rmse, r2 (1 - SSE/SST) and mean prediction, in one pass.

    SST uses the sum and sum of squares of the label; it is computed as
    sum((y - mean)^2) through ``var_pop * n`` so large labels do not cancel.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.avg(p).alias("mean_prediction"),
    )
    return agg.select(
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
        "mean_prediction",
    )


def save_model(model: PipelineModel, root: str) -> str:
    """Save the model, feature assembly and scaling included, as the new version at ``root``.

    The previous model stays on disk; loading takes the newest committed version.
    """
    spark = SparkSession.getActiveSession()
    name, path = versions.new_version(root)
    model.write().save(path)
    versions.commit(spark, root, name, path)
    return path


def load_model(root: str) -> PipelineModel:
    """Load the newest saved model; ``ModelNotLoaded`` when there is none."""
    spark = SparkSession.getActiveSession()
    path = versions.latest(spark, root) if spark is not None else None
    if path is None:
        raise ModelNotLoaded(root)
    return PipelineModel.load(path)
