"""System-wide demand model: splits, boosted trees, evaluation and time-series folds.

The model input is the hourly feature table, one row per local hour, so it is
bounded by the time span (about 105,000 rows for twelve years) however many
trips feed it. Orderings over it (hash rank, time position) are still computed
per bucket with exact offsets, never as one global window in a single task.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import timestamp_text
from demandcast.operators.ordering import ordered_positions
from demandcast.schemas import FEATURE_COLUMNS, WEATHER_FEATURES

FILLED_SUFFIX = "_filled"


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings: squared loss, 100 trees, rate 0.1, 20 rows per leaf, 255 bins."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    seed: int = 42
    partitions: int = 8


def hash_split(features: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Seeded split: rows ordered by md5('<seed>:<datetime text>'); the first ceil(f*n) are test.

    The hash depends only on the hour, so membership is the same under any
    partitioning or session time zone. Ranks are computed per hash prefix.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), timestamp_text(F.col("datetime"))))
    hashed = features.withColumn("_h", h)
    ranked, n = ordered_positions(hashed, ["_h", "datetime"], F.substring("_h", 1, 3))
    k = math.ceil(test_fraction * n)
    return ranked.withColumn("split", F.when(F.col("_pos") < k, "test").otherwise("train")).drop("_h", "_pos")


def time_positions(features: DataFrame) -> tuple[DataFrame, int]:
    """Zero-based position of each row in datetime order (computed per date), and the row count."""
    return ordered_positions(features, ["datetime"], F.to_date("datetime"))


def chronological_split(features: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Time-ordered split: the latest ceil(f*n) rows are test."""
    positioned, n = time_positions(features)
    k = math.ceil(test_fraction * n)
    return positioned.withColumn("split", F.when(F.col("_pos") >= n - k, "test").otherwise("train")).drop("_pos")


def demand_pipeline(settings: TreeSettings = TreeSettings()) -> Pipeline:
    """Imputer (training means of weather inputs) -> feature vector -> boosted trees."""
    filled = [c + FILLED_SUFFIX for c in WEATHER_FEATURES]
    imputer = Imputer(strategy="mean", inputCols=list(WEATHER_FEATURES), outputCols=filled)
    inputs = [c + FILLED_SUFFIX if c in WEATHER_FEATURES else c for c in FEATURE_COLUMNS]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features_vec", handleInvalid="error")
    gbt = GBTRegressor(
        featuresCol="features_vec", labelCol="label", predictionCol="predicted", lossType="squared",
        maxIter=settings.trees, stepSize=settings.learning_rate, maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf, maxBins=settings.max_bins, seed=settings.seed,
        subsamplingRate=1.0, featureSubsetStrategy="all", cacheNodeIds=False,
    )
    return Pipeline(stages=[imputer, assembler, gbt])


def model_input(features: DataFrame, settings: TreeSettings = TreeSettings(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows with a double label, laid out deterministically (hash by hour, sorted)."""
    cols = ["datetime", *FEATURE_COLUMNS, *keep]
    if "split" in features.columns:
        cols.append("split")
    return (
        features.select(*cols, F.col("hourly_count").cast("double").alias("label"))
        .repartition(settings.partitions, "datetime")
        # Copies of one hour differ only in weather, so these keys order every row.
        .sortWithinPartitions("datetime", "label", *WEATHER_FEATURES)
    )


def fit(train: DataFrame, settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit imputation means and the trees on training rows only."""
    rows = model_input(train, settings).cache()
    try:
        return demand_pipeline(settings).fit(rows)
    finally:
        rows.unpersist()


def predict(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score rows; returns datetime, [split,] the ``keep`` columns, actual and predicted."""
    scored = model.transform(model_input(rows, keep=keep))
    cols = ["datetime"] + (["split"] if "split" in rows.columns else []) + list(keep)
    return scored.select(*cols, F.col("label").alias("actual"), F.col("predicted"))


def imputation_values(model: PipelineModel) -> dict[str, float]:
    """Training means used to fill missing weather inputs."""
    surrogate = model.stages[0].surrogateDF.first()
    return {c: float(surrogate[c]) for c in WEATHER_FEATURES}


def validation_curve(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Test RMSE of the ensemble truncated to 1..T trees; ``best`` marks the first minimum."""
    prepared = PipelineModel(model.stages[:-1]).transform(model_input(test))
    gbt: GBTRegressionModel = model.stages[-1]
    losses = gbt.evaluateEachIteration(prepared.withColumnRenamed("features_vec", gbt.getFeaturesCol()), "squared")
    rmse = [math.sqrt(x) for x in losses]
    best = min(range(len(rmse)), key=lambda i: (rmse[i], i))
    spark = test.sparkSession
    return spark.createDataFrame(
        [(i + 1, rmse[i], i == best) for i in range(len(rmse))], "trees int, test_rmse double, best boolean"
    )


def mean_baseline(split_rows: DataFrame) -> DataFrame:
    """Every test row predicted by the training mean of hourly_count."""
    mean = split_rows.where(F.col("split") == "train").agg(F.avg("hourly_count").alias("predicted"))
    return (
        split_rows.where(F.col("split") == "test")
        .crossJoin(F.broadcast(mean))
        .select("datetime", F.col("hourly_count").cast("double").alias("actual"), "predicted")
    )


def regression_metrics(model_test: DataFrame, baseline: DataFrame) -> DataFrame:
    """Two rows (model, baseline): MAE, RMSE and R-squared on the test rows."""
    def summary(df: DataFrame, name: str) -> DataFrame:
        e = F.col("actual") - F.col("predicted")
        return df.agg(
            F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            (1 - F.try_divide(F.sum(e * e), F.var_pop("actual") * F.count(F.lit(1)))).alias("r2"),
        ).select(F.lit(name).alias("model"), "mae", "rmse", "r2")

    return summary(model_test, "model").unionByName(summary(baseline, "baseline"))


def fullset_errors(scored: DataFrame) -> DataFrame:
    """MAE, RMSE and bias (mean of actual - predicted) over all scored rows."""
    e = F.col("actual") - F.col("predicted")
    return scored.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"))


def fold_positions(features: DataFrame) -> tuple[DataFrame, int]:
    """Rows with their zero-based position in datetime order, and the row count."""
    return time_positions(features)


def fold_bounds(n: int, folds: int = 5, test_size: int = 672) -> list[tuple[int, int, int]]:
    """(fold, test_start, test_end) positions of expanding time-series folds."""
    if n < folds * test_size + 1:
        raise ValueError(
            f"time-series folds need more than {folds * test_size} rows, got {n}"
        )
    return [(k, n - (folds - k) * test_size, n - (folds - k - 1) * test_size) for k in range(folds)]


def time_series_folds(features: DataFrame, folds: int = 5, test_size: int = 672) -> DataFrame:
    """One row per fold: train/test sizes and the boundary datetimes."""
    positioned, n = fold_positions(features)
    bounds = fold_bounds(n, folds, test_size)
    spark = features.sparkSession
    table = spark.createDataFrame(bounds, "fold int, test_start long, test_end long")
    at = positioned.select("_pos", "datetime")
    return (
        table.join(at.withColumnRenamed("_pos", "p1").withColumnRenamed("datetime", "train_last"),
                   F.col("p1") == F.col("test_start") - 1)
        .join(at.withColumnRenamed("_pos", "p2").withColumnRenamed("datetime", "test_first"),
              F.col("p2") == F.col("test_start"))
        .join(at.withColumnRenamed("_pos", "p3").withColumnRenamed("datetime", "test_last"),
              F.col("p3") == F.col("test_end") - 1)
        .select(
            "fold", F.col("test_start").alias("train_rows"),
            (F.col("test_end") - F.col("test_start")).alias("test_rows"),
            "train_last", "test_first", "test_last",
        )
        .orderBy("fold")
    )


def cross_validated_mae(features: DataFrame, settings: TreeSettings = TreeSettings(),
                        folds: int = 5, test_size: int = 672, parallel: int = 5) -> DataFrame:
    """Refit a fresh model per expanding fold (all trees) and report each fold's test MAE.

    Fold fits are independent Spark jobs, submitted concurrently.
    """
    positioned, n = fold_positions(features)
    positioned = positioned.cache()
    bounds = fold_bounds(n, folds, test_size)

    def run(bound):
        k, start, end = bound
        model = fit(positioned.where(F.col("_pos") < start), settings)
        scored = predict(model, positioned.where((F.col("_pos") >= start) & (F.col("_pos") < end)))
        mae = scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
        return (k, start, end - start, float(mae))

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, folds))) as pool:
        rows = list(pool.map(run, bounds))
    positioned.unpersist()
    return features.sparkSession.createDataFrame(
        sorted(rows), "fold int, train_rows long, test_rows long, mae double"
    )


def feature_importance(model: PipelineModel) -> DataFrame:
    """Relative importance of each model input in the fitted trees (sums to 1)."""
    gbt: GBTRegressionModel = model.stages[-1]
    weights = gbt.featureImportances.toArray().tolist()
    spark = model.stages[0].surrogateDF.sparkSession
    rows = [(i, name, float(weights[i])) for i, name in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")
