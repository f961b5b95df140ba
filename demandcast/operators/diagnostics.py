"""Model diagnostics over scored test rows, as the tables behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday_name_of


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """Held-out hours with actual and predicted demand, in time order."""
    return scored.where(F.col("split") == "test").select("datetime", "actual", "predicted").orderBy("datetime")


def residual_histogram(spark: SparkSession, scored: DataFrame, bins: int = 50) -> DataFrame:
    """Residuals (actual - predicted) in equal-width bins from min to max; the last bin is closed.

    All 50 bins are returned, empty ones with 0. When every residual is equal,
    the range is that value +/- 0.5.
    """
    r = scored.select((F.col("actual") - F.col("predicted")).alias("r")).where(F.col("r").isNotNull())
    rng = r.agg(F.min("r").alias("lo0"), F.max("r").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).select("lo", ((F.col("hi") - F.col("lo")) / bins).alias("width"))
    # The range is one row: joining it replicates two numbers onto every residual.
    guess = F.least(F.greatest(F.floor((F.col("r") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(1)), F.lit(bins))
    with_guess = r.crossJoin(F.broadcast(rng)).select("r", "lo", "width", guess.alias("g"))
    # Division can land a value sitting exactly on an edge one bin off; settle it
    # against the edges themselves, lower = lo + (bin-1)*width, upper = lo + bin*width.
    lower = F.col("lo") + (F.col("g") - 1) * F.col("width")
    upper = F.col("lo") + F.col("g") * F.col("width")
    binned = with_guess.select(
        F.when((F.col("r") < lower) & (F.col("g") > 1), F.col("g") - 1)
        .when((F.col("r") >= upper) & (F.col("g") < bins), F.col("g") + 1)
        .otherwise(F.col("g")).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
        .orderBy("bin")
    )


def residual_heatmap(scored: DataFrame) -> DataFrame:
    """Mean residual and hour count by weekday (Monday first) and hour of day."""
    test = scored.where(F.col("split") == "test") if "split" in scored.columns else scored
    return (
        test.select(
            F.weekday(F.to_date("datetime")).alias("dow"), F.hour("datetime").alias("hour"),
            (F.col("actual") - F.col("predicted")).alias("r"),
        )
        .groupBy("dow", "hour")
        .agg(F.avg("r").alias("mean_residual"), F.count(F.lit(1)).alias("hours"))
        .select("dow", weekday_name_of(F.col("dow")).alias("day"), "hour", "mean_residual", "hours")
        .orderBy("dow", "hour")
    )


def model_vs_baseline(metrics: DataFrame) -> DataFrame:
    """MAE and RMSE of model and baseline side by side, with 1 - model / baseline."""
    m = metrics.where(F.col("model") == "model").select(F.col("mae").alias("m_mae"), F.col("rmse").alias("m_rmse"))
    b = metrics.where(F.col("model") == "baseline").select(F.col("mae").alias("b_mae"), F.col("rmse").alias("b_rmse"))
    both = m.crossJoin(b)
    return both.select(
        F.explode(F.array(
            F.struct(F.lit("MAE").alias("metric"), F.col("m_mae").alias("model"), F.col("b_mae").alias("baseline")),
            F.struct(F.lit("RMSE").alias("metric"), F.col("m_rmse").alias("model"), F.col("b_rmse").alias("baseline")),
        )).alias("x")
    ).select("x.metric", "x.model", "x.baseline", (1 - F.try_divide(F.col("x.model"), F.col("x.baseline"))).alias("improvement"))


def forecast_calibration(scored: DataFrame, buckets: int = 10, accuracy: int = 10000) -> DataFrame:
    """Test rows grouped by approximate quantile bucket of the prediction: mean actual vs mean predicted.

    Bucket edges are approximate quantiles of the predictions (one small
    aggregate), so no global sort is needed; a well calibrated model has
    mean_actual close to mean_predicted in every bucket.
    """
    test = scored.where(F.col("split") == "test") if "split" in scored.columns else scored
    qs = [i / buckets for i in range(1, buckets)]
    edges = test.agg(F.percentile_approx("predicted", qs, accuracy).alias("edges"))
    # The edges are one row of buckets - 1 numbers.
    bucketed = test.crossJoin(F.broadcast(edges)).select(
        "actual", "predicted",
        (F.size(F.filter("edges", lambda e: e <= F.col("predicted"))) + 1).cast("int").alias("bucket"),
    )
    return (
        bucketed.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.min("predicted").alias("min_predicted"),
            F.max("predicted").alias("max_predicted"),
            F.avg("predicted").alias("mean_predicted"),
            F.avg("actual").alias("mean_actual"),
        )
        .orderBy("bucket")
    )
