"""Forecast jobs over a folder of landed tables (functions of ``(spark, tables_dir)``).

Station side: profile -> long form -> weekday-hour shares -> allocation of an
hourly system forecast. Model side: seeded hold-out split of the hourly
feature table, boosted trees, evaluation against a mean baseline,
expanding time-series folds, diagnostics and saved artifacts.

Every job builds its features and fits its model from the tables as they are
when it is called. Fitting is the expensive step, so the jobs that score with a
model take an existing one as ``fit``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import allocation as al
from demandcast.operators import diagnostics as dg
from demandcast.operators import features as fe
from demandcast.operators import model as md
from demandcast.operators import stations as st
from demandcast.plans import ingest
from demandcast.plans.features import feature_inputs
from demandcast.session import ensure_checkpoint_dir, run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet

log = logging.getLogger(__name__)

SCORING_CUTOFF = "2025-01-01 00:00:00"


# --- station shares and allocation -----------------------------------------

def shares_from(station_hourly: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Station shares of the whitelisted ids among some station hours."""
    return shares_of(st.active_station_hours(station_hourly, whitelist))


def shares_of(hours: DataFrame) -> DataFrame:
    """Station shares straight from the long profile (no 168-column round trip)."""
    canonical = st.canonical_stations(st.station_variant_totals(hours))
    return st.station_shares(st.long_profile(canonical, st.weekday_hour_pivot(hours)))


def unpivot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station profile in long form: 168 rows per station, zeros included."""
    return st.unpivot_profile(ingest.station_profile(spark, tables_dir))


def _shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares_of(ingest.active_station_slots(spark, tables_dir))


def station_shares(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each station's share of its weekday-hour slot; writes the shares table."""
    out_dir = out_dir or run_dir(spark, "shares")
    overwrite_parquet(_shares(spark, tables_dir), f"{out_dir}/shares")
    return read_parquet(spark, f"{out_dir}/shares")


def _slot_forecast(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The slot-mean forecast of every hour, and the station shares."""
    ensure_checkpoint_dir(spark)
    # The forecast uses the series twice; without the checkpoint it would read all trips each time.
    series = fe.hourly_series(ingest.hourly_totals(spark, tables_dir)).checkpoint()
    return al.slot_mean_forecast(series), _shares(spark, tables_dir).checkpoint()


def allocate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stand-in forecast (slot mean of the hourly series) split across every station."""
    return al.allocate(*_slot_forecast(spark, tables_dir))


def predicted_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's part of its hour's allocated forecast."""
    return al.predicted_share(*_slot_forecast(spark, tables_dir))


def sample_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two station names for diagnostic plots, in seeded hash order."""
    return al.sample_stations(_shares(spark, tables_dir))


# --- model ------------------------------------------------------------------

@dataclass
class Prepared:
    """Feature table with its hold-out split, before any model is fitted."""

    features: DataFrame      # feature table with a split column, checkpointed
    state: fe.FeatureState


@dataclass
class Fitted(Prepared):
    """Everything one fit produces, for the jobs that score with it."""

    model: PipelineModel
    scored: DataFrame        # datetime, split, actual, predicted for every feature row


def prepared(spark: SparkSession, tables_dir: str) -> Prepared:
    """Feature table, fitted feature state and seeded split."""
    inputs = feature_inputs(spark, tables_dir)
    state = fe.fit_feature_state(inputs.series, inputs.weather, inputs.calendar)
    features = fe.feature_table(inputs.series, inputs.weather, inputs.calendar, state).checkpoint()
    return Prepared(md.hash_split(features).checkpoint(), state)


def fitted(spark: SparkSession, tables_dir: str, settings: md.TreeSettings = md.TreeSettings()) -> Fitted:
    """Features, hold-out split and the model trained on the training rows."""
    p = prepared(spark, tables_dir)
    model = md.fit(p.features.where(F.col("split") == "train"), settings)
    p.state.imputation = md.imputation_values(model)
    return Fitted(p.features, p.state, model, md.predict(model, p.features).checkpoint())


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the feature rows (datetime, split)."""
    return prepared(spark, tables_dir).features.select("datetime", "split")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-ordered 80/20 split: the latest fifth of feature rows is test."""
    inputs = feature_inputs(spark, tables_dir)
    state = fe.fit_feature_state(inputs.series, inputs.weather, inputs.calendar)
    features = fe.feature_table(inputs.series, inputs.weather, inputs.calendar, state)
    return md.chronological_split(features).select("datetime", "split")


def _baseline(f: Fitted) -> DataFrame:
    return md.mean_baseline(f.features)


def _metrics(f: Fitted) -> DataFrame:
    return md.regression_metrics(f.scored.where(F.col("split") == "test"), _baseline(f))


def train_demand_model(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """One row: split sizes, tree count and test MAE of model and mean baseline."""
    f = fit or fitted(spark, tables_dir)
    sizes = f.features.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    m = _metrics(f)
    maes = m.groupBy().pivot("model", ["model", "baseline"]).agg(F.first("mae"))
    trees = len(f.model.stages[-1].trees)
    return sizes.crossJoin(maes).select(
        "n_train", "n_test", F.lit(trees).alias("trees"),
        F.col("model").alias("test_mae"), F.col("baseline").alias("baseline_mae"),
    )


def validation_curve(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Test RMSE per tree count 1..100, with the best count marked."""
    f = fit or fitted(spark, tables_dir)
    return md.validation_curve(f.model, f.features.where(F.col("split") == "test"))


def predict_demand(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Every feature row scored: datetime, split, actual, predicted."""
    return (fit or fitted(spark, tables_dir)).scored


def mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with the training mean as the prediction."""
    return md.mean_baseline(prepared(spark, tables_dir).features)


def regression_metrics(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """MAE, RMSE and R-squared on test rows for model and baseline."""
    return _metrics(fit or fitted(spark, tables_dir))


def _plain_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared(spark, tables_dir).features.drop("split")


def time_series_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding time-ordered folds of 672 test rows."""
    return md.time_series_folds(_plain_features(spark, tables_dir))


def cross_validated_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: a fresh model (all trees) fitted on earlier rows and its test MAE."""
    return md.cross_validated_mae(_plain_features(spark, tables_dir))


def fullset_errors(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """MAE, RMSE and bias over training and test rows together."""
    return md.fullset_errors((fit or fitted(spark, tables_dir)).scored)


def _metric_row(f: Fitted) -> DataFrame:
    m = _metrics(f)
    wide = m.groupBy().pivot("model", ["model", "baseline"]).agg(
        F.first("mae").alias("mae"), F.first("rmse").alias("rmse"), F.first("r2").alias("r2")
    )
    cv = md.cross_validated_mae(f.features.drop("split")).agg(
        F.avg("mae").alias("cv_mae_mean"), F.stddev_pop("mae").alias("cv_mae_std")
    )
    full = md.fullset_errors(f.scored).select(
        F.col("mae").alias("fullset_mae"), F.col("rmse").alias("fullset_rmse"), F.col("bias").alias("fullset_bias")
    )
    return wide.crossJoin(cv).crossJoin(full).select(
        F.col("model_mae").alias("test_mae"), F.col("model_rmse").alias("test_rmse"), F.col("model_r2").alias("test_r2"),
        F.col("baseline_mae"), F.col("baseline_rmse"), F.col("baseline_r2"),
        "cv_mae_mean", "cv_mae_std", "fullset_mae", "fullset_rmse", "fullset_bias",
    )


def model_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fit: Fitted | None = None) -> DataFrame:
    """The eleven published model numbers in one row; writes the metrics table."""
    out_dir = out_dir or run_dir(spark, "metrics")
    overwrite_parquet(_metric_row(fit or fitted(spark, tables_dir)), f"{out_dir}/metrics", single_file=True)
    return read_parquet(spark, f"{out_dir}/metrics")


def save_model(spark: SparkSession, model: PipelineModel, state: fe.FeatureState, out_dir: str, shares: DataFrame | None = None) -> None:
    """Save a model, the feature state it was fitted with and (optionally) the shares beside it."""
    model.write().overwrite().save(f"{out_dir}/model")
    spark.range(0, 1, 1, 1).select(F.lit(state.to_json()).alias("state")).write.mode("overwrite").text(f"{out_dir}/feature_state")
    if shares is not None:
        overwrite_parquet(shares, f"{out_dir}/shares")


def save_artifacts(f: Fitted, out_dir: str, shares: DataFrame | None = None) -> None:
    """Save everything that later scoring needs of a fit."""
    save_model(f.features.sparkSession, f.model, f.state, out_dir, shares)


def load_artifacts(spark: SparkSession, out_dir: str) -> tuple[PipelineModel, fe.FeatureState]:
    """Load a model and its feature state saved by :func:`save_model`."""
    state = fe.FeatureState.from_json(spark.read.text(f"{out_dir}/feature_state").first()["value"])
    return PipelineModel.read().session(spark).load(f"{out_dir}/model"), state


def model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fit: Fitted | None = None) -> DataFrame:
    """Save the model with its state, load it back and score every feature row with both."""
    out_dir = out_dir or run_dir(spark, "model")
    f = fit or fitted(spark, tables_dir)
    save_artifacts(f, out_dir)
    model, state = load_artifacts(spark.newSession(), out_dir)
    if state.to_json() != f.state.to_json():
        raise ValueError("the feature state changed when it was saved and loaded")
    rows = f.features.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    before = md.predict(f.model, rows, keep=("row_id",)).select("row_id", "datetime", "predicted")
    after = md.predict(model, rows, keep=("row_id",)).select("row_id", F.col("predicted").alias("reloaded"))
    return before.join(after, "row_id").select("datetime", "predicted", "reloaded")


def _test_forecasts(f: Fitted) -> DataFrame:
    return f.scored.where(F.col("split") == "test").select("datetime", "predicted")


def _station_forecasts(f: Fitted, spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    shares = _shares(spark, tables_dir).checkpoint()
    forecasts = al.allocate(_test_forecasts(f), shares, value="predicted").select(
        "start_station_id", "station_name", "datetime", "station_pred"
    )
    return forecasts, shares


def train_and_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None, fit: Fitted | None = None) -> DataFrame:
    """Whole model job: train, evaluate, save artifacts and return station forecasts of the test hours."""
    out_dir = out_dir or run_dir(spark, "forecast")
    f = fit or fitted(spark, tables_dir)
    overwrite_parquet(_metric_row(f), f"{out_dir}/metrics", single_file=True)
    forecasts, shares = _station_forecasts(f, spark, tables_dir)
    save_artifacts(f, out_dir, shares)
    return forecasts


def station_forecast_errors(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Station forecasts of the test hours scored against each station's actual trips."""
    f = fit or fitted(spark, tables_dir)
    forecasts, _ = _station_forecasts(f, spark, tables_dir)
    return al.station_forecast_errors(forecasts, ingest.station_hourly_counts(spark, tables_dir))


def station_error_by_size(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Station forecast error by station volume, to see where splitting the system forecast errs most."""
    return al.station_error_by_size(station_forecast_errors(spark, tables_dir, fit), ingest.weekday_hour_pivot(spark, tables_dir))


def weekly_predicted_share(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """For the sampled stations: mean share of each hour's station forecast, by weekday."""
    f = fit or fitted(spark, tables_dir)
    shares = _shares(spark, tables_dir).checkpoint()
    return al.weekly_predicted_share(_test_forecasts(f), shares, al.sample_stations(shares), value="predicted")


def actual_vs_predicted(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Held-out hours with actual and predicted demand in time order."""
    return dg.actual_vs_predicted((fit or fitted(spark, tables_dir)).scored)


def residual_histogram(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Test residuals in fifty equal-width bins."""
    scored = (fit or fitted(spark, tables_dir)).scored
    return dg.residual_histogram(spark, scored.where(F.col("split") == "test"))


def residual_heatmap(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Mean test residual by weekday and hour."""
    return dg.residual_heatmap((fit or fitted(spark, tables_dir)).scored)


def model_vs_baseline(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """MAE and RMSE of the model beside the mean baseline."""
    return dg.model_vs_baseline(_metrics(fit or fitted(spark, tables_dir)))


def score_new_hours(
    spark: SparkSession, tables_dir: str, cutoff: str = SCORING_CUTOFF, out_dir: str | None = None,
    settings: md.TreeSettings = md.TreeSettings(),
) -> DataFrame:
    """Out-of-time forecast: state and model fitted before ``cutoff``, saved, loaded, applied after it."""
    out_dir = out_dir or run_dir(spark, "scoring")
    inputs = feature_inputs(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    before = inputs.series.where(F.col("datetime") < cut)
    after = inputs.series.where(F.col("datetime") >= cut)
    state = fe.fit_feature_state(before, inputs.weather, inputs.calendar)
    train = fe.feature_table(before, inputs.weather, inputs.calendar, state)
    model = md.fit(train, settings)
    state.imputation = md.imputation_values(model)
    save_model(spark, model, state, out_dir)

    loaded, saved_state = load_artifacts(spark.newSession(), out_dir)
    scoring = fe.feature_table(after, inputs.weather, inputs.calendar, saved_state)
    scored = loaded.transform(md.model_input(scoring))
    return scored.select(
        "datetime", "day_index", "trend", F.col("label").alias("actual"), "predicted"
    )


def feature_importance(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Relative importance of each of the 20 inputs in the trained trees."""
    return md.feature_importance((fit or fitted(spark, tables_dir)).model)


def forecast_calibration(spark: SparkSession, tables_dir: str, fit: Fitted | None = None) -> DataFrame:
    """Mean actual versus mean predicted demand per prediction decile of the test hours."""
    return dg.forecast_calibration((fit or fitted(spark, tables_dir)).scored)
