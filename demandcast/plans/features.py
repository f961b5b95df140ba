"""Feature jobs over a folder of landed tables (functions of ``(spark, tables_dir)``).

``build_feature_table`` is the whole job: hourly totals and weather to the
24-column hourly feature table, with its fitted state written beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import features as fe
from demandcast.plans import ingest
from demandcast.session import ensure_checkpoint_dir, run_dir
from demandcast.sources import weather as w
from demandcast.sources.storage import overwrite_parquet, read_parquet
from demandcast.sources.tables import weather_payloads


@dataclass
class FeatureInputs:
    """Hourly series, normalized weather and holiday calendar of one data folder."""

    series: DataFrame
    weather: DataFrame
    calendar: DataFrame


def feature_inputs(spark: SparkSession, tables_dir: str, totals: DataFrame | None = None) -> FeatureInputs:
    """Build the inputs once, from ``totals`` (date, hour, total) if given, else from the trips."""
    if totals is None:
        totals = ingest.hourly_totals(spark, tables_dir)
    return inputs_from(spark, totals, w.flatten_payloads(weather_payloads(spark, tables_dir)))


def inputs_from(spark: SparkSession, totals: DataFrame, raw_weather: DataFrame) -> FeatureInputs:
    """Inputs from hourly totals and raw weather rows.

    They are checkpointed so that fitting the state and the feature plan do not
    compute them again.
    """
    ensure_checkpoint_dir(spark)
    series = fe.hourly_series(totals).withColumn("date", F.to_date("datetime")).checkpoint()
    weather = w.normalize_weather(raw_weather).checkpoint()
    calendar = fe.holiday_calendar(fe.years_of(series)).checkpoint()
    return FeatureInputs(series.drop("date"), weather, calendar)


def features_with_state(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, fe.FeatureState]:
    return features_of(feature_inputs(spark, tables_dir))


def features_of(inputs: FeatureInputs) -> tuple[DataFrame, fe.FeatureState]:
    """The feature table of some inputs, and the state fitted on them."""
    state = fe.fit_feature_state(inputs.series, inputs.weather, inputs.calendar)
    return fe.feature_table(inputs.series, inputs.weather, inputs.calendar, state), state


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand series: local hour timestamp, hour and count."""
    return fe.hourly_series(ingest.hourly_totals(spark, tables_dir))


def stored_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly series with its date, checkpointed for plans that use it more than once."""
    ensure_checkpoint_dir(spark)
    return hourly_series(spark, tables_dir).withColumn("date", F.to_date("datetime")).checkpoint()


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dow, month, year and day_index per hour."""
    series = stored_series(spark, tables_dir).drop("date")
    return fe.time_features(series, fe.series_origin(series)).select("datetime", "dow", "month", "year", "day_index")


def cyclic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine encodings of hour, weekday and month per hour."""
    series = stored_series(spark, tables_dir).drop("date")
    timed = fe.time_features(series, fe.series_origin(series))
    return fe.cyclic_features(timed).select(
        "datetime", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos"
    )


def calendar_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend and work-rush flags per hour."""
    series = stored_series(spark, tables_dir).drop("date")
    timed = fe.time_features(series, fe.series_origin(series))
    return fe.calendar_flags(timed).select("datetime", "is_weekend", "work_rush")


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday dimension for every year present in the hourly totals."""
    return fe.holiday_calendar(fe.years_of(ingest.hourly_totals(spark, tables_dir)))


def holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday, near-holiday and holiday code per hour."""
    series = stored_series(spark, tables_dir)
    calendar = fe.holiday_calendar(fe.years_of(series)).checkpoint()
    codes = fe.fit_holiday_codes(series, calendar)
    return fe.holiday_flags(series, calendar, codes).select(
        "datetime", "date", "is_holiday", "is_near_holiday", "holiday_code"
    )


def join_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand hours with their weather (null when missing)."""
    weather = w.normalize_weather(w.flatten_payloads(weather_payloads(spark, tables_dir)))
    return fe.join_weather(hourly_series(spark, tables_dir), weather).select(
        "datetime", "hourly_count", "temperature_2m", "precipitation", "temperature_in_celsius", "precipitation_in_mm"
    )


def weather_as_of(spark: SparkSession, tables_dir: str, max_age: int = 3) -> DataFrame:
    """Demand hours with one weather reading each; short gaps take the latest earlier one."""
    weather = w.normalize_weather(w.flatten_payloads(weather_payloads(spark, tables_dir)))
    return fe.weather_as_of(hourly_series(spark, tables_dir), weather, max_age)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = feature_inputs(spark, tables_dir)
    timed = fe.time_features(inputs.series, fe.series_origin(inputs.series))
    return fe.daily_totals(fe.join_weather(timed, inputs.weather))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per date for the trend fit, ordered by day index."""
    return _daily(spark, tables_dir).orderBy("day_index")


def log_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential growth trend fitted on daily totals, with each date's trend value."""
    daily = _daily(spark, tables_dir).checkpoint()
    intercept, slope = fe.fit_trend(daily)
    return fe.apply_trend(daily, intercept, slope).select(
        "date", "day_index", "trend", F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept")
    )


def build_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job: writes ``features`` and ``feature_state.json`` under ``out_dir``."""
    return write_features(spark, feature_inputs(spark, tables_dir), out_dir or run_dir(spark, "features"))


def features_from_saved_totals(spark: SparkSession, totals_path: str, weather_path: str, out_dir: str | None = None) -> DataFrame:
    """The feature job started from the tables that the ingest and weather jobs have saved, without the trips.

    The totals table has date, hour and total (or hourly_count), the weather table
    time, temperature_2m (or temperature__) and precipitation.
    """
    inputs = inputs_from(spark, read_parquet(spark, totals_path), read_parquet(spark, weather_path))
    return write_features(spark, inputs, out_dir or run_dir(spark, "features"))


def write_features(spark: SparkSession, inputs: FeatureInputs, out_dir: str) -> DataFrame:
    """Write the feature table and its fitted state (overwriting), and read the table back."""
    features, state = features_of(inputs)
    overwrite_parquet(features, f"{out_dir}/features")
    spark.createDataFrame([(state.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/feature_state"
    )
    return read_parquet(spark, f"{out_dir}/features")


def feature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five feature rows in time order."""
    features, _ = features_with_state(spark, tables_dir)
    return features.orderBy("datetime").limit(5)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the 20 feature values per feature row."""
    features, _ = features_with_state(spark, tables_dir)
    return fe.feature_matrix(features)
