"""Report jobs over a folder of landed tables (functions of ``(spark, tables_dir)``).

Each builds the hourly feature table and returns the table behind one chart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import reports as rp
from demandcast.plans.features import features_with_state, hourly_series
from demandcast.sources.storage import read_parquet


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_with_state(spark, tables_dir)[0]


def demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand per weekday, Monday first."""
    return rp.demand_by_weekday(_features(spark, tables_dir))


def demand_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand on weekdays versus weekends."""
    return rp.demand_by_day_type(_features(spark, tables_dir))


def demand_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand per hour of day."""
    return rp.demand_by_hour(_features(spark, tables_dir))


def demand_hour_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day by weekday table of total demand."""
    return rp.demand_hour_by_weekday(_features(spark, tables_dir))


def demand_hour_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day by day-type table of total demand."""
    return rp.demand_hour_by_day_type(_features(spark, tables_dir))


def precipitation_hexbin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hexagonal-bin counts of hours by precipitation against demand."""
    return rp.precipitation_hexbin(_features(spark, tables_dir))


def temperature_hexbin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hexagonal-bin counts of hours by temperature against demand."""
    return rp.temperature_hexbin(_features(spark, tables_dir))


def demand_by_holiday_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly demand on holidays, near-holidays and other days."""
    return rp.demand_by_holiday_type(spark, _features(spark, tables_dir))


def daily_actual_vs_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, actual daily demand beside the fitted trend."""
    return rp.daily_actual_vs_trend(_features(spark, tables_dir))


def demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand per calendar month, partial final year excluded."""
    return rp.demand_by_month(spark, _features(spark, tables_dir))


def demand_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand per year, partial final year excluded."""
    return rp.demand_by_year(_features(spark, tables_dir))


def demand_by_work_rush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly demand inside versus outside work-rush hours, partial final year excluded."""
    return rp.demand_by_work_rush(spark, _features(spark, tables_dir))


def approx_hourly_demand_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly demand per year."""
    return rp.approx_hourly_demand_quantiles(hourly_series(spark, tables_dir))


def weather_demand_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly demand with temperature and precipitation, per year."""
    return rp.weather_demand_correlation(_features(spark, tables_dir))


def exploration_report(spark: SparkSession, features_path: str) -> DataFrame:
    """All twelve summaries of one saved feature table, in long form.

    Returns report, row_key (the row's key values joined by ``|``), measure (a
    column's name) and value.
    """
    features = read_parquet(spark, features_path)
    hexagon = ["lattice", "i", "j"]
    summaries = {
        "demand_by_weekday": (rp.demand_by_weekday(features), ["dow"]),
        "demand_by_day_type": (rp.demand_by_day_type(features), ["day_type"]),
        "demand_by_hour": (rp.demand_by_hour(features), ["hour"]),
        "demand_hour_by_weekday": (rp.demand_hour_by_weekday(features), ["hour", "day"]),
        "demand_hour_by_day_type": (rp.demand_hour_by_day_type(features), ["hour", "day_type"]),
        "precipitation_hexbin": (rp.precipitation_hexbin(features), hexagon),
        "temperature_hexbin": (rp.temperature_hexbin(features), hexagon),
        "demand_by_holiday_type": (rp.demand_by_holiday_type(spark, features), ["holiday_type"]),
        "daily_actual_vs_trend": (rp.daily_actual_vs_trend(features), ["date"]),
        "demand_by_month": (rp.demand_by_month(spark, features), ["month"]),
        "demand_by_year": (rp.demand_by_year(features), ["year"]),
        "demand_by_work_rush": (rp.demand_by_work_rush(spark, features), ["work_rush"]),
    }
    return reduce(DataFrame.unionByName, (_long_form(name, rows, keys) for name, (rows, keys) in summaries.items()))


MEASURES = ("trips", "mean_trips", "hours", "actual", "trend")


def _long_form(report: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    measures = F.array(*(
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in MEASURES if c in rows.columns
    ))
    return rows.select(
        F.lit(report).alias("report"), F.concat_ws("|", *(F.col(k).cast("string") for k in keys)).alias("row_key"), F.inline(measures)
    )
