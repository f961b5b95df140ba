"""Exploratory reports over the hourly feature table, as the tables behind the charts.

Fixed domains (weekday names, months, holiday classes) are small literal
spines left-joined to the aggregates, so absent classes appear as null (or 0
where the report asks for it) in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import month_short_of, weekday_short_of
from demandcast.functions.hexbin import hexbin_counts

PARTIAL_YEAR = 2025


def _day_type(is_weekend: F.Column) -> F.Column:
    return F.when(is_weekend == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def demand_by_weekday(features: DataFrame) -> DataFrame:
    """Total demand per weekday, Monday first."""
    return (
        features.groupBy("dow").agg(F.sum("hourly_count").cast("long").alias("trips"))
        .select("dow", weekday_short_of(F.col("dow")).alias("day"), "trips")
        .orderBy("dow")
    )


def demand_by_day_type(features: DataFrame) -> DataFrame:
    """Total demand on weekdays and on weekends."""
    return features.groupBy("is_weekend").agg(F.sum("hourly_count").cast("long").alias("trips")).select(
        _day_type(F.col("is_weekend")).alias("day_type"), "trips"
    )


def demand_by_hour(features: DataFrame) -> DataFrame:
    """Total demand per hour of day."""
    return features.groupBy("hour").agg(F.sum("hourly_count").cast("long").alias("trips")).orderBy("hour")


def _hour_by(features: DataFrame, key: str, values: list[int], label) -> DataFrame:
    """Long form of an hour x key table: every present hour and key, null for an empty cell."""
    wide = features.groupBy("hour").pivot(key, values).agg(F.sum("hourly_count"))
    long = wide.unpivot(["hour"], [str(v) for v in values], key, "trips").withColumn(key, F.col(key).cast("int"))
    present = features.select(key).distinct()
    return long.join(F.broadcast(present), key, "left_semi").select(
        "hour", label(F.col(key)), F.col("trips").cast("long").alias("trips")
    )


def demand_hour_by_weekday(features: DataFrame) -> DataFrame:
    """Hour-of-day by weekday table of total demand (long form)."""
    return _hour_by(features, "dow", list(range(7)), lambda c: weekday_short_of(c).alias("day"))


def demand_hour_by_day_type(features: DataFrame) -> DataFrame:
    """Hour-of-day by day-type table of total demand (long form)."""
    return _hour_by(features, "is_weekend", [0, 1], lambda c: _day_type(c).alias("day_type"))


def precipitation_hexbin(features: DataFrame, nx: int = 40) -> DataFrame:
    """Hexagonal-bin counts of hours by precipitation against hourly demand."""
    return hexbin_counts(features, "precipitation_in_mm", "hourly_count", nx)


def temperature_hexbin(features: DataFrame, nx: int = 40) -> DataFrame:
    """Hexagonal-bin counts of hours by temperature against hourly demand."""
    return hexbin_counts(features, "temperature_in_celsius", "hourly_count", nx)


def holiday_type(is_holiday: F.Column, is_near_holiday: F.Column) -> F.Column:
    """'Holiday', else 'Near Holiday', else 'Non-Holiday'."""
    return (
        F.when(is_holiday == 1, F.lit("Holiday"))
        .when(is_near_holiday == 1, F.lit("Near Holiday"))
        .otherwise(F.lit("Non-Holiday"))
    )


def demand_by_holiday_type(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Mean hourly demand per holiday class, in fixed order; an absent class is null."""
    spine = spark.createDataFrame(
        [(1, "Holiday"), (2, "Near Holiday"), (3, "Non-Holiday")], "ord int, holiday_type string"
    )
    means = features.groupBy(holiday_type(F.col("is_holiday"), F.col("is_near_holiday")).alias("holiday_type")).agg(
        F.avg("hourly_count").alias("mean_trips")
    )
    return spine.join(F.broadcast(means), "holiday_type", "left").select("ord", "holiday_type", "mean_trips").orderBy("ord")


def daily_actual_vs_trend(features: DataFrame) -> DataFrame:
    """Per date, the summed demand beside the fitted trend."""
    return (
        features.groupBy("date")
        .agg(F.sum("hourly_count").cast("long").alias("actual"), F.min("trend").alias("trend"))
        .orderBy("date")
    )


def exclude_year(features: DataFrame, year: int = PARTIAL_YEAR) -> DataFrame:
    """Drop the rows of one (partial) year."""
    return features.where(F.col("year") != year)


def demand_by_month(spark: SparkSession, features: DataFrame, partial_year: int = PARTIAL_YEAR) -> DataFrame:
    """Total demand per calendar month (partial year excluded); all twelve months, null when none."""
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    sums = exclude_year(features, partial_year).groupBy("month").agg(F.sum("hourly_count").cast("long").alias("trips"))
    return (
        spine.join(F.broadcast(sums), "month", "left")
        .select("month", month_short_of(F.col("month")).alias("month_name"), "trips")
        .orderBy("month")
    )


def demand_by_year(features: DataFrame, partial_year: int = PARTIAL_YEAR) -> DataFrame:
    """Total demand per year (partial year excluded)."""
    return (
        exclude_year(features, partial_year).groupBy("year")
        .agg(F.sum("hourly_count").cast("long").alias("trips")).orderBy("year")
    )


def demand_by_work_rush(spark: SparkSession, features: DataFrame, partial_year: int = PARTIAL_YEAR) -> DataFrame:
    """Mean system demand per hour inside and outside work-rush hours (0 when a class is empty)."""
    spine = spark.createDataFrame([(0,), (1,)], "work_rush int")
    means = exclude_year(features, partial_year).groupBy("work_rush").agg(F.avg("hourly_count").alias("mean_trips"))
    return (
        spine.join(F.broadcast(means), "work_rush", "left")
        .select("work_rush", F.coalesce(F.col("mean_trips"), F.lit(0.0)).alias("mean_trips"))
        .orderBy("work_rush")
    )


def approx_hourly_demand_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly demand per year (exact hour counts)."""
    q = F.percentile_approx("hourly_count", [0.5, 0.9, 0.99], accuracy)
    return (
        series.withColumn("year", F.year(F.to_date("datetime")))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("hours"), q.alias("q"))
        .select(
            "year", "hours",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def weather_demand_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of hourly demand with temperature and precipitation, per year.

    Hours without weather are left out of each correlation.
    """
    return (
        features.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.corr(F.col("hourly_count").cast("double"), "temperature_2m").alias("temperature_corr"),
            F.corr(F.col("hourly_count").cast("double"), "precipitation").alias("precipitation_corr"),
        )
        .orderBy("year")
    )
