"""Hourly weather archive: monthly request windows and stored responses.

The archive is fetched one calendar month per request; each stored response
holds parallel arrays under ``hourly`` (one position per reported local hour).
These operators re-express the collection loop over landed responses: build
the windows, flatten every response with ``posexplode`` (no driver loop), and
report windows or hours that no response covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import hour_start
from demandcast.functions.timeparse import parse_weather_hour

# Default archive request: one location in local time over the trip history.
ARCHIVE_LATITUDE = 40.7128
ARCHIVE_LONGITUDE = -74.0060
ARCHIVE_TIMEZONE = "America/New_York"
ARCHIVE_START = "2013-06-01"
ARCHIVE_END = "2025-05-31"
ARCHIVE_VARIABLES = "temperature_2m,precipitation,weathercode"


def request_windows(
    spark: SparkSession,
    start: str = ARCHIVE_START,
    end: str = ARCHIVE_END,
    latitude: float = ARCHIVE_LATITUDE,
    longitude: float = ARCHIVE_LONGITUDE,
    timezone: str = ARCHIVE_TIMEZONE,
    variables: str = ARCHIVE_VARIABLES,
) -> DataFrame:
    """Calendar-month request windows covering ``start`` .. ``end``.

    The first window starts on the 1st of the start month; the last one ends
    on ``end``. Each window carries the location, zone and variables.
    """
    if dt.date.fromisoformat(start) > dt.date.fromisoformat(end):
        raise ValueError(f"archive range starts after it ends: {start} > {end}")
    spec = spark.createDataFrame(
        [(start, end, latitude, longitude, timezone, variables)],
        "start string, end string, latitude double, longitude double, timezone string, hourly string",
    )
    months = F.sequence(F.trunc(F.to_date("start"), "MM"), F.to_date("end"), F.expr("INTERVAL 1 MONTH"))
    return spec.select(
        F.explode(months).alias("window_start"), F.to_date("end").alias("range_end"),
        "latitude", "longitude", "timezone", "hourly",
    ).select(
        "window_start",
        F.least(F.last_day("window_start"), F.col("range_end")).alias("window_end"),
        "latitude", "longitude", "timezone", "hourly",
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """One row per reported hour of every response; a null ``hourly`` gives none.

    Values are taken at the same array position; a shorter array gives null.
    Nothing is deduplicated.
    """
    return payloads.select(
        "request_id", "hourly", F.posexplode("hourly.time").alias("pos", "time")
    ).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "time",
        F.get("hourly.temperature_2m", F.col("pos")).cast("double").alias("temperature_2m"),
        F.get("hourly.precipitation", F.col("pos")).cast("double").alias("precipitation"),
        F.get("hourly.weathercode", F.col("pos")).cast("int").alias("weathercode"),
    )


def raw_weather(flat: DataFrame) -> DataFrame:
    """The raw weather table: time text and the three measured variables."""
    return flat.select("time", "temperature_2m", "precipitation", "weathercode")


def normalize_weather(raw: DataFrame) -> DataFrame:
    """Weather keyed by parsed local hour; the weather code is dropped.

    Accepts the alternative column name ``temperature__`` for temperature.
    """
    if "temperature_2m" not in raw.columns and "temperature__" in raw.columns:
        raw = raw.withColumnRenamed("temperature__", "temperature_2m")
    key = "time" if "time" in raw.columns else "datetime"
    return raw.select(
        parse_weather_hour(F.col(key)).alias("datetime"),
        F.col("temperature_2m").cast("double").alias("temperature_2m"),
        F.col("precipitation").cast("double").alias("precipitation"),
    )


def weather_gaps(windows: DataFrame, payloads: DataFrame, normalized: DataFrame) -> DataFrame:
    """Expected local hours of the windows that no stored response covers, with the reason.

    ``no_payload``: no response for the window; ``failed_payload``: every
    response for it has a null ``hourly``; ``missing_hour``: the responses
    exist but skip the hour (for example the spring-forward hour).
    """
    status = payloads.groupBy(F.to_date("start_date").alias("window_start")).agg(
        F.count_if(F.col("hourly").isNotNull()).alias("usable")
    )
    expected = windows.select(
        "window_start",
        F.explode(F.sequence("window_start", "window_end", F.expr("INTERVAL 1 DAY"))).alias("d"),
    ).select("window_start", "d", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    expected = expected.select("window_start", hour_start(F.col("d"), F.col("h")).alias("datetime"))
    covered = normalized.select("datetime").distinct()
    missing = expected.join(covered, "datetime", "left_anti")
    return missing.join(status, "window_start", "left").select(
        "datetime",
        F.when(F.col("usable").isNull(), F.lit("no_payload"))
        .when(F.col("usable") == 0, F.lit("failed_payload"))
        .otherwise(F.lit("missing_hour"))
        .alias("reason"),
    )


def duplicate_weather_hours(normalized: DataFrame) -> DataFrame:
    """Local hours reported more than once, and whether their copies agree (nulls equal)."""
    return (
        normalized.groupBy("datetime")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set(F.struct("temperature_2m", "precipitation"))).alias("versions"),
        )
        .where(F.col("copies") >= 2)
        .select("datetime", "copies", (F.col("versions") == 1).alias("same_values"))
    )


def window_status(windows: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each request window with its number of stored responses and of usable ones."""
    stored = payloads.groupBy(F.to_date("start_date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("hourly").isNotNull()).alias("usable")
    )
    return windows.join(stored, "window_start", "left").select(
        *windows.columns,
        F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
        F.coalesce(F.col("usable"), F.lit(0)).cast("long").alias("usable"),
    )
