"""Declared schemas and fixed vocabularies shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# Logical trip columns and, for each, the header spellings used by the three
# export layouts, in the order they are tried (first one present wins).
TRIP_COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "started_at": ("started_at", "starttime", "Start Time"),
    "start_station_id": ("start_station_id", "start station id", "Start Station ID"),
    "start_station_name": ("start_station_name", "start station name", "Start Station Name"),
    "start_lat": ("start_lat", "start station latitude", "Start Station Latitude"),
    "start_lng": ("start_lng", "start station longitude", "Start Station Longitude"),
}
LOGICAL_TRIP_COLUMNS: tuple[str, ...] = tuple(TRIP_COLUMN_ALIASES)
STATION_COLUMNS: tuple[str, ...] = ("start_station_id", "start_station_name", "start_lat", "start_lng")

# Further columns of a whole trip, in the same way. A layout may lack some of them.
JOURNEY_COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "ride_id": ("ride_id",),
    **TRIP_COLUMN_ALIASES,
    "ended_at": ("ended_at", "stoptime", "Stop Time"),
    "end_station_id": ("end_station_id", "end station id", "End Station ID"),
    "end_station_name": ("end_station_name", "end station name", "End Station Name"),
    "end_lat": ("end_lat", "end station latitude", "End Station Latitude"),
    "end_lng": ("end_lng", "end station longitude", "End Station Longitude"),
    "rider": ("member_casual", "usertype", "User Type"),
    "bike_id": ("bikeid", "Bike ID"),
}

# Text values read as missing: the empty string, the MySQL-style \N and the
# default NA spellings of common CSV readers. Matched exactly and case-sensitively.
NULL_TOKENS: tuple[str, ...] = (
    "", "\\N", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Header fields of the three trip export layouts, as the files write them.
LEGACY_HEADER: tuple[str, ...] = (
    "tripduration", "starttime", "stoptime", "start station id", "start station name",
    "start station latitude", "start station longitude", "end station id", "end station name",
    "end station latitude", "end station longitude", "bikeid", "usertype", "birth year", "gender",
)
TITLED_HEADER: tuple[str, ...] = (
    "Trip Duration", "Start Time", "Stop Time", "Start Station ID", "Start Station Name",
    "Start Station Latitude", "Start Station Longitude", "End Station ID", "End Station Name",
    "End Station Latitude", "End Station Longitude", "Bike ID", "User Type", "Birth Year", "Gender",
)
CURRENT_HEADER: tuple[str, ...] = (
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual",
)

# Landed trip tables: one table per header layout, columns named after the
# header fields (lower case, spaces as underscores) plus the source file path.
LANDED_TRIP_LAYOUTS: dict[str, tuple[str, ...]] = {
    "rides_legacy": LEGACY_HEADER,
    "rides_titled": TITLED_HEADER,
    "rides_current": CURRENT_HEADER,
}

WEEKDAY_NAMES: tuple[str, ...] = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEKDAY_SHORT: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_SHORT: tuple[str, ...] = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# The 168 weekday-hour slot labels of the station profile, Monday_00 .. Sunday_23.
PROFILE_SLOTS: tuple[str, ...] = tuple(f"{d}_{h:02d}" for d in WEEKDAY_NAMES for h in range(24))


def landed_column_name(header_field: str) -> str:
    """Column name a landed trip table uses for a header field."""
    return header_field.strip().lower().replace(" ", "_")


def string_schema(fields: list[str] | tuple[str, ...]) -> T.StructType:
    """All-string schema, the only safe way to read raw trip text."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


HARMONIZED_TRIPS = T.StructType(
    [T.StructField("source_file", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in LOGICAL_TRIP_COLUMNS]
)

STATION_HOURLY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_lat", T.StringType()),
    T.StructField("start_lng", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("hourly_count", T.LongType()),
])

WEATHER_HOURLY_BLOCK = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
    T.StructField("weathercode", T.ArrayType(T.IntegerType())),
])

# The 20 model inputs, in the order they enter the feature vector.
FEATURE_COLUMNS: tuple[str, ...] = (
    "hour", "dow", "month", "day_index", "is_weekend", "work_rush",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "is_holiday", "is_near_holiday", "holiday_code",
    "temperature_2m", "precipitation", "temperature_in_celsius", "precipitation_in_mm",
    "trend",
)
WEATHER_FEATURES: tuple[str, ...] = (
    "temperature_2m", "precipitation", "temperature_in_celsius", "precipitation_in_mm",
)

# Column order of the published hourly feature table.
FEATURE_TABLE_COLUMNS: tuple[str, ...] = (
    "datetime", "hour", "hourly_count", "dow", "month", "year", "day_index",
    "is_weekend", "work_rush", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
    "month_sin", "month_cos", "date", "is_holiday", "is_near_holiday", "holiday_code",
    "temperature_2m", "precipitation", "temperature_in_celsius", "precipitation_in_mm", "trend",
)
