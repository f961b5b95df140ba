"""Trip-level operators: clean trips, station-hour counts, hourly totals, audits.

All of them are single aggregations over the harmonized trip frame, so Spark
combines partial counts map-side before the shuffle: a station holding a third
of all trips still produces one partial row per task and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday_name, weekday_name_of
from demandcast.functions.timeparse import parse_wallclock
from demandcast.schemas import STATION_COLUMNS

STATION_HOUR_KEYS = ("date", "hour", *STATION_COLUMNS, "weekday", "year")


def base_name(path: F.Column) -> F.Column:
    """Text after the last slash of a path."""
    return F.element_at(F.split(path, "/"), -1)


def with_calendar_parts(rows: DataFrame, ts: str = "start_time") -> DataFrame:
    """Add date, hour, weekday (full English name) and year of a wall-clock timestamp."""
    return (
        rows.withColumn("date", F.col(ts).cast("date"))
        .withColumn("hour", F.hour(ts))
        .withColumn("weekday", weekday_name(F.col("date")))
        .withColumn("year", F.year("date"))
    )


def parse_trip_times(trips: DataFrame) -> DataFrame:
    """Clean trips: rows whose start time parses, with date, hour, weekday and year.

    Times are parsed row by row (ISO with space or T, or US month/day order)
    and kept as local wall-clock TIMESTAMP_NTZ. Repeated rows stay.
    """
    parsed = trips.select(
        "source_file", *STATION_COLUMNS, parse_wallclock(F.col("started_at")).alias("start_time")
    ).where(F.col("start_time").isNotNull())
    return with_calendar_parts(parsed)


def complete(trips: DataFrame) -> DataFrame:
    """Rows that name their start station and its place."""
    return trips.dropna(subset=list(STATION_COLUMNS))


def station_hourly_counts(clean: DataFrame) -> DataFrame:
    """Trips per local hour and station variant (exact station text); null keys dropped."""
    return complete(clean).groupBy(*STATION_HOUR_KEYS).agg(F.count(F.lit(1)).alias("hourly_count"))


def station_slot_counts(trips: DataFrame) -> DataFrame:
    """Trips per station variant, weekday and hour of day over all dates, in the columns of the station hours.

    Takes harmonized trips. Those without a valid time are left out after the sum, so each time is parsed once.
    """
    start = complete(trips).select(*STATION_COLUMNS, parse_wallclock(F.col("started_at")).alias("start_time"))
    slots = start.groupBy(*STATION_COLUMNS, F.weekday("start_time").alias("dow"), F.hour("start_time").alias("hour")).agg(
        F.count("start_time").alias("hourly_count")
    )
    return slots.where("hourly_count > 0").select(*STATION_COLUMNS, weekday_name_of(F.col("dow")).alias("weekday"), "hour", "hourly_count")


def hourly_totals(trips: DataFrame) -> DataFrame:
    """System-wide trips per local date and hour, straight from harmonized trips (batch or stream).

    Only date and hour are shuffled, one partial count per task and hour. Trips without a
    valid time are left out after the sum: a test of the date would be moved into the scan
    and parse each time once more.
    """
    start = complete(trips).select(parse_wallclock(F.col("started_at")).alias("start_time"))
    return (
        start.groupBy(F.col("start_time").cast("date").alias("date"), F.hour("start_time").alias("hour"))
        .agg(F.count("start_time").alias("total"))
        .where(F.col("total") > 0)
    )


def system_hourly_totals(station_hourly: DataFrame) -> DataFrame:
    """System-wide trips per local date and hour, over all stations."""
    return (
        station_hourly.groupBy("date", "hour")
        .agg(F.sum("hourly_count").cast("long").alias("total"))
    )


def file_station_hours(trips: DataFrame) -> DataFrame:
    """Per-file station-hour counts of harmonized trips, parse failures included.

    One pass over the raw trips yields everything the ingest job publishes:
    unparsed rows keep a null date, so file audits, the whitelist and the
    station-hour counts can all be derived from this much smaller table.
    """
    parsed = with_calendar_parts(
        trips.select("source_file", *STATION_COLUMNS, parse_wallclock(F.col("started_at")).alias("start_time"))
    )
    return parsed.groupBy("source_file", *STATION_HOUR_KEYS).agg(F.count(F.lit(1)).alias("n"))


def station_hourly_from_file_counts(fsh: DataFrame) -> DataFrame:
    """station_hourly_counts derived from file_station_hours."""
    keyed = fsh.where(
        F.col("date").isNotNull() & F.col("start_station_id").isNotNull()
        & F.col("start_station_name").isNotNull() & F.col("start_lat").isNotNull()
        & F.col("start_lng").isNotNull()
    )
    return keyed.groupBy(*STATION_HOUR_KEYS).agg(F.sum("n").cast("long").alias("hourly_count"))


def active_stations(trips: DataFrame, file_prefix: str = "2025") -> DataFrame:
    """Whitelist: distinct station ids with coordinates in files whose base name starts with a prefix.

    Works on harmonized trips or on file_station_hours (start times are not consulted).
    """
    # The contains() test is implied by the base-name test; it is the part the scan can evaluate.
    return (
        trips.where(
            F.col("source_file").contains(file_prefix)
            & base_name(F.col("source_file")).startswith(file_prefix)
            & F.col("start_station_id").isNotNull()
            & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
        )
        .select("start_station_id")
        .distinct()
    )


def file_row_counts(trips: DataFrame) -> DataFrame:
    """Rows and parsable rows per source file of harmonized trips."""
    ok = parse_wallclock(F.col("started_at")).isNotNull()
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("parsed_rows")
    )


def ingest_audit(files: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Status of every listed trip file.

    ``files`` has path and header_ok; ``file_counts`` has source_file, rows and
    parsed_rows. Unlisted source files are ignored; listed files without rows
    report 0.
    """
    joined = files.join(file_counts, files["path"] == file_counts["source_file"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    parsed = F.coalesce(F.col("parsed_rows"), F.lit(0)).cast("long")
    return joined.select(
        "path", "header_ok", rows.alias("rows"), parsed.alias("parsed_rows"),
        (F.col("header_ok") & (parsed > 0)).alias("processed"),
    )


def late_trip_rows(clean: DataFrame) -> DataFrame:
    """Per file: clean trips, those starting before the file's own month, earliest start."""
    file_month = F.substring(base_name(F.col("source_file")), 1, 6).try_cast("int")
    trip_month = F.year("date") * 100 + F.month("date")
    return clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(trip_month < file_month).alias("late_rows"),
        F.min("start_time").alias("earliest_start"),
    ).select("source_file", "rows", "late_rows", "earliest_start")


def approx_daily_active_stations(clean: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct start stations per date with an HLL sketch per date.

    The sketch holds at most 2^lg_config_k small registers (about 1.6% relative
    error at k = 12), is merged map-side, and keeps small sets as an exact
    list, so quiet days are counted exactly.
    """
    sketch = F.hll_sketch_agg("start_station_id", lg_config_k)
    return (
        clean.where(F.col("start_station_id").isNotNull())
        .groupBy("date")
        .agg(F.hll_sketch_estimate(sketch).cast("long").alias("stations"))
    )
