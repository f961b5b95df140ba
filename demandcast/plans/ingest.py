"""Trip ingest jobs over a folder of landed tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
``ingest_trip_history`` is the whole job: one scan of the raw trips, one
per-file station-hour aggregate written as a stage table, and from it the
audit, the whitelist, the hourly totals and the 173-column station profile.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import stations as st
from demandcast.operators import trips as tr
from demandcast.operators.features import hourly_series
from demandcast.operators.ordering import ordered_positions
from demandcast.session import run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet
from demandcast.sources.tables import ride_files
from demandcast.sources.trips import header_ok, landed_trips, scan_trip_csv

log = logging.getLogger(__name__)

ACTIVE_FILE_PREFIX = "2025"


def harmonize_trip_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows of every layout as five logical string columns plus source_file."""
    return landed_trips(spark, tables_dir).trips


def parse_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips: parsed local start time with date, hour, weekday and year."""
    return tr.parse_trip_times(harmonize_trip_schemas(spark, tables_dir))


def station_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per local hour and station variant over all files and years."""
    return tr.station_hourly_counts(parse_trip_times(spark, tables_dir))


def system_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide trips per local date and hour, ordered by date and hour."""
    return hourly_totals(spark, tables_dir).orderBy("date", "hour")


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide trips per local date and hour, in any order."""
    return tr.hourly_totals(harmonize_trip_schemas(spark, tables_dir))


def active_stations(spark: SparkSession, tables_dir: str, file_prefix: str = ACTIVE_FILE_PREFIX) -> DataFrame:
    """Whitelisted station ids: seen with coordinates in files of the active prefix."""
    return tr.active_stations(harmonize_trip_schemas(spark, tables_dir), file_prefix)


def active_station_hours(spark: SparkSession, tables_dir: str, file_prefix: str = ACTIVE_FILE_PREFIX) -> DataFrame:
    """Station-hour counts of all years for whitelisted ids."""
    trips = harmonize_trip_schemas(spark, tables_dir)
    counts = tr.station_hourly_counts(tr.parse_trip_times(trips))
    return st.active_station_hours(counts, tr.active_stations(trips, file_prefix))


def active_station_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of whitelisted station variants by weekday and hour, written once for the several sums made of them."""
    trips = harmonize_trip_schemas(spark, tables_dir)
    slots = st.active_station_hours(tr.station_slot_counts(trips), tr.active_stations(trips))
    return read_parquet(spark, overwrite_parquet(slots, f"{run_dir(spark, 'station_slots')}/slots"))


def station_variant_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total trips per whitelisted station variant."""
    return st.station_variant_totals(active_station_hours(spark, tables_dir))


def canonical_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest variant per whitelisted id."""
    return st.canonical_stations(station_variant_totals(spark, tables_dir))


def weekday_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per whitelisted id in each of the 168 weekday-hour slots (long form)."""
    return st.weekday_hour_pivot(active_station_hours(spark, tables_dir))


def profile_of(hours: DataFrame) -> DataFrame:
    """The 173-column profile of whitelisted station hours (or their sums by weekday and hour)."""
    return st.station_profile(st.canonical_stations(st.station_variant_totals(hours)), st.weekday_hour_wide(hours))


def station_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published 173-column station profile ordered by id text; writes the table and reads it back."""
    out_dir = out_dir or run_dir(spark, "profile")
    overwrite_parquet(profile_of(active_station_slots(spark, tables_dir)), f"{out_dir}/station_profile")
    return read_parquet(spark, f"{out_dir}/station_profile").orderBy("start_station_id")


def station_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids recorded under more than one name or coordinate spelling."""
    return st.station_variant_report(station_hourly_counts(spark, tables_dir))


def shared_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile names carried by more than one station id."""
    return st.shared_station_names(station_profile(spark, tables_dir))


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: clean trips and those that started before the file's month."""
    return tr.late_trip_rows(parse_trip_times(spark, tables_dir))


def approx_daily_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct start stations per date."""
    return tr.approx_daily_active_stations(parse_trip_times(spark, tables_dir))


def listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file listing with the header check applied."""
    return ride_files(spark, tables_dir).select("path", "landed_at", header_ok(F.col("header")).alias("header_ok"))


def run_report(audit: DataFrame, whitelist: DataFrame, station_hourly: DataFrame) -> DataFrame:
    """One row: files found and processed, whitelist size, station-hour rows before and after it."""
    return (
        audit.agg(F.count(F.lit(1)).alias("files"), F.count_if("processed").alias("processed"))
        .crossJoin(whitelist.agg(F.count(F.lit(1)).alias("whitelisted_ids")))
        .crossJoin(station_hourly.agg(F.count(F.lit(1)).alias("station_hour_rows")))
        .crossJoin(st.active_station_hours(station_hourly, whitelist).agg(F.count(F.lit(1)).alias("whitelisted_station_hour_rows")))
    )


def audited_stage(
    spark: SparkSession, trips: DataFrame, listing: DataFrame, out_dir: str, file_prefix: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reads the trips once and writes their per-file counts, the audit, the station hours and the run report.

    ``listing`` has path and header_ok. Returns the audit, the whitelist and the station hours, as written.
    """

    def written(df: DataFrame, name: str, **kw) -> DataFrame:
        return read_parquet(spark, overwrite_parquet(df, f"{out_dir}/{name}", **kw))

    stage = written(tr.file_station_hours(trips), "_stage/file_station_hours")
    file_counts = stage.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("date").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("parsed_rows"),
    )
    audit = written(tr.ingest_audit(listing, file_counts), "ingest_audit", single_file=True)
    station_hourly = written(tr.station_hourly_from_file_counts(stage), "_stage/station_hours")
    whitelist = written(tr.active_stations(stage, file_prefix), "_stage/whitelist")
    report = written(run_report(audit, whitelist, station_hourly), "ingest_summary", single_file=True)
    log.info("ingest: %s", report.first().asDict())
    return audit, whitelist, station_hourly


def ingest_audit(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, file_prefix: str = ACTIVE_FILE_PREFIX
) -> DataFrame:
    """Per listed file: usable header, rows, parsable rows and whether it was processed.

    Also writes ``ingest_summary`` under ``out_dir``: files found and processed, whitelist
    size, and station-hour rows before and after the whitelist.
    """
    trips, listing = harmonize_trip_schemas(spark, tables_dir), listed_files(spark, tables_dir)
    return audited_stage(spark, trips, listing, out_dir or run_dir(spark, "audit"), file_prefix)[0]


def ingest_trip_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, file_prefix: str = ACTIVE_FILE_PREFIX
) -> DataFrame:
    """Whole ingest: trips to the hourly totals table and the station profile table.

    Writes ``hourly_totals``, ``station_profile``, ``ingest_audit`` and a
    one-row ``ingest_summary`` under ``out_dir`` (overwriting), and returns the
    hourly totals as written. Layouts without a logical column are skipped.
    """
    out_dir = out_dir or run_dir(spark, "ingest")
    publish(spark, harmonize_trip_schemas(spark, tables_dir), listed_files(spark, tables_dir), out_dir, file_prefix)
    return read_parquet(spark, f"{out_dir}/hourly_totals")


def ingest_csv_folder(spark: SparkSession, root: str, out_dir: str | None = None, file_prefix: str = ACTIVE_FILE_PREFIX) -> DataFrame:
    """Whole ingest of every ``.csv`` file under ``root``, each read by its own header.

    Writes the same tables as :func:`ingest_trip_history` and returns the station
    hours behind them. Files with an unusable header are reported in the audit.
    """
    scan, files = scan_trip_csv(spark, root)
    listing = files.select("path", header_ok(F.col("header")).alias("header_ok"))
    return publish(spark, scan.trips, listing, out_dir or run_dir(spark, "ingest"), file_prefix)


def publish(spark: SparkSession, trips: DataFrame, listing: DataFrame, out_dir: str, file_prefix: str) -> DataFrame:
    """Write all tables of an ingest (overwriting) and return its station hours."""
    _, whitelist, station_hourly = audited_stage(spark, trips, listing, out_dir, file_prefix)
    overwrite_parquet(tr.system_hourly_totals(station_hourly).orderBy("date", "hour"), f"{out_dir}/hourly_totals")
    overwrite_parquet(profile_of(st.active_station_hours(station_hourly, whitelist)), f"{out_dir}/station_profile")
    return station_hourly


def parquet_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the hourly totals as a Parquet table (overwriting) and read the table back."""
    out_dir = out_dir or run_dir(spark, "tables")
    overwrite_parquet(hourly_totals(spark, tables_dir), f"{out_dir}/hourly_totals")
    return read_parquet(spark, f"{out_dir}/hourly_totals")


def station_hour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of system hours with a trip at each whitelisted station, within its active span."""
    trips = harmonize_trip_schemas(spark, tables_dir)
    counts = tr.station_hourly_counts(tr.parse_trip_times(trips))
    hours = st.active_station_hours(counts, tr.active_stations(trips, ACTIVE_FILE_PREFIX))
    series = hourly_series(tr.system_hourly_totals(counts))
    positioned, _ = ordered_positions(series.select("datetime"), ["datetime"], F.to_date("datetime"))
    return st.station_hour_coverage(hours, positioned)
