"""Station and bike jobs over a folder of landed tables (functions of ``(spark, tables_dir)``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import movements as mv
from demandcast.operators import places as pl
from demandcast.plans import ingest
from demandcast.session import run_dir
from demandcast.sources.journeys import as_journeys, landed_journeys, raw_layout
from demandcast.sources.storage import overwrite_parquet, read_parquet
from demandcast.sources.trips import landed_trips

OLD_LAYOUTS = ("rides_legacy", "rides_titled")
CURRENT_LAYOUT = "rides_current"


def station_id_crosswalk(spark: SparkSession, tables_dir: str, radius_m: float = 100.0) -> DataFrame:
    """The current id at the place of each station id used before the ids changed."""
    old = landed_trips(spark, tables_dir, OLD_LAYOUTS).trips
    return pl.station_crosswalk(old, landed_trips(spark, tables_dir, (CURRENT_LAYOUT,)).trips, radius_m)


def station_bike_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and the bikes that each station must hold at midnight, by date."""
    return mv.bike_balance(mv.station_events(landed_journeys(spark, tables_dir)))


def maintenance_windows(spark: SparkSession, tables_dir: str, hours: int = 4) -> DataFrame:
    """When in the week each active station is least used."""
    events = mv.station_events(landed_journeys(spark, tables_dir))
    return mv.quietest_window(events, ingest.active_stations(spark, tables_dir), hours)


def new_site_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where trips start or end away from any station, and how far the nearest active station is."""
    trips = as_journeys(raw_layout(spark, tables_dir, CURRENT_LAYOUT))
    end = lambda side, is_end: F.struct(
        F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng"), F.lit(is_end).alias("is_end")
    )
    away = trips.select(F.inline(F.array(end("start", False), end("end", True)))).where("station_id is null")
    active = ingest.active_stations(spark, tables_dir)
    placed = pl.station_positions(landed_trips(spark, tables_dir, (CURRENT_LAYOUT,)).trips).join(active, "start_station_id", "left_semi")
    stations = read_parquet(spark, overwrite_parquet(
        placed.select(F.col("start_station_id").alias("site_id"), "lat", "lng"), f"{run_dir(spark, 'new_site_demand')}/stations"
    ))
    return pl.site_demand(away, stations)


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that were moved between two trips. Only the older layouts name the bike."""
    trips = [raw_layout(spark, tables_dir, t).drop("source_file").distinct() for t in OLD_LAYOUTS]
    return mv.relocations(reduce(DataFrame.unionByName, map(as_journeys, trips)))


def busy_routes(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """The routes of each month that carry at least a thousandth of its trips."""
    return mv.busy_routes(landed_journeys(spark, tables_dir), share)


def build_trip_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per real trip of any layout.

    Rows with equal ride ids are one trip; in layouts without them, rows that are equal in
    every field. Rows without a usable start time, end time or ride id go to a table of
    their own with the reason. Writes ``trips`` and ``quarantined`` under ``out_dir``
    (overwriting) and returns the trips as written. The copies of all trips and the
    quarantined rows together are all rows read.
    """
    out_dir = out_dir or run_dir(spark, "trip_table")
    trips, rejected = [], []
    for table in (*OLD_LAYOUTS, CURRENT_LAYOUT):
        has_ids = table == CURRENT_LAYOUT
        raw = raw_layout(spark, tables_dir, table)
        refused = mv.typed_journeys(as_journeys(raw, ("source_file",)), ("source_file", "started_at", "ended_at"))
        rejected.append(refused.withColumn("reason", mv.unusable(has_ids)).where("reason is not null"))
        if has_ids:
            good = mv.typed_journeys(as_journeys(raw)).where(mv.unusable(has_ids).isNull())
            trips.append(mv.merge_rides(good))
        else:
            fields = [c for c in raw.columns if c != "source_file"]
            once = raw.groupBy(*fields).agg(F.count("*").alias("copies"))
            trips.append(mv.typed_journeys(as_journeys(once, ("copies",)), ("copies",)).where(mv.unusable(has_ids).isNull()))
    overwrite_parquet(reduce(DataFrame.unionByName, rejected), f"{out_dir}/quarantined")
    return read_parquet(spark, overwrite_parquet(reduce(DataFrame.unionByName, trips), f"{out_dir}/trips"))
