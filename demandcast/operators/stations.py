"""Station operators: whitelist filter, variants, weekday-hour profile and shares.

The station network is small (thousands of ids) next to the trips, so these
run over the station-hour table, not the raw trips. Joins against the
whitelist are left to the planner: adaptive execution broadcasts it when its
measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.schemas import PROFILE_SLOTS, STATION_COLUMNS, WEEKDAY_NAMES


def active_station_hours(station_hourly: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Station-hour rows of every year whose id is whitelisted and whose coordinates are present."""
    return (
        station_hourly.where(
            F.col("start_lat").isNotNull() & (F.col("start_lat") != "")
            & F.col("start_lng").isNotNull() & (F.col("start_lng") != "")
        )
        .join(whitelist, "start_station_id", "left_semi")
        .select(*station_hourly.columns)
    )


def station_variant_totals(active_hours: DataFrame) -> DataFrame:
    """Trips per station variant (id, name, lat, lng as exact text)."""
    return active_hours.groupBy(*STATION_COLUMNS).agg(F.sum("hourly_count").cast("long").alias("total"))


def canonical_stations(variant_totals: DataFrame) -> DataFrame:
    """Busiest variant per id; ties go to the smallest name, then lat, then lng."""
    pick = F.min_by(
        F.struct("start_station_name", "start_lat", "start_lng", "total"),
        F.struct((-F.col("total")).alias("neg_total"), "start_station_name", "start_lat", "start_lng"),
    )
    return (
        variant_totals.groupBy("start_station_id")
        .agg(pick.alias("v"))
        .select("start_station_id", "v.start_station_name", "v.start_lat", "v.start_lng", "v.total")
    )


def _slot_label() -> F.Column:
    return F.concat(F.col("weekday"), F.lit("_"), F.lpad(F.col("hour").cast("string"), 2, "0"))


def weekday_hour_wide(active_hours: DataFrame) -> DataFrame:
    """One row per whitelisted id with 168 columns Monday_00 .. Sunday_23 (0 when empty).

    The pivot values are given up front, so no discovery pass runs over the data.
    """
    wide = (
        active_hours.withColumn("slot", _slot_label())
        .groupBy("start_station_id")
        .pivot("slot", list(PROFILE_SLOTS))
        .agg(F.sum("hourly_count"))
    )
    return wide.select(
        "start_station_id",
        *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in PROFILE_SLOTS],
    )


def _unpivot_slots(wide: DataFrame, ids: list[str]) -> DataFrame:
    return wide.unpivot(ids, list(PROFILE_SLOTS), "slot", "trips")


def weekday_hour_pivot(active_hours: DataFrame) -> DataFrame:
    """Long form of the 168-slot profile: every (id, weekday, hour), zeros included.

    Built without the wide pivot: each id is expanded to its 168 slots (a
    generated array, not a join) and the slot sums are joined on the full key.
    """
    sums = active_hours.groupBy("start_station_id", "weekday", "hour").agg(
        F.sum("hourly_count").cast("long").alias("n")
    )
    slots = F.array(*[F.struct(F.lit(d).alias("weekday"), F.lit(h).alias("hour")) for d in WEEKDAY_NAMES for h in range(24)])
    grid = active_hours.select("start_station_id").distinct().select(
        "start_station_id", F.inline(slots)
    )
    return grid.join(sums, ["start_station_id", "weekday", "hour"], "left").select(
        "start_station_id", "weekday", "hour",
        F.concat(F.col("weekday"), F.lit("_"), F.lpad(F.col("hour").cast("string"), 2, "0")).alias("slot"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("trips"),
    )


def long_profile(canonical: DataFrame, slot_trips: DataFrame) -> DataFrame:
    """The station profile in long form (id, station_name, lower-case dow, hour, trips) from its parts."""
    return slot_trips.join(canonical.select("start_station_id", "start_station_name"), "start_station_id").select(
        "start_station_id",
        F.col("start_station_name").alias("station_name"),
        F.lower("weekday").alias("dow"),
        "hour",
        "trips",
    )


def station_profile(canonical: DataFrame, wide: DataFrame) -> DataFrame:
    """Published profile: canonical attributes, variant total and 168 slot columns, by id text."""
    return (
        canonical.join(wide, "start_station_id", "inner")
        .select("start_station_id", "start_station_name", "start_lat", "start_lng", "total", *PROFILE_SLOTS)
        .orderBy("start_station_id")
    )


def unpivot_profile(profile: DataFrame) -> DataFrame:
    """Wide profile to long: 168 rows per station with lower-case weekday."""
    long = _unpivot_slots(profile, ["start_station_id", "start_station_name"])
    return long.select(
        "start_station_id",
        F.col("start_station_name").alias("station_name"),
        F.lower(F.substring_index("slot", "_", 1)).alias("dow"),
        F.substring_index("slot", "_", -1).cast("int").alias("hour"),
        F.col("trips").cast("long").alias("trips"),
    )


def station_shares(long_profile: DataFrame) -> DataFrame:
    """Each station's share of its weekday-hour slot; 0 when the slot has no trips.

    Slot totals are 168 rows at most, so they are broadcast back to the stations.
    """
    slot_totals = long_profile.groupBy("dow", "hour").agg(F.sum("trips").alias("slot_trips"))
    return long_profile.join(F.broadcast(slot_totals), ["dow", "hour"]).select(
        "start_station_id", "station_name", "dow", "hour",
        F.coalesce(F.try_divide(F.col("trips").cast("double"), F.col("slot_trips")), F.lit(0.0)).alias("share"),
    )


def station_variant_report(station_hourly: DataFrame) -> DataFrame:
    """Ids recorded under two or more (name, lat, lng) spellings, with trip counts."""
    variants = station_hourly.groupBy(*STATION_COLUMNS).agg(F.sum("hourly_count").alias("trips"))
    return (
        variants.groupBy("start_station_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("start_station_name").alias("names"),
            F.sum("trips").cast("long").alias("trips"),
        )
        .where(F.col("variants") >= 2)
    )


def shared_station_names(profile: DataFrame) -> DataFrame:
    """Profile names carried by two or more ids, with the sorted ids."""
    return (
        profile.groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("start_station_id")).alias("ids"))
        .where(F.col("n") >= 2)
        .select("start_station_name", "ids")
    )



def station_hour_coverage(active_hours: DataFrame, series_positions: DataFrame) -> DataFrame:
    """Per whitelisted station: the share of system hours in its active span with a trip there.

    ``series_positions`` holds each system hour (datetime) with its position
    ``_pos`` in time order. The span of a station runs from its first to its
    last trip hour; its length in system hours is a difference of positions,
    so no range join is needed. Low coverage points at retired, relocated or
    seasonal stations.
    """
    hour = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0))
    per_station = active_hours.select("start_station_id", hour.alias("datetime")).groupBy("start_station_id").agg(
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
        F.count_distinct("datetime").alias("active_hours"),
    )
    first = series_positions.select(F.col("datetime").alias("first_hour"), F.col("_pos").alias("p0"))
    last = series_positions.select(F.col("datetime").alias("last_hour"), F.col("_pos").alias("p1"))
    return (
        per_station.join(first, "first_hour").join(last, "last_hour")
        .select(
            "start_station_id", "first_hour", "last_hour", "active_hours",
            (F.col("p1") - F.col("p0") + 1).alias("span_hours"),
        )
        .withColumn("coverage", F.col("active_hours") / F.col("span_hours"))
    )
