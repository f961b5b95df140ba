"""Bikes coming and going: departures and arrivals of stations, moves between trips, busy routes, the trip table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday_name_of
from demandcast.functions.timeparse import parse_wallclock
from demandcast.operators.places import decimal_number
from demandcast.session import run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet

WEEK_HOURS = 7 * 24

TRIP_TABLE_COLUMNS = (
    "ride_id", "start_time", "end_time", "start_station_id", "start_station_name", "start_lat", "start_lng",
    "end_station_id", "end_station_name", "end_lat", "end_lng", "rider",
)


def station_events(journeys: DataFrame) -> DataFrame:
    """One row per departure and arrival whose station and time are known: station_id, time, is_arrival.

    Both ends of a trip come from one scan, and each is judged alone.
    """
    end = lambda side, at, arrival: F.struct(
        F.col(f"{side}_station_id").alias("station_id"), F.col(at).alias("text"), F.lit(arrival).alias("is_arrival")
    )
    both = journeys.select(F.inline(F.array(end("start", "started_at", False), end("end", "ended_at", True))))
    timed = both.where("station_id is not null").select("station_id", parse_wallclock(F.col("text")).alias("time"), "is_arrival")
    return timed.where("time is not null")


def station_arrivals(journeys: DataFrame) -> DataFrame:
    """The arrivals of :func:`station_events`, made without rows for the departures."""
    ends = journeys.where("end_station_id is not null").select(
        F.col("end_station_id").alias("station_id"), parse_wallclock(F.col("ended_at")).alias("time"), F.lit(True).alias("is_arrival")
    )
    return ends.where("time is not null")


def bike_balance(events: DataFrame) -> DataFrame:
    """Per station and date: departures, arrivals, their difference, and the bikes needed at midnight.

    Bikes needed is the largest number of departures minus arrivals since midnight at
    the end of any hour. The hours are columns of one aggregation, so a busy station is
    summed up before the shuffle and no day is sorted.
    """
    leaving = F.when(F.col("is_arrival"), -1).otherwise(1)
    hours = [f"hour_{h}" for h in range(24)]
    days = events.groupBy("station_id", F.to_date("time").alias("date")).agg(
        F.count_if(~F.col("is_arrival")).alias("departures"), F.count_if("is_arrival").alias("arrivals"),
        *(F.sum(F.when(F.hour("time") == h, leaving).otherwise(0)).alias(c) for h, c in enumerate(hours)),
    )
    return days.select(
        "station_id", "date", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net"),
        F.greatest(F.lit(0).cast("long"), *accumulate(map(F.col, hours))).alias("bikes_needed"),
    )


def quietest_window(events: DataFrame, stations: DataFrame, hours: int = 4) -> DataFrame:
    """For each of ``stations`` (start_station_id) with events: the consecutive hours of the week with the fewest.

    The week is a circle. Ties go to the first window from Monday 00. Returns station_id,
    weekday and hour (of the window's start), events and share (of the station's events).
    """
    slot = F.weekday("time") * 24 + F.hour("time")
    used = events.groupBy("station_id", slot.alias("slot")).agg(F.count("*").alias("n")).join(
        stations.select(F.col("start_station_id").alias("station_id")), "station_id", "left_semi"
    )
    used = used.groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("by_slot"), F.sum("n").alias("all"))
    slots = F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))
    held = lambda first: sum((F.coalesce(F.col("by_slot")[(first + k) % WEEK_HOURS], F.lit(0)) for k in range(hours)), F.lit(0))
    best = F.array_min(F.transform(slots, lambda first: F.struct(held(first).cast("long").alias("events"), first.alias("first"))))
    return used.select("station_id", best.alias("best"), "all").select(
        "station_id", weekday_name_of(F.floor(F.col("best.first") / 24).cast("int")).alias("weekday"),
        (F.col("best.first") % 24).cast("int").alias("hour"), "best.events", (F.col("best.events") / F.col("all")).alias("share"),
    )


def relocations(journeys: DataFrame) -> DataFrame:
    """Each time a bike's next trip starts at another station than its last one ended.

    ``journeys`` are trips without repeated rows. A bike's trips are ordered by start
    time, end time, start station and end station. They are numbered month by month, and
    the last trip of a month is handed on to the next one with trips, so no task holds
    a bike's whole history. Returns bike_id, from_station_id, left_at, to_station_id and
    found_at.
    """
    spark = journeys.sparkSession
    trips = journeys.select(
        "bike_id", parse_wallclock(F.col("started_at")).alias("start_time"), parse_wallclock(F.col("ended_at")).alias("end_time"),
        "start_station_id", "end_station_id",
    ).dropna(subset=["bike_id", "start_time", "end_time"]).withColumn("month", F.trunc(F.to_date("start_time"), "month"))
    in_order = Window.partitionBy("bike_id", "month").orderBy(
        "start_time", "end_time", F.asc_nulls_last("start_station_id"), F.asc_nulls_last("end_station_id")
    )
    stop = F.struct(F.col("end_station_id").alias("station_id"), F.col("end_time").alias("time"))
    ordered = trips.withColumn("before", F.lag(stop).over(in_order)).withColumn("is_last", F.lead(F.lit(1)).over(in_order).isNull())
    stored = read_parquet(spark, overwrite_parquet(ordered, f"{run_dir(spark, 'relocations')}/trips"))
    months = Window.partitionBy("bike_id").orderBy("month")
    handed_on = stored.where("is_last").select("bike_id", "month", F.lag(stop).over(months).alias("earlier"))
    linked = stored.join(handed_on, ["bike_id", "month"]).withColumn("before", F.coalesce("before", "earlier"))
    moved = (F.col("before.time") <= F.col("start_time")) & (F.col("before.station_id") != F.col("start_station_id"))
    return linked.where(moved).select(
        "bike_id", F.col("before.station_id").alias("from_station_id"), F.col("before.time").alias("left_at"),
        F.col("start_station_id").alias("to_station_id"), F.col("start_time").alias("found_at"),
    )


def busy_routes(journeys: DataFrame, share: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Pairs of start and end station that carry at least ``share`` of a month's trips.

    A frequent-items sketch per month is merged over all tasks, so memory does not grow
    with the number of routes. Counts are wrong by at most ``error`` of the month's trips,
    and exact in months with few routes. Every route with at least ``share`` is listed,
    and none that has less by more than ``error``. Returns month, start_station_id,
    end_station_id, trips and month_trips.
    """
    rides = journeys.dropna(subset=["start_station_id", "end_station_id"]).select(
        F.trunc(F.to_date(parse_wallclock(F.col("started_at"))), "month").alias("month"),
        # The length of the first id tells where the second one starts.
        F.concat(F.length("start_station_id"), F.lit(":"), "start_station_id", "end_station_id").alias("route"),
    ).where("month is not null")
    listed, tracked = int(1 / share) + 1, int(3.5 / error)
    months = rides.groupBy("month").agg(
        F.expr(f"approx_top_k(route, {listed}, {tracked})").alias("top"), F.count("*").alias("month_trips")
    )
    length = F.substring_index("item", ":", 1)
    from_id = F.length(length) + 2
    return months.select("month", "month_trips", F.inline("top")).where(F.col("count") >= (share - error / 2) * F.col("month_trips")).select(
        "month", F.col("item").substr(from_id, length.cast("int")).alias("start_station_id"),
        F.col("item").substr(from_id + length.cast("int"), F.length("item")).alias("end_station_id"),
        F.col("count").alias("trips"), "month_trips",
    )


def typed_journeys(journeys: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trips with typed columns (``TRIP_TABLE_COLUMNS``) and the ``keep`` columns."""
    rider = F.when(F.col("rider").isin("member", "Subscriber"), "member").when(F.col("rider").isin("casual", "Customer"), "casual")
    typed = {
        "start_time": parse_wallclock(F.col("started_at")), "end_time": parse_wallclock(F.col("ended_at")), "rider": rider,
        **{c: decimal_number(F.col(c)) for c in ("start_lat", "start_lng", "end_lat", "end_lng")},
    }
    return journeys.select(*(typed.get(c, F.col(c)).alias(c) for c in TRIP_TABLE_COLUMNS), *keep)


def unusable(needs_ride_id: bool) -> Column:
    """Why a typed trip cannot enter the trip table; null if it can."""
    missing = F.when(F.col("start_time").isNull(), "start time").when(F.col("end_time").isNull(), "end time")
    return missing.when(F.col("ride_id").isNull(), "ride id") if needs_ride_id else missing


def merge_rides(rides: DataFrame) -> DataFrame:
    """One row per ride_id, with the number of rows behind it (``copies``).

    If they differ, the smallest row supplies all values, compared column by column with
    nulls last. Partial results are merged before the shuffle, so a ride landed again and
    again stays one row per task.
    """
    others = TRIP_TABLE_COLUMNS[1:]
    ranked = F.struct(*(x for c in others for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    return rides.groupBy("ride_id").agg(F.min(ranked).alias("first"), F.count("*").alias("copies")).select(
        "ride_id", *(f"first.{c}" for c in others), "copies"
    )
