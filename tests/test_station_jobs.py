"""Station and bike jobs against the reference SQL that states their results, and cases made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.operators import movements as mv
from demandcast.operators import places as pl
from demandcast.plans import features, features_sql, stations, stations_sql
from tests.helpers import assert_same_rows, data_dir, duck

JOBS = [(stations, stations_sql, n) for n in (
    "station_bike_balance", "maintenance_windows", "station_id_crosswalk", "new_site_demand", "bike_relocations", "busy_routes", "build_trip_table",
)] + [(features, features_sql, "weather_as_of")]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("jobs,sql,name", JOBS, ids=[j[2] for j in JOBS])
def test_job_matches_reference_sql(spark, jobs, sql, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), getattr(sql, name.upper() + "_SQL"))


def events(spark, rows):
    return spark.createDataFrame(rows, "station_id string, time string, is_arrival boolean").withColumn("time", F.col("time").cast("timestamp_ntz"))


def test_bikes_needed_at_midnight(spark):
    rows = [("a", "2024-05-01 07:10:00", True)] * 2 + [("a", "2024-05-01 08:59:59", False)] * 3 + [("a", "2024-05-01 18:00:00", True)] * 5
    got = mv.bike_balance(events(spark, rows + [("a", "2024-05-02 00:00:00", True)])).orderBy("date").collect()
    assert [tuple(r)[2:] for r in got] == [(3, 7, 4, 1), (0, 1, 1, 0)]


def test_quietest_hours_cross_the_week_end(spark):
    active = spark.createDataFrame([("a",), ("b",), ("unused",)], "start_station_id string")
    rows = [("a", "2024-05-06 00:30:00", False), ("a", "2024-05-06 05:30:00", True)]  # a Monday
    # Station b is used in every hour but the two on each side of the week's end.
    first = dt.datetime(2024, 5, 6, 2)
    rows += [("b", str(first + dt.timedelta(hours=k)), False) for k in range(164)]
    got = {r[0]: tuple(r)[1:] for r in mv.quietest_window(events(spark, rows), active).collect()}
    assert got == {"a": ("Monday", 1, 0, 0.0), "b": ("Sunday", 22, 0, 0.0)}


def test_nearest_site_everywhere(spark):
    """Points at the poles, on the date line and far from any site, against all pairs."""
    import math
    import random

    rng = random.Random(2)
    sites = [(f"s{k}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(40)] + [("pole", 89.9995, 10.0), ("line", 10.0, -179.9999), ("twin", 10.0, -179.9999)]
    points = [(f"p{k}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(60)] + [("p-pole", 89.9996, -170.0), ("p-line", 10.0, 179.9999)]

    def metres(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(min(h, 1)))

    want = {p[0]: min((metres(p, s), s[0]) for s in sites) for p in points}
    near = pl.nearest_site(spark.createDataFrame(points, "point_id string, lat double, lng double"), spark.createDataFrame(sites, "site_id string, lat double, lng double"))
    got = {r["point_id"]: r for r in near.collect()}
    assert {k: r["site_id"] for k, r in got.items()} == {k: s for k, (_, s) in want.items()}
    assert all(r["distance_m"] == pytest.approx(want[k][0]) for k, r in got.items())


def test_frequent_routes_are_found_among_many(spark):
    """Far more routes than the sketch tracks; every one of the busy ones is listed."""
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 100 == 0, F.lit("1:x")).otherwise(F.concat(F.lit("s"), F.col("id"))).alias("start_station_id"),
        F.lit("e").alias("end_station_id"), F.lit("2024-05-01 08:00:00").alias("started_at"),
    )
    row, = mv.busy_routes(rows, share=0.005, error=0.002).collect()
    assert (row["start_station_id"], row["end_station_id"], row["month_trips"]) == ("1:x", "e", 400_000)
    assert abs(row["trips"] - 4000) <= 800


def test_every_trip_row_is_merged_or_quarantined(spark, tmp_path):
    folder, out = data_dir("odd"), str(tmp_path / "out")
    first = stations.build_trip_table(spark, folder, out).agg(F.sum("copies"), F.count("*"), F.sum(F.xxhash64("*") % 1000)).first()
    refused = spark.read.parquet(f"{out}/quarantined")
    rows = sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("rides_legacy", "rides_titled", "rides_current"))
    assert first[0] + refused.count() == rows
    assert refused.where("reason is null or source_file is null").count() == 0 and refused.select("reason").distinct().count() > 1
    again = stations.build_trip_table(spark, folder, out).agg(F.sum("copies"), F.count("*"), F.sum(F.xxhash64("*") % 1000)).first()
    assert again == first


def test_arrivals_are_those_of_the_station_events(spark):
    # Made-up trips, some without an end station or a valid end time.
    rows = [("A", "2025-01-06 08:00:00", "B", "2025-01-06 08:20:00"), ("A", "soon", "B", "1/6/2025 9:05"),
            ("B", "2025-01-06 08:00:00", None, "2025-01-06 08:20:00"), ("B", "2025-01-06 08:00:00", "A", "2025-02-30 08:00:00")]
    trips = spark.createDataFrame(rows, "start_station_id string, started_at string, end_station_id string, ended_at string")
    arrivals = sorted(tuple(r) for r in mv.station_arrivals(trips).collect())
    assert arrivals == sorted(tuple(r) for r in mv.station_events(trips).where("is_arrival").collect())
    assert arrivals == [("B", dt.datetime(2025, 1, 6, 8, 20), True), ("B", dt.datetime(2025, 1, 6, 9, 5), True)]
