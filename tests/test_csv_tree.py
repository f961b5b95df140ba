"""End-to-end ingest over a small tree of CSV exports with three header layouts.

The trip rows below are made up for the test; their expected counts are worked out by hand.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandcast.operators import allocation as al
from demandcast.operators import stations as st
from demandcast.operators import trips as tr
from demandcast.plans import ingest
from demandcast.sources.trips import header_ok, scan_trip_csv

FILES = {
    "2013/201306.csv": (
        "tripduration,starttime,start station id,start station name,start station latitude,start station longitude\n"
        "600,2013-06-03 08:05:00,72,Alpha St,40.70,-74.00\n"
        "300,2013-06-03 08:40:00,72,Alpha St,40.70,-74.00\n"
        "420,2013-06-03 08:50:00,99,Retired Pl,40.72,-74.02\n"
        "500,2013-06-03 09:10:00,79,Beta Ave,\\N,\\N\n"
    ),
    "2016/201610.csv": (
        "Start Station ID,Start Time,Start Station Name,Start Station Latitude,Start Station Longitude\n"
        "79,10/3/2016 8:15,Beta Ave,40.71,-74.01\n"
        "79,not a time,Beta Ave,40.71,-74.01\n"
    ),
    "2025/202501.csv": (
        "ride_id,started_at,start_station_name,start_station_id,start_lat,start_lng\n"
        "r1,2025-01-20 08:01:02.123,Alpha St,72,40.7,-74.0\n"
        "r2,2025-01-20 17:30:00.000,Beta Ave,79,40.71,-74.01\n"
        "r3,2025-01-20 17:45:00.000,Retired Pl,99,,\n"
    ),
    "2025/202502.csv": "ride_id,started_at\nr4,2025-02-03 08:00:00\n",
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("trips")
    for rel, text in FILES.items():
        path = root / rel
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(text)
    return str(root)


@pytest.fixture(scope="module")
def scanned(spark, tree):
    scan, files = scan_trip_csv(spark, tree)
    return scan, files


def test_audit_counts(spark, scanned):
    scan, files = scanned
    assert len(scan.rejected) == 1
    listing = files.select("path", header_ok(F.col("header")).alias("header_ok"))
    audit = tr.ingest_audit(listing, tr.file_row_counts(scan.trips)).collect()
    assert len(audit) == 4
    assert sum(r["processed"] for r in audit) == 3
    by_name = {os.path.basename(r["path"]): r for r in audit}
    assert (by_name["201610.csv"]["rows"], by_name["201610.csv"]["parsed_rows"]) == (2, 1)
    assert (by_name["202502.csv"]["header_ok"], by_name["202502.csv"]["rows"]) == (False, 0)


def test_whitelist_totals_profile_shares(spark, scanned):
    trips = scanned[0].trips
    whitelist = sorted(r[0] for r in tr.active_stations(trips).collect())
    assert whitelist == ["72", "79"]
    counts = tr.station_hourly_counts(tr.parse_trip_times(trips))
    assert counts.count() == 5
    hours = st.active_station_hours(counts, tr.active_stations(trips))
    assert hours.count() == 4
    totals = {(r["date"], r["hour"]): r["total"] for r in tr.system_hourly_totals(counts).collect()}
    assert totals == {(dt.date(2013, 6, 3), 8): 3, (dt.date(2016, 10, 3), 8): 1,
                      (dt.date(2025, 1, 20), 8): 1, (dt.date(2025, 1, 20), 17): 1}
    profile = {r["start_station_id"]: r for r in st.station_profile(
        st.canonical_stations(st.station_variant_totals(hours)), st.weekday_hour_wide(hours)).collect()}
    p72, p79 = profile["72"], profile["79"]
    assert (p72["Monday_08"], p72["start_lat"], p72["start_lng"], p72["total"]) == (3, "40.70", "-74.00", 2)
    assert (p79["Monday_08"], p79["Monday_17"], p79["total"]) == (1, 1, 2)
    assert sum(p72[c] for c in p72.asDict() if "_" in c and c[-2:].isdigit()) == 3

    profile_df = st.station_profile(st.canonical_stations(st.station_variant_totals(hours)), st.weekday_hour_wide(hours))
    shares = st.station_shares(st.unpivot_profile(profile_df))
    rows = {(r["start_station_id"], r["dow"], r["hour"]): r["share"] for r in shares.collect()}
    assert len(rows) == 336
    assert rows[("72", "monday", 8)] == 0.75 and rows[("79", "monday", 8)] == 0.25
    assert rows[("72", "monday", 17)] == 0.0 and rows[("79", "monday", 17)] == 1.0
    assert rows[("72", "tuesday", 3)] == 0.0

    forecast = spark.createDataFrame([(dt.datetime(2025, 1, 27, 8), 100.0)], "datetime timestamp_ntz, forecast double")
    alloc = {r["start_station_id"]: r["station_pred"] for r in al.allocate(forecast, shares).collect()}
    assert alloc == {"72": 75.0, "79": 25.0}


def test_folder_ingest_reads_odd_paths_and_fields(spark, tmp_path):
    folder = tmp_path / "a b+c"
    folder.mkdir()
    # Made-up trips: a line break, a comma, a quote and outer spaces in station names.
    (folder / "202501-rides (1).csv").write_text(
        "started_at,start_station_name,start_station_id,start_lat,start_lng\n"
        '2025-01-20 08:01:02," Alpha\nSt, ""A"" ",72,40.7,-74.0\n'
    )
    (folder / "202502.csv").write_text("ride_id\nr1\n")
    out = str(tmp_path / "out")
    hours = ingest.ingest_csv_folder(spark, str(tmp_path), out).collect()
    assert [(r.start_station_name, r.hourly_count) for r in hours] == [(' Alpha\nSt, "A" ', 1)]
    audit = {os.path.basename(r.path): (r.header_ok, r.processed) for r in spark.read.parquet(f"{out}/ingest_audit").collect()}
    assert audit == {"202501-rides (1).csv": (True, True), "202502.csv": (False, False)}
    assert spark.read.parquet(f"{out}/station_profile").count() == 1
