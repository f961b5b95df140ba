"""Row-level parsing, null tokens, weekday names and holiday rules."""

import datetime as dt

from pyspark.sql import functions as F

from demandcast.functions.calendar import easter_sunday, weekday_name
from demandcast.functions.timeparse import parse_wallclock
from demandcast.operators import features as fe
from demandcast.sources.trips import header_ok, null_if_token, trip_columns


def test_time_formats_parse_row_by_row(spark):
    # Time texts made up for the test, including deliberately impossible ones.
    cases = [
        ("2013-06-01 00:10:28", dt.datetime(2013, 6, 1, 0, 10, 28)),
        ("7/26/2016 8:14", dt.datetime(2016, 7, 26, 8, 14)),
        ("7/26/2016 8:14:05", dt.datetime(2016, 7, 26, 8, 14, 5)),
        ("2019-04-10 18:14:26.7579", dt.datetime(2019, 4, 10, 18, 14, 26, 757900)),
        ("2024-10-11 16:47:11.342", dt.datetime(2024, 10, 11, 16, 47, 11, 342000)),
        ("2024-10-11T16:47", dt.datetime(2024, 10, 11, 16, 47)),
        ("2024-10-11T16:47:05", dt.datetime(2024, 10, 11, 16, 47, 5)),
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
        ("0000-00-00 00:00:00", None),
        ("2016-02-30 08:00:00", None),
        ("31/12/2015 25:61", None),
        ("2016-02-29 24:00:00", None),
        ("13/1/2016 8:00", None),
        ("2024", None),
        ("not a time", None),
        (" 2013-06-01 00:10:28", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want timestamp_ntz")
    got = df.select("s", parse_wallclock(F.col("s")).alias("t"), "want").collect()
    for row in got:
        assert row["t"] == row["want"], row


def test_parsing_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string")
        row = df.select(parse_wallclock(F.col("s")).alias("t")).select(F.hour("t"), F.to_date("t")).first()
        assert row[0] == 2 and row[1] == dt.date(2024, 3, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_null_tokens_are_exact(spark):
    values = ["", "\\N", "NULL", "NaN", "None", "n/a", "nan", "null", "<NA>", "N/A", "NA", "#N/A",
              "null ", "Null", "0.0", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", null_if_token(F.col("v")).alias("n")).collect()}
    for token in values[:12]:
        assert got[token] is None
    for kept in ("null ", "Null", "0.0", "x"):
        assert got[kept] == kept


def test_alias_resolution_and_header_check(spark):
    assert trip_columns(["ride_id", "started_at", "duration_min"]) == {"started_at": "started_at"}
    m = trip_columns(["Start Time", "Start Station ID", "Start Station Name", "Start Station Latitude",
                         "Start Station Longitude"])
    assert m["started_at"] == "Start Time" and m["start_lat"] == "Start Station Latitude"
    headers = [
        ('tripduration,starttime,"start station id","start station name","start station latitude","start station longitude"', True),
        ("ride_id,started_at,duration_min", False),
        ("ride_id,started_at,start_station_name,start_station_id,start_lat,start_lng", True),
        ("START TIME,Start Station ID,Start Station Name,Start Station Latitude,Start Station Longitude", False),
    ]
    df = spark.createDataFrame(headers, "h string, want boolean")
    for row in df.select(header_ok(F.col("h")).alias("ok"), "want").collect():
        assert row["ok"] == row["want"]


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 20),), (dt.date(2013, 6, 2),)], "d date")
    assert [r[0] for r in df.select(weekday_name(F.col("d"))).collect()] == ["Monday", "Sunday"]


def _calendar(spark, years):
    return {
        r["date"]: r["holiday_name"]
        for r in fe.holiday_calendar(spark.createDataFrame([(y,) for y in years], "year int")).collect()
    }


def test_holiday_calendar_rules(spark):
    cal = _calendar(spark, [2025])
    assert len(cal) == 13
    assert cal[dt.date(2025, 1, 20)] == "Inauguration Day"
    assert cal[dt.date(2025, 5, 26)] == "Memorial Day"
    assert cal[dt.date(2025, 11, 27)] == "Thanksgiving Day"
    assert cal[dt.date(2025, 4, 20)] == "Easter"
    assert cal[dt.date(2025, 2, 17)] == "Washington's Birthday"
    assert cal[dt.date(2025, 9, 1)] == "Labor Day"
    assert cal[dt.date(2025, 10, 13)] == "Columbus Day"
    assert len(_calendar(spark, [2021])) == 14
    c2013 = _calendar(spark, [2013])
    assert len(c2013) == 13 and "Inauguration Day" not in c2013.values()
    assert c2013[dt.date(2013, 1, 21)] == "Martin Luther King Jr. Day"


def test_easter_dates(spark):
    years = [2013, 2016, 2019, 2024, 2025, 2000, 2038]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [r[0] for r in df.select(easter_sunday(F.col("y"))).collect()]
    assert got == [dt.date(2013, 3, 31), dt.date(2016, 3, 27), dt.date(2019, 4, 21), dt.date(2024, 3, 31),
                   dt.date(2025, 4, 20), dt.date(2000, 4, 23), dt.date(2038, 4, 25)]
