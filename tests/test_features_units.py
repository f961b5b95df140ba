"""Feature operators on small hand-built hourly series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandcast.operators import features as fe
from demandcast.sources import weather as w


def _series(spark, rows):
    return spark.createDataFrame(rows, "datetime timestamp_ntz, hour int, hourly_count bigint")


def test_work_rush_and_weekend(spark):
    monday = dt.date(2024, 1, 15)
    hours = [6, 7, 9, 10, 15, 16, 17, 18]
    s = _series(spark, [(dt.datetime.combine(monday, dt.time(h)), h, 1) for h in hours])
    got = fe.calendar_flags(fe.time_features(s, fe.series_origin(s))).orderBy("hour").collect()
    assert [r["work_rush"] for r in got] == [0, 1, 1, 0, 0, 1, 1, 0]
    assert {r["is_weekend"] for r in got} == {0}


def test_day_index_rolls_over_at_first_hour(spark):
    rows = [(dt.datetime(2024, 1, 1, 5), 5, 1), (dt.datetime(2024, 1, 2, 4), 4, 1), (dt.datetime(2024, 1, 2, 5), 5, 1)]
    s = _series(spark, rows)
    got = fe.time_features(s, fe.series_origin(s)).orderBy("datetime").collect()
    assert [r["day_index"] for r in got] == [0, 0, 1]
    assert [r["dow"] for r in got] == [0, 1, 1]


def test_near_holiday_band_and_codes(spark):
    days = [dt.date(2024, 7, d) for d in range(2, 7)] + [dt.date(2024, 12, 25), dt.date(2024, 3, 3)]
    s = _series(spark, [(dt.datetime.combine(d, dt.time(12)), 12, 1) for d in days]).withColumn(
        "date", F.to_date("datetime"))
    cal = fe.holiday_calendar(fe.years_of(s))
    codes = fe.fit_holiday_codes(s, cal)
    assert codes == {"Christmas Day": 0, "Independence Day": 1}
    got = {r["date"]: r for r in fe.holiday_flags(s, cal, codes).collect()}
    assert [got[dt.date(2024, 7, d)]["is_near_holiday"] for d in range(2, 7)] == [0, 1, 1, 1, 0]
    assert got[dt.date(2024, 7, 4)]["holiday_code"] == 1
    assert got[dt.date(2024, 12, 25)]["holiday_code"] == 0
    assert got[dt.date(2024, 3, 3)]["holiday_code"] == -1


def test_near_holiday_stops_at_last_year(spark):
    s = _series(spark, [(dt.datetime(2024, 12, 31, 9), 9, 1)]).withColumn("date", F.to_date("datetime"))
    cal = fe.holiday_calendar(fe.years_of(s))
    assert fe.holiday_flags(s, cal, {}).first()["is_near_holiday"] == 0


def test_trend_doubles(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 1), 100, 0), (dt.date(2024, 1, 2), 200, 1),
                                   (dt.date(2024, 1, 3), 400, 2)], "date date, daily_total bigint, day_index int")
    a, b = fe.fit_trend(daily)
    assert b == pytest.approx(math.log(2))
    trends = [r["trend"] for r in fe.apply_trend(daily, a, b).orderBy("day_index").collect()]
    assert trends == pytest.approx([100, 200, 400])


def test_trend_single_date_is_flat(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 1), 50, 0)], "date date, daily_total bigint, day_index int")
    a, b = fe.fit_trend(daily)
    assert b == 0.0 and a == pytest.approx(math.log(50))


def test_hour_start_is_zone_free(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        totals = spark.createDataFrame([(dt.date(2024, 3, 10), 2, 7)], "date date, hour int, total bigint")
        row = fe.hourly_series(totals).first()
        assert row["datetime"] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_weather_windows_clamp(spark):
    got = w.request_windows(spark, "2024-01-15", "2024-03-10").orderBy("window_start").collect()
    assert [(r["window_start"], r["window_end"]) for r in got] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 10)),
    ]
    assert w.request_windows(spark).count() == 144


def test_payload_flatten(spark):
    from demandcast.schemas import WEATHER_HOURLY_BLOCK
    from pyspark.sql import types as T

    # Weather responses made up for the test: a normal one, a failed one, one with short arrays.
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("hourly", WEATHER_HOURLY_BLOCK)])
    payloads = spark.createDataFrame(
        [(1, (["2025-01-20T08:00", "2025-01-20T09:00"], [-5.5, None], [0.0, 1.2], [3, 71])), (2, None),
         (3, (["2025-01-21T00:00"], [], None, [1]))],
        schema,
    )
    flat = w.flatten_payloads(payloads).orderBy("request_id", "pos").collect()
    assert [(r["request_id"], r["pos"], r["time"], r["temperature_2m"], r["precipitation"], r["weathercode"]) for r in flat] == [
        (1, 0, "2025-01-20T08:00", -5.5, 0.0, 3), (1, 1, "2025-01-20T09:00", None, 1.2, 71),
        (3, 0, "2025-01-21T00:00", None, None, 1),
    ]
    norm = w.normalize_weather(w.raw_weather(w.flatten_payloads(payloads))).orderBy("datetime").first()
    assert norm["datetime"] == dt.datetime(2025, 1, 20, 8)
