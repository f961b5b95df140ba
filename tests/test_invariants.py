"""Invariants that hold on any data, checked on the smallest scale, plus plan-shape checks."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from demandcast.operators import allocation as al
from demandcast.operators import stations as st
from demandcast.operators import trips as tr
from demandcast.plans import features, forecast, ingest
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_totals_equal_complete_clean_trips(spark, folder):
    clean = ingest.parse_trip_times(spark, folder)
    complete = clean.dropna(subset=["start_station_id", "start_station_name", "start_lat", "start_lng"]).count()
    total = ingest.system_hourly_totals(spark, folder).agg(F.sum("total")).first()[0]
    assert total == complete


def test_profile_cells_sum_to_whitelisted_counts(spark, folder):
    hours = ingest.active_station_hours(spark, folder)
    per_id = {r[0]: r[1] for r in hours.groupBy("start_station_id").agg(F.sum("hourly_count")).collect()}
    profile = ingest.station_profile(spark, folder)
    slot_cols = [c for c in profile.columns if c[:-3] in ("Monday", "Tuesday", "Wednesday", "Thursday",
                                                           "Friday", "Saturday", "Sunday")]
    assert len(profile.columns) == 173 and len(slot_cols) == 168
    cells = profile.select("start_station_id", sum(F.col(c) for c in slot_cols).alias("s")).collect()
    assert {r[0]: r[1] for r in cells} == per_id
    ids = [r[0] for r in profile.select("start_station_id").collect()]
    assert ids == sorted(ids)


def test_shares_sum_to_one_and_allocation_conserves(spark, folder):
    shares = forecast.station_shares(spark, folder)
    sums = shares.groupBy("dow", "hour").agg(F.sum("share").alias("s")).collect()
    assert len(sums) == 168
    assert all(abs(r["s"] - 1) < 1e-9 or r["s"] == 0 for r in sums)
    alloc = forecast.allocate_forecast(spark, folder)
    per_hour = alloc.groupBy("datetime").agg(F.sum("station_pred").alias("p"), F.first("forecast").alias("f"))
    slot_has_trips = {(r["dow"], r["hour"]) for r in sums if r["s"] > 0}
    rows = al.slot_keys(per_hour).collect()
    for r in rows:
        if (r["dow"], r["hour"]) in slot_has_trips:
            assert r["p"] == pytest.approx(r["f"])
        else:
            assert r["p"] == 0


def test_results_do_not_depend_on_session_zone(spark, folder):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, features.build_feature_table(spark, folder).select(
            "datetime", "hour", "dow", "day_index", "holiday_code", "trend").collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(map(tuple, features.build_feature_table(spark, folder).select(
            "datetime", "hour", "dow", "day_index", "holiday_code", "trend").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == ny


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_udfs_in_plans(spark, folder):
    trips = ingest.harmonize_trip_schemas(spark, folder)
    plans = [
        _plan(tr.file_station_hours(trips)),
        _plan(ingest.station_profile(spark, folder)),
        _plan(features.join_weather(spark, folder)),
    ]
    for p in plans:
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_trip_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(tr.file_station_hours(ingest.harmonize_trip_schemas(spark, folder)))
    assert "end_station" not in plan and "bikeid" not in plan and "rideable_type" not in plan


def test_whitelist_is_exact_text(spark):
    # Trip rows made up for the test.
    rows = [("2025/202501-x.csv", "72", "a", "1", "2"), ("2025/202501-x.csv", "72 ", "a", "1", "2"),
            ("2024/202401-x.csv", "80", "b", "1", "2"), ("2025/202502-x.csv", "81", "c", None, "2")]
    trips = spark.createDataFrame(rows, "source_file string, start_station_id string, start_station_name string, "
                                        "start_lat string, start_lng string")
    assert sorted(r[0] for r in tr.active_stations(trips).collect()) == ["72", "72 "]


def test_canonical_variant_tie_break(spark):
    # Station variants made up for the test.
    rows = [("1", "b", "40.7", "-74.0", 5), ("1", "a", "40.70", "-74.0", 5), ("1", "c", "40.7", "-74.0", 4)]
    vt = spark.createDataFrame(rows, "start_station_id string, start_station_name string, start_lat string, "
                                     "start_lng string, total bigint")
    r = st.canonical_stations(vt).first()
    assert (r["start_station_name"], r["start_lat"], r["total"]) == ("a", "40.70", 5)


def test_whitelist_filter_reaches_the_scan(spark, folder):
    plan = _plan(ingest.active_stations(spark, folder))
    assert plan.count("StringContains(source_file,2025)") == 3
    assert "start_station_name" not in plan.split("ReadSchema")[1].split("\n")[0]
