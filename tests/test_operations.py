"""Weekly forecast, back-test and monitoring on the small tables, with few trees."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.calendar import hour_start
from demandcast.operators import model as md
from demandcast.plans import features, ingest, operations
from tests.helpers import data_dir

FEW = md.TreeSettings(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_bikes_needed_over_two_hours(spark):
    """Expected departures 3, 1 and arrivals 1, 4."""
    forecast = spark.createDataFrame(
        [("a", "2024-05-06 07:00:00", 4.0, 3.0), ("b", "2024-05-06 07:00:00", 4.0, 1.0), ("a", "2024-05-06 08:00:00", 4.0, 1.0), ("b", "2024-05-06 08:00:00", 4.0, 3.0)],
        "start_station_id string, datetime string, system_pred double, station_pred double",
    ).withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))
    rows = [("a", "2024-04-29 07:10:00", True)] + [("b", "2024-04-29 07:20:00", True)] * 3 + [("a", "2024-04-29 08:10:00", True), ("other", "2024-04-29 08:10:00", True)]
    events = spark.createDataFrame(rows, "station_id string, time string, is_arrival boolean").withColumn("time", F.col("time").cast("timestamp_ntz"))
    got = {r[0]: tuple(r)[2:] for r in operations.bikes_needed(forecast, events).collect()}
    assert got == {"a": (4.0, 5.0, 2.0), "b": (4.0, 3.0, 1.0)}


def test_backtest_knows_nothing_of_later_trips(spark, folder, tmp_path):
    inputs = features.feature_inputs(spark, folder)
    first, last = "2024-03-01 00:00:00", "2024-03-07 23:00:00"
    errors = {r["start_station_id"]: r for r in operations.backtest(spark, folder, inputs, [(0, first, last)], FEW)[0].collect()}
    at = hour_start(F.col("date"), F.col("hour"))
    counts = ingest.station_hourly_counts(spark, folder)
    tested = inputs.series.where(F.col("datetime").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    known = {r[0]: r[1] for r in counts.where(at.between(first, last)).groupBy("start_station_id").agg(F.sum("hourly_count")).collect()}
    assert errors and {r["hours"] for r in errors.values()} == {tested.count()}
    assert all(r["actual_trips"] == known.get(i, 0) for i, r in errors.items())

    # All later trips start in the first test hour instead. This leaves the whitelist as it is.
    tables = tmp_path / "tables"
    for name in ("rides_legacy", "rides_titled", "rides_current"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "rides_current":
            rows = rows.withColumn("started_at", F.least("started_at", F.lit(first)))
        rows.write.parquet(str(tables / f"{name}.parquet"))
    changed = {r["start_station_id"]: r for r in operations.backtest(spark, str(tables), inputs, [(0, first, last)], FEW)[0].collect()}
    assert changed.keys() == errors.keys()
    assert all(changed[i]["predicted_trips"] == pytest.approx(r["predicted_trips"]) for i, r in errors.items())


def test_monitoring_replaces_worn_models(spark, folder, tmp_path):
    rows = operations.monitor_and_retrain(spark, folder, "2024-09-01", 1.02, str(tmp_path), FEW).orderBy("month").collect()
    assert [r["month"] for r in rows] == sorted({r["month"] for r in rows}) and rows[0]["trained_before"] == dt.date(2024, 9, 1)
    first = {}
    for r, after in zip(rows, rows[1:] + [None]):
        base = first.setdefault(r["trained_before"], r["relative_error"])
        assert r["retrain"] == (r["relative_error"] > 1.02 * base)
        if after is not None:
            assert after["trained_before"] == (after["month"] if r["retrain"] else r["trained_before"])
        assert (tmp_path / "models" / str(r["trained_before"]) / "feature_state").exists()
    assert len(first) > 1
