"""Ingest of tables with a bad layout, and after a run that stopped half-way."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandcast.operators import trips as tr
from demandcast.plans import incremental, ingest
from demandcast.schemas import HARMONIZED_TRIPS
from tests.helpers import data_dir, linked_tables


@pytest.fixture
def tables():
    return data_dir("sf0.001")


def test_layout_without_a_column_is_skipped(spark, tables, tmp_path):
    path = f"{tables}/rides_titled.parquet"
    tables = linked_tables(tables, tmp_path / "tables", without="rides_titled")
    spark.read.parquet(path).drop("start_station_latitude").write.parquet(f"{tables}/rides_titled.parquet")
    titled = {r[0] for r in spark.read.parquet(path).select("source_file").distinct().collect()}
    audit = {r["path"]: r for r in ingest.ingest_audit(spark, str(tables)).collect()}
    assert all(audit[p]["rows"] == 0 for p in titled if p in audit)
    assert sum(r["processed"] for r in audit.values()) > 0


def test_run_that_stopped_before_its_log_entry_is_not_counted(spark, tables, tmp_path):
    state = str(tmp_path / "state")
    log = os.path.join(state, "file_log")
    os.makedirs(log)  # as if a first run had stopped while it wrote its entry
    incremental.merge_new_files(spark, str(tables), state, 40)
    assert len([f for f in os.listdir(log) if f.startswith("part-")]) == 1
    incremental.merge_new_files(spark, str(tables), state, 40)
    newest = max((f for f in os.listdir(log) if f.startswith("part-")), key=lambda f: os.path.getmtime(os.path.join(log, f)))
    os.rename(os.path.join(log, newest), tmp_path / "lost")  # as if the second run had stopped
    result = incremental.incremental_trip_ingest(spark, str(tables), state, 60)
    want = ingest.station_hourly_counts(spark, str(tables))
    assert result.agg(F.sum("hourly_count")).first() == want.agg(F.sum("hourly_count")).first()
    assert result.count() == want.count()


def test_hourly_totals_shuffle_no_station_columns(spark, tables):
    plan = ingest.hourly_totals(spark, str(tables))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("station" in line or "start_l" in line for line in exchanges)


def test_sums_of_trips_parse_each_time_once(spark, tables):
    trips = ingest.harmonize_trip_schemas(spark, str(tables))
    for sums in (tr.hourly_totals(trips), tr.station_slot_counts(trips)):
        plan = sums._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert any("try_cast" in line for line in plan)
        assert not [line for line in plan if "Filter" in line and "try_cast" in line]


def test_sums_of_trips_leave_out_those_without_a_valid_time(spark):
    # Made-up trips, two of them with times that are wrong on purpose.
    times = ["2025-01-06 08:10:00", "1/6/2025 8:59", "2025-01-06T08:00", "2025-02-30 08:00:00", "soon", None]
    trips = spark.createDataFrame([("f", t, "A", "Here", "40.1", "-73.9") for t in times], HARMONIZED_TRIPS)
    assert [tuple(r) for r in tr.hourly_totals(trips).collect()] == [(dt.date(2025, 1, 6), 8, 3)]
    assert [tuple(r) for r in tr.station_slot_counts(trips).collect()] == [("A", "Here", "40.1", "-73.9", "Monday", 8, 3)]
