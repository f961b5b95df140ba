"""Streaming totals and alerts: files landing in waves, restarted from the checkpoint in between.

The trip rows are made up for the test.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from demandcast.schemas import CURRENT_HEADER, landed_column_name
from demandcast.streaming.hourly_totals import run_hourly_totals_stream
from demandcast.streaming.silent_stations import run_silent_stations_stream

COLUMNS = [landed_column_name(f) for f in CURRENT_HEADER] + ["source_file"]


def _trip(started_at, station="7", lat="40.7"):
    row = {c: None for c in COLUMNS}
    row.update(ride_id="x", started_at=started_at, start_station_id=station, start_station_name="S " + station,
               start_lat=lat, start_lng="-74.0")
    return row


def _land(folder, name, rows, source):
    for r in rows:
        r["source_file"] = source
    table = pa.Table.from_pylist(rows, schema=pa.schema([(c, pa.string()) for c in COLUMNS]))
    pq.write_table(table, os.path.join(folder, name))


def test_stream_restart_counts_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    folders = str(landing)
    sink, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")

    _land(str(landing), "a.parquet", [_trip("2025-01-20 08:01:00"), _trip("2025-01-20 08:30:00"),
                                      _trip("2025-01-20 09:00:00", lat=None), _trip("bad time")], "2025/202501-a.csv")
    first = {(r["date"], r["hour"]): r["total"] for r in run_hourly_totals_stream(spark, folders, sink, checkpoint).collect()}
    assert first == {(dt.date(2025, 1, 20), 8): 2}

    # A late row for an hour already reported, and a new hour, land after the restart.
    _land(str(landing), "b.parquet", [_trip("2025-01-20 08:45:00"), _trip("2025-02-03 17:10:00")], "2025/202502-b.csv")
    second = {(r["date"], r["hour"]): r["total"] for r in run_hourly_totals_stream(spark, folders, sink, checkpoint).collect()}
    assert second == {(dt.date(2025, 1, 20), 8): 3, (dt.date(2025, 2, 3), 17): 1}

    # Nothing new: a third run changes nothing.
    third = {(r["date"], r["hour"]): r["total"] for r in run_hourly_totals_stream(spark, folders, sink, checkpoint).collect()}
    assert third == second


def test_file_stamped_long_before_the_last_one_counts_after_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")
    _land(str(landing), "new.parquet", [_trip("2025-03-01 08:00:00")], "2025/202503-a.csv")
    run_hourly_totals_stream(spark, str(landing), sink, checkpoint)
    _land(str(landing), "old.parquet", [_trip("2025-03-01 08:10:00")], "2025/202503-b.csv")
    month_ago = os.path.getmtime(landing / "new.parquet") - 30 * 86400
    os.utime(landing / "old.parquet", (month_ago, month_ago))
    assert [r["total"] for r in run_hourly_totals_stream(spark, str(landing), sink, checkpoint).collect()] == [2]


def test_streams_keep_their_state_in_few_tasks(spark, tmp_path):
    busy = spark.newSession()
    busy.conf.set("spark.sql.shuffle.partitions", "40")
    (tmp_path / "landing").mkdir()
    _land(str(tmp_path / "landing"), "a.parquet", [_trip("2025-01-20 08:01:00")], "2025/202501-a.csv")
    totals = run_hourly_totals_stream(busy, str(tmp_path / "landing"), str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
    assert [r["total"] for r in totals.collect()] == [1]
    run_silent_stations_stream(busy, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "alerts_checkpoint"))
    for checkpoint in ("checkpoint", "alerts_checkpoint"):
        assert len([t for t in os.listdir(tmp_path / checkpoint / "state" / "0") if t.isdigit()]) <= 4


def silent_spells(starts, hours=24):
    """Silences of each station, recomputed from all its trip starts."""
    gap, latest, found = dt.timedelta(hours=hours), max(t for _, t in starts), set()
    for station in {s for s, _ in starts}:
        own = sorted({t for s, t in starts if s == station})
        found |= {(station, a, b) for a, b in zip(own, own[1:]) if b - a >= gap}
        if latest - own[-1] >= gap:
            found.add((station, own[-1], None))
    return found


def test_silences_are_corrected_by_late_trips_and_survive_a_restart(spark, tmp_path):
    rng, start = random.Random(8), dt.datetime(2024, 5, 1)
    starts = [(f"s{k % 3}", start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 30))) for k in range(90)]
    starts += [("exact", start), ("exact", start + dt.timedelta(days=1)), ("exact", start + dt.timedelta(days=2, microseconds=-1))]
    rng.shuffle(starts)
    landing, seen = str(tmp_path / "landing"), []
    for part in range(3):
        new = starts[part::3]
        seen += new
        rows = [(s, str(t), "x") for s, t in new * 2] + [(None, str(start), "x"), ("s0", "no time", "x")]
        spark.createDataFrame(rows, "start_station_id string, started_at string, source_file string").coalesce(2).write.mode("append").parquet(landing)
        got = run_silent_stations_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
        assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == silent_spells(seen)
    changes = {r[0] for r in spark.read.parquet(str(tmp_path / "out" / "changes")).select("change").distinct().collect()}
    assert {"raised", "withdrawn", "corrected"} <= changes
    # Nothing new has landed.
    again = run_silent_stations_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
    assert {tuple(r) for r in again} == silent_spells(seen)
