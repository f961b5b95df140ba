"""The incremental ingest of a long file listing."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from demandcast.plans.incremental import committed_batches, incremental_trip_ingest
from demandcast.plans.ingest import station_hourly_counts
from tests.helpers import linked_tables, spark_rows


def test_long_listing_is_merged_in_three_runs(spark, tiny, tmp_path):
    folder = linked_tables(tiny, tmp_path / "tables", without="ride_files")
    listed = pq.read_table(f"{tiny}/ride_files.parquet")
    # Exports without trips, made up for the test.
    more = [
        {"file_id": 10_000 + k, "path": f"2025/202505-none-{k}.csv", "header": "ride_id", "size_bytes": 8, "landed_at": dt.datetime(2025, 6, 5)}
        for k in range(60)
    ]
    pq.write_table(pa.concat_tables([listed, pa.Table.from_pylist(more, schema=listed.schema)]), f"{folder}/ride_files.parquet")
    got = incremental_trip_ingest(spark, folder, str(tmp_path / "state"))
    log = committed_batches(spark, str(tmp_path / "state"))
    assert log.count() == log.select("path").distinct().count() == len(listed) + 60
    assert log.select("batch").distinct().count() == 3
    assert spark_rows(got) == spark_rows(station_hourly_counts(spark, folder))
