"""Each job against the reference SQL that states its result, on the dirty `odd` tables."""

import pytest
from pyspark.sql import functions as F

from demandcast.plans import features, incremental, ingest, ingest_sql
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def odd_db():
    return duck(data_dir("odd"))


def test_incremental_ingest_equals_batch_counts(spark, odd_db):
    folder = data_dir("odd")
    got = incremental.incremental_trip_ingest(spark, folder, files_per_run=40)
    assert_same_rows(got, odd_db, ingest_sql.STATION_HOURLY_COUNTS_SQL)


def test_incremental_ingest_resumes_without_double_counting(spark, odd_db, tmp_path):
    folder = data_dir("sf0.001")
    state = str(tmp_path / "state")
    assert incremental.merge_new_files(spark, folder, state, max_files=30) == 30
    # A run that wrote its table version but stopped before committing leaves no trace.
    incremental.current_table(spark, state).write.mode("overwrite").parquet(f"{state}/station_hourly/version=1")
    while incremental.merge_new_files(spark, folder, state, max_files=50):
        pass
    log = spark.read.parquet(f"{state}/file_log")
    assert log.count() == log.select("path").distinct().count() == spark.read.parquet(
        f"{folder}/ride_files.parquet").count()
    assert_same_rows(incremental.current_table(spark, state), duck(folder), ingest_sql.STATION_HOURLY_COUNTS_SQL)
    bad = {r[0] for r in ingest.listed_files(spark, folder).where(~F.col("header_ok")).select("path").collect()}
    assert bad and {r[0] for r in log.where(F.col("status") == "quarantined").select("path").collect()} == bad


def test_ingest_job_writes_profile_audit_and_summary(spark, odd_db, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "ingest")
    ingest.ingest_trip_history(spark, folder, out_dir=out)
    assert_same_rows(spark.read.parquet(f"{out}/station_profile"), odd_db, ingest_sql.STATION_PROFILE_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/ingest_audit"), odd_db, ingest_sql.INGEST_AUDIT_SQL)
    summary = spark.read.parquet(f"{out}/ingest_summary").first()
    audit = spark.read.parquet(f"{out}/ingest_audit")
    assert summary["files"] == audit.count() and summary["processed"] == audit.where("processed").count()
    assert summary["whitelisted_station_hour_rows"] <= summary["station_hour_rows"]
    # Running it again overwrites the same tables.
    ingest.ingest_trip_history(spark, folder, out_dir=out)
    assert_same_rows(spark.read.parquet(f"{out}/hourly_totals"), odd_db, ingest_sql.SYSTEM_HOURLY_TOTALS_SQL)
