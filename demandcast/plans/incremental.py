"""Restartable incremental trip ingest.

Landed files are merged in landing order, any number of files per run. A run
scans only the trips of its files and rewrites only the months that they touch:
the stored table is partitioned by month, and each run writes a new version of
its months. The run's entry in the file log is one file, written last, and is the
commit. A run that stops half-way leaves months without a log entry, which later
runs overwrite, so no file is ever counted twice or partially. Files whose header
lacks a logical column are quarantined in the log and never merged.
"""

from __future__ import annotations

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from demandcast.operators import trips as tr
from demandcast.plans.ingest import harmonize_trip_schemas, listed_files
from demandcast.schemas import STATION_HOURLY
from demandcast.session import run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet

log = logging.getLogger(__name__)

STORED = StructType([*STATION_HOURLY, StructField("month", IntegerType())])
#: A listing is merged in so many runs, or in fewer of this many files.
RUNS, FEW_FILES = 3, 50
FILE_LOG = "path string, status string, batch int, months array<int>"


def committed_batches(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The file log: path, status ('merged' or 'quarantined'), batch, and the months its batch wrote."""
    try:
        return spark.read.schema(FILE_LOG).parquet(f"{state_dir}/file_log")
    except AnalysisException:
        return None


def current_table(spark: SparkSession, state_dir: str, months: list[int] | None = None) -> DataFrame:
    """The stored station-hour table, or some months of it, as of the last committed run."""
    log_df = committed_batches(spark, state_dir)
    latest: dict[int, list[int]] = {}
    if log_df is not None:
        written = log_df.select("batch", F.explode("months").alias("month")).groupBy("month").agg(F.max("batch"))
        for month, batch in written.collect():
            if months is None or month in months:
                latest.setdefault(batch, []).append(month)
    parts = [
        # With the schema given, no job reads it from a file first.
        spark.read.schema(STORED).parquet(f"{state_dir}/station_hourly/version={batch}")
        .where(F.col("month").isin(own)).drop("month")
        for batch, own in sorted(latest.items())
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], STATION_HOURLY)


def merge_new_files(spark: SparkSession, tables_dir: str, state_dir: str, max_files: int | None = None) -> int:
    """Merge up to ``max_files`` not-yet-merged files, oldest landing first. Returns files taken."""
    log_df = committed_batches(spark, state_dir)
    files = listed_files(spark, tables_dir)
    batch = 0
    if log_df is not None:
        files = files.join(log_df.select("path"), "path", "left_anti")
        # A first run that stopped while it wrote its entry leaves an empty log.
        batch = log_df.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    ordered = files.orderBy("landed_at", "path")
    if max_files is not None:
        ordered = ordered.limit(max_files)
    # The file list of one run is small (a listing, not trip rows).
    taken = ordered.select("path", "header_ok").collect()
    if not taken:
        return 0
    good = [r["path"] for r in taken if r["header_ok"]]
    trips = harmonize_trip_schemas(spark, tables_dir).where(F.col("source_file").isin(good))
    month = (F.year("date") * 100 + F.month("date")).alias("month")
    counted = tr.station_hourly_counts(tr.parse_trip_times(trips))
    new = read_parquet(spark, overwrite_parquet(counted, f"{state_dir}/new_counts/batch={batch}"))
    months = sorted(r[0] for r in new.select(month).distinct().collect())
    if months:
        merged = (
            current_table(spark, state_dir, months).unionByName(new)
            .groupBy(*tr.STATION_HOUR_KEYS).agg(F.sum("hourly_count").cast("long").alias("hourly_count"))
            .select("*", month).hint("rebalance", "month")
        )
        overwrite_parquet(merged, f"{state_dir}/station_hourly/version={batch}", partition_by=["month"])
    entries = pa.table({
        "path": [r["path"] for r in taken], "status": ["merged" if r["header_ok"] else "quarantined" for r in taken],
        "batch": [batch] * len(taken), "months": pa.array([months] * len(taken), pa.list_(pa.int32())),
    })
    spark.createDataFrame(entries, FILE_LOG).coalesce(1).write.mode("append").parquet(f"{state_dir}/file_log")
    log.info("incremental ingest: batch %s merged %s files, quarantined %s", batch, len(good), len(taken) - len(good))
    return len(taken)


def incremental_trip_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Run the incremental ingest until every listed file is merged; return the stored table.

    Every run scans the trip tables for the rows of its files. Unless ``files_per_run`` says
    otherwise, a long listing is therefore merged in ``RUNS`` runs, not in ever more of them.
    """
    state_dir = state_dir or run_dir(spark, "incremental")
    if files_per_run is None:
        files_per_run = max(FEW_FILES, -(-listed_files(spark, tables_dir).count() // RUNS))
    while merge_new_files(spark, tables_dir, state_dir, files_per_run):
        pass
    return current_table(spark, state_dir)
