"""Publishing and reading stage tables (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_parquet(df: DataFrame, path: str, single_file: bool = False, partition_by: list[str] | None = None) -> str:
    """Overwrite a Parquet table; ``single_file`` only for tables known to be small."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage table written by :func:`overwrite_parquet`."""
    return spark.read.parquet(path)
