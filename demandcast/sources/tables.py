"""Readers for the landed Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Where one landed table lies."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def ride_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of landed trip files: file_id, path, header, size_bytes, landed_at."""
    return read_table(spark, tables_dir, "ride_files")


def weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored monthly weather archive responses."""
    return read_table(spark, tables_dir, "weather_payloads")
