"""Whole trips with both ends, from the landed tables of every layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.schemas import JOURNEY_COLUMN_ALIASES, LANDED_TRIP_LAYOUTS, landed_column_name, string_schema
from demandcast.sources.tables import table_path
from demandcast.sources.trips import null_if_token


def raw_layout(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One landed trip table, every field as text."""
    path = table_path(tables_dir, table)
    return spark.read.schema(string_schema(spark.read.parquet(path).columns)).parquet(path)


def as_journeys(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of any layout under the names of ``JOURNEY_COLUMN_ALIASES``, with the ``keep`` columns.

    Null-like tokens become nulls, and so does a column that the layout lacks.
    """
    def named(column: str, aliases: tuple[str, ...]) -> F.Column:
        found = [null_if_token(F.col(c)) for c in dict.fromkeys(map(landed_column_name, aliases)) if c in rows.columns]
        return (found[0] if found else F.lit(None).cast("string")).alias(column)

    return rows.select(*(named(c, a) for c, a in JOURNEY_COLUMN_ALIASES.items()), *keep)


def landed_journeys(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = tuple(LANDED_TRIP_LAYOUTS)) -> DataFrame:
    """The trips of all layouts, repeated rows included."""
    return reduce(DataFrame.unionByName, (as_journeys(raw_layout(spark, tables_dir, t)) for t in tables))
