"""Trip sources: landed per-layout tables and raw CSV trees, harmonized to one shape.

Trip exports changed their header three times. Every field is kept as text;
for each logical column the first header alias present is used, and a layout
missing any logical column is rejected (reported, never fatal). The result of
every reader is the harmonized trip frame:

    source_file, started_at, start_station_id, start_station_name, start_lat, start_lng

all strings, with null-like tokens turned into real nulls.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.schemas import (
    HARMONIZED_TRIPS,
    LANDED_TRIP_LAYOUTS,
    LOGICAL_TRIP_COLUMNS,
    NULL_TOKENS,
    TRIP_COLUMN_ALIASES,
    landed_column_name,
    string_schema,
)
from demandcast.session import run_dir
from demandcast.sources.tables import table_path

log = logging.getLogger(__name__)


def trip_columns(available: Iterable[str], written_as: Callable[[str], str] = str) -> dict[str, str]:
    """For each logical column its preferred spelling among ``available``; columns without one are left out.

    ``written_as`` turns a header spelling into the name it has in ``available``.
    """
    ranked = [
        (rank, logical, written_as(alias))
        for logical, aliases in TRIP_COLUMN_ALIASES.items() for rank, alias in enumerate(aliases)
    ]
    usable = sorted(set(ranked), reverse=True)
    return {logical: name for _, logical, name in usable if name in set(available)}


def null_if_token(c: Column) -> Column:
    """Turn exact null-like tokens into null; every other text stays unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def header_fields(header: Column) -> Column:
    """Header text split at commas with surrounding double quotes removed."""
    return F.transform(F.split(header, ","), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def header_ok(header: Column) -> Column:
    """True when the header names at least one alias of every logical trip column."""
    fields = header_fields(header)

    def names_one_of(aliases):
        return lambda f: f.isin(*aliases)

    ok = F.lit(True)
    for aliases in TRIP_COLUMN_ALIASES.values():
        ok = ok & F.exists(fields, names_one_of(aliases))
    return F.coalesce(ok, F.lit(False))


def harmonize_layout(
    rows: DataFrame, written_as: Callable[[str], str] = landed_column_name, source_file: Column | None = None,
) -> DataFrame:
    """Project one layout's rows onto the logical trip columns, by the columns that ``rows`` really has.

    Raises ValueError when the layout lacks a logical column.
    """
    found = trip_columns(rows.columns, written_as)
    if len(found) < len(LOGICAL_TRIP_COLUMNS):
        raise ValueError(f"trip layout lacks a required column: {rows.columns}")
    src = source_file if source_file is not None else F.col("source_file")
    return rows.select(
        src.cast("string").alias("source_file"),
        *[null_if_token(F.col(f"`{found[c]}`").cast("string")).alias(c) for c in LOGICAL_TRIP_COLUMNS],
    )


@dataclass
class TripScan:
    """Harmonized trips plus the layouts that were rejected."""

    trips: DataFrame
    rejected: list[tuple[str, ...]] = field(default_factory=list)


def landed_trips(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = tuple(LANDED_TRIP_LAYOUTS)) -> TripScan:
    """Harmonized trips from the landed per-layout tables of ``tables_dir``.

    Each table is read with a declared all-string schema of the columns it holds.
    One that lacks a logical column is reported and skipped.
    """
    parts, rejected = [], []
    for table in tables:
        path = table_path(tables_dir, table)
        columns = spark.read.parquet(path).columns
        try:
            parts.append(harmonize_layout(spark.read.schema(string_schema(columns)).parquet(path)))
        except ValueError:
            log.warning("skipping trip table %s: a logical column is missing in %s", table, columns)
            rejected.append(tuple(columns))
    if not parts:
        return TripScan(spark.createDataFrame([], HARMONIZED_TRIPS), rejected)
    trips = parts[0]
    for p in parts[1:]:
        trips = trips.unionByName(p)
    return TripScan(trips, rejected)


# --- raw CSV trees ---------------------------------------------------------

#: How many unusable headers are reported by name.
EXAMPLES = 20
_FIRST_LINE = T.StructType([T.StructField("path", T.StringType()), T.StructField("header", T.StringType())])


def list_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` under ``root`` with its header line (path, header).

    The listing is distributed (file contents are not read by the listing),
    and each task opens its files only to read their first line.
    """
    # Defined here so it is shipped to the Python workers by value.
    def _read_first_lines(batches):
        """Read only the first line of each file, on the executors."""
        from urllib.parse import quote

        import pandas as pd
        from pyarrow import fs as pafs

        for batch in batches:
            headers = []
            for path in batch["path"]:
                if "://" in path:
                    scheme, rest = path.split("://", 1)
                    uri = f"{scheme.replace('s3a', 's3')}://{quote(rest, safe='/:@')}"
                else:
                    uri = "file://" + quote(path[len("file:"):] if path.startswith("file:") else path)
                filesystem, inner = pafs.FileSystem.from_uri(uri)
                with filesystem.open_input_stream(inner) as stream:
                    chunk = b""
                    while b"\n" not in chunk:
                        block = stream.read(65536)
                        if not block:
                            break
                        chunk += block
                headers.append(chunk.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r"))
            yield pd.DataFrame({"path": batch["path"], "header": headers})

    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path")
    )
    return listing.mapInPandas(_read_first_lines, _FIRST_LINE)


def _csv_fields(header: str) -> list[str]:
    return [f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f for f in header.split(",")]


def listed_path(uri: Column) -> Column:
    """A file's path as folder listings write it, from its percent-encoded form."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def scan_trip_csv(spark: SparkSession, root: str) -> tuple[TripScan, DataFrame]:
    """Harmonized trips from a tree of CSV exports with changing headers.

    Files are grouped by their exact header and each group is read in one scan
    with a declared all-string schema, so fields never shift between layouts.
    Fields may hold line breaks, so one task reads a file from start to end.
    Returns the scan and the file listing (path, header) for auditing. Files with
    an unusable header are all in the listing; the scan names ``EXAMPLES`` of
    their headers at most, as every such file may have its own.
    """
    found = f"{run_dir(spark, 'trip_files')}/listing"
    list_trip_files(spark, root).write.parquet(found)
    files = spark.read.parquet(found)
    unusable = files.where(~header_ok(F.col("header"))).select("header").distinct().limit(EXAMPLES).collect()
    rejected = [tuple(_csv_fields(r["header"])) for r in unusable]
    for fields in rejected:
        log.warning("skipping files with header %r: a logical column is missing", fields)
    parts = []
    usable = files.where(header_ok(F.col("header")))
    for header in [r["header"] for r in usable.select("header").distinct().collect()]:
        fields = _csv_fields(header)
        paths = [r["path"] for r in usable.where(F.col("header") == header).select("path").collect()]
        raw = (
            spark.read.schema(string_schema(fields))
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("mode", "PERMISSIVE")
            .option("escape", "\"")
            .option("multiLine", "true")
            .csv(paths)
        )
        parts.append(harmonize_layout(raw, str, listed_path(F.col("_metadata.file_path"))))
    if not parts:
        return TripScan(spark.createDataFrame([], HARMONIZED_TRIPS), rejected), files
    trips = parts[0]
    for p in parts[1:]:
        trips = trips.unionByName(p)
    return TripScan(trips, rejected), files
