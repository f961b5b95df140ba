"""Web archives (WARC 1.1) without repeated payloads.

Crawls fetch many pages whose content they have seen before. Here the headers of
all records are shuffled by payload digest, and of each payload the latest record
keeps it. The others become revisit records, which name that record and hold no
payload. New archives are then written with fresh headers.

Spark's text source does the reading and writing, so archives may lie wherever
Spark has a file system for, and an interrupted task leaves no half-written file.
Archives are gzip files; one task reads a file from start to end, record by record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet
from demandcast.sources.tables import read_table

END = "\r\n\r\n"
VERSION = "WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
RECORD = "record_id string, type string, date string, url string, refers_to string, digest string, payload_bytes long"
WITH_PAYLOAD = f"{RECORD}, http binary, payload binary"
OUT_BYTES = 16 << 20


def header_line(name: str, value: Column) -> Column:
    """A header line; none if the value is null. Characters that would end the line are left out."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.translate(value, "\r\n", "")), F.lit(""))


def write_archives(records: DataFrame, folder: str) -> str:
    """Writes records to gzip archives under ``folder`` (overwriting).

    ``records``: record_id (a URI), date (UTC, ISO 8601), url, refers_to (the id of the
    record with the payload, for revisits; else null), digest (SHA-1 of the payload, hex),
    http (header of the response, with its empty line) and payload (binary).
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.col("http"), F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit(VERSION + "1"),
        header_line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header_line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        header_line("WARC-Date", F.col("date")),
        header_line("WARC-Target-URI", F.col("url")),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header_line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        header_line("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        header_line("Content-Type", F.lit("application/http;msgtype=response")),
        header_line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(END),
    )
    text = records.withColumn("block", block).select(F.concat(header.cast("binary"), F.col("block")).cast("string").alias("value"))
    text.write.mode("overwrite").option("compression", "gzip").option("lineSep", END).text(folder)
    return folder


def whole_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record.

    ``pieces`` are (file, text between two places that read like the start of a record).
    A payload may hold such places too, so pieces are joined until the length is right.
    A record that its file cuts short is left out.
    """
    file, held, missing = None, [], 0
    for path, piece in pieces:
        if path != file:
            # What stands before the first record of a file is no record.
            file, held, missing = path, [], 0
            continue
        held.append(VERSION.encode() + piece if held else piece)
        missing -= len(held[-1])
        if missing > 0:
            continue
        data = b"".join(held)
        head, found, _ = data.partition(END.encode())
        if not found:
            held, missing = [data], 0
            continue
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in lines}
        begin, size = len(head) + len(END), int(fields.get("content-length") or 0)
        if len(data) < begin + size:
            held, missing = [data], begin + size - len(data)
            continue
        yield fields, data[begin : begin + size]
        held, missing = [], 0


def digest_hex(text: str | None) -> str | None:
    """A labelled SHA-1 digest, in base 32 or hexadecimal, as bare lower-case hex; null for other kinds."""
    kind, _, value = (text or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Response and revisit records of all archives in ``folder``, with their payloads if wanted.

    Returns record_id, type, date, url, refers_to, digest (computed from the payload; a
    revisit's own is taken from its header) and payload_bytes (null for revisits), then
    http and payload.
    """
    raw = spark.read.option("lineSep", VERSION).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("value")
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string()))
                            for f in (WITH_PAYLOAD if payloads else RECORD).split(", ")])
        bare = lambda uri: uri.strip("<>") if uri else None
        pieces = ((p.as_py(), v.as_py()) for b in batches for p, v in zip(b.column("path"), b.column("value")))
        rows, size = [], 0
        for fields, block in whole_records(pieces):
            kind = fields.get("warc-type")
            if kind not in ("response", "revisit"):
                continue
            head, end, payload = block.partition(END.encode())
            full = kind == "response"
            row = {
                "record_id": bare(fields.get("warc-record-id")), "type": kind, "date": fields.get("warc-date"),
                "url": fields.get("warc-target-uri"), "refers_to": bare(fields.get("warc-refers-to")),
                "digest": hashlib.sha1(payload).hexdigest() if full else digest_hex(fields.get("warc-payload-digest")),
                "payload_bytes": len(payload) if full else None,
            }
            if payloads:
                row |= {"http": head + end, "payload": payload}
                size += len(block)
            rows.append(row)
            size += 500
            if size > OUT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return raw.mapInArrow(parse, WITH_PAYLOAD if payloads else RECORD)


def later(record: str = "record_id") -> Column:
    """Orders records by date, then by id, where a longer id is larger."""
    return F.struct("date", F.length(record), record)


def deduplicate_archives(spark: SparkSession, source: str, target: str, least_bytes: int = 1000, order: Column | None = None) -> str:
    """Copies archives from ``source`` to ``target``, each payload of ``least_bytes`` and more once.

    The last record by ``order`` (default :func:`later`) keeps the payload. Others that
    have it become revisits of that record, and revisits in ``source`` are pointed to it.
    A revisit whose payload no archive holds stays as it is. Records that repeat the id of
    the one with the payload keep theirs.
    """
    headers = read_archives(spark, source).where(F.col("digest").isNotNull())
    long_enough = (F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)
    kept = headers.groupBy("digest").agg(
        F.max_by(F.when(long_enough, F.col("record_id")), F.when(long_enough, later() if order is None else order)).alias("keeper"),
        F.max_by(F.when(F.col("type") == "response", F.col("record_id")), F.when(F.col("type") == "response", later())).alias("original"),
        F.count("*").alias("records"),
    ).where("records > 1").select("digest", "keeper", "original")
    stored = read_parquet(spark, overwrite_parquet(kept, f"{run_dir(spark, 'archive_payloads')}/kept"))
    records = read_archives(spark, source, payloads=True).join(stored, "digest", "left")
    other = F.when(F.col("keeper") != F.col("record_id"), F.col("keeper"))
    refers_to = F.when(F.col("type") == "revisit", F.coalesce("keeper", "original", "refers_to")).otherwise(other)
    return write_archives(records.withColumn("refers_to", refers_to), target)


def resolved_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of archives, where revisits have the payload_bytes of the record that they refer to."""
    records = read_parquet(spark, overwrite_parquet(read_archives(spark, folder), f"{run_dir(spark, 'archive_records')}/headers"))
    sizes = records.where("type = 'response'").groupBy("record_id").agg(F.max("payload_bytes").alias("full"))
    own, revisits = records.where("type = 'response'"), records.where("type = 'revisit'")
    joined = revisits.drop("payload_bytes").join(sizes.withColumnRenamed("record_id", "refers_to"), "refers_to", "left")
    return own.unionByName(joined.withColumnRenamed("full", "payload_bytes"))


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages (page_id, url, html) to archives, deduplicates them, and reads back what became of each page.

    Archives lie under ``crawled`` and ``deduplicated`` in ``folder``. Null html counts as
    an empty payload; a null url leaves its header line out. Of equal payloads of 1000
    bytes and more the page with the largest id keeps it. Returns page_id, payload_bytes,
    payload_digest, record_type and refers_to (a page_id; null for responses). Rows that
    repeat a page_id all keep the payload if that page does. An empty table gives an
    empty result.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.col("url").cast("string").alias("url"), F.lit(None).cast("string").alias("refers_to"),
        F.sha1(payload).alias("digest"), F.lit(HTML_HEADER).cast("binary").alias("http"), payload.alias("payload"),
    )
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    write_archives(captures, f"{folder}/crawled")
    deduplicate_archives(spark, f"{folder}/crawled", f"{folder}/deduplicated", order=F.struct(number("record_id")))
    return resolved_records(spark, f"{folder}/deduplicated").select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it lies in deduplicated web archives."""
    return archive_pages(spark, read_table(spark, tables_dir, "pages"), run_dir(spark, "web_archives"))
