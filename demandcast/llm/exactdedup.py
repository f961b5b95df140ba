"""Exact duplicates, found through an extendible-hash index on shared files.

The index holds one entry per distinct text and reading task: the first bits
of an entry's hash name its cell, and cells form buckets of a bounded size. A
bucket that is too full is split in two by one more bit, which doubles the
directory where no split has needed that bit before. One owner task then goes
through each bucket in hash order, chains the texts that share a hash, and
compares their bytes.

Copies of a text are folded in the task that reads them, so a text that makes
up a third of all rows adds one entry per task and not one per row. Where that
still leaves many entries, they are dealt out by hash and a salt and folded again,
so no owner gets more of them as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.operators.ordering import ordered_positions
from demandcast.session import run_dir
from demandcast.sources.tables import read_table

#: White space that does not count when texts are compared.
IGNORED = " \t\n\v\f\r"
FOLD_BYTES = 32 << 20
BUCKET_BYTES = 64 << 20
HASH_BITS = 60
#: A text with more entries than this is folded again before one task owns it.
CROWD = 64
ENTRY = "hash long, body binary, copies long, n_points long, doc_id long"


def bucket_directory(loads: DataFrame, depth: int, most: int) -> DataFrame:
    """The bucket of each cell, named by the bucket's first cell.

    ``loads`` has cell (the first ``depth`` hash bits) and load. Starting from
    one bucket, each bucket with a load over ``most`` is split by its next bit,
    so a cell lies in the bucket of its shortest prefix that is not overfull.
    """
    prefixes = loads.select("cell", "load", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(cell, {depth} - bits), {depth} - bits)")
    )
    whole = prefixes.groupBy("bits", "bucket").agg(F.sum("load").alias("total")).where((F.col("total") <= most) | (F.col("bits") == depth))
    shortest = prefixes.join(whole, ["bits", "bucket"]).groupBy("cell").agg(F.min(F.struct("bits", "bucket")).alias("first"))
    return shortest.select("cell", "first.bucket")


def by_owner(placed: DataFrame, directory: DataFrame, depth: int, folder: str) -> DataFrame:
    """Entries with their bucket, one task for each bucket; ``placed`` has the cell of each entry."""
    # Buckets are numbered by the running counts of at most 1024 runs of them.
    numbered, buckets = ordered_positions(
        directory.select("bucket").distinct(), ["bucket"], F.shiftright("bucket", max(0, depth - 10)), "owner"
    )
    # As a table of known size it is broadcast while it is small, and the texts are not shuffled for it.
    directory.join(numbered, "bucket").write.parquet(f"{folder}/owners")
    owned = placed.join(placed.sparkSession.read.parquet(f"{folder}/owners"), "cell")
    return owned.repartitionById(max(1, buckets), F.col("owner").cast("int")).drop("owner")


def fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct text of a run of rows or entries: the row to keep and the number of copies."""
    names = ["hash", "body", "copies", "n_points", "doc_id"]

    def entries(seen: dict) -> pa.RecordBatch:
        rows = [(h, body, *rest) for (h, body), rest in seen.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))], names=names
        )

    seen, size = {}, 0
    for batch in batches:
        for h, body, copies, points, doc in zip(*(batch.column(n).to_pylist() for n in names)):
            old = seen.get((h, body))
            if old is None:
                seen[h, body] = (copies, points, doc)
                size += len(body) + 200
            else:
                seen[h, body] = (old[0] + copies, *better(old[1:], (points, doc)))
            if size > FOLD_BYTES:
                yield entries(seen)
                seen, size = {}, 0
    if seen:
        yield entries(seen)


def fold_crowds(entries: DataFrame, folder: str, most: int) -> DataFrame:
    """Folds texts with more than ``most`` entries again, that many at a time, until none is left."""
    spark, level = entries.sparkSession, 0
    print_of = F.xxhash64("body").alias("print")
    while True:
        crowds = entries.groupBy("hash", print_of).agg(F.count("*").alias("entries")).where(F.col("entries") > most)
        crowds.write.parquet(f"{folder}/crowds_{level}")
        crowds = spark.read.parquet(f"{folder}/crowds_{level}")
        if crowds.isEmpty():
            return entries
        marked = entries.withColumn("print", print_of).join(crowds, ["hash", "print"], "left")
        few = marked.where("entries is null").select(entries.columns)
        # Places in a group of ``most`` come from the salt, so no task holds a whole crowd.
        salt = F.pmod(F.xxhash64("doc_id", "copies", "n_points"), F.ceil(F.col("entries") / most))
        crowded = marked.where("entries is not null").repartition("hash", "print", salt).sortWithinPartitions("hash", "print").select(entries.columns)
        few.unionByName(crowded.mapInArrow(fold_copies, ENTRY)).write.parquet(f"{folder}/folded_{level}")
        entries = spark.read.parquet(f"{folder}/folded_{level}")
        level += 1


def better(a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
    """Of two rows (code points, doc_id) the longer one, then the one with the smaller id."""
    return a if (-a[0], a[1]) <= (-b[0], b[1]) else b


def chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries in hash order, one row per distinct text: digest, row to keep and group size."""
    import hashlib

    def groups(chain: list) -> list[tuple]:
        return [(hashlib.sha256(body).digest(), doc, n) for body, n, _, doc in chain]

    last, chain = None, []
    for batch in batches:
        out = []
        for h, body, n, points, doc in zip(*(batch.column(c).to_pylist() for c in ("hash", "body", "copies", "n_points", "doc_id"))):
            if h != last:
                out += groups(chain)
                last, chain = h, []
            for link in chain:
                if link[0] == body:
                    link[1] += n
                    link[2:] = better((link[2], link[3]), (points, doc))
                    break
            else:
                chain.append([body, n, points, doc])
        if out:
            yield index_rows(out)
    if chain:
        yield index_rows(groups(chain))


def index_rows(rows: list[tuple]) -> pa.RecordBatch:
    digest, keep, size = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(digest, pa.binary()), pa.array(keep, pa.int64()), pa.array(size, pa.int64())],
        names=["digest", "keep_id", "group_size"],
    )


def find_exact_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, hash_bits: int = HASH_BITS, crowd: int = CROWD) -> DataFrame:
    """Groups documents whose texts are equal but for white space.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Null
    text counts as empty, and all empty texts are equal. Of equal texts the row
    with the most code points stays, then the one with the smallest id; rows that
    repeat a doc_id and text share one fate. Returns one row per document:
    doc_id, keep_id, group_size (rows), kept and text_sha256 of the text without
    white space. An empty table gives an empty result.

    ``hash_bits`` is the width of the index's hash, 4 to 60.
    """
    spark = docs.sparkSession
    index = run_dir(spark, "exact_copies")
    text = F.coalesce("text", F.lit(""))
    body = F.translate(text, IGNORED, "")
    digest = F.sha2(body, 256)
    number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    rows = docs.select(
        F.shiftright(number, 60 - hash_bits).alias("hash"), body.cast("binary").alias("body"), F.lit(1).cast("long").alias("copies"),
        F.length(text).cast("long").alias("n_points"), F.col("doc_id").cast("long").alias("doc_id"),
    )
    rows.mapInArrow(fold_copies, ENTRY).write.parquet(f"{index}/entries")
    entries = fold_crowds(spark.read.parquet(f"{index}/entries"), index, crowd)

    size = F.octet_length("body") + 64
    total = entries.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    depth = min(hash_bits, max(1, (4 * total // bucket_bytes).bit_length()))
    placed = entries.withColumn("cell", F.shiftright("hash", hash_bits - depth))
    loads = placed.groupBy("cell").agg(F.sum(size).alias("load"))
    bucket_directory(loads, depth, bucket_bytes).write.parquet(f"{index}/directory")
    directory = spark.read.parquet(f"{index}/directory")
    owned = by_owner(placed, directory, depth, index).sortWithinPartitions("hash").drop("cell", "bucket")
    owned.mapInArrow(chain_texts, "digest binary, keep_id long, group_size long").write.parquet(f"{index}/texts")

    texts = spark.read.parquet(f"{index}/texts")
    found = docs.select("doc_id", F.unhex(digest).alias("digest")).join(texts, "digest")
    return found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, whether it stays and which copy stands for it."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
