"""Near-duplicate documents by probability MinHash.

A document is a set of five-word shingles, weighted by how often they occur.
Each shingle sends arrivals of a Poisson process whose rate is its weight, each
arrival to a random register, and a register keeps the shingle that arrived
first. A shingle is dropped once its next arrival comes later than the last
register was filled, so a long text costs little more than one arrival per
shingle. Two documents agree in a register with the probability Jaccard
similarity of their weights. Half of the registers count every shingle once, so
that a passage repeated over and over in one text cannot hide what it shares.

Registers are banded to find candidates, and every candidate is verified on the
texts. All members of a bucket are compared with its most central member, the
hub. That leaves the pairs whose members are not linked over hubs. Few of them
can be similar, and these share a shingle early on in a common order: two sets
of the wanted similarity have one in common among the first fifth or so of each,
and of the shorter one among the first ninth. The order puts shingles that the
hub lacks first, and of these the ones that the fewest texts around the hub have.
So what is changed in one text alone comes before what the hub alone has changed,
which all others share. Only pairs that meet early on are compared: a large group
of copies costs a few comparisons per copy, and no similar pair of a bucket is
passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.shingles import MULTIPLIER, against_hub, jaccard, mix, shingles
from demandcast.llm.tokens import by_bytes
from demandcast.session import run_dir
from demandcast.sources.tables import read_table

BANDS = 32
ROWS = 6
BATCH_BYTES = 2 << 20


def signatures(text: np.ndarray, code: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Register values (texts x registers) of weighted shingles; 0 where a text has no shingle."""
    first = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    time, step = np.zeros(len(code)), 0
    while len(code):
        step += 1
        draw = mix(code + np.uint64(step * int(MULTIPLIER) % 2**64))
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        slot = text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        kept[slot[won]] = code[won]
        last = first.reshape(texts, registers).max(axis=1)
        open_ = time < last[text]
        text, code, weight, time = text[open_], code[open_], weight[open_], time[open_]
    return kept.reshape(texts, registers)


def band_keys(texts: pa.Array, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per band for each text, and each text's number of distinct shingles."""
    text, code, count = shingles(texts)
    plain = bands // 2
    held = np.concatenate([
        signatures(text, code, 1 + np.log(count), len(texts), (bands - plain) * rows).reshape(len(texts), -1, rows),
        signatures(text, mix(code + MULTIPLIER), np.ones(len(code)), len(texts), plain * rows).reshape(len(texts), -1, rows),
    ], axis=1)
    key = np.zeros((len(texts), bands), np.uint64)
    for k in range(rows):
        key = mix(key * MULTIPLIER + held[:, :, k])
    return key.view(np.int64), np.bincount(text, minlength=len(texts))


def early_shingles(placed: DataFrame, similarity: float) -> DataFrame:
    """The first shingles, by how few texts around the hub have them, of each text that may be similar to another at its hub.

    ``placed`` has row (a number of its own), doc, hub, size, early (of :func:`against_hub`),
    group and main (the groups of doc and hub).
    """
    unlinked = F.col("group") != F.col("main")
    around = placed.join(placed.where(unlinked).select("hub").distinct(), "hub", "left_semi").select(
        "row", "hub", "doc", "size", "group", unlinked.alias("apart"), F.explode("early").alias("shingle")
    )
    spread = around.where("shingle >= 0").groupBy("hub", "shingle").agg(F.count("*").alias("spread"))
    order = Window.partitionBy("row").orderBy(F.col("shingle") < 0, "spread", "shingle")
    return around.join(spread, ["hub", "shingle"], "left").withColumn("place", F.row_number().over(order) - 1).where(
        F.col("place") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-9)
    )


def meeting_pairs(early: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts in different groups that share a shingle of :func:`early_shingles` early enough to be similar."""
    # Two sets need this many shingles in common, so they share one before the last ``needed`` of each.
    needed = lambda sizes: F.ceil(sizes * (similarity / (1 + similarity)) - 1e-9)
    both = needed(F.col("size") + F.col("other.size"))
    alike = (F.col("place") <= F.col("size") - both) & (F.col("other.place") <= F.col("other.size") - both)
    once = F.col("size") <= F.col("other.size")
    shorter = early.where(F.col("place") <= F.col("size") - needed(2 * F.col("size")))

    def meet(short: DataFrame, long: DataFrame) -> DataFrame:
        other = long.select("hub", "shingle", F.struct("doc", "size", "group", "place").alias("other"))
        return short.join(other, ["hub", "shingle"]).where((F.col("group") != F.col("other.group")) & once & alike)

    # Texts linked to the hub are in one group, so one of each pair is apart.
    met = meet(shorter, early.where("apart")).union(meet(shorter.where("apart"), early.where("not apart")))
    return met.select(F.greatest("doc", "other.doc").alias("a"), F.least("doc", "other.doc").alias("b")).distinct()


def find_near_copies(docs: DataFrame, similarity: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``similarity`` or more, directly or over others.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Null
    text counts as empty. Equal texts are always in one group, and so are all texts without words.
    Rows that repeat a doc_id count as one document; rows without a doc_id stay
    alone. Returns one row per row of ``docs``: doc_id, class_id (the smallest id
    of the group) and kept (whether this row stands for its group).
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_copies")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            keys, size = band_keys(batch.column("text"), bands, rows)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(size, pa.int64()), lists],
                names=["doc_id", "digest", "size", "keys"],
            )

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(
        texts.withColumn("digest", F.unhex(F.md5(F.when(F.col("text").rlike(r"[^\x00-\x20]"), F.col("text")).otherwise("")))).mapInArrow(
            sketch, "doc_id long, digest binary, size long, keys array<long>"
        ),
        "sketches",
    )
    leaders = stored(sketches.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("leader")), "leaders")
    members = stored(
        sketches.join(leaders, (F.col("doc_id") == F.col("leader")) & (sketches.digest == leaders.digest), "left_semi")
        .where("size > 0")
        .select("doc_id", "size", F.posexplode("keys").alias("band", "key")),
        "members",
    )

    def with_texts(pairs: DataFrame, a: str, b: str) -> DataFrame:
        side = lambda n: texts.select(F.col("doc_id").alias(n), F.col("text").alias(f"text_{n}"))
        return pairs.join(side(b), b).join(side(a), a).select(a, b, f"text_{a}", f"text_{b}")

    def meet_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text_doc", BATCH_BYTES):
            alike, early = against_hub(batch.column("text_doc"), batch.column("text_hub"), similarity)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("hub"), pa.array(alike >= similarity), early], names=["doc", "hub", "close", "early"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text_a", BATCH_BYTES):
            close = jaccard(batch.column("text_a"), batch.column("text_b")) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(close))

    # A text that others were copied from meets them in most bands, so it has the fullest buckets.
    full = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(full, ["band", "key"]), "shared")
    central = shared.groupBy("doc_id").agg(F.sum("n").alias("central"))
    ranked = stored(shared.join(central, "doc_id"), "ranked")
    rank = F.struct("central", (-F.col("doc_id")).alias("before"))
    hubs = ranked.groupBy("band", "key").agg((-F.max(rank)["before"]).alias("hub"))
    to_hubs = stored(ranked.join(hubs, ["band", "key"]).where("doc_id <> hub").select(F.col("doc_id").alias("doc"), "size", "hub").distinct(), "to_hubs")
    met = stored(
        with_texts(to_hubs, "doc", "hub").mapInArrow(meet_hub, "doc long, hub long, close boolean, early array<long>"), "met"
    )
    links = met.where("close").select(F.col("doc").alias("a"), F.col("hub").alias("b"))
    groups = stored(connected_components(links), "groups")

    group_of = lambda n: groups.select(F.col("node").alias(n), F.col("component").alias(f"{n}_group"))
    placed = stored(
        met.join(to_hubs, ["doc", "hub"]).join(group_of("doc"), "doc", "left").join(group_of("hub"), "hub", "left")
        .select(
            F.monotonically_increasing_id().alias("row"), "doc", "hub", "size", "early",
            F.coalesce("doc_group", "doc").alias("group"), F.coalesce("hub_group", "hub").alias("main"),
        ),
        "placed",
    )
    early = stored(early_shingles(placed, similarity), "early")
    across = stored(meeting_pairs(early, similarity), "across")
    more = stored(with_texts(across, "a", "b").mapInArrow(compare, "a long, b long"), "more_links")
    bridged = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    final = stored(connected_components(bridged), "classes")

    led = sketches.select("doc_id", "digest").join(leaders, "digest", "left")
    found = led.join(final, F.col("leader") == F.col("node"), "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "leader")).alias("class_id")
    )
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which document stands for it."""
    return find_near_copies(read_table(spark, tables_dir, "documents"))
