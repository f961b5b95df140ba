"""Benchmark passages in training documents, up to a share of edited characters.

A test item with an error budget of k edits is cut into k + 1 pieces. Wherever
the item occurs with at most k edits, one piece at least is untouched, so exact
piece hits find every such place. Each hit is then verified with Myers'
bit-parallel edit distance around the place where the item would lie, unless
more words are missing there than the budget could have changed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import read_table

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
#: Items are searched in blocks of about so many bytes; one block is one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Items under so many characters are only found unchanged and as whole words.
SHORT_ITEM = 32


def plain(text: str) -> str:
    """Lower case, runs of white space as one space."""
    return " ".join(text.lower().split())


def edit_budget(item: str, chars_per_edit: int) -> int:
    return len(item) // chars_per_edit if len(item) >= SHORT_ITEM else 0


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither starts nor ends inside a word."""
    return not any(0 < k < len(text) and text[k - 1].isalnum() and text[k].isalnum() for k in (start, end))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of near-equal size, each with its place in the item."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where that part ends (Myers)."""
    last = 1 << (len(item) - 1)
    mask = (last << 1) - 1
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    up, down, score = mask, 0, len(item)
    best, end = score, 0
    for k, c in enumerate(text, 1):
        eq = where.get(c, 0)
        xv = eq | down
        xh = (((eq & up) + up) ^ up) | eq
        ph, mh = down | ~(xh | up) & mask, up & xh
        score += bool(ph & last) - bool(mh & last)
        ph, mh = ph << 1 & mask, mh << 1 & mask
        up, down = mh | ~(xv | ph) & mask, ph & xv
        if score < best:
            best, end = score, k
    return best, end


@functools.lru_cache(maxsize=1 << 16)
def long_words_first(item: str) -> tuple[str, ...]:
    return tuple(sorted(item.split(), key=len, reverse=True))


def may_match(item: str, text: str, budget: int) -> bool:
    """False if over ``budget`` words of ``item`` are missing in ``text``; one edit changes one word at most."""
    missing = 0
    for word in long_words_first(item):
        if word not in text:
            missing += 1
            if missing > budget:
                return False
    return True


@functools.lru_cache(maxsize=1)
def piece_index(items: tuple[tuple[int, str], ...], chars_per_edit: int):
    """Automaton over the pieces of all items; a piece holds each (item number, place) it comes from."""
    import ahocorasick

    index = ahocorasick.Automaton()
    for number, (_, item) in enumerate(items):
        for place, piece in pieces(item, edit_budget(item, chars_per_edit)):
            index.get(piece, None) or index.add_word(piece, (len(piece), []))
            index.get(piece)[1].append((number, place))
    index.make_automaton()
    return index


def leaks(text: str, items: tuple[tuple[int, str], ...], index, chars_per_edit: int) -> list[tuple[int, int, int]]:
    """(item id, edits, end in the plain text) of every item that lies in ``text``, its best place each.

    ``index`` is the :func:`piece_index` of the items.
    """
    text, found, tried = plain(text), {}, set()
    for end, (size, origins) in index.iter(text):
        for number, place in origins:
            item_id, item = items[number]
            budget = edit_budget(item, chars_per_edit)
            start = end + 1 - size - place
            spot = (number, start // (budget + 1))
            if spot in tried or found.get(item_id, (1,))[0] == 0:
                continue
            tried.add(spot)
            if len(item) < SHORT_ITEM:
                if whole_words(text, start, end + 1):
                    found[item_id] = (0, end + 1)
                continue
            low = max(0, start - 2 * budget - 1)
            near = text[low : max(0, start) + len(item) + 2 * budget + 1]
            if not may_match(item, near, budget):
                continue
            edits, at = best_match(item, near)
            if edits <= budget and edits < found.get(item_id, (budget + 1,))[0]:
                found[item_id] = (edits, low + at)
    return [(i, *x) for i, x in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that hold an item of ``benchmark`` with at most one edit per ``chars_per_edit`` characters.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Letter case and the amount of white space do not
    count. Null texts hold nothing, and null or blank items are not searched. Items
    under 32 characters must occur unchanged and as whole words. Rows that repeat an
    id are searched each for itself. Returns one row per document and item: doc_id,
    item_id, edits, and the passage's end in the document in lower case with
    single spaces.

    A benchmark larger than ``block_bytes`` is searched in blocks, so what a task
    holds of it stays bounded.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    schema = "doc_id long, item_id long, edits long, passage_end long"
    result = spark.createDataFrame([], schema)
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in range(blocks):
        own = benchmark.where((F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) & F.col("text").isNotNull())
        items = tuple((r[0], item) for r in own.select("item_id", "text").distinct().sort("item_id", "text").collect() if (item := plain(r[1])))
        if not items:
            continue
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = piece_index(shared.value, chars_per_edit)
            for batch in batches:
                rows = [
                    (doc, *leak)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for leak in leaks(text.as_py(), shared.value, index, chars_per_edit)
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "item_id", "edits", "passage_end"]
                    )

        result = result.union(texts.mapInArrow(search, schema))
    return result


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
