"""Packing of tokenized documents into training sequences of one fixed size.

Every document is encoded and ended with id 0. Whole windows are cut off
first; what is left of each document is cut into parts, and these are spread over
windows by multiway Karmarkar-Karp differencing, which keeps merging the two
partial partitions with the largest imbalance so that their imbalances cancel
out. The number of windows rises until none is overfull; fewer than one id in a
hundred is padding then.

Each task packs the documents it reads, one bounded batch after another, so
nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.tokens import BATCH_BYTES, TOKENIZER_FILE, by_bytes, text_encoder, tokenizer_path
from demandcast.sources.tables import read_table

#: Sequence ids of one task start this many apart from the next task's.
IDS_PER_TASK = 1 << 40


def spread(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, so that the windows' sums are near equal (balanced multiway differencing)."""
    order = np.argsort(-sizes, kind="stable")
    rows = -(-len(sizes) // windows)
    items = np.full(rows * windows, -1)
    items[: len(sizes)] = order
    sums = np.where(items >= 0, sizes[items], 0)
    heap = []
    for k in range(rows):
        own = slice(k * windows, (k + 1) * windows)
        heap.append((int(sums[own].min() - sums[own].max()), k, sums[own], items[own].reshape(-1, 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, a, a_items = heapq.heappop(heap)
        _, _, b, b_items = heapq.heappop(heap)
        high, low = np.argsort(-a, kind="stable"), np.argsort(b, kind="stable")
        both = a[high] + b[low]
        heapq.heappush(heap, (int(both.min() - both.max()), k, both, np.hstack([a_items[high], b_items[low]])))
    members = heap[0][3]
    window = np.empty(len(sizes), np.int64)
    at, _ = np.nonzero(members >= 0)
    window[members[members >= 0]] = at
    return window


def fill_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The window of each item (1 to ``capacity`` ids), and the number of windows.

    It starts at the least number that could hold all ids and rises until no window
    exceeds its capacity.
    """
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = spread(sizes, windows)
        if np.bincount(window, sizes, windows).max() <= capacity:
            return window, windows
        windows = min(len(sizes), windows + windows // 128 + 1)


def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items cut into ``lengths`` parts: the item and the number within it of each part."""
    item = np.repeat(np.arange(len(lengths)), lengths)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents of the given lengths: document, start, length, sequence, offset; in text order.

    Documents fill whole sequences first. What is left of each is cut into even parts of
    a quarter of a sequence at most, small enough for near-equal windows to be near full.
    """
    whole, left = lengths // capacity, lengths % capacity
    doc, place = places(whole)
    full = [doc, place * capacity, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64)]
    if left.any():
        parts = -(-left // max(1, capacity // 4))
        owner, place = places(parts)
        even, longer = (left // np.maximum(parts, 1))[owner], (left % np.maximum(parts, 1))[owner]
        size = even + (place < longer)
        window, _ = fill_windows(size, capacity)
        # Parts of one document that share a window stay together, in order.
        order = np.lexsort((place, owner, window))
        offset = np.empty(len(size), np.int64)
        offset[order] = np.cumsum(size[order]) - size[order]
        offset -= np.concatenate([[0], np.cumsum(np.bincount(window, size))]).astype(np.int64)[window]
        start = whole[owner] * capacity + place * even + np.minimum(place, longer)
        full = [np.concatenate(x) for x in zip(full, [owner, start, size, window + len(doc), offset])]
    order = np.lexsort((full[1], full[0]))
    return tuple(x[order] for x in full)


def pack_documents(docs: DataFrame, tokenizer: str = TOKENIZER_FILE, capacity: int = 1024) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the end id alone. Repeated rows are packed each for itself; an
    empty table gives no pieces. Returns one row per piece: doc_id, start and
    length in the document's ids, doc_tokens (all its ids), sequence_id, offset
    in the sequence, and ids (binary, unsigned 32-bit little-endian).
    """
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *(T.StructField(n, T.LongType()) for n in longs),
        T.StructField("ids", T.BinaryType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path(tokenizer), True)
        next_id = TaskContext.get().partitionId() * IDS_PER_TASK
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            ids, begins = encoder.encode(batch.column("text"))
            doc, start, length, sequence, offset = pack_lengths(np.diff(begins), capacity)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            columns = [start, length, np.diff(begins)[doc], sequence + next_id, offset]
            next_id += int(sequence.max()) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    *(pa.array(c, pa.int64()) for c in columns),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                ],
                names=["doc_id", *longs, "ids"],
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's ids lie in the packed sequences, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
