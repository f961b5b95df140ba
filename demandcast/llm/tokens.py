"""Token counts of whole texts, by the vocabulary file of a public tokenizer.

Texts are encoded in Arrow batches of a bounded number of bytes, inside the
tasks that read them; only lengths leave the tasks. A text is cut where white
space follows another character. A byte-level vocabulary never joins the two
sides of such a place, so the parts encode exactly as the whole text does, a
very long text costs no more memory than a batch, and parts seen before (most
words) are looked up instead of encoded again.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 8 << 20
CACHE_BYTES = 48 << 20

#: A character that is not white space, then ASCII white space.
CUT = r"([^\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])([\t-\r ])"


def tokenizer_path(name: str) -> str:
    """A path as it is; a bare file name is looked up in the folder that TOKENIZER_DIR names."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def parts_encode_alone(spec: dict) -> bool:
    """Whether cutting texts before white space leaves this tokenizer's ids unchanged."""
    pre = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    return (
        spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not any(a["lstrip"] or a["rstrip"] or any(c.isspace() for c in a["content"]) for a in added)
    )


class TextEncoder:
    """Encodes Arrow arrays of texts with a ``tokenizers`` file, remembering the parts it has seen.

    The memory of parts is bounded by ``CACHE_BYTES``. Entry 0 stands for the
    id that ends a document.
    """

    def __init__(self, path: str, keep_ids: bool, end_id: int = 0):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            self.cuts = parts_encode_alone(json.load(f))
        self.keep_ids, self.end_id = keep_ids, end_id
        self._forget()

    def _forget(self) -> None:
        self.parts = pa.array([None], pa.string())
        self.sizes = np.ones(1, np.int64)
        self.ids = pa.array([np.array([self.end_id], "<u4").tobytes()], pa.binary())

    def _learn(self, parts: pa.Array) -> None:
        sizes, ids = [], array("I")
        texts = parts.to_pylist()
        for at in range(0, len(texts), 4096):
            for e in self.tokenizer.encode_batch_fast(texts[at : at + 4096], add_special_tokens=False):
                sizes.append(len(e))
                if self.keep_ids:
                    ids.extend(e.ids)
        self.parts = pa.concat_arrays([self.parts, parts])
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64)])
        if self.keep_ids:
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * 4
            new = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.array(ids, "<u4"))])
            self.ids = pa.concat_arrays([self.ids, new])

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each part of all texts its entry, and where each text's parts begin."""
        if self.parts.nbytes + self.ids.nbytes + self.sizes.nbytes > CACHE_BYTES:
            self._forget()
        if self.cuts:
            marks = (chr(c) for c in (*range(9), *range(0xE000, 0xF900)))
            mark = next(m for m in marks if not pc.any(pc.match_substring(texts, m)).as_py())
            split = pc.split_pattern(pc.replace_substring_regex(texts, CUT, rf"\1{mark}\2"), mark)
            starts, parts = np.asarray(split.offsets), split.values
            starts, parts = starts - starts[0], parts[starts[0] : starts[-1]]
        else:
            starts, parts = np.arange(len(texts) + 1), texts
        coded = parts.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.parts, skip_nulls=True)
        new = coded.dictionary.filter(known.is_null())
        entry = known.fill_null(-1).to_numpy().copy()
        entry[entry < 0] = len(self.parts) + np.arange(len(new))
        if len(new):
            self._learn(new)
        return entry[coded.indices.to_numpy()], starts

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        entries, starts = self._parts(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.sizes[entries])])[starts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, each text followed by the end id, and where each text begins."""
        entries, starts = self._parts(texts)
        entries = np.insert(entries, starts[1:], 0)
        starts = starts + np.arange(len(starts))
        begins = np.concatenate([[0], np.cumsum(self.sizes[entries])])[starts]
        found = self.ids.take(pa.array(entries))
        return np.frombuffer(found.buffers()[2], "<u4", count=begins[-1]), begins


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, keep_ids: bool) -> TextEncoder:
    """One encoder per worker process, so that its tasks share what it remembers."""
    return TextEncoder(path, keep_ids)


class PieceCounter:
    """Counts ids with a ``sentencepiece`` model; texts are encoded whole."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        return np.array([len(x) for x in self.model.encode(texts.to_pylist(), num_threads=1)], np.int64)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def count_tokens(docs: DataFrame, tokenizer: str = TOKENIZER_FILE, limit: int = 512) -> DataFrame:
    """Byte and token counts of every document's whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null text
    counts as empty (0 bytes, 0 tokens). Repeated rows are counted each for
    itself, and an empty table gives an empty result. Returns doc_id, n_bytes,
    n_tokens and over_limit (more than ``limit`` tokens).
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path(tokenizer)
        encoder = PieceCounter(path) if path.endswith(".model") else text_encoder(path, False)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(encoder.lengths(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to budget a training run and find texts over the context size."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
