"""Language of texts by a string kernel.

Two texts are alike if they share many different runs of one to four bytes (a
blended-spectrum presence kernel, normalised by text size). A few labelled texts
serve as landmarks: the Nystroem method turns kernel values against them into
features, on which one ridge regression per language is fitted. The kernel is
linear in the runs that the landmarks hold, so the fitted model is one small
matrix of runs by languages, and a batch of texts is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.tokens import by_bytes
from demandcast.sources.tables import read_table

LONGEST_RUN = 4
CELL_BITS = 18
BATCH_BYTES = 2 << 20
SCORED_BYTES = 128 << 20
UNKNOWN = "und"


def cells(data: np.ndarray, run: int) -> np.ndarray:
    """The cell of each run of ``run`` bytes, by a hash of ``CELL_BITS`` bits; one per start."""
    code = np.full(max(0, len(data) - run + 1), run, np.uint32)
    for k in range(run):
        code = code * np.uint32(0x01000193) ^ data[k : k + len(code)]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELL_BITS)


def presence(texts: pa.Array, column: np.ndarray, width: int) -> np.ndarray:
    """Which of ``width`` runs each text has; ``column`` maps cells to runs, -1 for none."""
    rows = [f" {t} ".encode("utf-8", "surrogatepass") for t in pc.utf8_lower(texts).to_pylist()]
    has = np.zeros((len(rows), width + 1), bool)
    for k, row in enumerate(rows):
        data = np.frombuffer(row, np.uint8)
        for run in range(1, LONGEST_RUN + 1):
            has[k, column[cells(data, run)]] = True
    return has[:, :width].astype(np.float32)


@dataclass
class LanguageModel:
    """``column``: cell to run; ``weights``: runs by languages."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One value per text and language, near 1 for its language and 0 for others."""
        has = presence(texts, self.column, len(self.weights))
        return has @ self.weights / np.sqrt(np.maximum(has.sum(axis=1, keepdims=True), 1))


def fit(texts: list[str], languages: list[str], landmarks: int = 40, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on the first ``landmarks`` texts of each language as landmarks."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(names))])
    known = np.unique(np.concatenate([
        cells(np.frombuffer(f" {texts[k].lower()} ".encode("utf-8", "surrogatepass"), np.uint8), run)
        for k in chosen for run in range(1, LONGEST_RUN + 1)
    ]))
    column = np.full(1 << CELL_BITS, -1, np.int32)
    column[known] = np.arange(len(known))
    unit = lambda x: x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    marks = unit(presence(pa.array([texts[k] for k in chosen]), column, len(known)))
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    strong = value > 1e-6 * value[-1]
    to_features = vector[:, strong] / np.sqrt(value[strong])
    kernel = np.vstack([
        unit(presence(pa.array(texts[a : a + 256]), column, len(known))) @ marks.T for a in range(0, len(texts), 256)
    ])
    x = kernel.astype(np.float64) @ to_features
    balance = (1 / np.bincount(label))[label][:, None]
    gram = x.T @ (x * balance) + ridge * np.eye(x.shape[1])
    solved = np.linalg.solve(gram, x.T @ (np.eye(len(names))[label] * balance))
    return LanguageModel(names, column, (marks.T @ (to_features @ solved)).astype(np.float32))


def fit_language_model(docs: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Fits on about ``per_language`` documents of each language in ``docs``, chosen by a hash of their text.

    Rows without text or lang are not used. Only this bounded sample reaches
    the driver. None if no row can be used.
    """
    usable = docs.where("text is not null and lang is not null")
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # Copies of a text are drawn together and count as one.
    sample = usable.where(place < share[F.col("lang")]).select("text", "lang", place.alias("place")).distinct().toPandas()
    if sample.empty:
        sample = usable.select("text", "lang", place.alias("place")).orderBy("place", "lang").limit(per_language).toPandas()
    sample = sample.sort_values(["place", "text", "lang"])
    return fit(list(sample.text), list(sample.lang))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every document's whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null texts and
    texts without a letter get ``und`` and score 0, as does every text without a
    model. Of languages with equal scores the first by name wins. Repeated rows are scored each for itself. Returns doc_id, lang_pred and
    score (0 to 1).
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*(model.languages if model else []), UNKNOWN], object)
        # The table of texts and runs stays below SCORED_BYTES.
        step = min(512, max(1, SCORED_BYTES // (5 * len(model.weights)))) if model else 512
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                texts = part.column("text").fill_null("")
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                if model and known.any():
                    values = model.scores(texts.filter(pa.array(known)))
                    best[known], score[known] = values.argmax(axis=1), np.clip(values.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fixed quarter of all documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents; a quarter is held out to measure the accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
