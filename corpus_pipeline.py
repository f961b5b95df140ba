"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept, as a DataFrame
with the columns of ``documents``; the last returns the packed pieces. A document
is known by its doc_id. Should rows share one, they stay as long as one of them may.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import decontamination, languageid, linededup, neardup, packing
from demandcast.session import run_dir
from demandcast.sources.tables import read_table


def without(docs: DataFrame, decisions: DataFrame, rejected: Column) -> DataFrame:
    """Drops the documents of which ``decisions`` rejects every row."""
    gone = decisions.groupBy("doc_id").agg(F.bool_and(rejected).alias("gone")).where("gone").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with a recognisable language: those with text that has letters.

    Without labelled documents there is no model to name languages, but the same documents stay.
    """
    model = languageid.fit_language_model(docs.where(~languageid.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return without(docs, languageid.identify_languages(docs, model), F.col("lang_pred") == languageid.UNKNOWN)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of three and more lines or sentences that stand in an earlier document or place."""
    cut = linededup.drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without(docs, neardup.find_near_copies(docs), ~F.col("kept"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("repeated passages", without_repeated_passages),
    ("near copies", one_of_near_copies),
    ("benchmark leaks", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is a table in the shared folder, read by the next stage."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
