"""The corpus pipeline on a table with nulls and repeated texts."""

import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_only_drops_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and 0 < docs.count() <= rows
    assert docs.where("text is null").count() == 0


def test_run_returns_packed_sequences(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


def test_unlabelled_documents_stay(spark):
    # The texts are made up.
    texts = ["some words", None, "", "12 34", "слова"]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4]


def test_rows_that_share_a_number_stay_if_one_of_them_may(spark):
    # The texts are made up.
    rows = [(1, "one two three four five six"), (5, "one two three four five six"), (5, "something else altogether, and not a copy"), (6, "one two three four five six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 5]
