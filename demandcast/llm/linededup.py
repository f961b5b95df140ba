"""Repeated passages of three and more lines or sentences, removed from all but their first place.

A line ends at a line break or behind a sentence. Every three consecutive lines
of a document are hashed, windows that occur more than once are found over all
documents, and the lines that later occurrences cover are removed. Windows
overlap, so a longer passage goes as one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import read_table

WINDOW = 3
SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")
#: The last character of each line: whether it ended at a line break or not.
BROKEN, UNBROKEN = "\x01", "\x02"


def split_lines(text: Column) -> Column:
    """The lines of a text, which end at a line break or behind a sentence, each with its mark; needs no regular expression."""
    marked = F.replace(text, F.lit("\n"), F.lit(f"{BROKEN}\n"))
    for end in SENTENCE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(f"{end}{UNBROKEN}\n"))
    return F.split(F.concat(marked, F.lit(UNBROKEN)), "\n")


def join_lines(lines: Column) -> Column:
    """Undoes ``split_lines``."""
    marked = F.concat(F.array_join(lines, "\n"), F.lit("\n"))
    return F.replace(F.replace(marked, F.lit(f"{UNBROKEN}\n"), F.lit("")), F.lit(f"{BROKEN}\n"), F.lit("\n"))


def window_hashes(lines: Column) -> Column:
    """Per window of three lines its 128-bit hash and position; null where all three lines are blank."""

    def one(i: Column) -> Column:
        a, b, c = (F.get(lines, i + k) for k in range(WINDOW))
        return F.when(
            F.trim(F.concat(a, b, c)) != "",
            F.struct(F.xxhash64(a, b, c).alias("h1"), F.xxhash64(c, F.lit(1), b, a).alias("h2"), i.alias("pos")),
        )

    last = F.size(lines) - WINDOW
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), one))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every repeated passage of at least three lines or sentences but for its first occurrence.

    ``docs`` has ``doc_id``, ``text`` and any other columns, which are kept, as is
    their order; a clash of names is impossible. The first occurrence is the one
    with the smallest doc_id, then position. An occurrence that overlaps the first
    one stays, as do windows of blank lines and texts of fewer than three lines.
    White space around a line or sentence does not count. Null text stays null; a
    text of which all lines go becomes empty. Rows that repeat a doc_id and text are
    one document and get the same text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"))
    windows = (
        docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"), split_lines(F.col("text")).alias("lines"))
        .withColumn("lines", F.transform("lines", lambda line: F.trim(line, F.lit(f" \t\r{BROKEN}{UNBROKEN}"))))
        .select("doc", "version", F.explode(window_hashes(F.col("lines"))).alias("w"))
        .where("w is not null")
        .select("doc", "version", "w.*")
    )
    # Grouped by a struct and joined by its fields, so the join has a shuffle of its own and can split a very common window.
    repeated = (
        windows.groupBy(F.struct("h1", "h2").alias("window"))
        .agg(F.count("*").alias("n"), F.min(F.struct("doc", "version", "pos")).alias("first"))
        .where("n > 1")
        .select("window.*", "first")
    )
    same_text = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("version") == F.col("first.version"))
    later = windows.join(repeated, ["h1", "h2"]).where(~(same_text & (F.col("pos") - F.col("first.pos") < WINDOW)))
    covered = (
        later.select(F.col("doc").alias("in_doc"), F.col("version").alias("in_version"), "pos")
        .groupBy("in_doc", "in_version")
        .agg(F.collect_set("pos").alias("at"))
        .withColumn("gone", F.flatten(F.transform("at", lambda p: F.sequence(p, p + WINDOW - 1))))
        .drop("at")
    )

    def without_gone(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        rest = F.when(F.size(left) > 0, join_lines(F.transform(left, lambda i: F.get(lines, i)))).otherwise("")
        return F.when(F.array_contains("gone", F.size(lines) - 1), F.regexp_replace(rest, r"\s\z", "")).otherwise(rest)

    # As the argument of a lambda, the lines are split once a text, not once a line.
    cut = F.get(F.transform(F.array(split_lines(F.col("row.text"))), without_gone), F.lit(0))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(cut)
    joined = rows.join(covered, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version")), "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each repeated passage left in its first place only."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents"))
