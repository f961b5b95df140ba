"""Spelling variants: words that differ by one letter, grouped around the common form.

Two words that differ by one edit have almost the same letters. Their vectors of
letter counts lie at a squared distance of one (a letter more) or two (another
letter), and a matrix product gives these distances for whole blocks of words at
once. What is left is checked letter by letter.

A block holds words of one length with equally many letters from each of six
groups of the alphabet. One edit moves a word to one of 21 other blocks at most,
so only such pairs of blocks are multiplied. A crowded block is split into packs,
each a row of its own, and the join deals the pairs of packs out over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet
from demandcast.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All letters that words are made of; each is one byte in Latin-1.
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
GROUPS = 6
GROUP_COLUMNS = [f"letters_{g}" for g in range(GROUPS)]
PACK_LETTERS = 8_000
#: Words that are compared with a pack at once.
COMPARED = 8192


def letter_runs(docs: DataFrame, error_every: int | None = None) -> DataFrame:
    """One row per run of letters in ``text`` with A to Z in lower case (column ``word``).

    With ``error_every`` some runs lose a letter, as if mistyped: those where the CRC-32
    of ``<doc_id>:<run>`` is a multiple of it.
    """
    text = F.translate("text", UPPER, LOWER)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[{LOWER[0]}-{LOWER[-1]}À-ÿ]+"), F.lit(0))).alias("word"))
    if error_every is None:
        return runs.select("word")
    chance = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
    lost = (F.col("chance") % F.length("word")).cast("int")
    shorter = F.concat(F.col("word").substr(F.lit(1), lost), F.col("word").substr(lost + 2, F.length("word")))
    return runs.withColumn("chance", chance).select(
        F.when(F.col("chance") % error_every == 0, shorter).otherwise(F.col("word")).alias("word")
    )


def letters_of_group(group: int) -> Column:
    """How many letters of a word belong to a group of the alphabet."""
    return F.length("word") - F.length(F.translate("word", LETTERS[group::GROUPS], ""))


def moves() -> list[tuple[int, ...]]:
    """What one edit does to the letters of each group: nothing, one more, or one taken from a later group."""
    one = np.eye(GROUPS, dtype=int)
    swaps = [one[a] - one[b] for b in range(GROUPS) for a in range(b)]
    return [tuple(map(int, m)) for m in (one[0] * 0, *one, *swaps)]


def packs_of(words: DataFrame, letters: int = PACK_LETTERS) -> DataFrame:
    """Words of one block in rows of about ``letters`` letters, whatever the size of the block."""
    placed = words.select("word", "n", *(letters_of_group(g).alias(c) for g, c in enumerate(GROUP_COLUMNS)))
    crowd = placed.groupBy(*GROUP_COLUMNS).agg(F.ceil(F.sum(F.length("word")) / letters).alias("packs"))
    return (
        placed.join(crowd, GROUP_COLUMNS)
        .groupBy(*GROUP_COLUMNS, F.pmod(F.xxhash64("word"), F.col("packs")).alias("pack"))
        .agg(F.collect_list(F.struct(F.encode("word", "ISO-8859-1").alias("word"), "n")).alias("words"))
    )


def letter_matrix(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Latin-1 codes (words x length) and letter counts (words x letters) of words of one length."""
    codes = np.frombuffer(b"".join(words.to_pylist()), np.uint8).reshape(len(words), -1)
    letter = np.where(codes >= 0xC0, codes - np.uint8(0xC0 - 26), codes - np.uint8(97)).astype(np.int64)
    cell = letter + len(LETTERS) * np.arange(len(words))[:, None]
    counts = np.bincount(cell.ravel(), minlength=len(words) * len(LETTERS)).reshape(len(words), len(LETTERS))
    # Squares of counts stay exact in single precision up to this length.
    return codes, counts.astype(np.float32 if codes.shape[1] < 2000 else np.float64)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each pair of rows: whether one letter replaced, or one more in ``long``, is all the difference."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    front = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= width


def near_pairs(some: pa.BinaryArray, others: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words in two lists; each holds words of one length, ``others`` as long or one letter longer."""
    (a, count_a), (b, count_b) = letter_matrix(some), letter_matrix(others)
    # Half the squared distance is |x|^2/2 + |y|^2/2 - xy.
    far = count_a @ -count_b.T
    far += (count_a**2).sum(axis=1)[:, None] / 2
    far += (count_b**2).sum(axis=1)[None, :] / 2
    i, j = np.nonzero(far <= 1)
    near = one_edit_apart(a[i], b[j])
    return i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of each pair of words one edit apart: word, n, other, other_n."""
    spark = words.sparkSession
    stored = read_parquet(spark, overwrite_parquet(packs_of(words), f"{run_dir(spark, 'near_words')}/packs"))
    step = F.explode(F.array(*(F.struct(*(F.lit(x).alias(f"m{g}") for g, x in enumerate(m))) for m in moves())))
    visits = stored.select(*GROUP_COLUMNS, F.col("pack").alias("from_pack"), F.col("words").alias("visitors"), step.alias("move")).select(
        *((F.col(c) + F.col(f"move.m{g}")).alias(c) for g, c in enumerate(GROUP_COLUMNS)), "from_pack", "visitors",
        F.forall(F.array("move.*"), lambda m: m == 0).alias("home"),
    )
    # Each pack is sent to 22 blocks, so the visits are far larger than the stored packs that a broadcast would be judged by.
    met = stored.join(visits.hint("merge"), GROUP_COLUMNS).where("not home or from_pack <= pack").select(
        F.concat_ws(",", *GROUP_COLUMNS, "pack").alias("at"), "words", "visitors",
        (F.col("home") & (F.col("from_pack") == F.col("pack"))).alias("itself"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The join gives all visitors of a pack one after another, so they are compared in one go.
            at = batch.column("at").to_pylist()
            edges = [k for k in range(len(at)) if k == 0 or at[k] != at[k - 1]] + [len(at)]
            pairs = []
            for begin, end in zip(edges, edges[1:]):
                own = batch.column("words")[begin].values
                lists = batch.column("visitors").slice(begin, end - begin)
                visitors = lists.flatten()
                itself = np.repeat(batch.column("itself").slice(begin, end - begin).to_numpy(False), pc.list_value_length(lists))
                lengths = pc.binary_length(visitors.field("word")).to_numpy(False)
                groups = (np.flatnonzero(lengths == length) for length in np.unique(lengths))
                for place in (g[k : k + COMPARED] for g in groups for k in range(0, len(g), COMPARED)):
                    i, j = near_pairs(visitors.field("word").take(pa.array(place)), own.field("word"))
                    one, two = visitors.take(pa.array(place[i])), own.take(pa.array(j))
                    pairs.append((one, two))
                    # A pack compared with itself gives both directions already.
                    back = pa.array(~itself[place[i]])
                    pairs.append((two.filter(back), one.filter(back)))
            if pairs:
                one, two = (pa.concat_arrays(side) for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays(
                    [one.field("word"), one.field("n"), two.field("word"), two.field("n")], names=["word", "n", "other", "other_n"]
                )

    text = lambda c: F.decode(c, "ISO-8859-1").alias(c)
    return met.mapInArrow(compare, "word binary, n long, other binary, other_n long").select(text("word"), "n", text("other"), "other_n")


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each word leads to: word, root. ``forms`` has word and form and no circles."""
    spark = forms.sparkSession
    folder = run_dir(spark, "word_roots")
    now = read_parquet(spark, overwrite_parquet(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), f"{folder}/0"))
    k = 0
    while not now.where("open").isEmpty():
        k += 1
        ahead = now.select(F.col("word").alias("at"), F.col("root").alias("next"))
        step = now.join(ahead, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")
        )
        now = read_parquet(spark, overwrite_parquet(step, f"{folder}/{k}"))
    return now.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Groups words under their common form.

    ``words`` has ``word`` (letters a to z and U+00C0 to U+00FF, each word once) and
    ``n``, how often it occurs. A word's form is its most frequent near word (one
    letter more, less or replaced; ties: the smallest in code-point order) if that is
    at least ``ratio`` times as frequent. Returns word, form, root (the last word that
    forms lead to), n, n_near (near words) and form_n. Words without a form are their
    own root; an empty table gives an empty result.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "spelling_variants")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("first"), F.first("n").alias("own")
    )
    common = -F.col("first.less") >= ratio * F.col("own")
    found = read_parquet(spark, overwrite_parquet(near.select(
        "word", "n_near", F.when(common, F.col("first.other")).alias("form"), F.when(common, -F.col("first.less")).alias("form_n"),
    ), f"{folder}/near"))
    ends = roots(found.where("form is not null"))
    # All of these grow with the vocabulary, and their files are much smaller than their rows in memory.
    return words.select("word", "n").join(found.hint("merge"), "word", "left").join(ends.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )


def frequent_words(runs: DataFrame, letters: int = 7, times: int = 2) -> DataFrame:
    """Words of at least ``letters`` letters that occur at least ``times`` times, with their number."""
    return runs.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, where one run in 31 or so has lost a letter."""
    counted = frequent_words(letter_runs(read_table(spark, tables_dir, "documents"), error_every=31))
    stored = read_parquet(spark, overwrite_parquet(counted, f"{run_dir(spark, 'document_words')}/words"))
    return spelling_variants(stored)
