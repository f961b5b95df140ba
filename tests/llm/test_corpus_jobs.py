"""Corpus operators against brute force, on small rows that are made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.llm import (
    decontamination, exactdedup, languageid, licenses, linededup, neardup, packing, pseudonyms, tokens, toolcalls,
)
from demandcast.llm.components import connected_components
from demandcast.llm.shingles import against_hub, jaccard, shingles

SCHEMA = "doc_id long, text string, lang string, row string, digest int, found int"
WORDS = "alpha beta gamma delta omega river stone cloud tree lamp chair window paper silver copper".split()


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def frame(spark, texts, lang=None):
    """Documents with the given texts, and extra columns whose names the operators use inside."""
    rows = [(i, t, lang[i] if lang else None, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n\n", "a", "word " * 30_000, "x" * 50_000, "tab\tand  two  spaces \n", "é ü 漢字   x", "a\x00b \x1c c",
       "<|endoftext|> inside", "same text here", "same text here", "it's  o'clock\r\n\r\nend"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))


def test_token_counts_equal_the_library(spark, library):
    got = {r["doc_id"]: r for r in tokens.count_tokens(frame(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 512)
    assert tokens.count_tokens(frame(spark, [])).count() == 0


def test_packing_round_trip(spark, library):
    texts = [*ODD, *(words(k, 20 + 37 * k) for k in range(60))]
    pieces = packing.pack_documents(frame(spark, texts).coalesce(1)).collect()
    by_doc = {i: [] for i in range(len(texts))}
    by_sequence = {}
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in own] == [0, *itertools.accumulate(p["length"] for p in own)][:-1]
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = list(itertools.accumulate(p["length"] for p in own))
        assert [p["offset"] for p in own] == [0, *ends[:-1]] and ends[-1] <= 1024
    total = sum(p["length"] for p in pieces)
    assert total / 1024 <= len(by_sequence) <= 1.03 * total / 1024 + 1
    assert packing.pack_documents(frame(spark, [])).count() == 0


def test_number_of_windows_rises_until_none_is_overfull():
    sizes = np.random.default_rng(1).integers(1, 1000, 500)
    window, windows = packing.fill_windows(sizes, 1000)
    assert windows > -(-sizes.sum() // 1000) and np.bincount(window, sizes).max() <= 1000


def test_exact_copies(spark):
    texts = [*ODD, "same texthere", "sametext  here   ", *["hot"] * 300]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    for bits in (60, 4):  # four bits make different texts share a hash
        got = exactdedup.find_exact_copies(frame(spark, texts), bucket_bytes=2000, hash_bits=bits).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want
    # Spread over many tasks, the frequent text is folded in several rounds.
    got = exactdedup.find_exact_copies(frame(spark, texts).repartition(40), crowd=3).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert exactdedup.find_exact_copies(frame(spark, [])).count() == 0


def test_bucket_splits_where_it_is_full(spark):
    loads = spark.createDataFrame([(0, 5), (1, 5), (2, 1), (3, 1), (6, 1), (7, 9)], "cell long, load long")
    directory = exactdedup.bucket_directory(loads, 3, 6)
    assert {r.cell: r.bucket for r in directory.collect()} == {0: 0, 1: 1, 2: 2, 3: 2, 6: 6, 7: 7}


def test_each_bucket_has_a_task_of_its_own(spark, tmp_path):
    placed = spark.range(4096).select("id", (F.col("id") % 4096).alias("cell"))
    directory = spark.range(4096).select(F.col("id").alias("cell"), (F.col("id") - F.col("id") % F.when(F.col("id") < 2048, 512).otherwise(128)).alias("bucket"))
    tasks = exactdedup.by_owner(placed, directory, 12, str(tmp_path)).groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("bucket").alias("n"), F.count("*").alias("rows"))
    got = tasks.collect()
    assert len(got) == 4 + 16 and {r["n"] for r in got} == {1} and sum(r["rows"] for r in got) == 4096


def brute_classes(texts):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = sets[a] | sets[b]
        if not both or len(sets[a] & sets[b]) / len(both) >= 0.8:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def test_near_copies_equal_brute_force(spark):
    base = [words(k, 150) for k in range(8)]
    edited = []
    for k, text in enumerate(base * 3):
        w = text.split()
        w[10 + k * 3] = "changed"
        edited.append(" ".join(w))
    texts = [*(t for t in ODD if t is None or "\n" not in t and "\x1c" not in t and " " not in t), *base, *edited]
    docs = frame(spark, texts)
    found = {r["doc_id"]: r["class_id"] for r in neardup.find_near_copies(docs).collect()}
    assert found == brute_classes(texts)
    assert neardup.find_near_copies(frame(spark, [])).count() == 0


def test_links_beside_the_most_central_copy_are_found(spark):
    """Copies drift from one text until some are only similar to other copies, not to the text itself."""
    start, texts = words(500, 150).split(), []
    for k in range(120):
        w = list(start)
        for place in random.Random(k // 2).sample(range(150), k % 9):
            w[place] = f"new{k // 2}"
        texts.append(" ".join(w))
    found = {r["doc_id"]: r["class_id"] for r in neardup.find_near_copies(frame(spark, texts)).collect()}
    assert found == brute_classes(texts) and len(set(found.values())) > 5


def test_early_shingles_meet_for_every_similar_pair():
    texts = [" ".join(["same"] * (k % 3) + words(k // 6, 60).split()[k % 6 :] + [f"own{k}"] * (k % 4)) for k in range(60)]
    hub = [texts[0]] * len(texts)
    alike, early = against_hub(pa.array(texts), pa.array(hub), 0.8)
    assert np.allclose(alike, jaccard(pa.array(texts), pa.array(hub)))
    pairs = list(itertools.combinations(range(len(texts)), 2))
    close = jaccard(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs])) >= 0.8
    held = [set(x) for x in early.to_pylist()]
    assert close.sum() > 50 and all(held[a] & held[b] for (a, b), c in zip(pairs, close) if c)


def test_few_pairs_are_compared_among_texts_with_one_slip_each(spark):
    """Made-up copies of a sentence, every two with another wrong word, share all that only the hub has wrong."""
    texts = []
    for k in range(200):
        w = words(700, 36).split()
        w[4 + k // 2 % 28] = f"slip{k // 2}"
        texts.append(" ".join(w[: 36 - k % 2]))
    alike, early = against_hub(pa.array(texts), pa.array([texts[0]] * len(texts)), 0.8)
    size = np.bincount(shingles(pa.array(texts))[0]).tolist()
    rows = [(k, k, 0, size[k], early[k].as_py(), 0 if alike[k] >= 0.8 else k, 0) for k in range(1, len(texts))]
    placed = spark.createDataFrame(rows, "row long, doc long, hub long, size long, early array<long>, group long, main long")
    found = {tuple(r) for r in neardup.meeting_pairs(neardup.early_shingles(placed, 0.8), 0.8).collect()}
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts) - 1, 0, -1), 2) if rows[a - 1][5] != rows[b - 1][5]]
    close = jaccard(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs])) >= 0.8
    similar = {p for p, c in zip(pairs, close) if c}
    assert len(similar) > 90 and similar <= found and len(found) < 2 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 90L, 80L"))
    got = {r[0]: r[1] for r in connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 80: 80, 90: 80}


def test_repeated_passages(spark):
    shared = "one line\nsecond line\nthird line\nfourth line"
    texts = [f"top\n{shared}\nend", None, "", "\n\n\n\n", f"{shared}\nown words", shared, "x\nx\nx\nx", "second line\nthird line"]
    docs = frame(spark, texts)
    got = linededup.drop_repeated_passages(docs)
    assert got.columns == docs.columns
    want = [texts[0], None, "", "\n\n\n\n", "own words", "", "x\nx\nx\nx", texts[7]]
    assert [r["text"] for r in got.sort("doc_id").collect()] == want
    assert linededup.drop_repeated_passages(frame(spark, [])).count() == 0


def test_repeated_sentences_within_lines(spark):
    # The texts are made up.
    shared = 'It rained all day. "Stay in!" she said.  Nobody went out?'
    texts = [f"{shared} The end.", f"Before it. {shared}", f"Two lines.\n{shared} Then 3.5 more.\n", shared, "It rained all day. Nobody went out?", "一。二。三。", "零。一。二。三。"]
    got = linededup.drop_repeated_passages(frame(spark, texts)).sort("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], "Before it.", "Two lines.\nThen 3.5 more.\n", "", texts[4], texts[5], "零。"]


def test_edit_distance_and_leaks(spark):
    def distance(a, b):
        row = [0] * (len(b) + 1)  # a may start anywhere in b
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return min(row)

    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (12, 40))
        assert decontamination.best_match(a, b)[0] == distance(a, b)
    item = words(99, 30)
    changed = item.replace("a", "o", 2)
    texts = [None, "", f"{words(1, 50)} {item} {words(2, 50)}", f"see {changed.upper()} there", words(5, 200), item[: len(item) // 2]]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 100):
        got = decontamination.find_leaks(frame(spark, texts), items, block_bytes=block).collect()
        assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in got) == [(2, 7, 0), (3, 7, 2)]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # The questions are made up.
    items = spark.createDataFrame([(1, "Who wrote  Emma?"), (2, "art"), (3, " ")], "item_id long, text string")
    texts = ["Q: who wrote emma? A: ...", "who wrote emmas?", "a party", "Modern art", "start art."]
    got = decontamination.find_leaks(frame(spark, texts), items).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 0, 18), (3, 2, 0, 10), (4, 2, 0, 9)]


def test_language_accuracy_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = languageid.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, total = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right / total > 0.98
    none = languageid.identify_languages(frame(spark, [None, "", "12 34", "text"]), None).collect()
    assert {(r["lang_pred"], r["score"]) for r in none} == {("und", 0.0)}


def test_licence_phrases_and_notices(spark):
    texts = [None, "", "Released under the MIT License.", "x Licensed under the Apache License, Version 2.0. y",
             "Under the MIT license, under the mit LICENSE; CC BY-NC", "under the mit", "mit license the under",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
             "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"]
    found = licenses.find_licenses(frame(spark, texts)).sort("doc_id").collect()
    assert [[tuple(p) for p in sorted(r["phrases"])] for r in found] == [
        [], [], [(1, "mit")], [(4, "apache-2")], [(0, "mit"), (4, "mit"), (8, "cc-by-nc")], [], [], []]
    assert [n["label"] for n in found[7]["notices"]] == ["mit"]
    assert found[2]["n_words"] == 5 and found[0]["n_words"] == 0


def test_pseudonyms_keep_format_links_and_checks(spark):
    # All numbers and addresses are made up.
    values = ["anna.07@mail.example.com", "4111111111111111", "4111 1111 1111 1111", "+1 (214) 555-1234", "10.0.0.1", "1999-12-31", "123-45-6789"]
    kept = ["4111111111111112", "2020-02-30", "300.1.1.1", "1.2.3", "12345"]
    docs = frame(spark, [None, "", " ".join(values + kept), *(f"<{v}>" for v in values)])
    got = [r["text"] for r in pseudonyms.replace_personal_data(docs, "key").sort("doc_id").collect()]
    assert got[:2] == [None, ""] and got[2].endswith(" ".join(kept))
    shape = lambda x: re.sub("[a-z]", "a", re.sub(r"\d", "9", x))
    for value, alone in zip(values, got[3:]):
        new = alone[1:-1]
        assert new != value and new in got[2]
        assert shape(new) == shape(value) or value == "10.0.0.1"
    luhn = lambda x: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(x))) % 10
    assert luhn(got[4][1:-1]) == 0


def test_phone_numbers_of_other_forms(spark):
    # The numbers are made up.
    phones = ["555-713-0199", "+44 20 7946 0958", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "+4420794609"]
    kept = ["+1 23", "555-713-01999", "5-555-713-0199"]
    got = [r["text"] for r in pseudonyms.replace_personal_data(frame(spark, [f"<{v}>" for v in phones + kept]), "key").sort("doc_id").collect()]
    for old, new in zip(phones, got):
        assert new != f"<{old}>" and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"<{old}>")
    assert got[len(phones):] == [f"<{v}>" for v in kept]


def test_feistel_is_a_permutation(spark):
    numbers = spark.range(600).select(pseudonyms.permute_pair(F.floor(F.col("id") / 30), F.col("id") % 30, 20, 30, "k").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(600))


def test_tool_calls_are_linked_and_ordered(spark):
    # The calls are made up; c waits for b, b for a; d and e wait for each other.
    calls = spark.createDataFrame(
        [(1, 5, "c", "add", '{"y":2,"x":1}', "b"), (1, 3, "b", "add", '{"x":"1"}', "a"), (1, 1, "a", "add", "{", None), (1, 1, "a", "add", "{", None),
         (1, 7, "d", "nope", "{}", "e"), (1, 8, "e", "add", None, "d"), (2, 1, "a", "add", '{"x":1,"y":2}', "zz"), (None, 1, "a", "add", "{}", None)],
        "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 6, "c", "3"), (2, 2, "a", "é")], "conv_id long, turn long, call_id string, content string")
    schema = '{"type":"object","required":["x","y"],"properties":{"x":{"type":"integer"},"y":{"type":"integer"}}}'
    tools = spark.createDataFrame([("add", schema)], "name string, parameters string")
    got = {(r["conv_id"], r["call_id"]): r for r in toolcalls.link_tool_calls(calls, results, tools).collect()}
    assert {k: r["position"] for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (2, "a"): 0}
    assert got[1, "c"]["json"] == '{"arguments":{"x":1,"y":2},"id":"c","name":"add","result":"3"}' and got[1, "c"]["problems"] == []
    assert got[1, "b"]["problems"] == ["no result", "arguments.y: missing", "arguments.x: not integer"]
    assert got[2, "a"]["problems"] == []


def test_results_without_a_call_are_reported(spark):
    # The calls and results are made up.
    calls = spark.createDataFrame([(1, 1, "a", "add", "{}", None)], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 4, "b", "5"), (2, 0, "a", None)], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("add", "{}")], "name string, parameters string")
    got = {(r["conv_id"], r["call_id"]): tuple(r)[2:] for r in toolcalls.link_tool_calls(calls, results, tools).collect()}
    assert got == {
        (1, "a"): (1, 0, [], '{"arguments":{},"id":"a","name":"add","result":"3"}'),
        (1, "b"): (4, None, ["no call"], '{"arguments":null,"id":"b","name":null,"result":"5"}'),
        (2, "a"): (0, None, ["no call"], '{"arguments":null,"id":"a","name":null,"result":null}'),
    }
