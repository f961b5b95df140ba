"""Corpus operators on texts and schemas that are broken, very long or repeat themselves. All of it is made up."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.llm import decontamination, languageid, licenses, linededup, neardup, pseudonyms, toolcalls
from demandcast.llm.shingles import jaccard


@pytest.mark.parametrize("repeats", [2, 5, 20, 100])
def test_similar_texts_meet_however_often_they_repeat_themselves(repeats):
    rng = random.Random(repeats)
    word = lambda: f"w{rng.randrange(10**9)}"
    one, two = [], []
    for _ in range(300):
        common = [word() for _ in range(180)]
        own = lambda: " ".join(common + [word() for _ in range(13)] * repeats)
        one.append(own())
        two.append(own())
    one, two = pa.array(one), pa.array(two)
    assert jaccard(one, two).mean() > 0.8
    (a, _), (b, _) = (neardup.band_keys(side, neardup.BANDS, neardup.ROWS) for side in (one, two))
    assert (a == b).any(axis=1).mean() >= 0.95


BROKEN = {
    '{"type":["string","null"]}': [],
    '{"type":"object","properties":{"a":true}}': [],
    "[]": ["arguments: broken schema"],
    '{"required":null}': ["arguments: broken schema (required)"],
    '{"type":"strnig"}': ["arguments: broken schema (type)"],
    "{": ["schema: not JSON"],
    '{"properties":{"a":{"minimum":5}}}': ["arguments.a: out of range"],
    '{"properties":{"a":{"type":"integer","maximum":9}}}': [],
    '{"anyOf":[{"required":["b"]},false]}': ["arguments: fits no choice"],
    '{"additionalProperties":{"type":"string"}}': ["arguments.a: not string"],
    '{"const":{"a":2}}': ["arguments: not an allowed value"],
    '{"properties":{"a":{"pattern":"("}}}': [],
}


def test_schemas_of_all_kinds():
    for schema, want in BROKEN.items():
        value = None if "null\"]" in schema else '{"a":1.0}'
        text, found = toolcalls.formatted("c", True, "tool", "null" if value is None else value, schema, "ok")
        assert found == want, schema
        assert text.startswith('{"arguments":')
    assert toolcalls.problems("x", {"pattern": "("}) == ["arguments: broken schema (pattern)"]
    assert toolcalls.problems("x", {"pattern": "^y"}) == ["arguments: does not match"]


@pytest.mark.parametrize("arguments,problem", [
    ('{"a":1e999}', "arguments: not JSON"), ('{"a":"\\ud83d"}', "arguments: half a character"), ('{"\\ud83d":NaN}', "arguments: not JSON"),
    ("[" * 100_000, "arguments: not JSON"), (None, "arguments: not JSON"), ('{"a":"\\ud83d\\ude00"}', None),
])
def test_arguments_without_a_plain_form(spark, arguments, problem):
    calls = spark.createDataFrame([(1, 1, "c", "t", arguments, None)], "conv_id long, turn int, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, "c", "ok")], "conv_id long, turn int, call_id string, content string")
    tools = spark.createDataFrame([("t", "{}")], "name string, parameters string")
    row, = toolcalls.link_tool_calls(calls, results, tools).collect()
    assert row["problems"] == ([problem] if problem else [])


def test_personal_data_in_endless_texts(spark):
    texts = ["x@a" + ".b" * 100_000, "n" * 200_000 + "@example.org", "4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "3782 822463 10005", "378282246310005"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.time()
    got = [r["text"] for r in pseudonyms.replace_personal_data(docs, "key").sort("doc_id").collect()]
    assert time.time() - start < 60
    assert got[0].endswith("@a" + ".b" * 100_000) and len(got[1]) == len(texts[1]) and got[1] != texts[1]
    plain = [re.sub("[^0-9]", "", g) for g in got[2:]]
    assert plain[0] == plain[1] == plain[2] != re.sub(" ", "", texts[2]) and plain[3] == plain[4]
    assert [re.sub(r"\d", "9", g) for g in got[2:]] == [re.sub(r"\d", "9", t) for t in texts[2:]]


def test_repeated_notices_take_time_in_proportion():
    notice = next(text for label, text in licenses.TEMPLATES if label == "mit").split()
    known = {w: k for k, w in enumerate(licenses.wording()[0].to_pylist())}

    def seconds(times: int) -> float:
        codes = np.array(([known[w] for w in notice] + [-1] * 30) * times)
        start = time.process_time()
        assert len(licenses.scan_text(codes)[1]) >= times
        return time.process_time() - start

    seconds(50)
    assert seconds(4000) < 8 * seconds(1000)


def edits(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into a part of ``text``."""
    row = [0] * (len(text) + 1)
    for k, c in enumerate(item, 1):
        new = [k]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_leaks_equal_a_search_of_every_place(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    items = [" ".join(word() for _ in range(rng.randrange(8, 20))) for _ in range(12)]
    texts = []
    for k in range(60):
        part = list(rng.choice(items))
        for _ in range(rng.randrange(0, 8)):
            part[rng.randrange(len(part))] = rng.choice(["", "z", "qq"])
        texts.append(" ".join([word() for _ in range(20)] + ["".join(part)] + [word() for _ in range(20)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_leaks(docs, bench).collect()}
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            n = edits(item, " ".join(text.split()))
            if n <= decontamination.edit_budget(item, decontamination.CHARS_PER_EDIT):
                want[d, i] = n
    assert got == want and 5 < len(want) < 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert languageid.fit_language_model(docs) is None
    for result in (
        pseudonyms.replace_personal_data(docs, "key"), decontamination.find_leaks(docs, bench), licenses.find_licenses(docs),
        languageid.identify_languages(docs, None), linededup.drop_repeated_passages(docs), neardup.find_near_copies(docs),
    ):
        assert result.count() == 0


def test_language_sample_does_not_depend_on_numbers(spark):
    rows = [(k, " ".join(random.Random(k % 90).choices(["der", "die", "und"] if k % 2 else ["the", "and", "of"], k=9)) + str(k % 90), "de" if k % 2 else "en") for k in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    one, two = (languageid.fit_language_model(d, per_language=30) for d in (docs, docs.withColumn("doc_id", F.col("doc_id") * 7 + 1)))
    assert one.languages == ["de", "en"] and np.array_equal(one.weights, two.weights)
