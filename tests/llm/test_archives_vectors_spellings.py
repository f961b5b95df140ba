"""Web archives, whitening and spelling variants against plain Python, on made-up rows."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from demandcast.llm import spellings, warc, whitening

PAGES = "page_id long, url string, html string, digest string, type int"


def html_of(seed: int) -> str:
    """Payloads that hold line ends and what looks like other records."""
    rng = random.Random(seed)
    return "".join(rng.choice(["\r\n", "WARC/1.1\r\n", "WARC/1.", "WAR", "Content-Length: 5\r\n\r\n", "é", "text ", "\x00"]) for _ in range(400))


@pytest.fixture(scope="module")
def pages():
    texts = [None, "", "short", "short", *(html_of(k % 20) for k in range(60)), "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "z" * 300_000, "\r\n\r\n"]
    return [(k * 7, None if k == 3 else f"http://example.org/{k}\r\nx", t, "clash", 1) for k, t in enumerate(texts)]


def test_pages_come_back_from_archives(spark, pages, tmp_path):
    groups = {}
    for page, _, text, *_ in pages:
        groups.setdefault((text or "").encode(), []).append(page)
    want = set()
    for payload, ids in groups.items():
        for page in ids:
            again = len(payload) >= 1000 and page != max(ids)
            want.add((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", max(ids) if again else None))
    got = warc.archive_pages(spark, spark.createDataFrame(pages, PAGES).repartition(3), str(tmp_path)).collect()
    assert len(got) == len(pages) and {tuple(r) for r in got} == want
    kept = warc.read_archives(spark, f"{tmp_path}/deduplicated", payloads=True).where("type = 'response'").collect()
    assert {bytes(r["payload"]) for r in kept} == set(groups)
    assert sum(len(r["payload"]) >= 1000 for r in kept) == sum(len(p) >= 1000 for p in groups)


def test_no_pages(spark, tmp_path):
    assert warc.archive_pages(spark, spark.createDataFrame([], PAGES), str(tmp_path)).count() == 0


def test_revisits_are_pointed_to_the_record_with_the_payload(spark, tmp_path):
    payload = bytes(range(256)) * 8  # no valid UTF-8
    digest = hashlib.sha1(payload).hexdigest()
    rows = [
        ("urn:a", "2024-01-01T00:00:00Z", "http://a", None, digest, b"HTTP/1.1 200 OK\r\n\r\n", payload),
        ("urn:b", "2024-01-02T00:00:00Z", "http://b", "urn:gone", digest, b"HTTP/1.1 200 OK\r\n\r\n", b""),
        ("urn:c", "2024-01-03T00:00:00Z", "http://c", "urn:lost", "0" * 40, b"HTTP/1.1 200 OK\r\n\r\n", b""),
    ]
    frame = spark.createDataFrame(rows, "record_id string, date string, url string, refers_to string, digest string, http binary, payload binary")
    warc.write_archives(frame, f"{tmp_path}/in")
    warc.deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    got = {r["record_id"]: (r["type"], r["refers_to"], r["payload_bytes"], r["digest"]) for r in warc.resolved_records(spark, f"{tmp_path}/out").collect()}
    assert got == {
        "urn:a": ("response", None, 2048, digest), "urn:b": ("revisit", "urn:a", 2048, digest), "urn:c": ("revisit", "urn:lost", None, "0" * 40),
    }


def test_record_cut_short_is_left_out():
    record = b"1\r\nWARC-Type: response\r\nContent-Length: 12\r\n\r\n"
    pieces = [("a", b""), ("a", record + b"abcd"), ("b", b""), ("b", record + b"ab"), ("b", b"xyz\r\n\r\n")]
    assert [block for _, block in warc.whole_records(iter(pieces))] == [b"abWARC/1.xyz"]
    assert warc.digest_hex("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ") == hashlib.sha1(b"").hexdigest()


@pytest.mark.parametrize("kind", ["random", "graded", "ties", "deficient", "diagonal", "single"])
def test_directions_equal_a_dense_eigensolver(kind):
    rng = np.random.default_rng(3)
    a = {
        "random": lambda: rng.normal(size=(40, 24)),
        "graded": lambda: rng.normal(size=(40, 24)) * 10.0 ** -np.arange(24),
        "ties": lambda: np.linalg.qr(rng.normal(size=(24, 24)))[0] * 3,
        "deficient": lambda: rng.normal(size=(40, 5)) @ rng.normal(size=(5, 24)),
        "diagonal": lambda: np.diag([3.0, 0, 3, 1, 1, 0]),
        "single": lambda: np.array([[2.0]]),
    }[kind]()
    r = np.linalg.qr(a, mode="r")
    want = np.linalg.svd(r, compute_uv=False) ** 2
    got, vectors = whitening.principal_directions(r, 8)
    assert len(got) == min(8, (want > want[0] * 1e-26).sum())
    assert np.allclose(got, want[: len(got)], rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-9)
    assert np.allclose((r @ vectors).T @ (r @ vectors), np.diag(got), atol=1e-9 * want[0])


def test_all_singular_values():
    rng = np.random.default_rng(5)
    for size in (2, 7, 60):
        d, e = rng.normal(size=size) * 10.0 ** rng.integers(-6, 6, size), rng.normal(size=size - 1)
        want = np.linalg.svd(np.diag(d) + np.diag(e, 1), compute_uv=False)
        got = np.sqrt(sorted(whitening.squared_singular_values(d, e), reverse=True))
        assert np.allclose(got, want, rtol=1e-9, atol=1e-14 * want[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    data[7] = data[8]
    good = [(k, row.tolist(), 1) for k, row in enumerate(data)]
    bad = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] + [1.0] * 11, 1), (903, [float("-inf")] * 12, 1), (904, [], 1), (905, [1.0], 1)]
    frame = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>, n int").repartition(20)
    got = whitening.whitened_components(frame, "vec_id", "embedding").collect()
    assert len(got) == 300 * 8

    x = np.floor(1024 * data.astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :8] / np.sqrt(values[:8])
    table = np.zeros((300, 8))
    for r in got:
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 300 and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((300 * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-8)


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_components(spark.createDataFrame([], schema), "vec_id", "embedding").count() == 0
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], schema)
    assert whitening.whitened_components(same, "vec_id", "embedding").count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(4)
    letters = "abcdeéÀÿz"
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 9)))
        for _ in range(6):
            k, c = rng.randrange(len(word) + 1), rng.choice(letters)
            counts[rng.choice([word[:k] + c + word[k:], word[:k] + c + word[k + 1 :], word[:k] + word[k + 1 :] or "a", word])] = rng.choice([1, 2, 30, 400, 5000])
    counts |= {"q" * 5000: 2, "q" * 5001: 40, "q" * 2500 + "r" + "q" * 2500: 2}
    want = {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        want[word] = (best if best and counts[best] >= 10 * n else None, n, len(others))
    frame = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, form int")
    got = {r["word"]: r for r in spellings.spelling_variants(frame).collect()}
    assert got.keys() == want.keys()
    for word, (form, n, n_near) in want.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        r = got[word]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (form, root, n, n_near, counts.get(form))


def test_crowded_blocks_are_split(spark):
    words = spark.createDataFrame([("".join(p), 2) for p in {tuple(random.Random(k).sample("aaabbbccc", 9)) for k in range(400)}], "word string, n long")
    assert spellings.packs_of(words, letters=90).count() > 5


def test_runs_of_letters(spark):
    texts = [None, "", "42", "Foo-BAR ÀB×ç_d", "Language language " * 40]
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, word int")
    want = []
    for k, text in enumerate(texts):
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                h = zlib.crc32(f"{k}:{run}".encode())
                want.append(run[: h % len(run)] + run[h % len(run) + 1 :] if h % 3 == 0 else run)
                run = ""
    assert sorted(r[0] for r in spellings.letter_runs(frame, 3).collect()) == sorted(want)
    assert spellings.spelling_variants(spellings.frequent_words(spellings.letter_runs(frame.limit(0)))).count() == 0


def test_packs_are_shuffled_to_the_words_they_meet(spark, capsys):
    words = spark.createDataFrame([("station", 50), ("statoin", 2), ("stations", 3)], "word string, n long")
    for result in (spellings.near_words(words), spellings.spelling_variants(words)):
        result.explain()
        assert "Broadcast" not in capsys.readouterr().out
