"""Hashes of five-word shingles for whole Arrow arrays of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, sorted by text and hash.

    Words are what white space separates, in lower case. A text of one to four
    words is one shingle; a text without words has none.
    """
    rows = pc.utf8_lower(texts).to_pylist()
    data = np.frombuffer("\n".join(rows).encode("utf-8", "surrogatepass") + b"\n", np.uint8)
    sizes = np.fromiter((len(r.encode("utf-8", "surrogatepass")) + 1 for r in rows), np.int64, len(rows))
    inside = data > 32
    edge = np.diff(inside, prepend=False, append=False)
    at = np.flatnonzero(edge)
    begin, end = at[0::2], at[1::2]
    if not len(begin):
        empty = np.empty(0, np.int64)
        return empty, empty.astype(np.uint64), empty
    length = end - begin
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    powers = np.cumprod(np.full(int(length.max()), MULTIPLIER, np.uint64))
    word = mix(np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * powers[place], first))
    text = np.searchsorted(np.cumsum(sizes), begin, "right")

    count = np.bincount(text, minlength=len(rows))
    width = np.minimum(count, WORDS)
    left = (np.cumsum(count) - 1)[text] - np.arange(len(text))
    starts = np.flatnonzero(left >= width[text] - 1)
    code = np.zeros(len(starts), np.uint64)
    for k in range(WORDS):
        there = k < width[text[starts]]
        code = np.where(there, mix(code * MULTIPLIER + word[np.minimum(starts + k, len(word) - 1)]), code)
    text = text[starts]
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (code[1:] != code[:-1])]))
    return text[new], code[new], np.diff(np.append(new, len(text)))


def jaccard(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each pair of texts; 1 if neither has any."""
    (text_a, code_a, _), (text_b, code_b, _) = shingles(a), shingles(b)
    text, code = np.concatenate([text_a, text_b]), np.concatenate([code_a, code_b])
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    same = text[1:][(text[1:] == text[:-1]) & (code[1:] == code[:-1])]
    common = np.bincount(same, minlength=len(a))
    every = np.bincount(text, minlength=len(a)) - common
    return np.where(every > 0, common / np.maximum(every, 1), 1.0)


def against_hub(texts: pa.Array, hubs: pa.Array, similarity: float) -> tuple[np.ndarray, pa.ListArray]:
    """Jaccard similarity of each text to its hub, and the text's early shingles.

    Early shingles are all that the hub lacks, as numbers from 0 on, then the first
    by hash of those it has, as negative numbers. So many are taken that two texts
    with the same hub and at least ``similarity`` between them always have one in
    common, in whatever order those that the hub lacks are put.
    """
    (text, code, _), (hub, hub_code, _) = shingles(texts), shingles(hubs)
    key = lambda row, code: mix(code + row.astype(np.uint64) * MULTIPLIER)
    common = np.isin(key(text, code), key(hub, hub_code))
    size, both = np.bincount(text, minlength=len(texts)), np.bincount(text[common], minlength=len(texts))
    every = size + np.bincount(hub, minlength=len(texts)) - both
    needed = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
    taken = np.minimum(np.maximum(needed, size - both), size)
    code = code >> np.uint64(1) | common.astype(np.uint64) << np.uint64(63)
    order = np.lexsort((code, text))
    place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    early = code[order][place < np.repeat(taken, size)]
    ends = np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)
    return np.where(every > 0, both / np.maximum(every, 1), 1.0), pa.ListArray.from_arrays(ends, early.view(np.int64))
