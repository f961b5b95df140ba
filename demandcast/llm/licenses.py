"""Licence notices in texts, found with a suffix automaton over licence wording.

The automaton holds every run of words of all templates. A text is streamed
through it word by word, which gives at each word the longest run that ends
there and occurs in some template. Long runs that follow each other in the text
and in a template are chained, and a template of which the chain covers enough
is a find.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.tokens import by_bytes
from demandcast.sources.tables import read_table

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual wording of licence notices, in lower-case words.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license version"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

#: Everything but digits, small letters and what is not ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BATCH_BYTES = 4 << 20
SHORTEST_RUN = 3
LEAST_COVER = 0.75
LARGEST_GAP = 8


class WordAutomaton:
    """Generalised suffix automaton of several word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (sequence, words up to here)
        for number, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, place))
        by_size = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        #: The whole sequences with which the longest run of a state ends.
        self.whole: list[set[int]] = [set() for _ in self.size]
        for state in by_size:
            own = {number for number, place in self.ends[state] if place == len(sequences[number])}
            self.whole[state] = own | self.whole[self.link[state]]
        for state in reversed(by_size):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, before: int, state: int, word: int) -> int:
        """The state for the runs of ``before`` + ``word``, apart from longer ones."""
        if self.size[before] + 1 == self.size[state]:
            return state
        copy = self._state(self.size[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._state(self.size[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, self.next[at][word], word)
        return new

    def runs(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest known run that ends there."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.size[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            else:
                size = 0
            yield state, size


@functools.lru_cache(maxsize=1)
def wording() -> tuple[pa.Array, WordAutomaton, list[tuple[str, int, bool]]]:
    """The known words, the automaton, and each sequence's label, length and whether it is a phrase."""
    texts = [(label, phrase.split(), True) for phrase, label in PHRASES.items()]
    texts += [(label, text.split(), False) for label, text in TEMPLATES]
    known = sorted({w for _, words, _ in texts for w in words})
    number = {w: k for k, w in enumerate(known)}
    automaton = WordAutomaton([[number[w] for w in words] for _, words, _ in texts])
    return pa.array(known), automaton, [(label, len(words), phrase) for label, words, phrase in texts]


def scan(words: list[int], first: int) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, int]]]:
    """Of a stretch of known words that starts at ``first``: phrases (start, label), and maximal runs
    (template, start in the text, end in the template, length)."""
    _, automaton, about = wording()
    phrases, runs = [], []
    steps = list(automaton.runs(words))
    for at, (state, size) in enumerate(steps):
        if size < SHORTEST_RUN:
            continue
        for number in automaton.whole[state]:
            label, length, phrase = about[number]
            if phrase and length <= size:
                phrases.append((first + at + 1 - length, label))
        if at + 1 == len(steps) or steps[at + 1][1] <= size:
            runs += [(n, first + at + 1 - size, place, size) for n, place in automaton.ends[state] if not about[n][2]]
    return phrases, runs


def covered(runs: list[tuple[int, int, int, int]]) -> list[tuple[str, float, int, int]]:
    """Templates that chained runs cover well enough: label, share covered, first word and the word after the last."""
    by_template = defaultdict(list)
    for number, start, end, size in runs:
        by_template[number].append((start, end, size))
    found = []
    for number, own in by_template.items():
        label, length, _ = wording()[2][number]
        # Words covered, first word, end in the text, end in the template. Only open chains can grow.
        chains: list[list[int]] = []
        finished: list[list[int]] = []
        for start, end, size in sorted(own):
            finished += [c for c in chains if start - c[2] > LARGEST_GAP]
            chains = [c for c in chains if start - c[2] <= LARGEST_GAP]
            fits = [c for c in chains if start >= c[2] and c[3] <= end - size]
            if fits:
                best = max(fits)
                best[0], best[2], best[3] = best[0] + size, start + size, end
            else:
                chains.append([size, start, start + size, end])
        found += [(label, c[0] / length, c[1], c[2]) for c in sorted(finished + chains, key=lambda c: c[1]) if c[0] >= LEAST_COVER * length]
    return found


def scan_text(codes: np.ndarray) -> tuple[list[tuple[int, str]], list[tuple[str, float, int, int]]]:
    """Phrases and covered templates of one text, given the number of each word (-1: in no template)."""
    edge = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
    phrases, runs = [], []
    for a, b in zip(edge[0::2], edge[1::2]):
        if b - a >= SHORTEST_RUN:
            p, r = scan(codes[a:b].tolist(), int(a))
            phrases += p
            runs += r
    return phrases, covered(runs)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every document's whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null text
    counts as empty: no words, no labels. Repeated rows are scanned each for itself.
    Returns doc_id, n_words, phrases (start, label) and notices (label, share of the
    template covered, first word, last word); words count from 0.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n_words", T.LongType()),
        T.StructField("phrases", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("label", T.StringType())]))),
        T.StructField("notices", T.ArrayType(T.StructType([
            T.StructField("label", T.StringType()), T.StructField("covered", T.DoubleType()),
            T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
        ]))),
    ])
    phrase_type = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
    notice_type = pa.list_(pa.struct([("label", pa.string()), ("covered", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wording()[0]
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            split = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), SEPARATORS)
            starts, words = np.asarray(split.offsets), split.values
            real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            codes = pc.index_in(words, value_set=known).fill_null(-1).to_numpy()[real]
            starts = np.concatenate([[0], np.cumsum(real)])[starts]
            found = [scan_text(codes[a:b]) for a, b in zip(starts, starts[1:])]
            phrases = [[{"start": s, "label": x} for s, x in p] for p, _ in found]
            notices = [[{"label": x, "covered": c, "first_word": a, "last_word": b - 1} for x, c, a, b in n] for _, n in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts), pa.int64()), pa.array(phrases, phrase_type), pa.array(notices, notice_type)],
                names=["doc_id", "n_words", "phrases", "notices"],
            )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(find, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes, to decide what may be trained on."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, own = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, own)).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(
            F.least(F.coalesce(F.array_max("notices.covered"), F.lit(0.0)), F.lit(1.0))
        ).alias("score"),
        "notices",
    )
