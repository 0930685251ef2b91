"""Frequent word sequences against a search through every choice of positions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from tests.conftest import tables_dir
from wordgap.plans.sequences import Sequences, frequent_sequences, frequent_word_sequences


def plain_sequences(tokens, max_words=5, between=2):
    return {tuple(tokens[i] for i in places) for size in range(2, max_words + 1)
            for places in combinations(range(len(tokens)), size)
            if all(b - a <= between + 1 for a, b in zip(places, places[1:]))}


def test_equals_trying_all_positions(spark):
    rng = random.Random(8)
    lines = [(lang, [rng.choice("abcdefgh"[:n]) for _ in range(rng.randrange(0, 9))])
             for lang, n in (("en", 4), ("sv", 8)) for _ in range(60)]
    counts = Counter((lang, words) for lang, tokens in lines for words in plain_sequences(tokens))
    totals = Counter(lang for lang, tokens in lines if tokens)
    table = spark.createDataFrame(lines, "lang string, tokens array<string>").repartition(3)
    for percent in (1, 10, 30):
        expected = {(lang, words): (n, n / totals[lang]) for (lang, words), n in counts.items()
                    if 100 * n >= percent * totals[lang]}
        found = frequent_sequences(table, percent).collect()
        assert {(r.lang, tuple(r.words)): (r.n_lines, r.share) for r in found} == expected
        assert len(found) == len(expected)


def test_parts_of_frequent_sequences_are_frequent(spark):
    rows = frequent_word_sequences(spark, tables_dir("sf0.001")).collect()
    found = {(r.lang, tuple(r.words)): r.n_lines for r in rows}
    assert any(len(words) > 2 for _, words in found)
    for (lang, words), n in found.items():
        assert len(words) == 2 or min(found[lang, words[1:]], found[lang, words[:-1]]) >= n


def test_no_lines(spark):
    assert frequent_sequences(spark.createDataFrame([("en", [])], "lang string, tokens array<string>")).collect() == []


def test_tasks_return_counts_not_sequences_of_each_line():
    lines = pa.array([["a", "x", "b", "a"]] * 1000 + [["b", "a", "a"]])
    known = Sequences(["a", "b"])
    keys, counts = known.longer(lines)
    assert dict(zip(keys.tolist(), counts.tolist())) == {0: 1001, 1: 1000, 2: 1001}
    known.add(keys)
    assert known.texts == [["a", "a"], ["a", "b"], ["b", "a"]]
