"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import odd_texts, prose
from wordgap.llm import candidates, near_dedup
from wordgap.llm.components import connected_components
from wordgap.llm.near_dedup import (bands_and_rows, near_duplicate_groups,
                                    without_near_duplicates)


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    return frozenset(runs or ({tuple(words)} if words else ()))


def expected_groups(docs: list[tuple], least_percent: int = 85) -> Counter:
    """By comparing every pair; a row is (doc_id, n_shingles, component_id, kept)."""
    sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    group = {doc_id: doc_id for doc_id, _ in sets if doc_id is not None}
    for a, one in sets:
        for b, two in sets:
            if a is not None and b is not None and a < b and one and \
                    100 * len(one & two) >= least_percent * len(one | two):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return Counter((doc_id, len(own), group.get(doc_id), doc_id is None or group[doc_id] == doc_id)
                   for doc_id, own in sets)


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{rng.random()}"
    return " ".join(words)


def near_copies() -> list[tuple]:
    """Made-up families whose members are edited more and more."""
    rows, doc_id = [], 0
    for family in range(4):
        base = prose(family, 150 + 100 * family)
        for member in range(25):
            rows.append((doc_id, edited(base, doc_id, member % 6)))
            doc_id += 1
    random.Random(5).shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [256, 8])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    """With small blocks, families are compared across several cells."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = near_copies()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == expected_groups(rows)


def test_large_bands_are_tied_unseen(spark, monkeypatch):
    monkeypatch.setattr(candidates, "BAND_BLOCK", 3)
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rows = near_copies()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == expected_groups(rows)


def test_chance_matches_in_a_band_make_no_candidates():
    """Texts 0 and 2 are near copies, as are 1, 3 and 4; all share one band."""
    signatures = [bytes([kind] * 8) for kind in (1, 2, 1, 2, 2, 3)]

    def estimate(one: bytes, others: bytes) -> np.ndarray:
        return np.array([float(others[at:at + 8] == one) for at in range(0, len(others), 8)])

    links = candidates.likely_links([10, 11, 12, 13, 14, 15], signatures, estimate, 0.7)
    assert {frozenset(link) for link in links} == {
        frozenset(pair) for pair in ((10, 12), (11, 13), (11, 14))}


def test_odd_rows(odd_docs):
    found = Counter(map(tuple, near_duplicate_groups(odd_docs).collect()))
    assert found == expected_groups(odd_texts())


def test_kept_documents_have_their_own_columns(odd_docs):
    left = without_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    expected = {(row[0]) for row in expected_groups(odd_texts()) if row[3]}
    rows = left.select("doc_id", "text").collect()
    assert {row.doc_id for row in rows} == expected
    assert sum(row.doc_id == 28 for row in rows) == 1


def test_copies_at_four_fifths_are_dropped(spark):
    """Three words apart, 131 of 161 shingles are shared: 81 %."""
    rows = []
    for i in range(30):
        words = prose(i, 150).split()
        rows.append((i, " ".join(words)))
        for at in (30, 70, 110):
            words[at] = "other"
        rows.append((100 + i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id for row in without_near_duplicates(docs).collect()} == {*range(30)}
    assert near_duplicate_groups(docs).where("not kept").count() == 0
    assert Counter(map(tuple, near_duplicate_groups(docs, 80).collect())) == expected_groups(
        rows, 80)


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 95, 100])
def test_pairs_at_the_threshold_share_a_band(percent):
    bands, rows = bands_and_rows(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 4e-5


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == (
        {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100})
