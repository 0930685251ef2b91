"""Removal of repeated passages against a search through all windows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import odd_texts, prose
from wordgap.llm import substring_dedup
from wordgap.llm.substring_dedup import (documents_without_repeats, pack_sorted,
                                         remove_repeated_passages, unpack_sorted)

WORD = r"[^\x20\x09-\x0D]+"
LAST = float("inf")


def expected_rows(docs: list[tuple], size: int = 13) -> Counter:
    """(doc_id, words, removed words, words left) by looking up every window."""
    first: dict[tuple, float] = {}
    split = [(doc_id, re.findall(WORD, text or "")) for doc_id, text in docs]
    for doc_id, words in split:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, LAST), LAST if doc_id is None else doc_id)
    found = Counter()
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < (LAST if doc_id is None else doc_id):
                gone.update(range(i, i + size))
        left = " ".join(word for i, word in enumerate(words) if i not in gone)
        found[doc_id, len(words), len(gone), left] += 1
    return found


def overlapping_docs() -> list[tuple]:
    """Made-up documents that share passages of 12 to 40 words in various places."""
    passages = [prose(i, 12 + 4 * i) for i in range(8)]
    return [(1000 - i, "\n".join([prose(50 + i, i % 9), passages[i % 8], prose(80 + i, 3),
                                  passages[(i * 5 + 1) % 8], passages[i % 8]]))
            for i in range(60)]


@pytest.mark.parametrize("slice_bytes", [1 << 22, 700])
def test_removed_words(spark, monkeypatch, slice_bytes):
    """With small slices, passages meet across slices and ranges of hashes."""
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", 2 * slice_bytes)
    rows = overlapping_docs()
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((row.doc_id, row.n_words, row.n_removed, " ".join(re.findall(WORD, row.text)))
                   for row in found.collect()) == expected_rows(rows)


def test_odd_rows_and_their_columns(odd_docs):
    found = remove_repeated_passages(odd_docs)
    assert found.columns == [c for c in odd_docs.columns if c != "n_words"] + [
        "n_words", "n_removed"]
    rows = found.collect()
    assert Counter((row.doc_id, row.n_words, row.n_removed,
                    " ".join(re.findall(WORD, row.text or ""))) for row in rows) == expected_rows(
                        odd_texts())
    texts = dict(odd_texts())
    assert all(row.text == texts[row.doc_id] for row in rows
               if not row.n_removed and row.doc_id is not None)


def test_digests_of_what_is_left(spark, make_tables):
    rows = overlapping_docs()
    folder = make_tables(documents=(rows, "doc_id long, text string"))
    found = documents_without_repeats(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter(
        {(*key, hashlib.sha256(left.encode()).hexdigest()): n
         for (*key, left), n in expected_rows(rows).items()})


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_sorted_numbers_survive_packing():
    rng = np.random.default_rng(0)
    for values in ([0], [2**64 - 1], [0, 1, 2**64 - 1], rng.integers(0, 2**63, 1000)):
        values = np.unique(np.array(values, np.uint64))
        assert unpack_sorted(pack_sorted(values)).tolist() == values.tolist()
