"""Fingerprints, the order of documents, and near copies."""

from __future__ import annotations

import hashlib

import pytest

from tests.llm.conftest import DOC_SCHEMA, odd_texts, prose
from wordgap.llm import fingerprints
from wordgap.llm.fingerprints import (copies_of_first, distinct_shingles, document_fingerprints,
                                      edited_text, fingerprint, fingerprints_under_edits, likeness,
                                      text_shingles)


@pytest.mark.parametrize("range_bytes", [1 << 23, 400])
def test_every_text_is_edited_with_the_next_one(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", range_bytes)
    docs = [(i * i, prose(i, 3 + i % 40) + "é" * (i % 4)) for i in range(80)]
    rows = fingerprints_under_edits(spark.createDataFrame(docs, "doc_id long, text string")
                                    ).collect()
    found = {row.doc_id: row for row in rows}
    docs.sort(reverse=True)
    assert len(rows) == len(docs)
    for (doc_id, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        row = found[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprint(text).tobytes().hex()
        assert row.edited_fingerprint == fingerprint(edited).tobytes().hex()
        assert row.near_next == likeness(fingerprint(text), fingerprint(following))


def test_likeness_estimates_the_jaccard_similarity():
    text, other = prose(1, 3000), prose(2, 3000)
    edited = edited_text(text, other)
    assert 0.35 < likeness(fingerprint(text), fingerprint(edited)) < 0.7
    assert likeness(fingerprint(text), fingerprint(text)) == 1


def test_odd_rows(odd_docs):
    rows = fingerprints_under_edits(odd_docs).collect()
    assert sorted((row.doc_id or -1, row.n_chars) for row in rows) == sorted(
        (doc_id or -1, len(text or "")) for doc_id, text in odd_texts())
    prints = {}
    texts = dict(odd_texts())
    for row in rows:
        if row.doc_id is not None:
            text = texts[row.doc_id] or ""
            assert prints.setdefault(text, row.fingerprint) == row.fingerprint


def test_a_lone_document_follows_itself_and_none_follow_in_an_empty_table(spark, no_docs):
    row = fingerprints_under_edits(spark.createDataFrame([(5, "abcdef")], "doc_id long, text string")
                                   ).first()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()
    assert fingerprints_under_edits(no_docs).collect() == []


def test_near_copies_have_a_verified_similarity(spark):
    base = prose(1, 400)
    docs = [(1, base), (2, base + " and more"), (3, prose(2, 400)), (4, base), (5, None), (6, "")]
    rows = copies_of_first(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.copy_of) for row in rows} >= {(2, 1), (4, 1)}
    assert all(row.jaccard >= 0.8 and 3 not in (row.doc_id, row.copy_of) for row in rows)


@pytest.mark.parametrize("text", ["", "short", "eight by", "again and " * 50, prose(3, 300) + "é"])
def test_distinct_shingles_are_the_ordered_set(text):
    assert distinct_shingles(text).tolist() == sorted(set(text_shingles(text).tolist()))


def test_rows_with_equal_ids_or_without_id_or_text_are_no_copies_of_each_other(spark):
    base = prose(1, 400)
    docs = [(1, base), (1, base + " and more"), (None, base), (2, base), (3, None), (4, ""), (5, None)]
    rows = copies_of_first(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [tuple(row) for row in rows] == [(2, 1, 1.0)]


def drifting_copies() -> dict[int, str]:
    """Made-up families in which each text changes a little more of the first one."""
    texts = {}
    for family in range(6):
        words, other = prose(family, 200).split(), prose(50 + family, 200).split()
        for step in range(12):
            texts[100 * step + family] = " ".join(other[:9 * step] + words[9 * step:])
    return texts | {5000: texts[300], 5001: prose(99, 200)}


def first_copy_of_each(texts: dict[int, str]) -> dict[int, int]:
    """By comparing every pair."""
    runs = {i: {text.encode()[k:k + 8] for k in range(len(text) - 7)} for i, text in texts.items()}
    return {i: min(earlier) for i in texts if (earlier := [
        j for j in texts if j < i and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])])}


@pytest.mark.parametrize("block", [256, 4])
def test_copies_are_found_where_the_first_of_a_band_is_none(spark, monkeypatch, block):
    """With small blocks, families are compared across several cells."""
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    texts = drifting_copies()
    rows = copies_of_first(spark.createDataFrame(list(texts.items()), "doc_id long, text string")
                           ).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    assert {row.doc_id: row.copy_of for row in rows} == first_copy_of_each(texts)


def test_fingerprints_name_the_copied_document(spark, make_tables):
    texts = {1: prose(1, 90), 2: prose(2, 90), 3: f"{prose(1, 90)} more", 4: None}
    docs = [(i, text, "en", "src", len(text or "")) for i, text in texts.items()]
    rows = document_fingerprints(spark, make_tables(documents=(docs, DOC_SCHEMA))).collect()
    assert {row.doc_id: row.copy_of for row in rows} == {1: None, 2: None, 3: 1, 4: None}
