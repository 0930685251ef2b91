"""Vectorised words against regular expressions."""

from __future__ import annotations

import re

import pyarrow as pa

from tests.llm.conftest import odd_texts
from wordgap.llm import words as w
from wordgap.llm.words import shingle_hashes, slices, words_of

TEXTS = [text for _, text in odd_texts()]


def check_hashes(pattern: str, fold, **options) -> None:
    found = words_of(pa.array(TEXTS), **options)
    hash_of = {}
    for i, text in enumerate(TEXTS):
        expected = re.findall(pattern.encode(), fold((text or "").encode()))
        own = found.hashes[found.first[i]:found.first[i + 1]].tolist()
        assert len(own) == len(expected)
        for word, value in zip(expected, own):
            assert hash_of.setdefault(word, value) == value
    assert len(set(hash_of.values())) == len(hash_of)


def test_words_are_runs_without_ascii_white_space():
    check_hashes(r"[^\x20\x09-\x0D]+", lambda text: text)


def test_folded_words_ignore_the_case_of_ascii_letters():
    check_hashes(r"[^\x20\x09-\x0D]+", bytes.lower, fold_case=True)


def test_plain_words_are_runs_of_letters_and_digits():
    check_hashes(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lambda text: text, plain=True)


def test_texts_that_touch_keep_their_words_apart():
    found = words_of(pa.array(["ab", "cd", None, "", "ab"]))
    assert found.first.tolist() == [0, 1, 2, 2, 2, 3]
    assert found.hashes[0] == found.hashes[2] != found.hashes[1]


def test_words_longer_than_the_window(monkeypatch):
    texts = pa.array(["a" * 900 + "b c", "a" * 900 + "c c", "a" * 900 + "b"])
    whole = words_of(texts).hashes
    assert whole[0] == whole[4] != whole[2]
    assert whole[1] == whole[3]
    monkeypatch.setattr(w, "_WINDOW", 64)
    assert words_of(texts).hashes.tolist() == whole.tolist()


def test_shingles_depend_on_order():
    hashes = words_of(pa.array(["a b c b a"])).hashes
    assert len(set(shingle_hashes(hashes, 2).tolist())) == 4
    assert len(shingle_hashes(hashes, 6)) == 0


def test_slices_hold_whole_rows_of_bounded_size():
    batch = pa.record_batch({"text": TEXTS, "row": list(range(len(TEXTS)))})
    parts = list(slices([batch], "text", size=1000))
    assert [row for part in parts for row in part.column("row").to_pylist()] == list(
        range(len(TEXTS)))
    assert all(part.num_rows == 1 or sum(len((t or "").encode()) for t in part.column(
        "text").to_pylist()) <= 1000 for part in parts)
