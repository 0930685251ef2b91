"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.conftest import odd_texts, prose
from wordgap.llm.lexical_search import (Best, Query, Segment, index_documents, search_index,
                                        search_segment, store_index)

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(FOLD))


def plain_search(docs, queries, k):
    """Every document scored for every query, as the docstrings define it."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, words) for doc_id, words in held if words]
    total = sum(sum(words.values()) for _, words in held)
    df = Counter(word for _, words in held for word in words)
    found = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, words in held:
            m = 75 + 25 * sum(words.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[word] + 1)))
                * (10**9 * words[word] // (1000 * words[word] + 12 * m))
                for word in terms(text) if word in words)
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        found += [(item_id, rank, None if doc_id == math.inf else doc_id, -score)
                  for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def search(spark, docs, queries, folder, k=20, **sizes):
    index = index_documents(docs, sizes.pop("segment_bytes", 8 << 20))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return sorted((tuple(row) for row in search_index(index, asked, str(folder), k, **sizes).collect()),
                  key=str)


QUERIES = [(1, prose(1, 12)), (2, "ONE two three"), (3, None), (4, " ,.!"), (5, "unknown words"),
           (6, "same same w5 same"), (7, "é 日本"), (8, prose(4, 50)), (8, "two"), (9, "two"), (9, "two"),
           (None, "w1 w2 w3"), (10, "x" * 5000)]


@pytest.mark.parametrize("k, segment_bytes, query_bytes", [(20, 8 << 20, 1 << 20), (3, 500, 3000), (1, 1, 1 << 20)])
def test_equals_scoring_every_document(spark, odd_docs, tmp_path, k, segment_bytes, query_bytes):
    found = search(spark, odd_docs, QUERIES, tmp_path / "out", k,
                   segment_bytes=segment_bytes, query_bytes=query_bytes)
    assert found == plain_search(odd_texts(), QUERIES, k)


def test_many_copies_and_ties(spark, tmp_path):
    rng = random.Random(3)
    kinds = [prose(i, rng.randrange(3, 40), 60) for i in range(25)]
    docs = [(i, kinds[min(rng.randrange(60), 24)]) for i in range(700)]
    rng.shuffle(docs)
    queries = [(i, prose(1000 + i, 1 + i, 60)) for i in range(20)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert search(spark, table, queries, tmp_path / "out", segment_bytes=2000) == plain_search(
        docs, queries, 20)


def test_no_documents_and_no_queries(spark, no_docs, odd_docs, tmp_path):
    assert search(spark, no_docs, QUERIES, tmp_path / "a") == []
    assert search(spark, odd_docs, [], tmp_path / "b") == []


def test_stored_segments_are_read_a_few_at_a_time(spark, tmp_path):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(str(rng.random()) for _ in range(100))) for i in range(60)],
                                 "doc_id long, text string").coalesce(1)
    index = index_documents(docs, segment_bytes=1).cache()
    stored = store_index(index, str(tmp_path / "index"), group_bytes=20_000)
    assert sorted(stored.collect()) == sorted(index.collect())
    file, = (tmp_path / "index").glob("*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert groups.num_rows == 60
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 15


def test_most_documents_are_never_scored():
    """The bounds do their work: the best documents are found after few scores."""
    rng = np.random.default_rng(1)
    docs, sought = 4000, np.arange(1, 9, dtype=np.uint64)
    holders = [np.flatnonzero(rng.random(docs) < 0.05) for _ in sought]
    row = {"doc_ids": np.arange(docs), "lengths": rng.integers(20, 300, docs), "terms": sought.view(np.int64),
           "holders": np.array([len(h) for h in holders]), "docs": np.concatenate(holders),
           "counts": rng.integers(1, 5, sum(map(len, holders)))}
    segment = Segment(row, sought, docs, int(row["lengths"].sum()))
    query, best = Query(0, np.arange(8), np.full(8, 1000)), Best(10)
    scored = search_segment(segment, query, best)
    everything = segment.scores(query, np.arange(docs))
    assert best.scores.tolist() == np.sort(everything)[::-1][:10].tolist()
    assert scored < docs / 4
