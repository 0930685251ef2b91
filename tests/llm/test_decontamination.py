"""Benchmark items in documents: whole, rearranged, and absent."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.conftest import odd_texts, prose
from wordgap.llm import decontamination
from wordgap.llm.decontamination import find_leaks, string_tiles, without_leaks

ITEMS = [(i, prose(500 + i, 30)) for i in range(5)] + [(7, None), (8, ""), (9, "too short"),
                                                       (None, prose(505, 20))]


def leaking_docs() -> dict[int, str]:
    """Made-up documents with an item as it is, cut up, in capitals, in part, or not at all."""
    words = ITEMS[1][1].split()
    return {
        1: f"{prose(1, 50)} {ITEMS[0][1]} {prose(2, 50)}",
        2: " ".join([prose(3, 20), *words[20:], prose(4, 9), *words[10:20], "and", *words[:10]]),
        3: ITEMS[2][1].upper().replace(" ", ", "),
        4: " ".join([prose(5, 20), *ITEMS[3][1].split()[:12]]),
        5: prose(6, 500),
        6: prose(505, 20),
    }


@pytest.fixture
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 23, 200])
def test_leaks_are_found_in_any_order(spark, items, monkeypatch, block_bytes):
    """With small blocks, the benchmark takes several passes."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(list(leaking_docs().items()), "doc_id long, text string")
    rows = find_leaks(docs, items).collect()
    assert sorted((row.doc_id, -1 if row.item_id is None else row.item_id, row.coverage)
                  for row in rows) == [
        (1, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0), (6, -1, 1.0)]
    tiles = {row.doc_id: row.tiles for row in rows}
    assert [tile.length for tile in tiles[1]] == [30]
    doc, item = leaking_docs()[2].split(), ITEMS[1][1].split()
    assert len(tiles[2]) == 3
    for start, at, length in tiles[2]:
        assert item[start:start + length] == doc[at:at + length]
    assert sorted(row.doc_id for row in without_leaks(docs, items).collect()) == [4, 5]


def test_repetitive_items_are_found(spark):
    """Made-up items whose few seeds repeat: a series, a grid and a refrain."""
    texts = ["0 1 " * 20, "x o x x " * 12, f"{'la la la oh ' * 9} {prose(7, 8)}"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{prose(20 + i, 30)} {text} {prose(30 + i, 30)}")
                                  for i, text in enumerate(texts)] + [(9, "0 1 0 1 0 1 2")],
                                 "doc_id long, text string")
    rows = find_leaks(docs, items).collect()
    assert sorted((row.doc_id, row.item_id, row.coverage) for row in rows) == [
        (0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)]
    assert [row.doc_id for row in without_leaks(docs, items).collect()] == [9]


def greedy_tiles(item: list, doc: list, shortest: int) -> int:
    """Words covered when the longest common run of unmarked words is marked again and again."""
    item, doc, covered = list(item), list(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (i + n < len(item) and d + n < len(doc)
                       and item[i + n] == doc[d + n] is not None):
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < shortest:
            return covered
        covered += n
        item[i:i + n] = [None] * n
        doc[d:d + n] = [None] * n


def test_tiles_equal_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(60):
        item, doc = rng.integers(0, 3, 25, np.uint64), rng.integers(0, 3, 40, np.uint64)
        tiles = string_tiles(item, doc, 3)
        covered = np.zeros(len(item), int)
        for start, at, length in tiles:
            assert (item[start:start + length] == doc[at:at + length]).all()
            covered[start:start + length] += 1
        assert covered.max(initial=0) <= 1
        assert tiles == [] or tiles[0].length == max(tile.length for tile in tiles)
        assert abs(covered.sum() - greedy_tiles(item.tolist(), doc.tolist(), 3)) <= 6


def test_odd_rows_and_their_columns(odd_docs, items, no_docs):
    left = without_leaks(odd_docs, items)
    assert left.columns == odd_docs.columns
    assert left.count() == len(odd_texts())
    assert find_leaks(no_docs, items).collect() == []
    assert find_leaks(odd_docs, items.limit(0)).collect() == []
    copies = odd_docs.selectExpr("doc_id as item_id", "text").where("item_id = 20")
    assert {row.doc_id for row in find_leaks(odd_docs, copies).collect()} == {
        20, 21, 22, 23, 24, None}
