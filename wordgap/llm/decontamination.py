"""Find documents that hold benchmark items, whole or in rearranged parts.

Runs of ``SEED_WORDS`` words that a document shares with an item are the seeds.
Greedy string tiling then covers the item with passages of the document: the
longest match of unmarked words is marked on both sides, again and again, down
to matches of a seed's length.  Matches of a length are found by comparing
Karp-Rabin hashes of all runs of that length.  The share of an item's words
under tiles doesn't depend on the order of the passages.

The benchmark is read in blocks of bounded size, and every document is held
against each block; documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.id_slices import text_bytes
from wordgap.llm.words import shingle_hashes, slices, words_of
from wordgap.sources.tables import read_table

SEED_WORDS = 4
LEAST_COVERAGE = 0.6
BLOCK_BYTES = 8 << 20

_SCHEMA = "doc_id long, item_id long, coverage double, matched_words long, " \
          "tiles array<struct<item_start: int, doc_start: int, length: int>>"
_TILE = pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())])
_ARROW_SCHEMA = pa.schema({
    "doc_id": pa.int64(), "item_id": pa.int64(), "coverage": pa.float64(),
    "matched_words": pa.int64(), "tiles": pa.list_(_TILE)})


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def _free_runs(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of runs of ``length`` words that are all free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[:-length])


def string_tiles(item: np.ndarray, doc: np.ndarray, shortest: int = SEED_WORDS) -> list[Tile]:
    """Greedy tiles of two sequences of word hashes, longest first."""
    item_free, doc_free = np.ones(len(item), bool), np.ones(len(doc), bool)
    tiles = []
    for length in range(min(len(item), len(doc)), shortest - 1, -1):
        item_runs, doc_runs = _free_runs(item_free, length), _free_runs(doc_free, length)
        if not len(item_runs) or not len(doc_runs):
            continue
        places: dict[int, list[int]] = {}
        doc_hashes = shingle_hashes(doc, length)[doc_runs]
        item_hashes = shingle_hashes(item, length)[item_runs]
        shared = np.isin(doc_hashes, item_hashes)
        for start, value in zip(doc_runs[shared].tolist(), doc_hashes[shared].tolist()):
            places.setdefault(value, []).append(start)
        for i, value in zip(item_runs.tolist(), item_hashes.tolist()):
            if value not in places or not item_free[i:i + length].all():
                continue
            for d in places[value]:
                if doc_free[d:d + length].all():
                    item_free[i:i + length] = doc_free[d:d + length] = False
                    tiles.append(Tile(i, d, length))
                    break
    return tiles


class _Benchmark:
    """A block of items with an index from seeds to items."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        words = words_of(pa.array(texts, pa.large_string()), fold_case=True, plain=True)
        self.ids = item_ids
        self.items = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        # A seed is listed once for each place in an item, so that repeats count.
        seeds = [shingle_hashes(item, SEED_WORDS) for item in self.items]
        owners = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]
        self.distinct = np.unique(self.seeds)

    def hits(self, seeds: np.ndarray) -> np.ndarray:
        """Which of ``seeds`` any item has."""
        if not len(self.distinct):
            return np.zeros(len(seeds), bool)
        at = np.searchsorted(self.distinct, seeds)
        return self.distinct[np.minimum(at, len(self.distinct) - 1)] == seeds

    def matches(self, doc: np.ndarray, starts: np.ndarray, seeds: np.ndarray,
                least: float) -> Iterator[tuple[int, float, int, list[Tile]]]:
        """Items covered to ``least`` by a document with ``seeds`` at ``starts``."""
        found = np.unique(seeds)
        left, right = (np.searchsorted(self.seeds, found, side) for side in ("left", "right"))
        owners = np.concatenate([self.owners[a:b] for a, b in zip(left, right)])
        # Words under no seed can't match; one word between two passages keeps them apart.
        near = np.unique((starts[:, None] + np.arange(SEED_WORDS + 1)).ravel())
        near = near[near < len(doc)]
        for owner, n_places in zip(*np.unique(owners, return_counts=True)):
            item = self.items[owner]
            if n_places * SEED_WORDS < least * len(item):
                continue
            tiles = string_tiles(item, doc[near])
            matched = sum(tile.length for tile in tiles)
            if matched >= least * len(item):
                yield (self.ids[owner], matched / len(item), matched,
                       [tile._replace(doc_start=int(near[tile.doc_start])) for tile in tiles])


class Leak(NamedTuple):
    """A row of a batch that covers an item, and how."""

    row: int
    item_id: int
    coverage: float
    matched_words: int
    tiles: list[Tile]


def _leaks(benchmark: _Benchmark, texts: pa.Array, least: float) -> Iterator[Leak]:
    words = words_of(texts, fold_case=True, plain=True)
    seeds = shingle_hashes(words.hashes, SEED_WORDS)
    places = np.flatnonzero(benchmark.hits(seeds))
    rows = np.searchsorted(words.first, places, "right") - 1
    inside = places + SEED_WORDS <= words.first[rows + 1]
    places, rows = places[inside], rows[inside]
    begins = np.flatnonzero(np.diff(rows, prepend=-1))
    for starts in np.split(places, begins[1:]) if len(places) else ():
        row = int(np.searchsorted(words.first, starts[0], "right") - 1)
        first, last = words.first[row], words.first[row + 1]
        for match in benchmark.matches(words.hashes[first:last], starts - first, seeds[starts],
                                       least):
            yield Leak(row, *match)


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[_Benchmark]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, one after the other."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = max(1, -(-text_bytes(items) // BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield _Benchmark([row.item_id for row in rows], [row.text for row in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame,
               least: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers to ``least``.

    ``coverage`` is the share of the item's words under tiles, and ``tiles``
    says which words of the item and of the document match.  Words are runs of
    letters and digits, and the case of A-Z is ignored.

    Items of fewer than ``SEED_WORDS`` words, null and empty texts match
    nothing.  Repeated rows on either side are each reported; an empty table on
    either side gives no rows.
    """
    def search(block: _Benchmark):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_pylist(
                    [leak._asdict() | {"doc_id": ids[leak.row].as_py(),
                                       "tiles": [tile._asdict() for tile in leak.tiles]}
                     for leak in _leaks(block, batch.column("text"), least)], _ARROW_SCHEMA)
        return search

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = [docs.mapInArrow(search(block), _SCHEMA) for block in _benchmark_blocks(benchmark)]
    return reduce(DataFrame.union, parts)


def without_leaks(docs: DataFrame, benchmark: DataFrame,
                  least: float = LEAST_COVERAGE) -> DataFrame:
    """The documents that cover no benchmark item to ``least``, with their own columns."""
    def keep(block: _Benchmark):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                kept = np.ones(batch.num_rows, bool)
                kept[[leak.row for leak in _leaks(block, batch.column("text"), least)]] = False
                yield batch.filter(pa.array(kept))
        return keep

    for block in _benchmark_blocks(benchmark):
        docs = docs.mapInArrow(keep(block), docs.schema)
    return docs


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and its coverage."""
    leaks = find_leaks(read_table(spark, tables_dir, "documents"),
                       read_table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "matched_words",
                        F.size("tiles").alias("n_tiles"))
