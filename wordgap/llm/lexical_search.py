"""Ranked search for words over an index of whole documents.

The index is a table with one row per segment: a few megabytes of documents and,
for each of their terms, which documents hold it and how often.  Terms are runs
of letters and digits; only A-Z is lower-cased, and every other character beyond
ASCII counts as a letter.

A term adds more to a document's score the rarer it is in the corpus and the
more of the document it makes up.  For each term of the queries, a segment keeps
a range-maximum table over the term's posting list.  The sum of such maxima over
a query's terms bounds the score of any document in an interval.  The search
takes the interval with the highest bound, scores the document at which its
weightiest maximum lies, and splits the interval there.  It ends when no bound
reaches the scores already found, so most documents are never scored, and none
that belongs in the result is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.id_slices import LAST_ID
from wordgap.llm.words import slices, words_of
from wordgap.operators.relational import top_k_per_group
from wordgap.session import job_dir
from wordgap.sources.tables import read_table

SEGMENT_BYTES = 8 << 20
#: Encoded size of the row groups that an index is stored in.
GROUP_BYTES = 16 << 20
#: Text of the queries that are searched for together.
QUERY_BYTES = 1 << 20
#: Intervals that one step of a search splits.
STEP = 32
_PLACE = np.int64(0xFFFFFFFF)
_INDEX = ("doc_ids array<long>, lengths array<long>, terms array<long>, holders array<long>, "
          "docs array<int>, counts array<int>")


def _term_words(texts: pa.Array):
    return words_of(texts, fold_case=True, plain=True)


def _lists(values: np.ndarray) -> pa.Array:
    """One row with ``values`` as its list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def index_documents(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The index of ``docs``, one row per segment of about ``segment_bytes`` of text.

    ``doc_ids`` and ``lengths`` (in terms) describe the segment's documents by
    rising id.  ``terms`` are hashes, ``holders`` how many documents hold each; the
    lists of these documents (places in ``doc_ids``) and of their ``counts`` follow
    each other.  Two terms of one hash would be taken for the same; with a million
    terms sought in a billion, that has a chance of 1 in 18,000.

    ``doc_id`` and ``text`` are read.  Documents without terms are left out.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", segment_bytes):
            batch = pa.Table.from_batches([batch]).sort_by("doc_id").combine_chunks()
            words = _term_words(batch.column("text").combine_chunks())
            lengths = np.diff(words.first)
            kept = lengths > 0
            if not kept.any():
                continue
            lengths = lengths[kept]
            owners = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((owners, words.hashes))
            hashes, owners = words.hashes[order], owners[order]
            new_term = np.r_[True, hashes[1:] != hashes[:-1]]
            new_posting = np.flatnonzero(new_term | np.r_[True, owners[1:] != owners[:-1]])
            firsts = np.flatnonzero(new_term[new_posting])
            columns = [batch.column("doc_id").to_numpy()[kept], lengths.astype(np.int64),
                       hashes[new_term].view(np.int64), np.diff(np.r_[firsts, len(new_posting)]),
                       owners[new_posting].astype(np.int32),
                       np.diff(np.r_[new_posting, len(hashes)]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([_lists(column) for column in columns],
                                             names=[part.split()[0] for part in _INDEX.split(", ")])

    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), "text")
    return known.where("text is not null").mapInArrow(index, _INDEX)


def store_index(index: DataFrame, folder: str, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``index`` written to ``folder`` and read from there, a few segments at a time.

    Parquet's writer checks sizes after 100 rows at the earliest, and its reader decodes
    up to thousands of rows of a row group at once.  Segments are rows of megabytes, so
    here sizes are checked after every row.
    """
    index.write.options(**{
        "parquet.block.size": group_bytes, "parquet.block.size.row.check.min": 1,
        "parquet.block.size.row.check.max": 1, "parquet.page.size.row.check.min": 1}).parquet(folder)
    return index.sparkSession.read.parquet(folder)


class Query(NamedTuple):
    """The different terms of a query, by their place among all sought, and their weights."""

    item_id: object
    terms: np.ndarray
    weights: np.ndarray


class Segment:
    """The posting lists of one segment for the ``sought`` terms (sorted hashes)."""

    def __init__(self, row: dict[str, np.ndarray], sought: np.ndarray, n_docs: int, n_terms: int):
        self.doc_ids = row["doc_ids"]
        self.size = len(self.doc_ids)
        terms = row["terms"].view(np.uint64)
        places = np.minimum(np.searchsorted(sought, terms), len(sought) - 1)
        found = np.flatnonzero(sought[places] == terms)
        holders = row["holders"]
        starts = (np.cumsum(holders) - holders)[found]
        holders = holders[found]
        # The places of the sought lists' postings in those of all lists.
        picked = np.repeat(starts - (np.cumsum(holders) - holders), holders) + np.arange(holders.sum())
        self.docs = row["docs"][picked].astype(np.int64)
        #: Term and document of each posting as one rising number.
        self.keys = np.repeat(places[found], holders) * self.size + self.docs
        self.impacts = self._impacts(row["counts"][picked].astype(np.int64), row["lengths"],
                                     n_docs, n_terms)
        self.maxima = self._maxima(int(holders.max(initial=0)))

    def _impacts(self, counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        # Python's numbers, since the product may exceed 64 bits.
        relative = (25 * lengths.astype(object) * n_docs // n_terms).astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 12 * (75 + relative[self.docs]))

    def _maxima(self, longest: int) -> np.ndarray:
        """Row ``k``: the greatest impact of each 2^k postings, and the first place that has it.

        Both are packed into one number.  Ranges that cross into another list are
        never asked for.
        """
        levels = [(self.impacts << 32) | (_PLACE - np.arange(len(self.impacts)))]
        width = 1
        while 2 * width <= longest:
            level = levels[-1].copy()
            np.maximum(level[:-width], level[width:], out=level[:-width])
            levels.append(level)
            width *= 2
        return np.stack(levels)

    def bounds(self, query: Query, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval of documents: no score exceeds this, and where to split it."""
        base = query.terms * self.size
        start = np.searchsorted(self.keys, base + low[:, None])
        stop = np.searchsorted(self.keys, base + high[:, None])
        level = np.frexp(np.maximum(stop - start, 1))[1] - 1
        last = len(self.keys) - 1
        best = np.maximum(self.maxima[level, np.minimum(start, last)],
                          self.maxima[level, np.maximum(stop - (1 << level), 0)])
        parts = np.where(stop > start, best >> 32, 0) * query.weights
        weightiest = np.take_along_axis(best, parts.argmax(1)[:, None], 1)[:, 0]
        return parts.sum(1), self.docs[_PLACE - (weightiest & _PLACE)]

    def scores(self, query: Query, docs: np.ndarray) -> np.ndarray:
        wanted = query.terms * self.size + docs[:, None]
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[places] == wanted, self.impacts[places], 0) @ query.weights


class Best:
    """The ``k`` highest scores so far, equal ones by rising document id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.zeros(0, np.int64)
        self.doc_ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.r_[self.scores, scores], np.r_[self.doc_ids, doc_ids]
        order = np.lexsort((doc_ids, -scores))[:self.k]
        order = order[scores[order] > 0]
        self.scores, self.doc_ids = scores[order], doc_ids[order]

    def may_enter(self, bounds: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        if len(self.scores) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (doc_ids < self.doc_ids[-1]))


def search_segment(segment: Segment, query: Query, best: Best, step: int = STEP) -> int:
    """Bring ``best`` up to date with a segment; returns how many documents were scored."""
    scored = 0
    if not len(segment.keys):
        return scored
    low, high = np.array([0]), np.array([segment.size])
    bound, split = segment.bounds(query, low, high)
    while True:
        alive = best.may_enter(bound, segment.doc_ids[low])
        low, high, bound, split = low[alive], high[alive], bound[alive], split[alive]
        if not len(low):
            return scored
        order = np.argsort(-bound, kind="stable")
        taken, left = order[:step], order[step:]
        docs = split[taken]
        best.add(segment.scores(query, docs), segment.doc_ids[docs])
        scored += len(docs)
        starts, stops = np.r_[low[taken], docs + 1], np.r_[docs, high[taken]]
        some = starts < stops
        starts, stops = starts[some], stops[some]
        new_bound, new_split = segment.bounds(query, starts, stops)
        low, high = np.r_[low[left], starts], np.r_[high[left], stops]
        bound, split = np.r_[bound[left], new_bound], np.r_[split[left], new_split]


def _searcher(queries: list[Query], sought: np.ndarray, k: int, n_docs: int, n_terms: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                segment = Segment(row, sought, n_docs, n_terms)
                for query, found in zip(queries, best):
                    search_segment(segment, query, found)
        sizes = [len(found.scores) for found in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), sizes)),
             pa.array(np.concatenate([found.doc_ids for found in best])),
             pa.array(np.concatenate([found.scores for found in best]))],
            names=["query", "doc_id", "score"])
    return search


def _weights(index: DataFrame, terms: DataFrame, n_docs: int) -> list[Row]:
    """``term`` and ``weight`` of those ``terms`` that some document holds."""
    holders = index.select(F.inline(F.arrays_zip("terms", "holders"))).join(
        terms, F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("holders").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    return holders.select("term", weight.alias("weight")).collect()


def search_index(index: DataFrame, queries: DataFrame, folder: str, k: int = 20,
                 query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents of an index for each of the ``queries``.

    ``queries`` has ``item_id`` and ``text``.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores are ranked by rising ``doc_id``, null ids
    last.  Only scores above 0 count, so a query without text, without terms, or
    with none that the documents hold, has no rows.  A term that a query repeats
    counts as often.  Rows of ``queries`` that are equal count once, and rows that
    share only their id are ranked each on its own.

    Queries are taken in blocks of about ``query_bytes`` of text, each of which
    reads the index anew and adds its result to ``folder``.
    """
    spark = index.sparkSession
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    n_docs, n_terms = index.agg(
        F.sum(F.size("doc_ids")),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // query_bytes)
    kind = queries.schema["item_id"].dataType.simpleString()
    for number in range(blocks if n_docs else 0):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        if not rows:
            continue
        words = _term_words(pa.array([row.text for row in rows], pa.string()))
        terms = spark.createDataFrame(
            [(int(term),) for term in np.unique(words.hashes).view(np.int64)], "term long")
        found = _weights(index, terms, n_docs)
        if not found:
            continue
        sought = np.array([row.term for row in found], np.int64).view(np.uint64)
        weights = np.array([row.weight for row in found], np.int64)[np.argsort(sought)]
        sought.sort()
        wanted = []
        for i, row in enumerate(rows):
            held, counts = np.unique(words.hashes[words.first[i]:words.first[i + 1]], return_counts=True)
            places = np.minimum(np.searchsorted(sought, held), len(sought) - 1)
            known = sought[places] == held
            if known.any():
                wanted.append(Query(row.item_id, places[known], counts[known] * weights[places[known]]))
        best = index.mapInArrow(_searcher(wanted, sought, k, n_docs, n_terms),
                                "query long, doc_id long, score long")
        ids = spark.createDataFrame([(i, query.item_id) for i, query in enumerate(wanted)],
                                    f"query long, item_id {kind}")
        ranked = top_k_per_group(best, ["query"], k, [F.desc("score"), F.asc("doc_id")])
        ranked.join(F.broadcast(ids), "query").select(
            "item_id", "rank", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")).alias("doc_id"),
            "score").write.mode("append").parquet(folder)
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the 20 documents that its words fit best."""
    folder = job_dir(spark, "documents_for_items")
    index = store_index(index_documents(read_table(spark, tables_dir, "documents")), f"{folder}/index")
    return search_index(index, read_table(spark, tables_dir, "benchmark"), f"{folder}/found")
