"""Remove passages that an earlier document already holds.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph whose nodes are
the runs one word shorter.  An edge that also starts in a document with a
smaller id is repeated, and consecutive repeated edges of a document form a
path, whose words are removed in one span.

Documents are cut into slices of neighbouring ids.  A slice sends each of its
distinct edges once, as a number in a sorted, packed list per range of hashes;
so a passage shared by very many documents weighs no more than any other.
Where the lists of a range meet, an edge is marked in all slices but the first
that holds it, and only these marks travel back.  Within a slice the edges'
positions tell which document comes first.

Edges are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wordgap.llm.id_slices import LAST_ID, text_bytes, unused_name, with_slices
from wordgap.llm.words import Words, shingle_hashes, words_of
from wordgap.sources.tables import read_table

WINDOW = 13
SLICE_BYTES = 4 << 20
RANGE_BYTES = 16 << 20


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as the bytes of their differences, lowest bytes first."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    planes = steps.view(np.uint8).reshape(-1, 8).T
    used = max((i + 1 for i in range(8) if planes[i, 1:].any()), default=1)
    return b"".join([bytes([used]), steps[:1].tobytes(), planes[:used, 1:].tobytes()])


def unpack_sorted(packed: bytes) -> np.ndarray:
    used = packed[0]
    planes = np.frombuffer(packed, np.uint8, offset=9).reshape(used, -1)
    steps = np.zeros((planes.shape[1] + 1, 8), np.uint8)
    steps[0] = np.frombuffer(packed, np.uint8, 8, 1)
    steps[1:, :used] = planes.T
    return np.cumsum(steps.reshape(-1).view("<u8"), dtype=np.uint64)


class _Edges:
    """The edges of one slice, its documents taken in the order of their ids."""

    def __init__(self, docs: pa.Table, size: int):
        ids = docs.column("doc_id").combine_chunks().fill_null(LAST_ID)
        ids = ids.to_numpy(zero_copy_only=False)
        self.order = np.argsort(ids, kind="stable")
        self.doc_ids = ids[self.order]
        self.texts = docs.column("text").combine_chunks().take(pa.array(self.order))
        self.words: Words = words_of(self.texts)
        counts = np.diff(self.words.first)
        self.doc_of_word = np.repeat(np.arange(len(counts)), counts)
        hashes = shingle_hashes(self.words.hashes, size)
        last = len(self.words.hashes) - size + 1
        whole = self.doc_of_word[:max(0, last)] == self.doc_of_word[size - 1:]
        self.starts = np.flatnonzero(whole)
        self.distinct, self.first, self.inverse = np.unique(
            hashes[whole], return_index=True, return_inverse=True)


def _range_cuts(distinct: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes begins and ends in a sorted list."""
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(distinct, limits), [len(distinct)]])


def mark_later_slices(blocks: pa.Table) -> pa.Table:
    """Mark, for every slice's list of one range, the edges that an earlier slice has."""
    blocks = blocks.sort_by("slice")
    lists = [unpack_sorted(packed.as_py()) for packed in blocks.column("edges")]
    edges = np.concatenate(lists)
    order = np.argsort(edges, kind="stable")
    edges = edges[order]
    later = np.zeros(len(edges), bool)
    later[order[1:]] = edges[1:] == edges[:-1]
    ends = np.cumsum([len(x) for x in lists])
    marks = [np.packbits(part).tobytes() for part in np.split(later, ends[:-1])]
    return pa.table({"slice": blocks.column("slice"), "hash_range": blocks.column("hash_range"),
                     "marks": pa.array(marks, pa.binary())})


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` without the words that repeat a passage of a smaller ``doc_id``.

    A word goes if a run of ``size`` words that covers it also starts in a
    document with a smaller id; runs are judged on the input.  Removed words
    take the white space after them along, and all else in ``text`` stays as it
    is.  Returns the columns of ``docs`` with the shortened ``text``, and adds
    ``n_words`` (words before the removal) and ``n_removed``; columns of these
    two names are replaced.

    Texts that are null or shorter than ``size`` words are left alone.  Rows
    with the same ``doc_id`` don't count as earlier than each other; a null
    ``doc_id`` counts as the largest.  An empty table gives no rows.
    """
    docs = docs.drop("n_words", "n_removed")
    total = text_bytes(docs)
    ranges = max(1, total // RANGE_BYTES)
    place = unused_name(docs, "slice")
    sliced = with_slices(docs, max(1, total // SLICE_BYTES), place)
    out_schema = StructType([*docs.schema.fields, StructField("n_words", LongType()),
                             StructField("n_removed", LongType())])

    def edge_lists(docs: pa.Table) -> pa.Table:
        edges = _Edges(docs, size)
        cuts = _range_cuts(edges.distinct, ranges)
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "slice": pa.array([docs.column(place)[0].as_py()] * len(used), pa.int64()),
            "hash_range": pa.array(used, pa.int64()),
            "edges": pa.array([pack_sorted(edges.distinct[cuts[i]:cuts[i + 1]]) for i in used],
                              pa.binary())})

    def remove(docs: pa.Table, marks: pa.Table) -> pa.Table:
        edges = _Edges(docs, size)
        cuts = _range_cuts(edges.distinct, ranges)
        repeated = np.zeros(len(edges.distinct), bool)
        for i, packed in zip(marks.column("hash_range").to_pylist(), marks.column("marks")):
            bits = np.frombuffer(packed.as_py(), np.uint8)
            repeated[cuts[i]:cuts[i + 1]] = np.unpackbits(bits, count=cuts[i + 1] - cuts[i])
        doc_id = edges.doc_ids[edges.doc_of_word[edges.starts]]
        repeated = repeated[edges.inverse] | (doc_id > doc_id[edges.first][edges.inverse])
        texts, n_words, n_removed = _cut_spans(edges, edges.starts[repeated], size)
        back = np.argsort(edges.order)
        columns = {name: docs.column(name) for name in docs.column_names if name != place}
        columns["text"] = texts.take(pa.array(back)).cast(docs.schema.field("text").type)
        return pa.table(columns | {"n_words": n_words[back], "n_removed": n_removed[back]})

    marks = (sliced.select("doc_id", "text", place).groupBy(place)
             .applyInArrow(edge_lists, "slice long, hash_range long, edges binary")
             .groupBy("hash_range")
             .applyInArrow(mark_later_slices, "slice long, hash_range long, marks binary"))
    return (sliced.groupBy(place).cogroup(marks.groupBy("slice"))
            .applyInArrow(remove, out_schema))


def _cut_spans(edges: _Edges, starts: np.ndarray,
               size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Remove the words of the edges at ``starts``: texts, word counts, removed words."""
    words = edges.words
    n_words = np.diff(words.first)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    change[starts] += 1
    change[starts + size] -= 1
    removed = np.cumsum(change[:-1]) > 0
    sums = np.concatenate([[0], np.cumsum(removed)])
    n_removed = sums[words.first[1:]] - sums[words.first[:-1]]
    texts = edges.texts.to_pylist()
    for i in np.flatnonzero(n_removed):
        a, b = words.first[i], words.first[i + 1]
        # A word reaches to the next word's start; the last one to its own end.
        reach = np.append(words.starts[a + 1:b], words.ends[b - 1])
        gone = removed[a:b]
        edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        begin, end = words.starts[a], words.ends[b - 1]
        kept, at = [], begin
        for left, right in zip(edge[::2], edge[1::2]):
            kept.append(words.data[at:words.starts[a + left]].tobytes())
            at = reach[right - 1]
        kept.append(words.data[at:end].tobytes())
        texts[i] = b"".join(kept).decode("utf-8").rstrip(" \t\n\v\f\r")
    return pa.array(texts, pa.string()), n_words, n_removed


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
