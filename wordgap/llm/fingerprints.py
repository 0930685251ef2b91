"""MinHash fingerprints of whole texts, and near copies found through them.

A text's shingles are its runs of ``SHINGLE_BYTES`` UTF-8 bytes, so even short
texts have enough of them.  ``PERMUTATIONS`` universal hash functions are
applied to all shingles in numpy, and the low 16 bits of each least value are
kept.  The share of equal values estimates the Jaccard similarity of two
shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.llm.candidates import likely_pairs, rows_by_cell, with_listed_ids
from wordgap.llm.components import connected_components
from wordgap.llm.id_slices import LAST_ID, text_bytes, with_slices
from wordgap.llm.minhash import hash_functions, minima
from wordgap.llm.words import mix, slices
from wordgap.session import job_dir
from wordgap.sources.tables import read_table

PERMUTATIONS = 64
SHINGLE_BYTES = 8
BANDS = PERMUTATIONS // 4
#: Texts that are compared in one go.
BLOCK = 256
#: Documents are put in order in this many ranges at most, whatever their number.
MAX_RANGES = 10_000
RANGE_BYTES = 8 << 20

_FUNCTIONS = hash_functions(PERMUTATIONS, seed=77)


def text_shingles(text: str) -> np.ndarray:
    """32-bit hashes of every run of ``SHINGLE_BYTES`` bytes; a shorter text is one run."""
    data = text.encode("utf-8").ljust(SHINGLE_BYTES, b"\0")
    runs = np.ndarray(len(data) - SHINGLE_BYTES + 1, "<u8", data, strides=(1,))
    return (mix(runs) >> np.uint64(32)).astype(np.uint32)


def distinct_shingles(text: str) -> np.ndarray:
    """The set of a text's shingle hashes, ascending.

    Sorting takes a small part of the time of ``np.unique``, which fills a hash table first.
    """
    hashes = np.sort(text_shingles(text))
    return hashes[np.r_[True, hashes[1:] != hashes[:-1]]]


def fingerprint(text: str) -> np.ndarray:
    """The low bits of the least value of each hash function over a text's shingles."""
    return minima(text_shingles(text), _FUNCTIONS).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity: the share of equal values."""
    return float(np.mean(a == b))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def packed(text: str | None) -> bytes | None:
    """A text as it is sent between tasks: about two thirds of what Spark makes of it."""
    return None if text is None else zstandard.ZstdCompressor(level=1).compress(text.encode())


def unpacked(data: bytes | None) -> str:
    return "" if data is None else zstandard.ZstdDecompressor().decompress(data).decode()


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = pa.array([packed(text.as_py()) for text in batch.column("text")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def with_following(docs: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """``docs`` in ranges of descending ids, each range with the row that follows it.

    The columns are ``id_range``, ``borrowed`` (true for the row that follows
    the range), ``doc_id``, ``text`` (packed) and ``copy_of``, partitioned and
    sorted so that a task meets every document right before its successor.  The
    last document is followed by the first.  A row of ``copies`` comes right
    before the document that it is about, and is the only kind with a ``copy_of``.
    Texts move once; at most ``MAX_RANGES`` ids of range heads are broadcast.
    """
    count = min(MAX_RANGES, max(1, text_bytes(docs) // RANGE_BYTES))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("long").alias("copy_of"))
    if copies is not None:
        rows = rows.union(copies.select("doc_id", F.lit(None).cast("string"), "copy_of"))
    ranged = with_slices(rows, count, "id_range")
    key = F.coalesce("doc_id", F.lit(LAST_ID))
    heads = ranged.groupBy("id_range").agg(F.max(key).alias("head"))
    upward = Window.orderBy("id_range")
    heads = heads.select("head", F.coalesce(
        F.lead("id_range").over(upward),
        F.first("id_range").over(upward.rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing))).alias("before"))
    rows = ranged.join(F.broadcast(heads), (key == F.col("head")) & F.col("copy_of").isNull(), "left")
    own = F.struct("id_range", F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("before").alias("id_range"), F.lit(True).alias("borrowed"))
    placed = rows.select(
        F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, lent)))
        .alias("place"), "doc_id", "text", "copy_of").select("place.*", "doc_id", "text", "copy_of")
    return (placed.mapInArrow(_pack_texts, "id_range long, borrowed boolean, doc_id long, text binary, "
                                           "copy_of long")
            .repartition("id_range")
            .sortWithinPartitions("id_range", "borrowed", F.desc_nulls_first("doc_id"),
                                  F.desc_nulls_last("copy_of"), F.asc_nulls_first("text")))


_EDITED_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, " \
                 "edited_fingerprint string, near_edited double, near_next double, copy_of long"


def _compare_with_following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = doc_id = text = own = copied = None
    note = None, None
    for batch in batches:
        rows = []
        for values in zip(*batch.columns):
            next_place, borrowed, next_id = (value.as_py() for value in values[:3])
            if values[4].is_valid:
                note = next_id, values[4].as_py()
                continue
            if borrowed and next_place != place:  # the row after an earlier borrowed one
                continue
            following = unpacked(values[3].as_py())
            next_own = fingerprint(following)
            if next_place == place:
                edited = edited_text(text, following)
                changed = fingerprint(edited)
                rows.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                             own.tobytes().hex(), changed.tobytes().hex(),
                             likeness(own, changed), likeness(own, next_own), copied))
            place, doc_id, text, own = next_place, next_id, following, next_own
            copied = note[1] if next_id is not None and note[0] == next_id else None
            if borrowed:
                place = None
        columns = list(zip(*rows)) or [()] * 8
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, kinds)],
            names=[field.split()[0] for field in _EDITED_SCHEMA.split(", ")])


def fingerprints_under_edits(docs: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """Fingerprint every text and the text with its last third replaced.

    The replacement is the start of the document that follows in descending
    order of ``doc_id``; the last is followed by the first.  ``near_edited``
    and ``near_next`` are the likenesses of a text's fingerprint to those of
    its edited form and of the document that follows.  ``copies`` (``doc_id``,
    ``copy_of``) fills the column ``copy_of``.

    Null texts count as empty; all empty texts share one fingerprint.  Rows
    with equal ids follow each other in an order that depends on their texts,
    null ids come first, and a lone document follows itself.
    """
    return with_following(docs, copies).mapInArrow(_compare_with_following, _EDITED_SCHEMA)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        digests, prints = [], []
        for text in batch.column("text").to_pylist():
            shingles = distinct_shingles(text)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            prints.append(minima(shingles, _FUNCTIONS).astype("<u2").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary()),
             pa.array(prints, pa.binary())], names=["doc_id", "digest", "signature"])


def _likenesses(one: bytes, others: bytes) -> np.ndarray:
    one = np.frombuffer(one, "<u2")
    return (np.frombuffer(others, "<u2").reshape(-1, len(one)) == one).mean(axis=1)


def possible_from(least: float) -> float:
    """The likeness, five standard errors under ``least``, from which a pair may reach it."""
    return least - 5 * math.sqrt(least * (1 - least) / PERMUTATIONS)


def comparison_cells(groups: DataFrame) -> DataFrame:
    """Spread each group of candidates over blocks, and pair every two blocks in a cell."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.xxhash64("component", F.least("block", other), F.greatest("block", other)).alias("cell"),
        F.col("block").alias("block")))
    return placed.select(F.col("node").alias("doc_id"), cells.alias("cells"))


def first_copies(ids: list[int], blocks: list[int], texts: list[str],
                 least: float) -> Iterator[tuple[int, int, float]]:
    """Each document of a cell with the smallest earlier id that it is a near copy of.

    Members of one block are compared with each other if the cell has a single
    block, and else with those of the other block.  Fingerprints rule out pairs
    that are five standard errors under ``least``.
    """
    @lru_cache(64)
    def shingles(i: int) -> np.ndarray:
        return distinct_shingles(texts[i])

    prints = np.array([fingerprint(text) for text in texts])
    numbers, sides = np.array(ids), np.array(blocks)
    within = bool((sides == sides[0]).all())
    for i in range(len(ids)):
        possible = (numbers < ids[i]) & ((prints == prints[i]).mean(axis=1) >= possible_from(least))
        if not within:
            possible &= sides != sides[i]
        found = np.flatnonzero(possible)
        for j in found[np.argsort(numbers[found], kind="stable")].tolist():
            both = len(np.intersect1d(shingles(i), shingles(j), assume_unique=True))
            jaccard = both / (len(shingles(i)) + len(shingles(j)) - both)
            if jaccard >= least:
                yield ids[i], ids[j], jaccard
                break


def _compare_cells(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, ids, texts in rows_by_cell(batches):
            found = first_copies(ids, blocks, [unpacked(text) for text in texts], least)
            columns = [*zip(*found)] or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                names=["first", "copy_of", "jaccard"])
    return compare


def copies_of_first(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Near copies, each with the first document that it is a copy of.

    Documents that share one of ``BANDS`` bands of their fingerprints and have
    like fingerprints, directly or through others, are candidates.  They are compared in blocks of bounded
    size, and the Jaccard similarity of whole shingle sets decides.  Returns
    ``doc_id``, the smallest ``copy_of`` before it with a similarity of at least
    ``least``, and that ``jaccard``; one row for each id that has a copy.  Null
    and empty texts, and rows without an id, have no copies.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "near_copies")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        (F.col("text") != "") & F.col("doc_id").isNotNull())
    texts.mapInArrow(_sketches, "doc_id long, digest binary, signature binary"
                     ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    # Texts with equal shingle sets are compared once, as the first of them.
    classes = sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    placed = sketches.join(classes.hint("merge"), "digest")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("signature", i * 8 + 1, F.lit(8))))
    distinct = placed.where("doc_id = first").select("doc_id", "signature").distinct()
    candidates = likely_pairs(distinct.withColumn("bands", bands), _likenesses,
                              possible_from(least))
    comparison_cells(connected_components(candidates)).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    compared = (with_listed_ids(texts, cells, _pack_texts, "binary").join(cells.hint("merge"), "doc_id")
                .select(F.inline("cells"), "doc_id", "text")
                .repartition("cell").sortWithinPartitions("cell"))
    found = (compared.mapInArrow(_compare_cells(least), "first long, copy_of long, jaccard double")
             .groupBy("first").agg(F.min(F.struct("copy_of", "jaccard")).alias("copy")))
    equal = F.when(F.col("first") < F.col("doc_id"),
                   F.struct(F.col("first").alias("copy_of"), F.lit(1.0).alias("jaccard")))
    return (placed.select("doc_id", "first").join(found.hint("merge"), "first", "left")
            .select("doc_id", F.coalesce("copy", equal).alias("copy")).where("copy is not null")
            .groupBy("doc_id").agg(F.min("copy").alias("copy")).select("doc_id", "copy.*"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit of the last third.

    ``copy_of`` is the first document that a document is a near copy of, if any.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = f"{job_dir(spark, 'document_fingerprints')}/copies"
    copies_of_first(docs).select("doc_id", "copy_of").write.parquet(path)
    return fingerprints_under_edits(docs, spark.read.parquet(path))
