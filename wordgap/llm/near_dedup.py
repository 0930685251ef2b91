"""Group near duplicates with b-bit MinHash and keep one document of each group.

1.  Every text becomes a set of hashed five-word shingles.  Texts with equal
    sets form a class, and from here on its smallest ``doc_id`` stands for it.
2.  Bands of MinHash values are looked up: classes that share a band are
    candidates.  Signatures that keep two bits of each minimum are packed and
    compared by counting bits.  Only candidates whose collision-corrected
    estimate comes near the threshold are tied together, so that chance matches
    don't chain unlike texts into ever larger groups.
3.  Each group of candidates is confirmed on full shingle sets, in blocks of
    bounded size.  Some members of a large group go to all of its blocks and
    connect what is alike; only members that this leaves apart from the rest
    are compared with the other blocks.
4.  The components of all confirmed links are the groups.

There are as many bands as the threshold needs: a pair right at it shares none
with a probability of ``MISSED`` at most, and more similar pairs less often.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.candidates import likely_pairs, link_batch, rows_by_cell, with_listed_ids
from wordgap.llm.components import connected_components
from wordgap.llm.minhash import hash_functions, minima
from wordgap.llm.words import mix, shingle_hashes, slices, words_of
from wordgap.session import job_dir
from wordgap.sources.tables import read_table

SHINGLE_WORDS = 5
#: Groups are reported from this likeness on.
LEAST_PERCENT = 85
#: Documents are dropped from this likeness on.
DROPPED_PERCENT = 80
MISSED = 4e-5
#: MinHash values in a band, and in all bands, at most.
ROWS = 8
BANDED_VALUES = 320
SIGNATURE_VALUES = 256
#: Texts whose shingle sets are compared in one go.
BLOCK = 256
#: About so many members of a large group are compared with all others.
SHARED_MEMBERS = 8
KEPT_BITS = 2
#: An estimate this many standard errors under the threshold rules a pair out.
STANDARD_ERRORS = 5

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
_CELLS = "array<struct<cell: long, side: int, known: long>>"
_SIGNATURE_FUNCTIONS = hash_functions(SIGNATURE_VALUES, seed=11)
_BAND_FACTORS = np.random.default_rng(12).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
_LOW_BITS = np.uint64(0x5555555555555555)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, case of A-Z ignored."""
    words = words_of(texts, fold_case=True)
    runs = shingle_hashes(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield shingle_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def bands_and_rows(least_percent: int) -> tuple[int, int]:
    """How many bands of how many values find pairs from ``least_percent`` on.

    Longer bands have fewer chance candidates but more of them are needed.
    """
    for rows in range(ROWS, 0, -1):
        shared = min(least_percent / 100, 0.99) ** rows
        bands = math.ceil(math.log(MISSED) / math.log1p(-shared))
        if bands * rows <= BANDED_VALUES:
            break
    return bands, rows


def _minima(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return minima((mix(shingles) >> np.uint64(32)).astype(np.uint32), functions)


def packed_signature(values: np.ndarray) -> np.ndarray:
    """``KEPT_BITS`` low bits of each of the minima ``values``, packed into 64-bit numbers."""
    codes = (values & np.uint32(3)).astype(np.uint64).reshape(-1, 32)
    return (codes << np.arange(0, 64, KEPT_BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of packed signatures, corrected for chance agreement."""
    unlike = one ^ others
    unlike = (unlike | (unlike >> np.uint64(1))) & _LOW_BITS
    agree = 1 - np.bitwise_count(unlike).sum(axis=-1) / SIGNATURE_VALUES
    chance = 1 / (1 << KEPT_BITS)
    return (agree - chance) / (1 - chance)


def _signature_similarity(one: bytes, others: bytes) -> np.ndarray:
    one = np.frombuffer(one, np.uint64)
    return estimated_similarity(one, np.frombuffer(others, np.uint64).reshape(-1, len(one)))


def least_estimate(least_percent: int) -> float:
    """The estimate from which a pair may have a similarity of ``least_percent``."""
    chance = 1 / (1 << KEPT_BITS)
    agree = chance + (1 - chance) * least_percent / 100
    error = math.sqrt(agree * (1 - agree) / SIGNATURE_VALUES) / (1 - chance)
    return least_percent / 100 - STANDARD_ERRORS * error


def _sketches(least_percent: int):
    n_bands, rows = bands_and_rows(least_percent)
    functions = hash_functions(max(n_bands * rows, SIGNATURE_VALUES), seed=13)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, digests, bands, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                values = _minima(shingles, functions)
                signatures.append(packed_signature(values[:SIGNATURE_VALUES]).tobytes())
                values = values[:n_bands * rows].reshape(n_bands, rows)
                keys = (values * _BAND_FACTORS[:rows]).sum(axis=1)
                bands.append(mix(keys + np.arange(n_bands, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "signature", "bands"])
    return sketch


def _candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = [shingles.tobytes() for shingles in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("cells"), pa.array(sets, pa.binary())],
            names=["doc_id", "cells", "shingles"])


def confirmed_links(ids: list[int], sides: list[int], known: list[int], sets: list[np.ndarray],
                    least_percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar pairs of one cell.

    Members of one side are compared with each other if the cell has a single
    side, and else with those of the other.  ``known`` is the group that a
    member is known to be in.  A pair that is connected already is passed over,
    so there are fewer links than members.
    """
    signatures = np.array([packed_signature(_minima(shingles, _SIGNATURE_FUNCTIONS))
                           for shingles in sets])
    sizes, sides = np.array([len(shingles) for shingles in sets]), np.array(sides)
    within = bool((sides == sides[0]).all())
    group, links = np.unique(known, return_inverse=True)[1], []
    for i in range(1, len(ids)):
        possible = group[:i] != group[i]
        if not within:
            possible &= sides[:i] != sides[i]
        possible &= 100 * np.minimum(sizes[:i], sizes[i]) >= least_percent * np.maximum(
            sizes[:i], sizes[i])
        others = np.flatnonzero(possible)
        estimates = estimated_similarity(signatures[i], signatures[others])
        near = estimates >= least_estimate(least_percent)
        for j in others[near][np.argsort(-estimates[near], kind="stable")]:
            if group[i] == group[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= least_percent * (sizes[i] + sizes[j] - shared):
                links.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
    return links


def _compare_cells(least_percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sides, known, ids, shingles in rows_by_cell(batches):
            sets = [np.frombuffer(x, np.uint64) for x in shingles]
            yield link_batch(confirmed_links(ids, sides, known, sets, least_percent))
    return compare


def _confirm(docs: DataFrame, cells: DataFrame, least_percent: int) -> DataFrame:
    """Confirmed links within ``cells``: for each ``doc_id``, the cells that it goes to."""
    # The candidates grow with the corpus, so they are never broadcast.
    return (with_listed_ids(docs.where("doc_id is not null"), cells)
            .join(cells.hint("merge"), "doc_id")
            .mapInArrow(_candidate_sets, f"doc_id long, cells {_CELLS}, shingles binary")
            .select(F.inline("cells"), "doc_id", "shingles")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compare_cells(least_percent), "a long, b long"))


def _cell(*keys: str | Column, side: int, known: str) -> Column:
    return F.struct(F.xxhash64(*keys).alias("cell"), F.lit(side).alias("side"),
                    F.col(known).alias("known"))


def _numbers(count: str) -> Column:
    """0 to ``count`` - 1."""
    return F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda i: i < F.col(count))


def confirmed_groups(docs: DataFrame, groups: DataFrame, least_percent: int,
                     folder: str) -> DataFrame:
    """Split groups of candidates into groups of texts that confirmed links connect.

    Both have ``node`` and ``component``; texts without a link are left out of
    the result.  Links are written below ``folder``.
    """
    spark = docs.sparkSession
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"),
                                            F.ceil(F.count("*") / BLOCK).alias("blocks"))
    groups.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", "n", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("block")).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    everywhere = F.pmod(F.xxhash64("doc_id", F.lit(1)), "n") < SHARED_MEMBERS
    blocks = F.when(everywhere, _numbers("blocks")).otherwise(F.array("block"))
    cells = F.transform(blocks, lambda i: _cell("component", i, side=0, known="doc_id"))
    first_pass = placed.select("doc_id", cells.alias("cells"))
    _confirm(docs, first_pass, least_percent).write.parquet(f"{folder}/links")
    confirmed = connected_components(spark.read.parquet(f"{folder}/links"))
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return confirmed

    found = confirmed.select(F.col("node").alias("doc_id"), F.col("component").alias("known"))
    large = large.join(found.hint("merge"), "doc_id", "left").withColumn(
        "known", F.coalesce("known", "doc_id"))
    parts = large.groupBy("component", "known").agg(F.count("*").alias("n_part"))
    apart = parts.groupBy("component").agg(
        F.max_by("known", F.struct("n_part", "known")).alias("main"),
        F.ceil((F.sum("n_part") - F.max("n_part")) / BLOCK).alias("apart_blocks"))
    large = large.join(apart.where("apart_blocks > 0"), "component").withColumn(
        "apart_block", F.pmod(F.xxhash64("doc_id", F.lit(2)), "apart_blocks"))
    as_other = F.transform(_numbers("apart_blocks"), lambda i: _cell(
        "component", i, "block", side=0, known="known"))
    as_apart = F.transform(_numbers("blocks"), lambda i: _cell(
        "component", "apart_block", i, side=1, known="known"))
    cells = F.when(F.col("known") == F.col("main"), as_other).otherwise(
        F.concat(as_other, as_apart))
    large.select("doc_id", cells.alias("cells")).write.parquet(f"{folder}/apart")
    _confirm(docs, spark.read.parquet(f"{folder}/apart"),
             least_percent).write.parquet(f"{folder}/more_links")
    more = spark.read.parquet(f"{folder}/more_links")
    if more.isEmpty():
        return confirmed
    return connected_components(confirmed.select(
        F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def near_duplicate_groups(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Documents are linked when their sets of five-word shingles share at least
    ``least_percent`` of their union; ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` is true for that document.
    ``n_shingles`` is the size of the set.  Only ``doc_id`` and ``text`` of
    ``docs`` are read.

    A text of fewer than five words is one shingle.  Texts without words, null
    or empty, have no shingles and no links.  Repeated rows get equal results.  Rows
    without an id are kept, without a group.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "near_dedup")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs.mapInArrow(_sketches(least_percent), _SKETCH_SCHEMA).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    classes = (sketches.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("first")))
    placed = sketches.join(classes, "digest", "left")

    distinct = placed.where("doc_id = first").select("doc_id", "signature", "bands").distinct()
    candidates = connected_components(likely_pairs(
        distinct, _signature_similarity, least_estimate(least_percent)))
    groups = confirmed_groups(docs, candidates, least_percent, folder).withColumnRenamed(
        "node", "first")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return placed.join(groups, "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, least_percent: int = DROPPED_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    Groups are those of ``near_duplicate_groups`` from ``least_percent`` on.
    Rows that are equal in every column count as one document.
    """
    dropped = near_duplicate_groups(docs, least_percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns).distinct()


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it is kept."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
