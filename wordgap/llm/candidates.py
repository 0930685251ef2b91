"""Candidates for near copies: texts that share a band of MinHash values and look alike.

Unlike texts share a band by chance now and then.  The more texts there are, the
longer the chains that such matches form, so each band's texts are compared by
their signatures before any are tied together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of a band whose signatures are compared in one go.
BAND_BLOCK = 4096
#: Bits of the map of ids that keeps most texts without candidates out of the shuffle.
ID_BITS = 1 << 26

#: The estimated similarities of one signature to several, which are given end to end.
Estimate = Callable[[bytes, bytes], np.ndarray]


def rows_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The rows of each cell, as one list per further column; rows come sorted by ``cell``."""
    cell, rows = None, []
    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if key != cell and rows:
                yield [*zip(*rows)]
                rows = []
            cell = key
            rows.append(row)
    if rows:
        yield [*zip(*rows)]


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])


def likely_links(ids: list[int], signatures: list[bytes], estimate: Estimate,
                 least: float) -> list[tuple[int, int]]:
    """Links that connect all texts of a band whose estimates reach ``least``.

    Texts near the first one are tied to it, and only the others are compared
    with all, so a band of near copies takes one comparison each.
    """
    every = b"".join(signatures)
    near = estimate(signatures[0], every) >= least
    near[0] = True
    group = np.where(near, 0, np.arange(len(ids)))
    links = [(ids[i], ids[0]) for i in np.flatnonzero(near)[1:]]
    for i in np.flatnonzero(~near):
        for j in np.flatnonzero(estimate(signatures[i], every) >= least):
            if group[i] != group[j]:
                links.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
    return links


def likely_pairs(sketches: DataFrame, estimate: Estimate, least: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts that share a band and have like signatures.

    ``sketches`` has a distinct ``doc_id``, a binary ``signature`` and an array
    ``bands`` of 64-bit numbers.  Bands with the same texts count once.  A band
    of over ``BAND_BLOCK`` texts is tied together unseen, which adds candidates
    but loses none.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, signatures in rows_by_cell(batches):
            yield link_batch(likely_links(ids, signatures, estimate, least))

    banded = sketches.select("doc_id", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("first < last")
    # Bands and candidates grow with the corpus, so they are never broadcast.
    shared = banded.join(sizes.hint("merge"), "band").select(
        F.xxhash64("first", "last", "n", "members").alias("cell"), "doc_id", "first", "n")
    ties = shared.where((F.col("n") > BAND_BLOCK) & (F.col("doc_id") != F.col("first")))
    compared = (shared.where(F.col("n") <= BAND_BLOCK).select("cell", "doc_id").distinct()
                .join(sketches.select("doc_id", "signature").hint("merge"), "doc_id")
                .select("cell", "doc_id", "signature")
                .repartition("cell").sortWithinPartitions("cell", "doc_id")
                .mapInArrow(compare, "a long, b long"))
    return compared.union(ties.select("doc_id", "first"))


def with_listed_ids(texts: DataFrame, listed: DataFrame, finish: Callable[[
        Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter, kind: str = "string") -> DataFrame:
    """``doc_id`` and ``text`` of the rows whose id is in ``listed``, and of a few others.

    The ids travel as a map of ``ID_BITS`` bits, whatever their number.
    ``finish`` turns the texts that stay into the type ``kind``.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    parts = (listed.select((place + 1).alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    found = np.zeros(ID_BITS // 8, np.uint8)
    for part, bits in parts:
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy()
            yield from finish(iter([batch.select(["doc_id", "text"]).filter(
                pa.array((found[places >> 3] >> (places & 7) & 1).astype(bool)))]))

    return texts.select("doc_id", "text", place.alias("place")).mapInArrow(
        keep, f"doc_id long, text {kind}")
