"""Pack whole documents into training sequences of a fixed number of tokens.

Harmonic packing: a piece belongs to the class of its length, and a class of
length ``capacity / k`` fills each sequence with exactly ``k`` pieces.  Every
worker packs its own documents, in one pass, without looking at the others.

A document is cut into as many full sequences as it has tokens for, then into
pieces of a half, a quarter and so on down to ``capacity / 32``; the rest, if
any, stays whole in the class of its own length.  What a worker holds in
half-filled sequences at the end is joined and cut into full sequences and
powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.llm.token_ids import END_OF_TEXT_ID, token_ids, tokenizer_path
from wordgap.llm.words import slices
from wordgap.sources.tables import read_table

CAPACITY = 2048
SMALLEST_SHARE = 32
#: Sequence numbers of one partition; partition ``p`` counts from ``p`` times this.
_SEQUENCES_PER_PARTITION = 1 << 36

_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
           ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
           ("offset", pa.int64())]
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, " \
          "sequence_id long, offset long"


def class_lengths(tokens: int, capacity: int = CAPACITY) -> Iterator[int]:
    """Lengths of the pieces that a document of ``tokens`` tokens is cut into."""
    yield from [capacity] * (tokens // capacity)
    tokens %= capacity
    share = 2
    while share <= SMALLEST_SHARE:
        length = capacity // share
        if length and tokens >= length:
            yield length
            tokens -= length
        share *= 2
    while tokens:  # at most one piece unless the capacity isn't a power of two
        length = min(tokens, max(1, capacity // SMALLEST_SHARE))
        yield length
        tokens -= length


class _Packer:
    """The open sequence of each class of one worker."""

    def __init__(self, capacity: int, partition: int):
        self.capacity = capacity
        self.open: dict[int, list] = defaultdict(list)
        self.numbers = count(partition * _SEQUENCES_PER_PARTITION)
        self.done: list[tuple] = []

    def close(self, pieces: list) -> None:
        number, offset = next(self.numbers), 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, ids, doc_tokens, number, offset))
            offset += len(ids)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        for length in class_lengths(len(ids), self.capacity):
            pieces = self.open[length]
            # A copy, so that an open sequence doesn't hold a long document's ids.
            pieces.append((doc_id, start, ids[start:start + length].copy(), len(ids)))
            start += length
            if len(pieces) == self.capacity // length:
                self.close(self.open.pop(length))

    def finish(self) -> None:
        """Join what is left; cut it into full sequences and powers of two."""
        left = [piece for length in sorted(self.open, reverse=True) for piece in self.open[length]]
        self.open.clear()
        total = sum(len(piece[2]) for piece in left)
        left.reverse()
        while total:
            room = min(self.capacity, 1 << (total.bit_length() - 1))
            total -= room
            taken = []
            while room:
                doc_id, start, ids, doc_tokens = left.pop()
                if len(ids) > room:
                    left.append((doc_id, start + room, ids[room:], doc_tokens))
                    ids = ids[:room]
                taken.append((doc_id, start, ids, doc_tokens))
                room -= len(ids)
            self.close(taken)

    def batch(self, with_ids: bool) -> pa.RecordBatch:
        doc_id, start, ids, doc_tokens, number, offset = zip(*self.done) if self.done else [()] * 6
        self.done = []
        columns = [doc_id, start, [len(x) for x in ids], [zlib.crc32(x.tobytes()) for x in ids],
                   doc_tokens, number, offset]
        fields = list(_FIELDS)
        if with_ids:
            columns.append([x.astype(np.int32) for x in ids])
            fields.append(("ids", pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, (_, kind) in zip(columns, fields)],
            names=[name for name, _ in fields])


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_OF_TEXT_ID, with_ids: bool = False) -> DataFrame:
    """Pack the columns ``doc_id`` and ``text`` of ``docs``; other columns are ignored.

    Returns one row per piece: ``start`` is the number of its document's ids
    before it, ``offset`` its place in the sequence, ``ids_crc32`` the CRC-32
    of its ids as little-endian 32-bit numbers, and ``doc_tokens`` the length
    of the document.  Every document ends with ``end_id``.  ``with_ids`` adds
    the ids themselves.  Sequences shorter than ``capacity`` are to be padded
    unless their length is a power of two.

    A null or empty text is the end id alone.  Repeated rows are packed once
    each; a null ``doc_id`` is kept.  An empty table gives no rows.
    """
    path = tokenizer_path(tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(path).encode
        packer = _Packer(capacity, TaskContext.get().partitionId())
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, np.append(encode(text.as_py()), np.uint32(end_id)))
            yield packer.batch(with_ids)
        packer.finish()
        yield packer.batch(with_ids)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text"))
            .mapInArrow(pack, _SCHEMA + (", ids array<int>" if with_ids else "")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
