"""Token ids of whole corpora in compact files of byte planes.

A file holds the ids of a run of documents.  They are cut into blocks of a fixed
number of ids.  Each block is turned from 32-bit numbers into four planes, the
first with the lowest byte of every id, the last with the highest, and each
plane is a Zstandard frame of its own.  High bytes repeat a lot, so they pack far
better on their own than between low ones.

    blocks   the frames of each block's planes, one after the other
    chunks   per block: its offset, its number of ids, the size of each plane
    documents  their ids and lengths, as two Zstandard frames of 64-bit numbers
    footer   number of blocks, number of documents, sizes of the two frames, mark

All numbers are little-endian.  The chunk index lets a reader unpack just the
blocks that hold a wanted run of ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordgap.llm.id_slices import LAST_ID
from wordgap.llm.token_ids import token_ids, tokenizer_path
from wordgap.llm.words import slices
from wordgap.session import job_dir
from wordgap.sources.tables import read_table

BLOCK_IDS = 1 << 18
#: A task starts a new file once one holds this many ids.
FILE_IDS = 1 << 26
PLANES = 4
MARK = b"IDPLANES"
END_ID = 2
_CHUNK = struct.Struct("<QI4I")
_FOOTER = struct.Struct("<IQQQ8s")


class IdFileWriter:
    """Writes the ids of documents, in the order given, to one new file."""

    def __init__(self, folder: str, block_ids: int = BLOCK_IDS):
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.ids"
        store.create_dir(path)
        self.path = f"{folder}/{name}"
        self.n_ids = 0
        self._out = store.open_output_stream(f"{path}/{name}", compression=None)
        self._pack = zstandard.ZstdCompressor().compress
        self._block_ids = block_ids
        self._open, self._open_ids = [], 0
        self._chunks, self._at = [], 0
        self._docs: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._docs.append((doc_id, len(ids)))
        self.n_ids += len(ids)
        while len(ids):
            part = ids[:self._block_ids - self._open_ids]
            ids = ids[len(part):]
            self._open.append(part)
            self._open_ids += len(part)
            if self._open_ids == self._block_ids:
                self._end_block()

    def _end_block(self) -> None:
        block = np.concatenate(self._open).astype("<u4", copy=False)
        planes = block.view(np.uint8).reshape(-1, PLANES).T
        frames = [self._pack(np.ascontiguousarray(plane)) for plane in planes]
        self._chunks.append(_CHUNK.pack(self._at, len(block), *map(len, frames)))
        for frame in frames:
            self._out.write(frame)
            self._at += len(frame)
        self._open, self._open_ids = [], 0

    def close(self) -> None:
        if self._open:
            self._end_block()
        table = np.array(self._docs, "<i8").reshape(-1, 2).T
        doc_ids, lengths = (self._pack(np.ascontiguousarray(column)) for column in table)
        self._out.write(b"".join(self._chunks) + doc_ids + lengths + _FOOTER.pack(
            len(self._chunks), len(self._docs), len(doc_ids), len(lengths), MARK))
        self._out.close()


class IdFileReader:
    """Reads documents, or any run of ids, by the chunk index of a file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        chunks, docs, ids_size, lengths_size, mark = _FOOTER.unpack(
            self._file.read_at(_FOOTER.size, size - _FOOTER.size))
        if mark != MARK:
            raise ValueError(f"{path} is no file of token ids")
        self._unpack = zstandard.ZstdDecompressor().decompress
        at = size - _FOOTER.size - ids_size - lengths_size
        self.doc_ids = self._numbers(at, ids_size, docs)
        self.lengths = self._numbers(at + ids_size, lengths_size, docs)
        self._chunks = list(_CHUNK.iter_unpack(
            self._file.read_at(chunks * _CHUNK.size, at - chunks * _CHUNK.size)))
        self._starts = np.cumsum([0] + [chunk[1] for chunk in self._chunks])
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _numbers(self, at: int, size: int, count: int) -> np.ndarray:
        return np.frombuffer(self._unpack(self._file.read_at(size, at), 8 * count), "<i8")

    def block(self, number: int) -> np.ndarray:
        """The ids of one block; the block read last is kept."""
        if self._last[0] != number:
            at, count, *sizes = self._chunks[number]
            packed = self._file.read_at(sum(sizes), at)
            planes = np.empty((count, PLANES), np.uint8)
            start = 0
            for plane, size in enumerate(sizes):
                frame = self._unpack(packed[start:start + size], count)
                planes[:, plane] = np.frombuffer(frame, np.uint8)
                start += size
            self._last = number, planes.reshape(-1).view("<u4")
        return self._last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` of the file up to ``stop``."""
        parts = []
        while start < stop:
            number = int(np.searchsorted(self._starts, start, "right")) - 1
            first = int(self._starts[number])
            part = self.block(number)[start - first:stop - first]
            parts.append(part)
            start += len(part)
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``doc_id``, place of the first id, and ids of each document."""
        start = 0
        for doc_id, length in zip(self.doc_ids.tolist(), self.lengths.tolist()):
            yield doc_id, start, self.ids(start, start + length)
            start += length

    def close(self) -> None:
        self._file.close()


def write_id_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None,
                   end_id: int = END_ID, file_ids: int = FILE_IDS,
                   block_ids: int = BLOCK_IDS) -> DataFrame:
    """Write the token ids of ``docs`` below ``folder`` by rising ``doc_id``; return the files.

    The result has each file's ``path``, its ``n_ids``, and ``start``, the number
    of ids in all files before it.  It is kept in the folder, and a file of a task
    that was run again isn't in it.

    Only ``doc_id`` and ``text`` are read.  Every document ends with ``end_id``,
    and a null or empty text has no other.  Repeated rows are written once each;
    null ids come last.  An empty table gives no files.

    Documents are dealt by ranges of ``doc_id``, those of one id by their text, so
    no id can fill a task.
    """
    path = tokenizer_path(tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(path).encode
        part = TaskContext.get().partitionId()
        writer, done = None, []

        def close() -> None:
            writer.close()
            done.append((part, len(done), writer.path, writer.n_ids))

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                writer = writer or IdFileWriter(f"{folder}/files", block_ids)
                writer.add(doc_id, np.append(encode(text.as_py()), np.uint32(end_id)))
                if writer.n_ids >= file_ids:
                    close()
                    writer = None
        if writer:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)],
                                             names=["part", "number", "path", "n_ids"])

    order = ["doc_id", F.xxhash64("text")]
    parts = max(docs.rdd.getNumPartitions(),
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), "text")
              .repartitionByRange(parts, *order).sortWithinPartitions(*order))
    (ranged.mapInArrow(write, "part long, number long, path string, n_ids long")
     .write.parquet(f"{folder}/index"))
    # One row per file.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/index").select(
        "path", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_id_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """The documents in ``files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids of all documents before, and ``ids_crc32`` the
    CRC-32 of the ids as little-endian unsigned 32-bit numbers.  ``with_ids`` adds
    the ``ids`` themselves in that form.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                reader = IdFileReader(path)
                rows, size = [], 0
                for doc_id, start, ids in reader.documents():
                    data = ids.tobytes()
                    rows.append((None if doc_id == LAST_ID else doc_id, first + start, len(ids),
                                 zlib.crc32(data), data if with_ids else None))
                    size += len(ids)
                    if size >= BLOCK_IDS:
                        yield _batch(rows, with_ids)
                        rows, size = [], 0
                reader.close()
                if rows:
                    yield _batch(rows, with_ids)

    # One task per file: a file holds about as much as a partition of text.
    count = max(files.count(), 1)
    return files.repartition(count).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else ""))


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    *numbers, ids = zip(*rows)
    columns = [pa.array(column, pa.int64()) for column in numbers]
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    if with_ids:
        columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and sum them up.

    Per document: the number of ids before it, its own number of ids with the
    end id, and the CRC-32 of its ids.
    """
    docs = read_table(spark, tables_dir, "documents")
    files = write_id_files(docs, job_dir(spark, "stored_token_ids"))
    return read_id_files(files)
