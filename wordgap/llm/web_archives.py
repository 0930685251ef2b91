"""Write web pages as WARC records in seekable Zstandard bundles, and read them.

A bundle is a run of independent Zstandard frames, each with whole records,
followed by a seek table in a skippable frame (the public "seekable format").
Any Zstandard tool unpacks a bundle into one WARC 1.1 file; a reader that knows
a record's frame and its offset there unpacks that frame alone.

Each task writes bundles of its own under new names and reports where its
records lie.  The reports form the index; a bundle of a task that was run again
isn't in it, so no record is read twice.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordgap.session import job_dir
from wordgap.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Numbers that the seekable format prescribes: skippable frame, seek table footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "page_id long, bundle string, frame int, offset long"
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, " \
                 "payload_bytes long, payload_digest string, payload binary"


class Record(NamedTuple):
    """A page as read from a bundle; ``payload`` is None for a revisit."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has the response's HTTP header but no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
              ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(
            r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if line)


def parse_record(data: bytes, offset: int = 0) -> tuple[Record, int]:
    """The record at ``offset``, and where the next one starts."""
    body = data.index(b"\r\n\r\n", offset) + 4
    fields = _fields(data[offset:body])
    end = body + int(fields["Content-Length"])
    payload_at = data.index(b"\r\n\r\n", body) + 4
    revisit = fields["WARC-Type"] == "revisit"
    record = Record(
        _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        _page_id(fields["WARC-Refers-To"]) if revisit else None,
        int(_fields(data[body:payload_at])["Content-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        None if revisit else data[payload_at:end])
    if not revisit and payload_digest(record.payload) != record.payload_digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return record, end + 4


class BundleWriter:
    """Writes records to one bundle, and says where each of them lies."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        store.create_dir(path)
        self.path = f"{folder}/{name}"
        self.size = 0
        self._out = store.open_output_stream(f"{path}/{name}", compression=None)
        self._frames: list[tuple[int, int]] = []
        self._open, self._open_bytes = [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        place = len(self._frames), self._open_bytes
        self._open.append(record)
        self._open_bytes += len(record)
        if self._open_bytes >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(b"".join(self._open))
        self._out.write(packed)
        self.size += len(packed)
        self._frames.append((len(packed), self._open_bytes))
        self._open, self._open_bytes = [], 0

    def close(self) -> None:
        if self._open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, SEEK_TABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._out.close()


class BundleReader:
    """Unpacks single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self._file.read_at(8 * count, size - 9 - 8 * count)
        self._frames, at = [], 0
        for packed, unpacked in struct.iter_unpack("<II", table):
            self._frames.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, unpacked = self._frames[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), unpacked)

    def close(self) -> None:
        self._file.close()


def with_responses(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """Add ``response_id``: the page whose record holds the payload that a page shares.

    That is the largest ``page_id`` of all pages with an equal payload.  It is
    null for payloads under ``revisit_from`` bytes, which are always written.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                          F.sha1(payload).alias("digest"))
    shared = (hashed.where(F.length("payload") >= revisit_from).groupBy("digest")
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "response_id"))
    return hashed.join(shared, "digest", "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write a WARC record per page below ``folder``; return the index.

    The index has ``page_id``, ``bundle``, ``frame`` and the ``offset`` in the
    unpacked frame, and is itself kept in the folder.  ``page_id``, ``url`` and
    ``html`` are read.  Null html is an empty payload, a null url is left out,
    and white space and control characters in a url are percent-encoded.
    Repeated rows get a record each; an empty table gives an empty index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for page_id, url, payload, response_id in zip(
                    *(batch.column(name) for name in ("page_id", "url", "payload", "response_id"))):
                page_id, response_id = page_id.as_py(), response_id.as_py()
                writer = writer or BundleWriter(f"{folder}/bundles")
                revisit = response_id is not None and response_id != page_id
                record = warc_record(page_id, url.as_py(), payload.as_py(), response_id, revisit,
                                     date)
                places.append((page_id, writer.path, *writer.add(record)))
                if writer.size >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            columns = list(zip(*places)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(
                    columns, (pa.int64(), pa.string(), pa.int32(), pa.int64()))],
                names=["page_id", "bundle", "frame", "offset"])
        if writer:
            writer.close()

    with_responses(pages, revisit_from).mapInArrow(write, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index, or any part of one, points to.

    Each needed frame is unpacked once.  Payloads are checked against their
    digests; revisits have a null ``payload`` and the size and digest of the
    page they refer to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, frame, offsets in zip(*(x.to_pylist() for x in batch.columns)):
                reader = BundleReader(bundle)
                data = reader.frame(frame)
                reader.close()
                columns = zip(*(parse_record(data, offset)[0] for offset in offsets))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(),
                         pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                    names=list(Record._fields))

    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list("offset")))
    return frames.mapInArrow(read, _RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    index = write_archives(read_table(spark, tables_dir, "pages"), job_dir(spark, "web_archives"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest",
                                       "record_type", "refers_to")
