"""Web pages as WARC 1.1 records in seekable Zstandard bundles, and back.

Records are grouped into independently compressed frames.  A bundle ends with a
seek table (a skippable frame, so any Zstandard reader takes the file) that lists
the sizes of its frames.  The table ``index`` beside the bundles maps every page to
its bundle, frame and offset in the frame, so one page costs one frame to read.

Of pages with equal payloads only the one with the largest ``page_id`` is stored; the
others become revisit records that refer to it.  Payloads are compared by SHA-256.

Bundles are written by the tasks through ``pyarrow.fs``, which takes local, HDFS, S3,
GCS and Azure paths.  A bundle is named after the attempt that wrote it, and the index
holds those of committed attempts only; what failed attempts left is removed at the end.

Defined cases: a missing html text is an empty payload, and equal to other empty ones;
a missing url is replaced by the record's own identifier; repeated rows each give a
record, of the same type; a page without ``page_id`` is never referred to; an empty
table gives an index without rows and no bundles; further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import ScratchTables, freeing_shuffles
from clicklens.sources.store import file_system

#: Numbers fixed by the seekable Zstandard format: the skippable frame that holds the table, and its last bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "page_id long, refers_to long, bundle string, frame long, offset long, length long"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None) -> str:
    """A custom (version 8) UUID that holds the page id; a missing one gives the nil UUID."""
    if page_id is None:
        return f"urn:uuid:{uuid.UUID(int=0)}"
    h = f"{page_id & (1 << 64) - 1:016x}"
    return f"urn:uuid:{h[:8]}-{h[8:12]}-8000-8000-00000000{h[12:]}"


def page_of(uri: str) -> int | None:
    """The page id behind ``record_uri``."""
    h = uri.removeprefix("urn:uuid:").replace("-", "")
    if not int(h, 16):
        return None
    return struct.unpack(">q", bytes.fromhex(h[:12] + h[-4:]))[0]


def warc_record(kind: str, uri: str, date: str, block: bytes, content_type: str, **fields: str) -> bytes:
    """One record; names of ``fields`` have underscores for hyphens."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{uri}>", f"WARC-Date: {date}",
             *(f"{name.replace('_', '-')}: {value}" for name, value in fields.items()),
             f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The response record of a page, or the revisit record if it refers to another page."""
    uri = record_uri(page_id)
    fields = {"WARC_Target_URI": _UNSAFE.sub(lambda m: quote(m[0]), url or uri),
              "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    http = "application/http; msgtype=response"
    if refers_to is None:
        return warc_record("response", uri, date, head + payload, http, **fields)
    return warc_record("revisit", uri, date, head, http, **fields, WARC_Profile=REVISIT_PROFILE,
                       WARC_Refers_To=f"<{record_uri(refers_to)}>")


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in text.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def parse_record(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record's headers, its block and where the next record starts."""
    body = frame.index(b"\r\n\r\n", at) + 4
    headers = _headers(frame[at:body - 4])
    end = body + int(headers["content-length"])
    return headers, frame[body:end], end + 4


def page_row(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    """What a page's record says; raises if a stored payload is not the one that was written."""
    head, _, payload = block.partition(b"\r\n\r\n")
    digest, revisit = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    return {"page_id": page_of(headers["warc-record-id"].strip("<>")), "url": headers["warc-target-uri"],
            "record_type": headers["warc-type"],
            "refers_to": page_of(headers["warc-refers-to"].strip("<>")) if revisit else None,
            "payload_bytes": int(_headers(head)["content-length"]), "payload_digest": digest,
            "payload": payload if with_payload and not revisit else None}


class BundleWriter:
    """Appends records to bundles, whose frames and files close at the given sizes."""

    def __init__(self, folder: str, name: str, date: str, frame_bytes: int, bundle_bytes: int):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.name, self.date, self.frame_bytes, self.bundle_bytes = name, date, frame_bytes, bundle_bytes
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.bundle, self.count, self.out = "", 0, None

    def add(self, record: bytes) -> tuple[str, int, int]:
        """Where the record lies: bundle, frame, offset in the unpacked frame."""
        if self.out is None:
            self.bundle = f"{self.name}-{self.count:05d}.warc.zst"
            self.files.create_dir(self.folder, recursive=True)
            self.out = self.files.open_output_stream(f"{self.folder}/{self.bundle}", compression=None)
            self.sizes, self.written = [], 0
            info = b"software: clicklens\r\nformat: WARC File Format 1.1\r\n"
            self.frame = bytearray(warc_record("warcinfo", f"urn:uuid:{uuid.uuid4()}", self.date, info,
                                               "application/warc-fields", WARC_Filename=self.bundle))
        place = self.bundle, len(self.sizes), len(self.frame)
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self._end_frame()
            if self.written >= self.bundle_bytes:
                self.close()
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame = bytearray()

    def close(self) -> None:
        if self.out is None:
            return
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *pair) for pair in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()
        self.out, self.count = None, self.count + 1


class Bundle:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, folder: str, name: str):
        files, root = FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{root}/{name}")
        size = self.file.size()
        n, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        width = 12 if flags & 0x80 else 8  # with a checksum for each frame, or without
        table = np.frombuffer(self.file.read_at(width * n, size - 9 - width * n), "<u4").reshape(n, width // 4)
        self.packed, self.sizes = table[:, 0].tolist(), table[:, 1].tolist()
        self.starts = (np.cumsum(table[:, 0], dtype=np.int64) - table[:, 0]).tolist()

    def frame(self, k: int) -> bytes:
        packed = self.file.read_at(self.packed[k], self.starts[k])
        return zstandard.ZstdDecompressor().decompress(packed, max_output_size=self.sizes[k])


def _first_copies(pages: DataFrame, scratch: ScratchTables, min_bytes: int) -> DataFrame:
    """(page_id, key, refers_to) of the pages whose payload a page with a larger id has too."""
    keys, _ = scratch.write(pages.where(F.octet_length("html") >= min_bytes).select("page_id", "key"), "keys")
    # Written first, so that the join can split the rows of one very common payload.
    latest, _ = scratch.write(keys.groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                              .where("n > 1").select("key", "refers_to"), "latest")
    return keys.join(latest, "key").where("page_id < refers_to").select("page_id", "key", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20,
                   bundle_bytes: int = 128 << 20, captured: datetime | None = None) -> None:
    """Write every page to bundles and their index in the new folder ``path``.

    Payloads of at least ``min_revisit_bytes`` bytes are stored once.  ``captured``
    is the date of the records, now by default.
    """
    spark = pages.sparkSession
    files, folder = file_system(spark, f"{path}/bundles")
    if files.exists(folder):
        raise FileExistsError(f"{path} holds archives already")
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    texts = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("html"))
    keyed = texts.withColumn("key", F.unhex(F.sha2("html", 256)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        writer = BundleWriter(f"{path}/bundles", f"pages-{task.partitionId():05d}-{task.taskAttemptId()}", date,
                              frame_bytes, bundle_bytes)
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                page, other = page_id.as_py(), refers_to.as_py()
                record = page_record(page, url.as_py(), html.as_py(), other, date)
                bundle, frame, offset = writer.add(record)
                rows.append({"page_id": page, "refers_to": other, "bundle": bundle, "frame": frame, "offset": offset,
                             "length": len(record)})
            yield pa.RecordBatch.from_pylist(rows, schema)
        writer.close()

    schema = pa.schema([(name, pa.string() if name == "bundle" else pa.int64())
                        for name in ("page_id", "refers_to", "bundle", "frame", "offset", "length")])
    copies = _first_copies(keyed, ScratchTables(spark, "web-archive"), min_revisit_bytes)
    index = (keyed.join(copies, ["page_id", "key"], "left").select("page_id", "url", "html", "refers_to")
             .mapInArrow(run, _INDEX))
    with freeing_shuffles(spark):
        index.write.parquet(f"{path}/index")
    committed = {row.bundle for row in read_index(spark, path).select("bundle").distinct().collect()}  # a row a bundle
    for status in files.listStatus(folder) if files.exists(folder) else ():
        if status.getPath().getName() not in committed:
            files.delete(status.getPath(), False)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each page lies: its bundle, frame, offset in the unpacked frame and length."""
    return spark.read.schema(_INDEX).parquet(f"{path}/index")


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        (name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
        for name, kind in (column.split() for column in _RECORDS.split(", "))]))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every page record of the bundles: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, for responses and if asked for, ``payload``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["bundle"].to_pylist():
                bundle = Bundle(f"{path}/bundles", name)
                for k in range(len(bundle.sizes)):
                    frame, at, rows = bundle.frame(k), 0, []
                    while at < len(frame):
                        headers, block, at = parse_record(frame, at)
                        if headers["warc-type"] != "warcinfo":
                            rows.append(page_row(headers, block, with_payload))
                    yield _rows(rows)

    bundles = read_index(spark, path).select("bundle").distinct()
    # Names are short, so Spark would put them all in one task if it chose the number.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(run, _RECORDS)


def fetch_pages(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """(page_id, html) of the pages whose ids ``wanted`` holds, reading only the frames they lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = k = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, k = row["bundle"], None
                    bundle = Bundle(f"{path}/bundles", name)
                if row["frame"] != k:
                    k = row["frame"]
                    frame = bundle.frame(k)
                headers, block, _ = parse_record(frame, row["offset"])
                html = page_row(headers, block, True)["payload"].decode()
                yield pa.RecordBatch.from_pylist([{"page_id": row["page_id"], "html": html}])

    index = read_index(spark, path)
    stored = index.where("refers_to IS NULL").select(F.col("page_id").alias("_stored"), "bundle", "frame", "offset")
    places = (index.join(wanted.select("page_id").distinct(), "page_id")
              .select("page_id", F.coalesce("refers_to", "page_id").alias("_stored")).join(stored, "_stored"))
    return (places.select("page_id", "bundle", "frame", "offset")
            .repartition(spark.sparkContext.defaultParallelism, "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset").mapInArrow(run, "page_id long, html string"))
