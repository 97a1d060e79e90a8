"""WARC archives of pages, compressed record by record with a shared dictionary.

A Zstandard dictionary is trained on whole records of sampled pages and stands
in a skippable frame at the start of each archive, so an archive can be read
by itself. Every record is a frame of its own and can be read by itself too.
A page whose payload occurs more than once is written in full once, for the
smallest key; the others are revisit records that name it.

Each task writes archives of its own names into the shared folder, and the
table of archives lists those of the tasks that succeeded. A task that is run
again leaves at most a file that no table lists.

Defined cases: a null page is an empty payload; of rows with the same smallest
key one is the response; null keys and addresses are written as such; an empty
table gives no archives; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from ..sources.staging import staged
from .text import table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 1000
SAMPLE_BYTES = 128 << 20
ARCHIVE_BYTES = 1 << 30
LEVEL = 3
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ = 1 << 20


def train_dictionary(pages: DataFrame, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> bytes:
    """A dictionary from the whole records of at most ``SAMPLE_PAGES`` pages,
    chosen by hash; no more are read once they have ``SAMPLE_BYTES``. Empty if
    the sample is too small to train on."""
    sample = (pages.where(F.length(html) > 0)
              .select(F.col(key).cast("long").alias("k"), F.col(url).cast("string").alias("u"), F.encode(html, "UTF-8").alias("t"))
              .orderBy(F.xxhash64("t"), "k").limit(SAMPLE_PAGES))
    records, size = [], 0
    for r in sample.toLocalIterator():
        body = bytes(r["t"])
        records.append(record(r["k"], r["u"], body, payload_digest(body), None, False, date))
        size += len(body)
        if size >= SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit holds the HTTP head only."""
    name = lambda k: f"<urn:page:{'' if k is None else k}>"
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(key)}",
            f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   revisit_from: int = 0) -> DataFrame:
    """Write the pages to ``folder`` and return the archives: ``path``,
    ``records`` and ``bytes``. Payloads of fewer than ``revisit_from`` bytes
    are always written in full."""
    payload = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    rows = staged(pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
                  .withColumn("digest", F.sha1("payload")).withColumn("row", F.monotonically_increasing_id()), "pages")
    first = (rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
             .agg(F.min(F.struct("key", "row")).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    planned = rows.join(first, "digest", "left").select(
        "key", "url", "payload", (F.octet_length("payload") >= revisit_from).alias("shared"), F.col("first.key").alias("refers_to"),
        F.coalesce(F.col("first.row") != F.col("row"), F.lit(False)).alias("repeat"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    words = train_dictionary(pages, date, key, url, html)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, root = fs.FileSystem.from_uri(folder)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        out, path, count, size = None, "", 0, 0
        done = lambda: pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})
        for batch in batches:
            for r in range(batch.num_rows):
                k, u, body, share, refers_to, repeat = (c[r].as_py() for c in batch.columns)
                if out is None:
                    path, count, size = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = shared.open_output_stream(path)
                    size += out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
                digest = payload_digest(body)
                size += out.write(packer.compress(record(k, u, body, digest, refers_to, repeat and share, date)))
                count += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield done()
                    out = None
        if out is not None:
            out.close()
            yield done()

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    return staged(planned.mapInArrow(write, "path string, records long, bytes long"), "archives")


def _records(stream) -> Iterator[bytes]:
    """The records of one archive, frame by frame."""
    kind, length = struct.unpack("<II", stream.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    words = stream.read(length)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    left = stream.read(READ)
    while left:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not left and not (left := stream.read(READ)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(left))
            left = frame.unused_data if frame.eof else b""
        yield b"".join(parts)
        left = left or stream.read(READ)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload`` (null for revisits), and the ``payload_bytes``
    and ``payload_digest`` of the full payload. The digest of a payload that is
    there is computed anew and must equal the record's."""
    schema = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
              "payload_digest string")
    names = [x.split()[0] for x in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, _ = fs.FileSystem.from_uri(folder)
        number = lambda name: int(name) if (name := (name or "").removeprefix("<urn:page:").removesuffix(">")) else None
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            rows, held = [], 0
            with shared.open_input_stream(path) as stream:
                for raw in _records(stream):
                    head, _, rest = raw.partition(b"\r\n\r\n")
                    h = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    body = rest[len(HTTP_HEAD):int(h["Content-Length"])]
                    digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = h["WARC-Type"] == "response"
                    if response and payload_digest(body) != digest:
                        raise ValueError(f"damaged record {h['WARC-Record-ID']} in {path}")
                    rows.append((number(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Type"], number(h.get("WARC-Refers-To")),
                                 body if response else None, int(h["WARC-Payload-Length"]), digest))
                    held += len(body)
                    if held > 16 * READ or len(rows) >= 5000:
                        yield _batch(rows, names)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    folder = new_run_folder(spark, "warc")
    found = read_archives(write_archives(table(spark, base_dir, "pages"), folder), folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
