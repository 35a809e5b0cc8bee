"""Web pages as WARC archives in Zstandard: written by Spark tasks, and read back record by record.

An archive (``.warc.zst``) begins with a skippable frame that holds its dictionary;
each record is one Zstandard frame after it.  Pages whose payload another page already
has are stored as revisit records, with the HTTP headers only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import read, staged
from hourglass.session import scratch_path

#: Magic numbers of a dictionary's skippable frame and of a Zstandard frame.
_SKIPPABLE, _FRAME = 0x184D2A5D.to_bytes(4, "little"), 0xFD2FB528.to_bytes(4, "little")
#: Bytes of payload that an archive's dictionary is trained on, and its largest size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 32_768
#: Bytes of payload after which a task begins the next archive.
ARCHIVE_BYTES = 1 << 30
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "archive string, record_id string, type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _id(number: int) -> str:
    return f"<urn:page:{number}>"


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(0x21, 0x7F)))),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else _id(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in headers.items() if v is not None)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples: any bytes serve as a dictionary
        return (b"".join(samples) + b"WARC/1.1\r\n")[:DICTIONARY_BYTES]


def _archive(folder: str, number: int, records: Iterator[bytes]) -> tuple[str, int]:
    """Write records to a new archive until it is full; returns its address and their number."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return "", 0
    dictionary = _dictionary([r[:100_000] for r in first])
    task = TaskContext.get()
    # Every attempt has its own file; only those of finished tasks are listed.
    uri = f"{folder}/{task.partitionId():06d}-{number:03d}-{uuid.uuid4().hex[:8]}.warc.zst"
    store, path = _open(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
    with store.open_output_stream(path) as out:
        out.write(_SKIPPABLE + len(dictionary).to_bytes(4, "little") + dictionary)
        for record in first:
            out.write(packer.compress(record))
        written = len(first)
        while size < ARCHIVE_BYTES and (record := next(records, None)) is not None:
            out.write(packer.compress(record))
            size += len(record)
            written += 1
    return uri, written


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page into archives below ``folder``.

    ``pages`` has page_id, url and html; a null html is an empty payload, a null url leaves
    the target out.  Of equal payloads the page with the largest page_id is the response and
    the others revisit it; if that page_id occurs twice, each of its rows is a response.
    Rows without a page_id are responses too.  Returns (archive, records), one row per
    archive; other columns are not read.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digests = staged(rows.select("page_id", F.sha1("html").alias("digest")), "page-digests")
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")
    rows = rows.withColumn("digest", F.sha1("html")).join(revisits.distinct(), ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(page_id, url, html.encode(), refers_to, date)
            for batch in batches
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")))
            for page_id, url, html, refers_to in [(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py())]
        )
        number = 0
        while (made := _archive(folder, number, records))[1]:
            yield pa.RecordBatch.from_pydict({"archive": [made[0]], "records": [made[1]]})
            number += 1

    return staged(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "archive string, records long"), "archives")


def frames(stream, dictionary: bytes | None = None) -> Iterator[bytes]:
    """Decode a Zstandard stream frame by frame.

    A leading skippable frame gives the dictionary, plain or itself compressed; later
    skippable frames are passed over.
    """
    data = stream.read(_READ)
    known, first = zstandard.ZstdCompressionDict(dictionary) if dictionary else None, True
    while data:
        while len(data) < 8 and (more := stream.read(_READ)):
            data += more
        if 0x184D2A50 <= int.from_bytes(data[:4], "little") <= 0x184D2A5F:
            end = 8 + int.from_bytes(data[4:8], "little")
            while len(data) < end and (more := stream.read(_READ)):
                data += more
            if len(data) < end:
                raise ValueError("the archive ends within a skippable frame")
            if first and data[:4] == _SKIPPABLE:
                held = data[8:end]
                known = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompressobj().decompress(held) if held[:4] == _FRAME else held)
            data = data[end:] or stream.read(_READ)
        else:
            frame = (zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()).decompressobj()
            out, at = [], 0
            while not frame.eof:
                if at >= len(data):
                    data, at = stream.read(_READ), 0
                    if not data:
                        raise ValueError("the archive ends within a frame")
                piece = data[at : at + 65_536]
                out.append(frame.decompress(piece))
                at += len(piece)
            data = data[at - len(frame.unused_data) :] or stream.read(_READ)
            yield b"".join(out)
        first = False


def parse_record(record: bytes) -> dict:
    """Headers and payload of one WARC record; raises ValueError if a header, length or digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError(f"no WARC record: {version[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"no header: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in headers:
            raise ValueError(f"the record lacks {name}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: the block is not as long as its header says")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    said = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response" and (said and int(said[1]) != len(payload) or digest and payload_digest(payload) != digest):
        raise ValueError(f"{headers['warc-record-id']}: the payload is not the one announced")
    return {
        "record_id": headers["warc-record-id"],
        "type": headers["warc-type"],
        "uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest or payload_digest(payload),
        "payload_bytes": int(said[1]) if said else len(payload),
        "payload": payload,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the archives named in the column ``archive``, in ``RECORD_SCHEMA``.

    Archives are decoded as a stream, one record in memory at a time.  A damaged archive
    fails the job, with the record named.  For a revisit, payload_digest and payload_bytes
    are those of the full payload, and ``payload`` is empty.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string()) for c in (x.split()[0] for x in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                store, path = _open(uri)
                with store.open_input_stream(path) as stream:
                    rows, size = [], 0
                    for record in frames(stream):
                        rows.append({"archive": uri, **parse_record(record)})
                        size += len(record)
                        if size > 8 * _READ:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A task for each archive; without a number Spark would put the few short names together.
    return archives.select("archive").repartitionByRange(max(1, archives.count()), "archive").mapInArrow(load, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and list what each record holds."""
    archives = write_archives(read(spark, tables_dir, "pages"), scratch_path(spark, "warc"))
    number = r"<urn:page:(-?\d+)>"
    return read_archives(archives).select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"),
        "uri",
    )
