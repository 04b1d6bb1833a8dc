"""Web archives: writing pages to WARC files and reading them back record by record.

A file is a series of gzip members, one per record, so that readers can start
at any record and need no more memory than one record takes.  A payload that
several pages share is stored once, as the response of the page with the
largest id; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import map_batches, written
from txnwatch.session import work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EPOCH = "1970-01-01T00:00:00Z"
# Every record copies what is left of a read, so reads are small; rows are handed on in larger lots.
READ_BYTES, HANDED_ON_BYTES = 1 << 16, 1 << 20


def digest(data: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _files(folder: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (LocalFileSystem(), folder)


def _block(headers: dict[str, str], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in headers.items()), "", ""]).encode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response, or a revisit of the page that holds the payload.

    A revisit keeps the HTTP headers, so the payload's length stays known.
    White space, which cannot stand in a header's URL, is escaped.
    """
    http = _block({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}, "HTTP/1.1 200 OK")
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": EPOCH,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if url is not None:
        headers["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_block(headers, "WARC/1.1") + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as the file is read."""
    unpacker, parts, data = zlib.decompressobj(31), [], file.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or file.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(member: bytes) -> dict:
    """A record's fields, framed by its stated lengths and checked against its digests."""
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = _headers(head)
    length = int(headers["Content-Length"])
    block = rest[:length]
    name = headers["WARC-Record-ID"]
    if rest[length:] != b"\r\n\r\n" or headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"record {name} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    size, stated = int(_headers(http)["Content-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != stated):
        raise ValueError(f"the payload of record {name} is damaged")
    return {
        "page_id": _page(name), "payload_bytes": size, "payload_digest": stated, "record_type": headers["WARC-Type"],
        "refers_to": _page(headers.get("WARC-Refers-To")), "url": headers.get("WARC-Target-URI"), "payload": payload,
    }


FIELDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write one record per page (page_id, url, html) and return the files' paths.

    Payloads are the html in UTF-8, null counting as empty.  Equal payloads of
    at least ``least_bytes`` are stored once.  Each attempt at a task writes a
    file of its own, and only those of attempts that succeeded are listed.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = written(pages.select("page_id", F.sha1(payload).alias("sha1"), F.length(payload).alias("n")), "payloads")
    holders = keys.where(F.col("n") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    revisits = keys.join(holders, "sha1").where("page_id < holder").select("page_id", "holder").distinct()
    rows = pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")
    folder = work_dir(pages.sparkSession, "corpus/warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        files.create_dir(root, recursive=True)
        name, n, file = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            file = file or files.open_output_stream(f"{root}/{name}", compression=None)
            for page_id, url, payload, holder in zip(*batch.columns):
                file.write(record(page_id.as_py(), url.as_py(), payload.as_py(), holder.as_py()))
                n += 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    return written(map_batches(rows, write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the files listed in ``path``, in file order; damaged ones raise an error.

    Each file is read by a task of its own.  A file listed twice gives its records twice.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = _files(path)
                with files.open_input_stream(inner, compression=None) as file:
                    rows, size = [], 0
                    for member in members(file):
                        rows.append(parse(member))
                        size += len(member)
                        if size > HANDED_ON_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=FIELDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=FIELDS)

    # With a stated number of partitions, Spark does not merge this short list into one.
    return map_batches(archives.select("path").repartition(max(1, archives.count())), read,
                       "page_id long, payload_bytes long, payload_digest string, record_type string, "
                       "refers_to long, url string, payload binary")
