"""Writes web pages as WARC records into ZIP packages and reads single records back.

A package holds ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.jsonl``, which tells where each record lies.  Both are
stored without further compression.  A reader therefore finds any record by
the package's directory and index and fetches just its bytes from storage.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import local_path, new_work_path

#: Compressed records of a package, at least, unless the task has no more.
PACKAGE_BYTES = 8 << 20
#: Neighbouring records are fetched together up to this size.
STRETCH_BYTES = 1 << 20
#: Equal payloads of at least this size are stored once.
MIN_REVISIT_BYTES = 0
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
            "WARC-Payload-Digest": f"sha1:{_base32(payload)}", "Content-Type": "application/http; msgtype=response"}
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _Package:
    """Collects records and closes as the bytes of one ZIP file, but for the line break that is its comment."""

    def __init__(self) -> None:
        self.records, self.index, self.size = [], [], 0

    def add(self, record: bytes, **about) -> None:
        squeeze = zlib.compressobj(1, wbits=31)
        data = squeeze.compress(record) + squeeze.flush()
        self.index.append(json.dumps(about | {"offset": self.size, "length": len(data)}))
        self.records.append(data)
        self.size += len(data)

    def close(self) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            package.comment = b"\n"
            for name, data in ((ARCHIVE, b"".join(self.records)), (INDEX, "\n".join(self.index).encode())):
                package.writestr(zipfile.ZipInfo(name), data)
        return out.getvalue()[:-1]


class StoredMembers:
    """Byte ranges of the stored members of a ZIP file, from its central directory.

    Understands ZIP64 and comments.  Reads only the directory and what is
    asked for, from any file that can seek.
    """

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        size = file.seek(0, io.SEEK_END)
        tail_at = max(0, size - 22 - 0xFFFF - 20)
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
            end = tail.rfind(b"PK\x05\x06", 0, end)
        if end < 0:
            raise ValueError("no end of a ZIP directory")
        count, length, at = struct.unpack_from("<HII", tail, end + 10)
        if 0xFFFF == count or 0xFFFFFFFF in (length, at):
            signature, _, end64 = struct.unpack("<4sIQ", tail[end - 20:end - 4])
            if signature != b"PK\x06\x07":
                raise ValueError("no ZIP64 locator")
            count, length, at = struct.unpack_from("<QQQ", self._read(end64, 56), 32)
        self.places: dict[str, tuple[int, int]] = {}
        self._starts: dict[str, int] = {}
        directory, k = self._read(at, length), 0
        for _ in range(count):
            flags, method = struct.unpack_from("<HH", directory, k + 8)
            packed, full, n, extra, comment = struct.unpack_from("<IIHHH", directory, k + 20)
            (head,) = struct.unpack_from("<I", directory, k + 42)
            name = directory[k + 46:k + 46 + n].decode("utf-8" if flags & 0x800 else "cp437")
            fields = directory[k + 46 + n:k + 46 + n + extra]
            while len(fields) >= 4:
                kind, wide = struct.unpack_from("<HH", fields)
                if kind == 1:  # only what did not fit above, in this order
                    large = iter(struct.unpack_from(f"<{wide // 8}Q", fields, 4))
                    full, packed, head = (next(large) if v == 0xFFFFFFFF else v for v in (full, packed, head))
                fields = fields[4 + wide:]
            if method == 0:
                self.places[name] = head, packed
            k += 46 + n + extra + comment

    def _read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        return self.file.read(length)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes of a member from ``offset``, or all that follow."""
        head, size = self.places[name]
        if name not in self._starts:
            self._starts[name] = head + 30 + sum(struct.unpack("<HH", self._read(head + 26, 4)))
        return self._read(self._starts[name] + offset, min(size - offset, size if length is None else length))


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_packages(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Writes ``page_id``, ``url`` and ``html`` of all pages as packages into the new folder ``path``.

    Of pages with equal payloads that with the smallest id becomes a response
    and the others revisits of it; repeated rows with that id are all
    responses.  A null ``html`` is an empty payload.  A page without id
    revisits one that has an id.  Spark itself writes the files, so ``path``
    can be in any store that it writes to, and lost tasks leave nothing.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    first = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size")).where(
        F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    marked = own.join(first.where("n > 1"), "digest", "left").select(
        "page_id", "url", "payload", "first", (F.col("n").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))).alias("revisit"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = _Package()
        done = lambda: pa.RecordBatch.from_pydict({"package": pa.array([package.close()], pa.binary())})
        for batch in batches:
            for page_id, url, payload, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                package.add(_record(page_id, url, payload.encode(), refers_to, revisit, date), page=page_id, url=url)
                if package.size >= PACKAGE_BYTES:
                    yield done()
                    package = _Package()
        if package.index:
            yield done()

    # The text writer ends each row with a line break, which completes the package.
    (marked.mapInArrow(build, "package binary").select(F.col("package").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def open_stored(path: str) -> BinaryIO:
    """A file that can seek, in a mounted folder or in a store that Arrow reads (S3, GCS, Azure, HDFS)."""
    local = local_path(path)
    if "://" not in local:
        return open(local, "rb", buffering=0)
    store, inner = FileSystem.from_uri(path)
    return store.open_input_file(inner)


def read_records(file: BinaryIO, page_ids: Collection[int] | None = None) -> Iterator[bytes]:
    """The compressed records of one package, or only those of some pages.

    Fetches the package's directory, its index and the records asked for.
    """
    members = StoredMembers(file)
    places = [p for p in map(json.loads, members.read(INDEX).splitlines()) if page_ids is None or p["page"] in page_ids]
    at = 0
    while at < len(places):
        start = end = places[at]["offset"]
        to = at
        while to < len(places) and places[to]["offset"] == end and (to == at or end + places[to]["length"] - start <= STRETCH_BYTES):
            end += places[to]["length"]
            to += 1
        stretch = members.read(ARCHIVE, start, end - start)
        for place in places[at:to]:
            yield stretch[place["offset"] - start:place["offset"] - start + place["length"]]
        at = to


def read_packages(pages_path: str, like: DataFrame, page_ids: Collection[int] | None = None) -> DataFrame:
    """Reads the records of the packages in a folder, in the session of ``like``: all, or those of a few pages.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, for responses, the ``payload``.  Tasks
    get the packages' names and fetch ranges of them with :func:`open_stored`.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def row(record: bytes) -> tuple:
        warc, http, payload = parse_record(record)
        response = warc["WARC-Type"] == "response"
        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if response and (digest != _base32(payload) or len(payload) != int(http["Content-Length"])):
            raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
        return (page(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"],
                page(warc.get("WARC-Refers-To")), payload if response else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x.as_py() for batch in batches for x in batch["path"]):
            with open_stored(path) as file:
                for records in batched(read_records(file, page_ids), 500):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*map(row, records)), kinds)], schema=kinds)

    files = like.sparkSession.read.format("binaryFile").load(pages_path).where("length > 0").select("path")
    return files.mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, payload binary")


def archive_report(pages: DataFrame) -> DataFrame:
    """Archives all pages in a new folder of the shared work folder and reads every record back."""
    path = new_work_path(pages.sparkSession, "warc")
    write_packages(pages, path)
    return read_packages(path, pages).drop("payload")
