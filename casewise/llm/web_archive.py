"""Web archives: WARC records in ZIP packages, written and read in parts.

A package is a ZIP file whose members are stored, not compressed:
``archive/data.warc.gz`` holds WARC records, each a gzip member of its own, and
``indexes/index.cdxj`` tells where each record lies. A reader finds the members
by the ZIP's central directory and then reads only the byte ranges it needs;
nothing is unpacked. Packages beyond 4 GB or 65,535 members use ZIP64 fields.

Files are reached through Arrow's file systems, so a folder may be on any store
that they know, but all executors must see it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from base64 import b32decode, b32encode
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.groups import with_group_values
from casewise.session import reliable_checkpoint, work_folder

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
#: A package is closed after the record with which it reaches so many bytes.
PACKAGE_BYTES = 256 << 20
#: Records are read in ranges of about so many bytes.
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 4
#: Payloads from this size on are stored once and referred to by their copies.
REVISIT_BYTES = 1000
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


class Member(NamedTuple):
    name: str
    start: int
    size: int


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def zip_members(file, size: int) -> dict[str, Member]:
    """The stored members of a ZIP file by name, found by its central directory.

    ``file`` can ``seek`` and ``read``. Compressed and encrypted members are left out."""

    def at(start: int, n: int) -> bytes:
        file.seek(start)
        return file.read(n)

    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        locator = at(tail_start + end - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            big = at(struct.unpack("<Q", locator[8:16])[0], 56)
            if big[:4] != b"PK\x06\x06":
                raise ValueError("damaged ZIP64 end record")
            count, length, start = struct.unpack("<QQQ", big[32:56])
    directory, p = at(start, length), 0
    members = {}
    for _ in range(count):
        if directory[p : p + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        flags, method = struct.unpack("<HH", directory[p + 8 : p + 12])
        packed, unpacked, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[p + 20 : p + 34])
        local = struct.unpack("<I", directory[p + 42 : p + 46])[0]
        name = directory[p + 46 : p + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[p + 46 + n_name : p + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only of those that do not fit, in this order
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                if unpacked == 0xFFFFFFFF:
                    unpacked = wide.pop(0)
                if packed == 0xFFFFFFFF:
                    packed = wide.pop(0)
                if local == 0xFFFFFFFF:
                    local = wide.pop(0)
            extra = extra[4 + n :]
        p += 46 + n_name + n_extra + n_comment
        if method == 0 and not flags & 1:
            n_name, n_extra = struct.unpack("<HH", at(local + 26, 4))
            members[name] = Member(name, local + 30 + n_name + n_extra, packed)
    return members


def _record(page_id: int | None, url: str | None, payload: bytes, revisits: int | None) -> bytes:
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if revisits is not None:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{revisits}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


_URL_SAFE = "".join(chr(c) for c in range(33, 127))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write a WARC record for each row of ``pages`` and return (path, records).

    The payload is the page in UTF-8, empty if it is missing. Of equal payloads
    of :data:`REVISIT_BYTES` or more, that of the largest id is stored, and the
    others refer to it; rows without an id refer too, if any row has one. Each
    task writes packages under names of its own. Only packages of tasks that
    ended well are listed, so a repeated task does no harm.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    # ids and digests alone find the copies; the pages themselves move once
    digests = reliable_checkpoint(
        rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("id", F.unhex(F.sha1("payload")).alias("digest")))
    copies = (
        with_group_values(digests, ["digest"], {"first": ("max", F.col("id"))}, F.col("id"))
        .where(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
        .select(F.col("id").alias("copy"), F.col("digest"), "first").distinct())
    marked = rows.join(
        copies, rows.id.eqNullSafe(copies.copy) & (F.unhex(F.sha1("payload")) == copies.digest), "left"
    ).select("id", "url", "payload", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for i in range(batch.num_rows):
                    key, link, value, first = (c[i].as_py() for c in batch.columns)
                    yield _record(key, link, value.encode(), first)

        left = records()
        record = next(left, None)
        system, base = _open(folder)
        while record is not None:
            path = f"pages-{uuid.uuid4().hex}.wacz"
            offset, index = 0, []
            with system.open_output_stream(f"{base}/{path}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while record is not None and offset < PACKAGE_BYTES:
                        member.write(record)
                        index.append(json.dumps({"offset": offset, "length": len(record)}))
                        offset += len(record)
                        record = next(left, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [len(index)]})

    system, base = _open(folder)
    system.create_dir(base, recursive=True)
    return reliable_checkpoint(marked.mapInArrow(run, "path string, records long"))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of neighbouring records, from each package's index."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, at = _open(path)
            with system.open_input_file(at) as file:
                members = zip_members(file, file.size())
                data, index = members[RECORDS], members[INDEX]
                file.seek(index.start)
                lines = file.read(index.size).decode().splitlines()
            ranges: list[list[int]] = []
            for line in map(json.loads, lines):
                start, size = data.start + line["offset"], line["length"]
                if ranges and ranges[-1][0] + ranges[-1][1] == start and ranges[-1][1] < RANGE_BYTES:
                    ranges[-1][1] += size
                else:
                    ranges.append([start, size])
            yield pa.RecordBatch.from_pydict(
                {"path": [path] * len(ranges), "start": [r[0] for r in ranges], "size": [r[1] for r in ranges]},
                schema=pa.schema([("path", pa.string()), ("start", pa.int64()), ("size", pa.int64())]))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record in gzipped WARC data.
    Field names are in lower case."""

    def fields(lines: list[str]) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    with gzip.open(io.BytesIO(data)) as stream:
        while line := stream.readline():
            if line.isspace():
                continue
            head = [line.decode()]
            while (line := stream.readline()).strip():
                head.append(line.decode())
            warc = fields(head)
            http, _, payload = stream.read(int(warc["content-length"])).partition(b"\r\n\r\n")
            yield warc, fields(http.decode().split("\r\n")), payload


_RECORD_FIELDS = [
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def page(uri: str | None) -> int | None:
        number = (uri or "").strip("<>").removeprefix("urn:page:")
        return int(number) if number else None

    for batch in batches:
        for path, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            system, at = _open(path)
            with system.open_input_file(at) as file:
                file.seek(start)
                data = file.read(size)
            rows = [
                (page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], page(warc.get("warc-refers-to")),
                 int(http["content-length"]), b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex(),
                 payload if warc["warc-type"] == "response" else None)
                for warc, http, payload in parse_records(data)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, (_, t) in zip(zip(*rows, strict=True), _RECORD_FIELDS, strict=True)],
                names=[n for n, _ in _RECORD_FIELDS])


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages whose ``path`` is listed: page_id, url,
    record_type, refers_to, payload_bytes, payload_digest (SHA-1, in hex) and
    payload, which is NULL for records that refer to another."""
    ranges = reliable_checkpoint(packages.select("path").mapInArrow(_ranges, "path string, start long, size long"))
    # the list of ranges is small and would end up in one task, unlike what is to be read
    return ranges.repartition(max(1, ranges.count() // RANGES_PER_TASK), "path", "start").mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
               " payload_digest string, payload binary")


def archive_folder(spark) -> str:
    """A new folder for archives that all executors see."""
    return work_folder(spark, "web-archive")
