"""Web archives packed as ZIP files: WARC records and their index, read by byte ranges.

An archive holds two members, stored without ZIP compression: the records (each a gzip
member of its own) and an index with the place of every record.  A reader needs the
central directory at the end of the file, the index, and then only the records it wants.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.stored import shared_path, stored
from monthcast.llm.words import slices
from monthcast.session import ship_package

ARCHIVE_BYTES = 64 << 20
LEAST_REVISIT = 100
RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END = struct.Struct("<4s4H2LH")
_END64 = struct.Struct("<4sQ2H2L4Q")
_LOCATOR64 = struct.Struct("<4sLQL")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")


@dataclass(frozen=True)
class Member:
    """A file inside a ZIP archive: ``header`` is where its local header begins."""

    name: str
    method: int
    size: int
    header: int


def directory(file, size: int) -> dict[str, Member]:
    """Members of a ZIP archive by name, from its central directory (ZIP64 included).

    ``file`` offers ``read_at(length, offset)``.  Raises ValueError if there is no directory.
    """
    tail_at = max(0, size - _END.size - 65535 - _LOCATOR64.size)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0 or len(tail) < at + _END.size:
        raise ValueError("not a ZIP archive")
    _, _, _, _, count, length, begin, _ = _END.unpack_from(tail, at)
    if at >= _LOCATOR64.size and tail[at - _LOCATOR64.size :].startswith(b"PK\x06\x07"):
        _, _, end64_at, _ = _LOCATOR64.unpack_from(tail, at - _LOCATOR64.size)
        *_, count, length, begin = _END64.unpack(file.read_at(_END64.size, end64_at))
    entries, members, at = file.read_at(length, begin), {}, 0
    for _ in range(count):
        fields = _ENTRY.unpack_from(entries, at)
        method, packed, plain, n_name, n_extra, n_note, header = fields[4], fields[8], fields[9], fields[10], fields[11], fields[12], fields[16]
        name_at = at + _ENTRY.size
        extra = entries[name_at + n_name : name_at + n_name + n_extra]
        wide = _wide_fields(extra)
        if plain == 0xFFFFFFFF:
            wide = wide[1:]
        if packed == 0xFFFFFFFF:
            packed, wide = wide[0], wide[1:]
        if header == 0xFFFFFFFF:
            header = wide[0]
        name = entries[name_at : name_at + n_name].decode()
        members[name] = Member(name, method, packed, header)
        at = name_at + n_name + n_extra + n_note
    return members


def _wide_fields(extra: bytes) -> tuple[int, ...]:
    """The 64-bit values of an entry's ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            return struct.unpack_from(f"<{length // 8}Q", extra, at + 4)
        at += 4 + length
    return ()


def content_start(file, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed, so its records can't be read by range")
    fields = _LOCAL.unpack(file.read_at(_LOCAL.size, member.header))
    return member.header + _LOCAL.size + fields[9] + fields[10]


def _record(page_id, url, payload: bytes, digest: str, refers_to, captured: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which states the payload's length, but no payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _parse(record: bytes) -> dict:
    """The fields of ``read`` from one record."""
    data = gzip.decompress(record)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "")[10:-1] else None
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": length,
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


class _Writer:
    """An archive under a new name; nothing refers to it unless the task that writes it succeeds."""

    def __init__(self, folder: str):
        self.path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.size, self.lines = 0, []

    def add(self, page_id, url, record: bytes) -> None:
        self.records.write(record)
        place = {"url": url, "id": page_id, "filename": RECORDS, "offset": self.size, "length": len(record)}
        self.lines.append(f"{json.dumps(url or '')} {json.dumps(place)}")
        self.size += len(record)

    def close(self) -> tuple[str, int]:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(sorted(self.lines)))
        self.zip.close()
        self.stream.close()
        return self.path, len(self.lines)


def _uri(path: str) -> str:
    """A path as an address that names its file system."""
    return f"file://{path}" if path.startswith("/") else path.replace("file:/", "file:///", 1) if not path.startswith("file://") else path


def write(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return (path, n_records) of the archives.

    Of pages with equal payloads of at least LEAST_REVISIT bytes the one with the smallest id
    is stored, and the others refer to it.  Null pages are stored as empty ones.  Every task
    writes archives of about ARCHIVE_BYTES to the shared folder; a task that is run again
    writes new files and only those of the successful run are returned.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    large = rows.where(F.octet_length("html") >= LEAST_REVISIT)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
    marked = rows.join(stored(shared.drop("n"), "repeated-payloads"), "digest", "left")
    marked = marked.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
    folder = _uri(shared_path(pages, "archives"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for piece in slices(batch, "html"):
                for row in piece.to_pylist():
                    writer = writer or _Writer(folder)
                    record = _record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], captured)
                    writer.add(row["page_id"], row["url"], record)
                    if writer.size >= ARCHIVE_BYTES:
                        done.append(writer.close())
                        writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], names=["path", "n_records"])

    written = marked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "path string, n_records long")
    return stored(written, "archive-list")


READ_TYPE = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read(archives: DataFrame) -> DataFrame:
    """All records of the archives listed by ``path``: the index tells which byte ranges to read."""
    ship_package(archives.sparkSession)
    schema = pa.schema([(f, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for f, k in (x.split() for x in READ_TYPE.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, plain = fs.FileSystem.from_uri(path)
            with system.open_input_file(plain) as file:
                members = directory(file, file.size())
                lines = file.read_at(members[INDEX].size, content_start(file, members[INDEX])).decode().splitlines()
                places = sorted((p["offset"], p["length"]) for p in (json.loads(x[x.rindex(' {"url": ') + 1 :]) for x in lines))
                begin, rows, held = content_start(file, members[RECORDS]), [], 0
                for offset, length in places:
                    rows.append(_parse(file.read_at(length, begin + offset)))
                    held += rows[-1]["payload_bytes"]
                    if held >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    n = max(1, archives.count())
    return archives.select("path").repartition(n).mapInArrow(run, READ_TYPE)


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive the pages and describe every record read back; digests of stored payloads are computed anew."""
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    size = F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")
    return read(write(pages)).select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")
