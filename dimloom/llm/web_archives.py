"""Web pages in WARC records, packed in ZIP archives that are read in place.

A package is a ZIP archive whose members are stored uncompressed: ``archive/data.warc.gz`` holds WARC
records, each compressed on its own, and ``indexes/index.cdxj`` says where each record lies. Reading a package
takes its central directory (with the 64-bit records of large archives), finds where the members lie and
reads ranges of whole records; nothing is unpacked to disk, and many tasks share a large package.
A page whose payload is the same as that of another page becomes a revisit record, which has no
payload and names the record that has.

Null urls and payloads: a record without a url has none when read back, and a null payload counts as empty.
Of equal payloads the page with the largest id keeps it; repeated rows of that page keep it
too. Pages without an id are written with an empty one and may refer to others. Further input columns are
ignored. Without pages there are no packages and no records.

Tasks open packages with :mod:`pyarrow.fs`, so the folder must be one that it reaches: a path or a URI of a
shared file system, HDFS, S3 or Google storage.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import zipfile
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.workspace import new_run_dir

REVISIT_BYTES = 1000
"""Payloads from this size on are stored once."""
PACKAGE_BYTES = 512 << 20
"""A task starts a new package when its records fill so much."""
RANGE_BYTES = 8 << 20
"""Adjoining records are read together up to about so much."""
RECORD = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# Writing


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record, not yet compressed, and its payload digest."""
    digest = "sha1:" + b32encode(sha1(payload).digest()).decode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{RECORD}{refers_to}>", "WARC-Profile": PROFILE}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", digest


def _url_key(url: str) -> str:
    """A url with its host turned round, so that the pages of a site lie together in an index."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:  # such as an unclosed bracket
        return "".join(url.split())
    return "".join(f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}".split())


def _write_package(rows: Iterator[tuple], path: str, date: str) -> int:
    """Write records until the package is full or the rows end; returns how many."""
    system, place = _file_system(path)
    index, offset = [], 0
    with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
            for page_id, url, payload, refers_to in rows:
                record, digest = _record(page_id, url, payload, refers_to, date)
                packed = gzip.compress(record, 6, mtime=0)
                member.write(packed)
                entry = {"url": url or "", "digest": digest, "offset": offset, "length": len(packed), "filename": "data.warc.gz"}
                index.append(f"{_url_key(url or '')} {''.join(filter(str.isdigit, date))} {json.dumps(entry)}\n")
                offset += len(packed)
                if offset >= PACKAGE_BYTES:
                    break
        package.writestr("indexes/index.cdxj", "".join(sorted(index)))
    return len(index)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages below ``folder``.

    Returns ``path`` and ``records`` of every package, from a table stored beside them. Every attempt
    of a task writes files of its own; those of a failed attempt are not listed there.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = _file_system(f"{folder}/packages")
        system.create_dir(place, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for first in rows:
            path = f"{folder}/packages/{uuid4().hex}.wacz"
            count = _write_package(_chain(first, rows), path, date)
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    payloads = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    payloads = payloads.withColumn("digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)))
    kept = payloads.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    records = payloads.join(kept, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    records.mapInArrow(run, "path string, records long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


# Reading


@dataclass(frozen=True)
class Member:
    """A file in a package: where its local header lies, its size, and whether it is stored as it is."""

    header: int
    size: int
    stored: bool


def _read(file: pa.NativeFile, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def package_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members that the central directory of a ZIP archive lists, by name."""
    size = file.size()
    start = max(0, size - (1 << 16) - 22)  # the end record and the longest comment
    tail = _read(file, start, size - start)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)  # the signature may also stand in the comment
    if end < 0:
        raise ValueError("not a ZIP archive: no end record")
    count, length, offset = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        locator = _read(file, start + end - 20, 20) if start + end >= 20 else b""
        if locator[:4] == b"PK\6\7":
            record = _read(file, struct.unpack("<Q", locator[8:16])[0], 56)
            if record[:4] != b"PK\6\6":
                raise ValueError("damaged ZIP archive: no 64-bit end record")
            count, length, offset = struct.unpack("<QQQ", record[32:56])
    directory, members, at = _read(file, offset, length), {}, 0
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP archive: central directory ends early")
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, full, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        header = int.from_bytes(directory[at + 42 : at + 46], "little")
        at += 46 + name
        text = directory[at - name : at].decode("utf-8" if flags & 0x800 else "cp437")
        full, packed, header = _wide(directory[at : at + extra], [full, packed, header])
        members[text] = Member(header, packed, method == 0 and not flags & 1)
        at += extra + comment
    return members


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and offset of a member, with those that do not fit 32 bits from its 64-bit extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack("<HH", extra[at : at + 4])
        if kind == 1:
            wide = iter(struct.unpack(f"<{size // 8}Q", extra[at + 4 : at + 4 + size // 8 * 8]))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def member_start(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a member begin."""
    if not member.stored:
        raise ValueError("a compressed or encrypted member cannot be read in place")
    header = _read(file, member.header, 30)
    if header[:4] != b"PK\3\4":
        raise ValueError("damaged ZIP archive: no local header")
    return member.header + 30 + sum(struct.unpack("<HH", header[26:30]))


def record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Start and length of stretches of whole records, as the indexes of a package tell.

    An archive member that no index mentions is one stretch.
    """
    members = package_members(file)
    records: dict[str, list[tuple[int, int]]] = {n: [] for n in members if n.startswith("archive/") and not n.endswith("/")}
    for name, member in members.items():
        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx", ".cdx.gz")):
            lines = _read(file, member_start(file, member), member.size)
            for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
                if b"{" in line and not line.startswith(b"!"):
                    entry = json.loads(line[line.index(b"{") :])
                    records["archive/" + entry["filename"]].append((int(entry["offset"]), int(entry["length"])))
    for name, places in records.items():
        start = member_start(file, members[name])
        first = last = None
        for offset, length in sorted(set(places)) or [(0, members[name].size)]:
            if first is not None and (offset != last or offset + length - first > RANGE_BYTES):
                yield start + first, last - first
                first = None
            first, last = offset if first is None else first, offset + length
        if first is not None:
            yield start + first, last - first


def parse_records(data: bytes) -> Iterator[dict]:
    """The WARC records in ``data``, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        with gzip.GzipFile(fileobj=io.BytesIO(data)) as file:  # gzip.decompress copies the rest for each record
            data = file.read()
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:body].decode().split("\r\n")[1:] if ": " in line)
        head = {k.lower(): v for k, v in head.items()}
        at = body + int(head["content-length"])
        revisit = head["warc-type"] == "revisit"
        if head.get("content-type", "").startswith("application/http"):
            body = data.index(b"\r\n\r\n", body, at) + 4
        yield {
            "record_id": head["warc-record-id"].strip("<>"),
            "record_type": head["warc-type"],
            "url": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "digest": head.get("warc-payload-digest"),
            "payload": None if revisit else data[body:at],
        }


RECORDS = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "url", "refers_to", "digest")] + [("payload", pa.binary())])


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages named in ``path``.

    ``record_id``, ``record_type``, ``url``, ``refers_to``, ``digest`` (of the payload, as the record states it) and
    ``payload``. Revisit records have no payload; ``refers_to`` is the id of the record that has it.
    """

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, place = _file_system(path)
            with system.open_input_file(place) as file:
                rows = [{"path": path, "start": start, "length": length} for start, length in record_ranges(file)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, length in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            system, place = _file_system(path)
            with system.open_input_file(place) as file:
                yield pa.RecordBatch.from_pylist(list(parse_records(_read(file, start, length))), RECORDS)

    # The rows are few and small but each stands for much to read, so the numbers of tasks are given.
    tasks = packages.sparkSession.sparkContext.defaultParallelism
    found = packages.select("path").repartition(tasks, "path").mapInArrow(ranges, "path string, start long, length long")
    found = found.repartition(max(tasks, 4 * packages.count()), "path", "start")
    return found.mapInArrow(records, "record_id string, record_type string, url string, refers_to string, digest string, payload binary")


def page_report(packages: DataFrame) -> DataFrame:
    """One row per page in the packages: size and SHA-1 of its payload, its record's type and the page a revisit refers to."""
    spark = packages.sparkSession
    folder = new_run_dir(spark, "page-report")

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len(RECORD) + 1}) as long)")

    read = read_packages(packages).select(
        page("record_id").alias("page_id"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "digest",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    # Stored so that the packages are read once and the join below knows how large its sides are.
    read.write.parquet(folder)
    read = spark.read.parquet(folder)
    stored = read.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "digest")
    stored = stored.agg(F.max("payload_bytes").alias("stored_bytes"), F.max("payload_digest").alias("stored_digest"))
    return read.join(stored, ["refers_to", "digest"], "left").select(
        "page_id",
        F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "stored_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
