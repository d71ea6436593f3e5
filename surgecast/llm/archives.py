"""Web archives (WARC) packed in ZIP files, written and read in parallel.

A package holds its archive uncompressed, so a record is a byte range of the package: the
reader finds the members in the central directory, reads the index, and then fetches
records by range without unpacking anything. Each record is a gzip member of its own.
Pages whose content another record has already are written as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import os
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 16_000_000
RANGE_BYTES = 4_000_000  # neighbouring records are fetched together up to this size
MAX_TASKS = 20_000  # beyond this many ranges, a task fetches several one after another
_RECORD_ID = "<urn:x-page:{}>"


class Member(NamedTuple):
    """A file in a ZIP package: its name, compression method, first byte and size."""

    name: str
    method: int
    start: int
    size: int


def shared_folder(spark: SparkSession, folder: str) -> str:
    """The folder as a URI: a path without a scheme lies in Spark's default file system."""
    if ":" in folder.split("/")[0]:
        return folder
    store = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return store.rstrip("/") + folder if not store.startswith("file:") else f"file://{os.path.abspath(folder)}"


def read_directory(package: io.IOBase, length: int) -> list[Member]:
    """The members listed in the central directory of a package, also where it needs ZIP64 fields."""
    def read(start: int, size: int) -> bytes:
        package.seek(start)
        return package.read(size)

    tail_start = max(0, length - 65_557)  # the end record and the longest comment
    tail = read(tail_start, length - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    entries, size, offset = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = tail[max(0, end - 20):end]
    if locator[:4] == b"PK\x06\x07":
        entries, size, offset = struct.unpack("<QQQ", read(struct.unpack("<Q", locator[8:16])[0], 56)[32:56])
    directory, at, members = read(offset, size), 0, []
    for _ in range(entries):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_len, extra_len, comment_len = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_len]
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        at += 46 + name_len + extra_len + comment_len
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: 64-bit values for those fields that are full, in this order
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        name_len, extra_len = struct.unpack("<HH", read(header + 26, 4))
        members.append(Member(name.decode("utf-8"), method, header + 30 + name_len + extra_len, packed))
    return members


def _record(page_id, url: str | None, payload: bytes | None, digest: str, refers_to) -> bytes:
    """A gzip member with the response, or with a revisit of ``refers_to``."""
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _RECORD_ID.format(page_id)),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", re.sub(r"\s", "%20", url or "about:blank")),
               ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
               ("Content-Type", "application/http; msgtype=response")]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload or b""
    else:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", _RECORD_ID.format(refers_to))]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", len(block))])
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and payload of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for every row into packages below ``folder``; returns their paths and sizes (``package``, ``bytes``).

    Of rows with equal payloads of ``min_revisit_bytes`` or more, the one with the largest
    id is the response and the others revisit it. A null payload is empty; a null id is
    written as such and never referred to. A task names its packages anew on each attempt,
    so only those in the result count. ``folder`` must be in a store that Arrow can open.
    """
    target = shared_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "large": F.octet_length("payload") >= min_revisit_bytes})
    kept = (rows.where("large").groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("n"))
            .where("n > 1 AND latest IS NOT NULL").select("digest", "latest", F.lit(True).alias("large")))
    refers = F.when(~F.col("latest").eqNullSafe(F.col("id")), F.col("latest"))
    rows = rows.join(kept, ["digest", "large"], "left").select("id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(target)
        store.create_dir(path, recursive=True)
        archive, index, offset = io.BytesIO(), [], 0

        def finish() -> pa.RecordBatch:
            name, package = f"{path}/{uuid.uuid4().hex}.wacz", io.BytesIO()
            with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as z:
                z.writestr(ARCHIVE, archive.getbuffer())
                z.writestr(INDEX, "\n".join(index))
            with store.open_output_stream(name) as out:
                out.write(package.getbuffer())
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([package.getbuffer().nbytes], pa.int64())], ["package", "bytes"])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                member = _record(*(v.as_py() for v in row))
                index.append(json.dumps({"offset": offset, "length": len(member)}))
                archive.write(member)
                offset += len(member)
                if offset >= PACKAGE_BYTES:
                    yield finish()
                    archive, index, offset = io.BytesIO(), [], 0
        if index:
            yield finish()

    return rows.mapInArrow(write, "package string, bytes long")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages that ``write_packages`` listed: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest`` and ``payload``.

    ``digest`` is the SHA-1 in hexadecimal, of the payload for responses and as recorded
    for revisits, whose payload is null. A package with a compressed archive is an error.
    The number of tasks that fetch records follows from the bytes to read, as the rows that
    name the ranges are tiny and would otherwise end up in one task.
    """
    source = shared_folder(packages.sparkSession, folder)
    total = packages.agg(F.sum("bytes")).first()[0] or 0
    tasks = min(MAX_TASKS, total // RANGE_BYTES + 1)

    def store() -> fs.FileSystem:
        return fs.FileSystem.from_uri(source)[0]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store().open_input_file(path) as package:
                    members = {m.name: m for m in read_directory(package, package.size())}
                    if members[ARCHIVE].method or members[INDEX].method:
                        raise ValueError(f"{path}: members must be stored, not compressed")
                    package.seek(members[INDEX].start)
                    index = package.read(members[INDEX].size).decode("utf-8")
                starts, lengths = [], []
                for entry in map(json.loads, index.split("\n")):
                    if not starts or sum(lengths[-1]) >= RANGE_BYTES:
                        starts.append(members[ARCHIVE].start + entry["offset"])
                        lengths.append([])
                    lengths[-1].append(entry["length"])
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts)), pa.array(starts, pa.int64()),
                                                  pa.array(lengths, pa.list_(pa.int64()))], ["package", "start", "lengths"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store().open_input_file(path) as package:
                    data = package.read_at(sum(lengths), start)
                rows, at = [], 0
                for n in lengths:
                    fields, payload = parse_record(data[at:at + n])
                    at += n
                    revisit = fields["warc-type"] == "revisit"
                    digest = (base64.b32decode(fields["warc-payload-digest"][5:]).hex() if revisit
                              else hashlib.sha1(payload).hexdigest())
                    ids = [fields.get(k, "").removeprefix("<urn:x-page:").rstrip(">") for k in ("warc-record-id", "warc-refers-to")]
                    rows.append((*(int(x) if x.lstrip("-").isdigit() else None for x in ids), fields["warc-target-uri"],
                                 fields["warc-type"], digest, None if revisit else payload))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["page_id", "refers_to", "url", "record_type", "digest", "payload"])

    ranges = packages.select("package").mapInArrow(locate, "package string, start long, lengths array<long>")
    return ranges.repartition(tasks, "package", "start").mapInArrow(
        fetch, "page_id long, refers_to long, url string, record_type string, digest string, payload binary")
