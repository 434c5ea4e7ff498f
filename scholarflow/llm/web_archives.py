"""Web archives packaged as ZIP files: write pages as WARC records, read records by range.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, one gzip member per
record, and ``indexes/index.cdxj``, one JSON line per record with its offset and length. The
reader never unpacks a package. It reads the end of the file, follows the central directory (ZIP64
included) to the members, and fetches each record by its range.

Equal payloads of at least ``MIN_REVISIT_BYTES`` are written once: the page with the largest id
is a response record and the others are revisit records that refer to it. If several rows have
that id, each is a response. Smaller payloads are always responses. A null page counts as an empty
payload, a null address as an empty one.

Files are opened through Arrow's file systems, so packages may lie on any storage that Arrow can
address by path.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from scholarflow.llm.storage import stored

MIN_REVISIT_BYTES = 1000
# A task starts a new package after this many bytes of compressed records.
PACKAGE_BYTES = 256 << 20
# A reading task fetches about this many bytes of compressed records.
TASK_BYTES = 32 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LOCATIONS = "package string, start bigint, length bigint"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "content_length bigint, payload binary"
)


def opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if "://" in path or path.startswith("/") else re.sub(r"^(\w+):/*", r"\1:///", path))


def record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record, compressed. A revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_package(folder: str, records: Iterator[bytes]) -> tuple[str, int, bool]:
    """Write records to a new package until it is full; returns its path, count, and if any may be left."""
    path = f"{folder}/{uuid.uuid4().hex}.wacz"
    system, place = opened(path)
    lines, at, more = [], 0, False
    with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for packed in records:
                data.write(packed)
                lines.append(json.dumps({"offset": at, "length": len(packed), "filename": DATA}))
                at += len(packed)
                if at >= PACKAGE_BYTES:
                    more = True
                    break
        with package.open(INDEX, "w", force_zip64=True) as index:
            index.write("\n".join(lines).encode())
    return path, len(lines), more


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write ``pages`` as packages into the new folder ``folder``; returns their (package, records).

    Only packages of completed tasks are listed, so repeated tasks leave no double records.
    """
    system, place = opened(folder)
    system.create_dir(place, recursive=True)
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    repeated = stored(
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads"
    )
    if not repeated.isEmpty():
        rows = rows.join(repeated, "digest", "left")
    else:
        rows = rows.withColumn("first", F.lit(None).cast(rows.schema["page_id"].dataType))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = rows.select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", F.col("html").cast("binary").alias("html"), "digest", refers_to.cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*row) for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        more = True
        while more:
            path, count, more = write_package(folder, records)
            yield pa.RecordBatch.from_pydict({"package": [path], "records": [count]})

    return stored(rows.mapInArrow(write, "package string, records bigint"), "packages").where("records > 0")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """(start, length) of every stored member of an open ZIP file, from its central directory."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        count, length, start = struct.unpack("<QQQ", read(struct.unpack("<Q", locator[8:16])[0], 56)[32:56])
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method = struct.unpack("<H", directory[at + 10 : at + 12])[0]
        packed, plain, names, extras, comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        header = struct.unpack("<I", directory[at + 42 : at + 46])[0]
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:  # ZIP64: only the values that did not fit, in this order
                large = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(large) if plain == 0xFFFFFFFF else plain
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            skip = struct.unpack("<HH", read(header + 26, 4))
            found[name] = header + 30 + sum(skip), packed
        at += 46 + names + extras + comment
    return found


def record_locations(packages: DataFrame) -> DataFrame:
    """(package, start, length) of every record of the packages named in column ``package``."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("package").to_pylist()):
            system, place = opened(path)
            with system.open_input_file(place) as file:
                inside = members(file, file.size())
                for name, (start, length) in inside.items():
                    if not name.startswith("indexes/"):
                        continue
                    file.seek(start)
                    lines = [json.loads(x[x.index(b"{"):]) for x in file.read(length).splitlines() if x]
                    yield pa.RecordBatch.from_pydict({
                        "package": pa.array([path] * len(lines), pa.string()),
                        "start": pa.array([inside[x["filename"]][0] + int(x["offset"]) for x in lines], pa.int64()),
                        "length": pa.array([int(x["length"]) for x in lines], pa.int64()),
                    })

    return packages.select("package").mapInArrow(locate, LOCATIONS)


def parsed(packed: bytes) -> tuple:
    """The fields of ``RECORDS`` from one compressed WARC record."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    plain = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    return (
        plain("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), plain("WARC-Refers-To"),
        fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), int(size[1]) if size else None,
        payload if fields["WARC-Type"] == "response" else None,
    )


def read_archives(packages: DataFrame) -> DataFrame:
    """All WARC records of the packages named in column ``package``.

    Records are dealt out by package and position, so large packages are read by many tasks.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
            ("payload_digest", pa.string()), ("content_length", pa.int64()), ("payload", pa.binary()),
        ])
        path, file = None, None
        for batch in batches:
            places, rows, size = batch.to_pylist(), [], 0
            for k, x in enumerate(places):
                if x["package"] != path:
                    path = x["package"]
                    system, place = opened(path)
                    file = system.open_input_file(place)
                file.seek(x["start"])
                rows.append(parsed(file.read(x["length"])))
                size += x["length"]
                if size > 8 << 20 or k == len(places) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                    rows, size = [], 0

    places = stored(record_locations(packages), "records")
    total = places.agg(F.sum("length")).first()[0] or 0
    return places.repartitionByRange(1 + total // TASK_BYTES, "package", "start").sortWithinPartitions("package", "start").mapInArrow(fetch, RECORDS)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The packages that lie in ``folder``, for archives written elsewhere."""
    system, place = opened(folder)
    scheme = folder[: folder.index("://") + 3] if "://" in folder else ""
    paths = [scheme + f.path for f in system.get_file_info(FileSelector(place, recursive=True)) if f.path.endswith((".wacz", ".zip"))]
    return spark.createDataFrame([(p,) for p in paths], "package string")


def page_records(records: DataFrame) -> DataFrame:
    """One row per archived page: payload size and digest, record type, and the page it repeats."""
    response = F.col("record_type") == "response"
    return records.select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("content_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
