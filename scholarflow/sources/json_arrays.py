"""Read files that hold one large JSON array each, by many tasks and in any layout.

A file is cut at fixed byte positions. Where such a cut lies (inside a string or not, how deep in
brackets) follows from all that comes before it. So a first pass reads every piece on its own and
notes, for both cases, how the piece ends; chaining these notes gives the true state at each cut.
A second pass then returns the elements that begin in each piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_BYTES = 64 * 1024 * 1024
ROWS_PER_BATCH = 1000

# A string (perhaps cut off at the end), and the rest of a string that began earlier.
STRING = re.compile(rb'"(?:[^"\\]++|\\.)*+("?)', re.DOTALL)
STRING_REST = re.compile(rb'(?:[^"\\]++|\\.)*+("?)', re.DOTALL)
TOKEN = re.compile(rb'"(?:[^"\\]++|\\.)*+"?|[\[\]{},]', re.DOTALL)

Reader = Callable[[int, int], bytes]


def opened(path: str) -> tuple[Reader, int]:
    """A function that reads a byte range of the file, and the file's size."""
    local = path.startswith("file:")
    system, name = (fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)) if local else fs.FileSystem.from_uri(path)
    file = system.open_input_file(name)
    return lambda start, end: file.read_at(max(0, end - start), start), file.size()


def after_backslashes(read: Reader, at: int, size: int) -> int:
    """The first position from ``at`` on that does not follow a backslash, so that no cut parts an escape."""
    while 0 < at < size and read(at - 1, at) == b"\\":
        at += 1
    return min(at, size)


def effect(data: bytes, inside: bool) -> tuple[bool, int]:
    """Whether ``data`` ends inside a string, and its change of depth, if it begins inside one or not."""
    if inside:
        rest = STRING_REST.match(data)
        if not rest[1]:
            return True, 0
        data = data[rest.end():]
    bare, strings = STRING.subn(rb"\1", data)
    depth = bare.count(b"{") + bare.count(b"[") - bare.count(b"}") - bare.count(b"]")
    return strings > bare.count(b'"'), depth


def borders(data: bytes, at: int, depth: int) -> Iterator[tuple[int, bool]]:
    """Places of the brackets and commas around the elements of the outer array, and whether one may follow."""
    for token in TOKEN.finditer(data, at):
        mark = data[token.start()]
        if mark in b"[{":
            depth += 1
            if depth == 1:
                yield token.start(), True
        elif mark in b"]}":
            depth -= 1
            if depth == 0:
                yield token.start(), False
        elif mark == b","[0] and depth == 1:
            yield token.start(), True


def elements(read: Reader, size: int, start: int, end: int, inside: bool, depth: int) -> Iterator[bytes]:
    """Elements whose opening bracket or comma lies in the range; the last may end beyond it."""
    data, at = read(start, end), 0
    if inside:
        at = STRING_REST.match(data).end()
    begin = None
    for place, opens in borders(data, at, depth):
        if begin is not None:
            yield data[begin:place]
        begin = place + 1 if opens else None
    if begin is None:
        return
    last, more = data[begin:], 1 << 16
    while True:
        text = last + read(end, min(size, end + more))
        place = next((p for p, _ in borders(text, 0, 1)), None)
        if place is not None or end + more >= size:
            yield text[:place]
            return
        more *= 2


def read_json_array(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row (``body``) with the text of each element of the JSON arrays in ``path``.

    ``path`` is a file, folder or glob; each file holds one array, on one line or many, with any
    indentation. Elements are not parsed, so extensions such as ``NumberInt(1)`` pass. An array
    that breaks off keeps its last, incomplete element. Empty arrays and files give no rows.
    A stray quote or bracket in one element shifts the borders of those after it.
    Files are opened through Arrow, from local, HDFS, S3 or GCS paths. The driver gets one short row per ``split_bytes`` of input.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    cuts = files.select("path", F.explode(F.sequence(*[
        c.cast("long") for c in (F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ])).alias("cut"))

    def notes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read, size = opened(row["path"])
                start, end = (after_backslashes(read, row["cut"] + n, size) for n in (0, split_bytes))
                data = read(start, end)
                (out_in, out_depth), (in_in, in_depth) = effect(data, False), effect(data, True)
                yield pa.RecordBatch.from_pylist([{
                    "path": row["path"], "start": start, "end": end, "out_in": out_in, "out_depth": out_depth,
                    "in_in": in_in, "in_depth": in_depth,
                }])

    schema = "path string, start long, end long, out_in boolean, out_depth long, in_in boolean, in_depth long"
    pieces, file = [], None
    by_task = cuts.repartition(max(1, cuts.count()))
    for piece in sorted(by_task.mapInArrow(notes, schema).collect(), key=lambda p: (p.path, p.start, p.end)):
        if piece.path != file:
            file, inside, depth = piece.path, False, 0
        pieces.append((piece.path, piece.start, piece.end, inside, depth))
        inside, change = (piece.in_in, piece.in_depth) if inside else (piece.out_in, piece.out_depth)
        depth += change

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read, size = opened(row.pop("path"))
                texts = (e.decode(errors="replace").strip() for e in elements(read, size, **row))
                for some in batched(filter(None, texts), ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pydict({"body": some})

    known = spark.createDataFrame(pieces, "path string, start long, end long, inside boolean, depth long")
    return known.repartition(max(1, len(pieces))).mapInArrow(bodies, "body string")
