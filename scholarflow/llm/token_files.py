"""Encode documents as token ids in binary record files that can be read in any order.

Documents are dealt out in ascending order of their ids, and each task writes one file after the
other. A record is framed like those of common training loaders: the length of its data as a
64-bit number, a masked CRC-32C of that length, the data, and a masked CRC-32C of the data. The
data are the document's token ids, each a little-endian 32-bit number, with an end id last. Ids of
small vocabularies can be stored in 16 bits each, filled up with a zero to a multiple of four bytes.

``<folder>/offsets`` lists every record with its place, so a loader can fetch documents in any
order, or any stretch of the whole id sequence. Only files of completed tasks are listed; what a
lost executor left behind is never read.

Null texts count as empty and give a record that holds the end id alone. Documents without an id
come first, and documents with equal ids are ordered by text.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scholarflow.config import new_output_dir
from scholarflow.llm.web_archives import opened
from scholarflow.sources.tables import load_table

END_ID = 1
# A task starts a new file after this many bytes.
FILE_BYTES = 256 << 20
# A reading task fetches about this many bytes, in reads of at most READ_BYTES or one record.
TASK_BYTES, READ_BYTES = 64 << 20, 8 << 20
# Encodings of words that a task keeps at most, and the longest word among them.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 40
# Length of a record's frame before and after its data.
HEAD, TAIL = 12, 4
# Data are checked in lanes of this many 32-bit numbers, all lanes at once.
LANE = 64


def next_crc(crc: np.ndarray, word: np.ndarray | int) -> np.ndarray:
    """CRC-32C registers after one more 32-bit number each."""
    crc = crc ^ word
    for _ in range(4):
        crc = crc_table()[crc & 255] ^ (crc >> 8)
    return crc


@cache
def crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    return table


@cache
def lane_shift() -> np.ndarray:
    """For each byte of a register: what it becomes after one lane of zeros."""
    crc = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(LANE):
        crc = next_crc(crc, np.uint32(0))
    return crc


def masked_checksums(records: list[np.ndarray]) -> np.ndarray:
    """Masked CRC-32C of each non-empty array of 32-bit numbers.

    Zeros in front don't change a register that starts at zero, so each record is filled up to
    whole lanes at its front. The usual start value goes into its first number instead.
    """
    sizes = np.array([len(r) for r in records])
    lanes = -(-sizes // LANE)
    ends = np.cumsum(lanes) * LANE
    words = np.zeros(ends[-1], dtype=np.uint32)
    for record, end in zip(records, ends, strict=True):
        words[end - len(record) : end] = record
    words[ends - sizes] ^= np.uint32(0xFFFFFFFF)
    parts = np.zeros(len(words) // LANE, dtype=np.uint32)
    for column in np.ascontiguousarray(words.reshape(-1, LANE).T):
        parts = next_crc(parts, column)
    crc, first = np.zeros(len(records), dtype=np.uint32), ends // LANE - lanes
    for k in range(lanes.max()):
        at = np.flatnonzero(lanes > k)
        old = crc[at]
        moved = [table[(old >> (8 * b)) & 255] for b, table in enumerate(lane_shift())]
        crc[at] = moved[0] ^ moved[1] ^ moved[2] ^ moved[3] ^ parts[first[at] + k]
    crc = ~crc
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def framed(records: list[np.ndarray]) -> list[bytes]:
    """The records with their lengths and checksums, as written to a file."""
    lengths = [np.array([4 * len(r), 0], dtype="<u4") for r in records]
    marks = zip(masked_checksums(lengths).astype("<u4"), masked_checksums(records).astype("<u4"), strict=True)
    return [
        length.tobytes() + head.tobytes() + record.astype("<u4").tobytes() + tail.tobytes()
        for length, record, (head, tail) in zip(lengths, records, marks, strict=True)
    ]


def packed(ids: np.ndarray, id_bytes: int) -> np.ndarray:
    """Token ids as stored: 32-bit numbers that hold one id or two."""
    if id_bytes == 4:
        return ids
    return np.pad(ids, (0, len(ids) % 2)).astype("<u2").view("<u4")


def stored_words(record: dict) -> int:
    """How many 32-bit numbers the ids of a record take."""
    return -(-record["n_tokens"] * record["id_bytes"] // 4)


def largest_id(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values())


def text_encoder(tokenizer: str, words_apart: bool) -> Callable[[list[str | None]], list[np.ndarray]]:
    """A function from texts to their token ids, for a tokenizer given as JSON."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already use its cores
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    encoded = lambda texts: [np.array(e.ids, dtype="<u4") for e in model.encode_batch(texts, add_special_tokens=False)]
    if not words_apart:
        return lambda texts: encoded([t or "" for t in texts])
    known: dict[str, bytes] = {}

    def encode(texts: list[str | None]) -> list[np.ndarray]:
        lists = [(t or "").split(" ") for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = [w for w in set().union(*lists) if w not in known]
        known.update(zip(new, (ids.tobytes() for ids in encoded(new)), strict=True))
        coded = [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4") for words in lists]
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del known[word]
        return coded

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, words_apart: bool = False, end_id: int = END_ID,
                      file_bytes: int = FILE_BYTES, id_bytes: int = 4) -> DataFrame:
    """Write the documents (doc_id, text) into the new folder ``folder``; returns ``token_index`` of it.

    ``tokenizer`` is the JSON of a tokenizer of the tokenizers library. Set ``words_apart`` if it
    drops spaces and splits at every one: then each distinct word is encoded once per task, with
    the same result. With 2 as ``id_bytes`` the files take half the space; all ids must be below 65,536.
    """
    if id_bytes not in (2, 4) or max(end_id, largest_id(tokenizer)) >= 1 << 8 * id_bytes:
        raise ValueError(f"the token ids don't fit in {id_bytes} bytes")
    system, place = opened(folder)
    system.create_dir(f"{place}/data", recursive=True)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value, words_apart)
        pieces = (b.slice(k, 256) for b in batches for k in range(0, b.num_rows, 256))
        piece = next(pieces, None)
        for number in itertools.count():
            if piece is None:
                return
            name, at, before = f"data/{uuid.uuid4().hex}", 0, 0
            system, place = opened(folder)
            with system.open_output_stream(f"{place}/{name}") as out:
                while piece is not None and at < file_bytes:
                    ids = [np.append(r, np.uint32(end_id)) for r in encode(piece.column("text").to_pylist())]
                    records = framed([packed(r, id_bytes) for r in ids])
                    out.write(b"".join(records))
                    sizes, counts = np.array([len(r) for r in records]), np.array([len(r) for r in ids])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": piece.column("doc_id"),
                        "part": pa.array([TaskContext.get().partitionId()] * len(ids), pa.int32()),
                        "number": pa.array([number] * len(ids), pa.int32()),
                        "file": pa.array([name] * len(ids)),
                        "at": pa.array(at + np.cumsum(sizes) - sizes, pa.int64()),
                        "before": pa.array(before + np.cumsum(counts) - counts, pa.int64()),
                        "n_tokens": pa.array(counts, pa.int64()),
                        "id_bytes": pa.array([id_bytes] * len(ids), pa.int32()),
                    })
                    at, before = at + int(sizes.sum()), before + int(counts.sum())
                    piece = next(pieces, None)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    columns = f"doc_id {kind}, part int, number int, file string, at bigint, before bigint, n_tokens bigint, id_bytes int"
    ordered.mapInArrow(write, columns).write.parquet(f"{folder}/offsets")
    return token_index(docs.sparkSession, folder)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, file, at, start, n_tokens, id_bytes) of every record below ``folder``.

    ``at`` is its place in the file, and ``start`` the number of ids in all documents before it.
    """
    records = spark.read.parquet(f"{folder}/offsets")
    # One row per file: their running sum stays small.
    files = records.groupBy("part", "number", "file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return records.join(firsts, "file").select(
        "doc_id", F.concat(F.lit(f"{folder}/"), "file").alias("file"), "at", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "id_bytes"
    )


def neighbors(records: list[dict]) -> Iterator[list[dict]]:
    """Runs of records that lie next to each other in one file, up to ``READ_BYTES`` long."""
    run, size = [], 0
    for r in records:
        length = HEAD + 4 * stored_words(r) + TAIL
        if run and (r["file"] != run[0]["file"] or r["at"] != run[0]["at"] + size or size + length > READ_BYTES):
            yield run
            run, size = [], 0
        run.append(r)
        size += length
    if run:
        yield run


def read_token_files(index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the records in ``index``, all of a folder's or a choice of them.

    ``ids`` is binary: each token id as a little-endian 32-bit number. A record whose length or
    checksums differ from what was written raises an error.
    """
    kind = index.schema["doc_id"].dataType.simpleString()

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for run in (run for b in batches for run in neighbors(b.to_pylist())):
            if run[0]["file"] != path:
                path = run[0]["file"]
                system, place = opened(path)
                file = system.open_input_file(place)
            file.seek(run[0]["at"])
            data = file.read(run[-1]["at"] - run[0]["at"] + HEAD + 4 * stored_words(run[-1]) + TAIL)
            starts = [r["at"] - run[0]["at"] for r in run]
            words = [np.frombuffer(data, "<u4", stored_words(r), s + HEAD) for r, s in zip(run, starts, strict=True)]
            if b"".join(framed(words)) != data:
                raise ValueError(f"damaged record in {path} between bytes {run[0]['at']} and {run[0]['at'] + len(data)}")
            ids = [w.view(f"<u{r['id_bytes']}")[: r["n_tokens"]].astype("<u4") for r, w in zip(run, words, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array([r["doc_id"] for r in run], batch_type), pa.array([r["start"] for r in run], pa.int64()),
                pa.array([r["n_tokens"] for r in run], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
            ], names=["doc_id", "start", "n_tokens", "ids"])

    batch_type = index.select("doc_id").limit(0).toArrow().schema.field(0).type
    total = 4 * (index.agg(F.sum("n_tokens")).first()[0] or 0)
    placed = index.repartitionByRange(1 + total // TASK_BYTES, "file", "at").sortWithinPartitions("file", "at")
    return placed.mapInArrow(fetch, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token ids and describe what the files then hold.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, by default the one named in TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    id_bytes = 2 if largest_id(tokenizer) < 1 << 16 else 4
    docs = load_table(spark, folder, "documents")
    index = write_token_files(docs, new_output_dir(spark, "tokens"), tokenizer, words_apart=True, id_bytes=id_bytes)
    return read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
