"""Token files against encoding whole texts one by one, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarflow.llm.token_files import document_tokens, masked_checksums, read_token_files, token_index, write_token_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(tokenizer: str, texts: list[str | None]) -> list[list[int]]:
    model = Tokenizer.from_str(tokenizer)
    return [model.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def unmasked(mark: int) -> int:
    mark = (mark - 0xA282EAD8) & 0xFFFFFFFF
    return ((mark >> 17) | (mark << 15)) & 0xFFFFFFFF


def test_checksums_equal_published_examples():
    examples = {bytes(32): 0x8A9136AA, b"\xff" * 32: 0x62A8AB43, bytes(range(32)): 0x46DD794E, bytes(range(31, -1, -1)): 0x113FDB5C}
    marks = masked_checksums([np.frombuffer(x, "<u4") for x in examples])
    assert [unmasked(int(m)) for m in marks] == list(examples.values())
    # A long record gives the same in one piece as bit by bit.
    long = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    crc = 0xFFFFFFFF
    for byte in long.astype("<u4").tobytes():
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    assert unmasked(int(masked_checksums([long[:1], long])[1])) == crc ^ 0xFFFFFFFF


@pytest.mark.parametrize("words_apart", [True, False])
def test_files_hold_the_ids_of_whole_texts(spark, scratch_dir, words_apart):
    rng = random.Random(3)
    pieces = ["word", "Ünïcode", "don't", "é", "́", "ΟΔΟΣ", "12,5", "<|endoftext|>", "  ", "\n\t", " ", "　", "漢字", "😀!?", "x" * 90]
    texts = ["".join(rng.choices([*pieces, " "], k=rng.randrange(60))) for _ in range(700)] + [None, "", " ", "long text " * 30_000, "y" * 100_000]
    rows = [(k * 7 % 1009, t, "extra") for k, t in enumerate(texts)] + [(None, "no id", ""), (5, "b", ""), (5, "a", ""), (5, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, file string").repartition(5)
    with open(WORDS, encoding="utf-8") as file:
        tokenizer = file.read()
    index = write_token_files(docs, f"{scratch_dir}/tokens", tokenizer, words_apart, file_bytes=200_000)
    assert index.select("file").distinct().count() > 1

    ordered = sorted(((r[0] if r[0] is not None else -1, r[1] is not None, r[1] or "") for r in rows))
    want, start = [], 0
    for (doc_id, _, text), ids in zip(ordered, encoded(tokenizer, [r[2] for r in ordered]), strict=True):
        want.append((doc_id, start, ids))
        start += len(ids)
    read = lambda rows: [(-1 if r.doc_id is None else r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert read(read_token_files(index).orderBy("start").collect()) == want
    few = token_index(spark, f"{scratch_dir}/tokens").where("start % 3 = 0")
    assert sorted(read(read_token_files(few).collect())) == sorted(w for w in want if w[1] % 3 == 0)


def test_damaged_files_are_noticed(spark, scratch_dir):
    with open(WORDS, encoding="utf-8") as file:
        index = write_token_files(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), f"{scratch_dir}/tokens", file.read())
    path = index.first().file
    with open(path, "r+b") as file:
        assert struct.unpack("<Q", file.read(8)) == (16,)
        file.seek(13)
        file.write(b"\xee")
    with pytest.raises(Exception, match="damaged record"):
        read_token_files(index).collect()


def test_empty_table(spark, scratch_dir):
    with open(WORDS, encoding="utf-8") as file:
        index = write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/tokens", file.read())
    assert read_token_files(index).collect() == []


def test_document_tokens(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    with open(WORDS, encoding="utf-8") as file:
        ids = encoded(file.read(), [d.text for d in docs])
    starts = np.cumsum([0] + [len(i) for i in ids]).tolist()
    want = [(d.doc_id, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, s, i in zip(docs, starts, ids)]
    assert [tuple(r) for r in document_tokens(spark, sf001).orderBy("doc_id").collect()] == want


def test_small_ids_take_half_the_space(spark, scratch_dir):
    with open(WORDS, encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.createDataFrame([(k, "word " * k) for k in range(200)], "doc_id long, text string")
    read, sizes = [], []
    for id_bytes in (4, 2):
        index = write_token_files(docs, f"{scratch_dir}/{id_bytes}", tokenizer, id_bytes=id_bytes)
        read.append([tuple(r) for r in read_token_files(index).orderBy("doc_id").collect()])
        sizes.append(sum(os.path.getsize(r.file) - 16 * r.n for r in index.groupBy("file").agg(F.count("*").alias("n")).collect()))
    assert read[0] == read[1]
    assert sizes[0] / 2 <= sizes[1] <= sizes[0] / 2 + 2 * 200
    with pytest.raises(ValueError, match="fit in"):
        write_token_files(docs, f"{scratch_dir}/large", tokenizer, end_id=1 << 16, id_bytes=2)
