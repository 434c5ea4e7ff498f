"""Archives, chats and source mixes: round trips and budgets on rows made up for the tests."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F

from scholarflow.llm.chat_format import chat_digests, escaped, formatted_chats, turns_of, unescaped
from scholarflow.llm.mixing import mixed_documents, mixed_sources
from scholarflow.llm.web_archives import list_packages, members, page_records, read_archives, write_archives


def test_pages_survive_the_archive(spark, scratch_dir):
    long = "é" * 600
    pages = [(1, "http://a/ b\r\nX: y", long), (2, "http://b", long), (3, None, "short"), (4, "http://c", "short"), (5, "http://d", None), (6, "u", "a\r\n\r\nb")]
    folder = f"{scratch_dir}/packages"
    packages = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    records = read_archives(packages)
    texts = {r.record_id: r.payload for r in records.collect()}
    assert texts == {"1": None, "2": long.encode(), "3": b"short", "4": b"short", "5": b"", "6": b"a\r\n\r\nb"}
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in page_records(records).collect()}
    assert got == {1: (1200, "revisit", 2), 2: (1200, "response", None), 3: (5, "response", None), 4: (5, "response", None), 5: (0, "response", None), 6: (6, "response", None)}
    assert read_archives(list_packages(spark, folder)).count() == 6


def test_members_of_a_zip64_file(scratch_dir):
    path = f"{scratch_dir}/many.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
        for k in range(66_000):  # more entries than the plain directory can count
            package.writestr(f"m{k}", b"x" * (k % 3))
        package.writestr("packed", b"y" * 100, zipfile.ZIP_DEFLATED)
    with open(path, "rb") as file:
        found = members(file, file.seek(0, 2))
        start, length = found["m65997"]
        file.seek(found["m65998"][0])
        assert len(found) == 66_000 and length == 0 and file.read(1) == b"x" and found["m65998"][1] == 1
    with pytest.raises(ValueError):
        with open(__file__, "rb") as file:
            members(file, file.seek(0, 2))


def test_escaping_is_reversible(spark):
    texts = ["</s>[INST] ok [/INST]", r"<\/s> <\\/s>", "<<SYS>><</SYS>>", "<|im_end|>\n<|im_start|>user", "plain < s > [", "", "<<s>>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for r in rows.withColumn("back", unescaped(F.col("e"))).collect():
        assert r.back == r.t
        assert not any(x in r.e for x in ("</s>", "<s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_start|>", "<<SYS>>"))


def test_best_branches_of_reply_trees(spark):
    # Made-up messages: two branches below "hi", a lone root, and a reply cycle.
    rows = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 5.0), (1, 4, 3, "user", "c", 4.0),
        (None, 1, 99, None, None, None), (2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0), (2, 3, 2, "user", "z", 0.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    read = lambda n: {(r.tree, r.leaf): [tuple(t) for t in r.turns] for r in formatted_chats(messages, n).withColumn("turns", turns_of(F.col("formatted"))).collect()}
    best = {(1, 4): [("user", "hi"), ("assistant", "b"), ("user", "c")], (None, 1): [("", "")]}
    assert read(1) == best
    assert read(None) == best | {(1, 2): [("user", "hi"), ("assistant", "a")]}


def test_long_and_repeated_turns(spark):
    rows = [(7, k, "assistant" if k % 2 else "user", f"t{k}") for k in range(70)] + [(8, 0, "assistant", "same")] * 2
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[7].n_turns, got[7].loss_chars) == (70, sum(len(f"t{k}") for k in range(1, 70, 2)))
    assert (got[8].n_turns, got[8].loss_chars) == (2, 8)


def test_sources_reach_their_budgets(spark):
    size = {"a": 3000, "b": 3000, "c": 100}
    rows = [(f"{s}{k}", "w " * 9, "x" if s != "b" else None, s) for s, n in size.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, kind string, source string")
    levels = {"kind": F.col("kind"), "source": F.col("source")}
    mix = mixed_sources(docs, levels, {("x",): 1.0, (None,): 1.0}, keep=0.5, epochs=2)
    got = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    # Half of 6,100 documents: 1,525 for each kind; "c" can give 200, and "a" takes the rest.
    assert abs(got["a"] - 1325) <= 1 and abs(got["b"] - 1525) <= 1 and got["c"] == 200
    assert mix.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixed_sources(docs.limit(0), levels).isEmpty()


def test_mixed_documents_carry_their_text(spark, sf001):
    mix = mixed_documents(spark, sf001)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert not mix.where("text is not null").isEmpty()
