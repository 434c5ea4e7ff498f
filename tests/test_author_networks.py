"""Author rankings and networks, author metrics spread over tasks, and dump counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scholarflow.operators import authorship as A
from scholarflow.plans import dump, publications
from tests.oracle import rows_of_spark


def test_metrics_join_does_not_depend_on_the_split(spark, odd):
    rows = A.paper_authorships(publications.publications(spark, odd)).withColumn("n", F.monotonically_increasing_id()).checkpoint()
    metrics = A.h_index(rows.select("author_id", "c"))
    whole = rows.join(metrics, "author_id")
    split = A.attach_h_index(rows, metrics, rows_per_task=1)
    assert metrics.where("papers > 1").count() > 0
    assert rows_of_spark(split.select(whole.columns)) == rows_of_spark(whole)


def test_warehouse_fact_and_dimensions(spark):
    schema = "_id string, title string, authors array<struct<_id:string>>, keywords array<string>, fos array<string>"
    papers = spark.createDataFrame(
        [("1", "t", [("a",), ("b",)], ["k", "k"], ["f"]), ("2", "u", [("b",)], ["l", None], None), ("3", "v", [], ["unused"], ["g"])], schema
    )
    tables = {name: sorted(map(str, map(tuple, t.collect()))) for name, t in A.build_warehouse(papers).items()}
    assert tables == {
        "fact": ["('1', 't', ['k', 'k'], ['f'], 1, 'a')", "('1', 't', ['k', 'k'], ['f'], 2, 'b')", "('2', 'u', ['l', None], None, 1, 'b')"],
        "authors": ["('a', 1)", "('b', 1)", "('b', 2)"],
        "keywords": ["('k',)", "('l',)", "(None,)"],
        "fields_of_study": ["('f',)"],
    }


def test_dump_counts(spark):
    # Made up for the test; most of the records are corrupted on purpose.
    sound = [
        '{"_id": "a", "year": NumberInt(-5)}', ' {"_id":\n "a", "year": {"deep": [1, "NumberInt(x)"]}}\n', '{"_id": "\\u0062"}',
        '{"_id": null}', "{}", '{"n": NumberInt(+7), "title": 5}',
    ]
    broken = [
        None, "", " ", "5", "[]", '[{"_id": "c"}]', '{"_id": "c"', '{"_id": "c"} x', '{"_id": "c"}, {"_id": "d"}', '{"_id": "c"}] x',
        '{"_id": "c"}} x', "{'_id': 'c'}", '{"_id": "c", "year": NumberInt(x)}', '{"_id": "c", "year": NaN}', '{"_id": "c"}, "k": 1',
    ]
    records = spark.createDataFrame([(body,) for body in sound + broken], "body string")
    assert dump.count_dump(records).collect() == [(len(sound) + len(broken), len(broken), 2)]
    assert dump.count_dump(records.limit(0)).collect() == [(0, 0, 0)]
    assert [dump.count_dump(records.where(F.col("body") == body)).first()["malformed"] for body in sound] == [0] * len(sound)
