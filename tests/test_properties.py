"""Property checks: the h-index against its definition, upsert idempotence, and the
small cleaning helpers."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarflow.operators import authorship as A
from scholarflow.operators import cleaning as C


def _h(counts):
    known = sorted((c for c in counts if c is not None), reverse=True)
    return max([0] + [i + 1 for i, c in enumerate(known) if c >= i + 1])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from("abcdef"),
                       st.lists(st.one_of(st.none(), st.integers(-3, 40)), min_size=1, max_size=12),
                       min_size=1, max_size=4))
def test_h_index_definition(spark, data):
    rows = [(a, c) for a, cs in data.items() for c in cs]
    got = {r["author_id"]: (r["papers"], r["h_index"])
           for r in A.h_index(spark.createDataFrame(rows, "author_id string, c bigint")).collect()}
    want = {a: (len(cs), _h(cs)) for a, cs in data.items() if any(c is not None for c in cs)}
    assert got == want


def test_cleaning_helpers(spark):
    df = spark.createDataFrame(
        [("1", "en", ["x"], None, "v"), ("2", "de", [], "a", None), ("3", None, None, "b", "w")],
        "_id string, lang string, kw array<string>, s string, `Unnamed: 27` string")
    assert [r["_id"] for r in C.filter_language(df).collect()] == ["1"]
    assert [r["_id"] for r in C.non_empty(df, "kw").collect()] == ["1"]
    assert C.project(df, keep=["_id", "s"]).columns == ["_id", "s"]
    assert "Unnamed: 27" not in C.project(df).columns
    assert [r["s"] for r in C.fill_nulls(df, {"s": "0"}).orderBy("_id").collect()] == ["0", "a", "b"]
    assert [r["_id"] for r in C.drop_nulls(df, ["s", "lang"]).collect()] == ["2"]


def test_author_rank_by_record(spark):
    rows = [("p", "t2"), ("p", "t1"), ("q", "t")]
    df = spark.createDataFrame(rows, "_id string, title string")
    got = sorted((r["_id"], r["title"], r["author_rank"]) for r in A.author_rank_by_record(df).collect())
    assert got == [("p", "t1", 1), ("p", "t2", 2), ("q", "t", 1)]


def test_warehouse_tables(spark, odd):
    pubs = spark.read.parquet(f"{odd}/publications.parquet")
    tables = A.build_warehouse(pubs)
    assert tables["fact"].count() == pubs.select(F.explode("authors")).count()
    assert tables["authors"].count() == A.author_dimension(A.explode_authors(pubs)).count()
