"""Small hand-built rows for the edge cases of each operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scholarflow.functions import publication as P
from scholarflow.operators import authorship as A
from scholarflow.operators import classify as K
from scholarflow.operators import cleaning as C
from scholarflow.sources.files import read_csv


def _col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_valid_titles_and_authors(spark):
    rows = [("a b", []), ("a ", []), ("a", []), ("", []), (None, []), ("x y", None)]
    df = spark.createDataFrame(rows, "title string, authors array<struct<_id:string,name:string>>")
    kept = [r["title"] for r in C.valid_publications(df).collect()]
    assert kept == ["a b", "a "]


def test_numeric_issn(spark):
    df = _col(spark, ["12345678", "1234-5678", "1234567X", " 12345678", "", None]).withColumnRenamed("v", "issn")
    assert [r["issn"] for r in C.numeric_issn(df).collect()] == ["12345678"]


def test_require_present(spark):
    df = spark.createDataFrame([("3", "1"), ("null", "1"), ("", "1"), (None, "1"), ("NULL", " ")], "volume string, issue string")
    assert [r["volume"] for r in C.require_present(df).collect()] == ["3", "NULL"]


def test_clean_number(spark):
    df = _col(spark, ["12-13", "Vol. 7", "IV", "3.1a", "null", None])
    got = [r[0] for r in df.select(P.clean_number("v")).collect()]
    assert got == ["1213", ".7", "", "3.1", "", None]


def test_publication_type(spark):
    df = spark.createDataFrame([("W@C", "1", "1"), (None, None, "2"), ("C", None, ""), ("C", "null", None)],
                               "raw string, volume string, issue string")
    got = [r[0] for r in df.select(P.publication_type("raw", "volume", "issue")).collect()]
    assert got == ["workshop", "journal", "conference", "journal"]


def test_first_names_primary_domain_and_text(spark):
    authors = spark.createDataFrame([([("Ada Lane",), (None,), ("Bo",), (" Cy",)],)], "a array<struct<name:string>>")
    assert authors.select(P.author_first_names("a")).first()[0] == "Ada,Bo,"
    fos = spark.createDataFrame([(["db", "ml"],), ([],), (None,)], "f array<string>")
    assert [r[0] for r in fos.select(P.primary_domain("f")).collect()] == ["db", None, None]
    text = spark.createDataFrame([("t", None), (None, "a")], "t string, a string")
    assert [r[0] for r in text.select(P.document_text("t", "a")).collect()] == ["t ", " a"]


def test_citation_count(spark):
    df = _col(spark, ["12", " 12 ", "+3", "-2", "", "null", "1,024", None, "1.0"])
    got = [r[0] for r in df.select(P.citation_count("v")).collect()]
    assert got == [12, 12, 3, -2, None, None, None, None, None]


@pytest.mark.parametrize("counts, h", [([10, 8, 5, 4, 3], 4), ([0, 0], 0), ([100], 1), ([10, 2, 2, 9], 2),
                                       ([-5, 1], 1), ([3, 3, 3], 3)])
def test_h_index(spark, counts, h):
    df = spark.createDataFrame([("a", c) for c in counts], "author_id string, c bigint")
    row = A.h_index(df).first()
    assert (row["papers"], row["h_index"]) == (len(counts), h)


def test_h_index_ignores_unknown_counts(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("b", 5)], "author_id string, c bigint")
    got = {r["author_id"]: (r["papers"], r["h_index"]) for r in A.h_index(df).collect()}
    assert got == {"b": (2, 1)}


def test_explode_authors_positions(spark):
    df = spark.createDataFrame([("p", [("x", "n1", "o"), ("y", None, None), ("x", "n1", "o")])],
                               "_id string, authors array<struct<_id:string,name:string,org:string>>")
    got = [(r["author_rank"], r["author_id"]) for r in A.explode_authors(df).collect()]
    assert got == [(1, "x"), (2, "y"), (3, "x")]


def test_distinct_records_tells_null_from_moved_values(spark):
    # Made-up records: the same values in different columns are different rows.
    df = spark.createDataFrame([("1", None, "x"), ("1", "x", None), ("1", "x", None)], "_id string, a string, b string")
    assert C.distinct_records(df).count() == 2


def test_prepare_flights_label(spark):
    rows = [("1.0", "B"), ("0.0", None), (None, None), ("abc", None)]
    base = {c: "x" for c in K.MODEL_COLUMNS}
    data = [tuple({**base, "cancelled": c, "cancellation_code": code}[k] for k in K.MODEL_COLUMNS) + (None,)
            for c, code in rows]
    schema = ", ".join(f"{c} string" for c in K.MODEL_COLUMNS) + ", `Unnamed: 27` string"
    got = [(r["cancelled"], r["cancellation_code"]) for r in K.prepare_flights(spark.createDataFrame(data, schema)).collect()]
    assert got == [(1, "B"), (0, "0"), (0, "0")]


def test_class_fractions():
    assert K.class_fractions({0: 90, 1: 10}) == {0: 50 / 90, 1: 1.0}
    assert K.class_fractions({0: 90, 1: 10}, target="minority") == {0: 10 / 90, 1: 1.0}


def test_indexer_order_and_one_hot_width(spark):
    df = spark.createDataFrame([(v,) for v in "bbaac"], "op_carrier string")
    got = {r["value"]: r["idx"] for r in K.category_indexes(df, ["op_carrier"]).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}
    model = K.feature_pipeline(["op_carrier"]).fit(df)
    vecs = {r["op_carrier"]: r["features"].toArray().tolist() for r in model.transform(df).collect()}
    assert vecs == {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [0.0, 0.0]}


def test_a_final_line_break_is_no_digit(spark):
    df = _col(spark, ["12", "12\n", "\n12", ""])
    assert [r[0] for r in df.select(P.is_numeric_issn("v")).collect()] == [True, False, False, False]
    assert [r[0] for r in df.select(P.citation_count("v")).collect()] == [12, None, None, None]


def test_exports_are_read_by_their_own_headers(spark, scratch_dir):
    for name, text in (("a", "x,y\n1, 2 \n"), ("b", "y,x\n4,3\n"), ("c", "x\n5\n")):
        with open(f"{scratch_dir}/{name}.csv", "w") as out:
            out.write(text)
    got = read_csv(spark, [f"{scratch_dir}/{n}.csv" for n in "abc"])
    assert sorted(map(tuple, got.collect()), key=str) == [("1", " 2 "), ("3", "4"), ("5", None)]


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 1500).alias("v"), (F.col("id") % 2).cast("int").alias("label"))
    draw = lambda df: sorted(map(tuple, K.split_sides(K.stratified_sample(df, {0: 0.5, 1: 0.9}, "label")).collect()))
    once = draw(rows.repartition(3))
    assert once == draw(rows.repartition(11, "v"))
    assert 1300 > sum(r[1] == 0 for r in once) > 700
    assert 0.6 < sum(r[2] == "train" for r in once) / len(once) < 0.8
