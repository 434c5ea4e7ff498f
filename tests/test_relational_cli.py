"""Set operations, ordered head, graph triplets and the command line."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from scholarflow import cli
from scholarflow.operators import relational as R


def test_unions_and_head(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([("y", 2), ("z", 3)], "v string, k int")
    assert R.union_all([a, b], by_name=True).count() == 4
    assert sorted(r["k"] for r in R.union_distinct([a, b], by_name=True).collect()) == [1, 2, 3]
    assert [r["k"] for r in R.head(R.union_all([a, b], by_name=True), 2, [F.col("k").desc(), "v"]).collect()] == [3, 2]


def test_cli_search_writes_one_csv(spark, sf001, scratch_dir):
    cli.main(["search", "--tables", sf001, "--query", "Suced jouing trubapyched", "-n", "3", "--out", f"{scratch_dir}/q"])
    files = glob.glob(f"{scratch_dir}/q/*.csv")
    assert len(files) == 1
    with open(files[0]) as f:
        assert len([line for line in f if line.strip()]) >= 3
