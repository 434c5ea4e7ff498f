"""Histogram, percentiles and distinct counts against direct computations, and the
file sources and sinks."""

from __future__ import annotations

import glob
from collections import Counter
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarflow.plans import publications as P
from scholarflow.sources import files as IO


def _known(spark, folder):
    return [r["c"] for r in P._known_counts(spark, folder).where("c is not null").collect()]


def _numpy_histogram(values):
    v = np.array(values, dtype=float)
    n, lo, hi = len(v), v.min(), v.max()
    rng = hi - lo
    if rng == 0:
        return [(0, lo, hi, n)]
    q25, q75 = np.percentile(v, [25, 75])
    sturges = rng / (math.log2(n) + 1)
    fd = max(2 * (q75 - q25) / n ** (1 / 3), rng / (2 * math.sqrt(n)))
    bins = math.ceil(rng / min(sturges, fd))
    out = []
    for i in range(bins):
        a, b = lo + i * rng / bins, lo + (i + 1) * rng / bins
        inside = (v >= a) & ((v < b) | ((i == bins - 1) & (v <= b)))
        out.append((i, a, b, int(inside.sum())))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_histogram_equals_numpy(spark, which, request):
    folder = request.getfixturevalue(which)
    got = [(r["bin"], r["lo"], r["hi"], r["count"]) for r in P.citation_histogram(spark, folder).orderBy("bin").collect()]
    want = _numpy_histogram(_known(spark, folder))
    assert [(b, c) for b, _, _, c in got] == [(b, c) for b, _, _, c in want]
    assert [x[1] for x in got] == pytest.approx([x[1] for x in want])


def test_percentiles_within_rank_error(spark, sf001):
    values = np.sort(np.array(_known(spark, sf001)))
    n = len(values)
    for r in P.approx_citation_percentiles(spark, sf001).collect():
        p, v = r["p"], r["value"]
        assert v in values
        assert (values < v).sum() <= (p + 0.01) * n
        assert (values <= v).sum() >= (p - 0.01) * n


def test_approx_author_count(spark, odd):
    exact = spark.read.parquet(f"{odd}/publications.parquet").select(
        F.explode("authors._id").alias("a")).where("a is not null").distinct().count()
    got = P.approx_author_count(spark, odd).first()["authors"]
    assert abs(got - exact) <= 0.03 * exact


def test_file_round_trips(spark, scratch_dir, odd):
    flights = spark.read.parquet(f"{odd}/flights.parquet").limit(1000)
    IO.write_json_chunks(flights, f"{scratch_dir}/json", rows=300)
    files = glob.glob(f"{scratch_dir}/json/*.json")
    assert len(files) >= 4
    back = IO.read_json(spark, f"{scratch_dir}/json", flights.schema)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, flights.collect()))
    IO.export_csv(flights.limit(5), f"{scratch_dir}/csv")
    assert len(glob.glob(f"{scratch_dir}/csv/*.csv")) == 1
    csv = IO.read_csv(spark, glob.glob(f"{scratch_dir}/csv/*.csv"))
    assert csv.count() == 4  # no header was written, so the first row became the header
