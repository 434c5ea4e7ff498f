"""Sampling, splitting and classifiers on prepared flights."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scholarflow.operators import classify as K
from scholarflow.plans import flights as FL


def test_sample_and_split_bounds(spark, sf001):
    prepared = FL.prepared(spark, sf001)
    counts = K.class_counts(prepared)
    fractions = K.class_fractions(counts)
    sampled = K.stratified_sample(prepared, fractions)
    got = K.class_counts(sampled)
    for c, n in counts.items():
        f = fractions[c]
        assert abs(got.get(c, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
        if f == 1.0:
            assert got[c] == n
    sided = K.sampled_split(prepared)
    n = sided.count()
    train = sided.where("side = 'train'").count()
    assert sided.where("side not in ('train', 'test')").count() == 0
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    again = K.sampled_split(prepared)
    assert sorted(map(tuple, sided.collect())) == sorted(map(tuple, again.collect()))


def _planted(spark, rows=4000, seed=7):
    # Made-up flights: carrier 'BAD' cancels most of the time, others rarely.
    rnd = random.Random(seed)
    data = []
    for i in range(rows):
        carrier = rnd.choice(["AA", "BB", "CC", "BAD"])
        p = 0.85 if carrier == "BAD" else 0.03
        cancelled = "1.0" if rnd.random() < p else "0.0"
        data.append(("2010-01-01", carrier, rnd.choice(["X", "Y", "Z"]), rnd.choice(["P", "Q"]), "100", "200",
                      "60.0", "300.0", cancelled, "B" if cancelled == "1.0" else None))
    schema = ", ".join(f"{c} string" for c in K.MODEL_COLUMNS)
    return K.prepare_flights(spark.createDataFrame(data, schema))


@pytest.mark.parametrize("kind", K.MODEL_KINDS)
def test_models_beat_baseline_and_reload(spark, kind, scratch_dir):
    sided = K.sampled_split(_planted(spark))
    comp = K.fit_models(sided, [kind])
    test = sided.where("side = 'test'")
    model = comp.models[kind]
    scored = model.transform(test)
    acc = scored.agg(K.accuracy_expr()).first()[0]
    base = test.agg(F.avg((F.col("cancelled") == comp.majority).cast("double"))).first()[0]
    assert acc >= base + 0.05
    path = f"{scratch_dir}/{kind}"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(test).select("prediction").collect()
    assert [r[0] for r in again] == [r[0] for r in scored.select("prediction").collect()]


def test_training_rows_are_different_flights_with_their_numbers(spark):
    sided = K.sampled_split(_planted(spark))
    comp = K.fit_models(sided, ["tree"])
    train = sided.where("side = 'train'")
    assert comp.train.count() == train.select(*K.CATEGORICAL, K.LABEL).distinct().count() <= 48
    assert comp.train.agg(F.sum("flights")).first()[0] == train.count()
    cancelled = comp.train.where("cancelled = 1").agg(F.sum("flights")).first()[0]
    assert cancelled == train.where("cancelled = 1").count()


def test_feature_vectors_match_indexes(spark, odd):
    idx = {(r["column"], r["value"]): r["idx"] for r in FL.flight_category_indexes(spark, odd).collect()}
    sizes = {c: sum(1 for (col, _) in idx if col == c) for c in K.CATEGORICAL}
    for r in FL.flight_feature_vectors(spark, odd).limit(500).collect():
        want, offset = [], 0
        for c in K.CATEGORICAL:
            i = idx[(c, r[c])]
            if i < sizes[c] - 1:
                want.append(offset + i)
            offset += sizes[c] - 1
        assert r["active"] == want and r["width"] == offset


def test_next_year_risk(spark, sf001, scratch_dir):
    rows = FL.prepared(spark, sf001)
    year = rows.where(F.substring("fl_date", 1, 4) == rows.agg(F.max(F.substring("fl_date", 1, 4))).first()[0])
    total, cancelled = year.agg(F.count("*"), F.sum("cancelled")).first()
    tenths = FL.next_year_cancellation_risk(spark, sf001).orderBy("tenth").collect()
    assert [r.tenth for r in tenths] == list(range(1, 11))
    assert [r.flights for r in tenths] == [total // 10 + (k < total % 10) for k in range(10)]
    assert sum(r.cancelled for r in tenths) == cancelled
    assert [r.mean_risk for r in tenths] == sorted((r.mean_risk for r in tenths), reverse=True)
    assert tenths[0].cancelled / tenths[0].flights >= 1.3 * cancelled / total
    # Seven flights of a new carrier after a single earlier year, and that earlier year alone.
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    old = flights.where("fl_date < '2010'")
    new = old.limit(7).withColumn("op_carrier", F.lit("??")).withColumn("fl_date", F.lit("2011-02-03")).fillna("1.0")
    old.unionByName(new).write.parquet(f"{scratch_dir}/two/flights.parquet")
    old.write.parquet(f"{scratch_dir}/one/flights.parquet")
    assert [r.flights for r in FL.next_year_cancellation_risk(spark, f"{scratch_dir}/two").collect()] == [1] * 7
    assert FL.next_year_cancellation_risk(spark, f"{scratch_dir}/one").collect() == []


def test_baseline_of_an_empty_table(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/flights.parquet").limit(0).write.parquet(f"{scratch_dir}/flights.parquet")
    assert [tuple(r) for r in FL.cancellation_baseline(spark, scratch_dir).collect()] == [(0, 0, 0, None)]
