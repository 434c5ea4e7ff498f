"""Streams over change files: several batches, a restart from the checkpoint and
replays give the same tables as the batch computation."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from scholarflow.plans.changes import (
    h_index_from_stream,
    h_index_of,
    history_from_stream,
    history_table,
    update_publications,
    upserted_from_stream,
)
from scholarflow.streaming import changes as CH
from scholarflow.streaming.changes import TIMESTAMP_FORMAT
from tests.oracle import rows_of_spark


def _write_days(changes, folder, days):
    part = changes.where(F.date_format("arrived_at", "yyyy-MM") .isin(days))
    (part.withColumn("arrival_day", F.date_format("arrived_at", "yyyy-MM-dd"))
        .write.mode("append").partitionBy("arrival_day").option("timestampFormat", TIMESTAMP_FORMAT).json(folder))


def test_history_stream_restart_equals_batch(spark, sf001, scratch_dir):
    changes = spark.read.parquet(f"{sf001}/publication_changes.parquet")
    src, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "history")
    _write_days(changes, src, ["2023-01", "2023-02", "2023-03"])
    first = history_from_stream(spark, src, out, files_per_batch=8)
    partial = rows_of_spark(first)
    _write_days(changes, src, ["2023-04", "2023-05", "2023-06", "2023-07"])
    history_from_stream(spark, src, out, files_per_batch=8)
    again = history_from_stream(spark, src, out, files_per_batch=8)
    want = rows_of_spark(CH.scd2_history(changes).select(*CH.HISTORY_COLUMNS))
    assert rows_of_spark(again) == want
    assert partial != want


def test_upsert_stream_restart_equals_batch(spark, sf001, scratch_dir):
    changes = spark.read.parquet(f"{sf001}/publication_changes.parquet")
    pubs = spark.read.parquet(f"{sf001}/publications.parquet")
    src, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "current")
    _write_days(changes, src, ["2023-05", "2023-06", "2023-07"])
    upserted_from_stream(spark, pubs, src, out, files_per_batch=16)
    _write_days(changes, src, ["2023-01", "2023-02", "2023-03", "2023-04"])
    current = upserted_from_stream(spark, pubs, src, out, files_per_batch=16)
    want = CH.record_columns(CH.upsert(pubs, changes))
    assert rows_of_spark(current) == rows_of_spark(want.select(*current.columns))
    assert rows_of_spark(h_index_of(current)) == rows_of_spark(h_index_of(want))


def test_author_metrics_equal_a_recount_after_every_run(spark, sf001, scratch_dir):
    changes = spark.read.parquet(f"{sf001}/publication_changes.parquet")
    pubs = spark.read.parquet(f"{sf001}/publications.parquet")
    src, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "metrics")
    seen = []
    for months in (["2023-03", "2023-06"], ["2023-01", "2023-02"], ["2023-04", "2023-05", "2023-07"]):
        _write_days(changes, src, months)
        seen += months
        if "2023-01" in months:
            # A run that ended before the authors were counted.
            update_publications(spark, pubs, src, out)
        got = h_index_from_stream(spark, pubs, src, out)
        arrived = changes.where(F.date_format("arrived_at", "yyyy-MM").isin(seen))
        assert rows_of_spark(got) == rows_of_spark(h_index_of(CH.record_columns(CH.upsert(pubs, arrived))))


def test_a_run_rewrites_only_the_parts_it_touches(spark, sf001, scratch_dir):
    changes = spark.read.parquet(f"{sf001}/publication_changes.parquet").where("_id is not null")
    src, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "history")
    changes.write.option("timestampFormat", TIMESTAMP_FORMAT).json(f"{src}/all")
    before = rows_of_spark(history_from_stream(spark, src, out, parts=5))
    table = history_table(spark, out)
    assert table.parts == 5 and table.version() == 1
    # One change once more, and a newer one of the same paper.
    one = changes.orderBy("change_id").limit(1)
    newer = one.withColumns({"change_id": F.lit(10**12), "title": F.lit("a new title"), "updated_at": F.lit("2030-01-01").cast("timestamp")})
    one.union(newer).write.option("timestampFormat", TIMESTAMP_FORMAT).json(f"{src}/more")
    after = history_from_stream(spark, src, out)
    assert rows_of_spark(after) == rows_of_spark(CH.scd2_history(changes.union(newer)).select(*CH.HISTORY_COLUMNS))
    assert table.version() == 2 and len(table.changed_parts(1, 2)) == 1
    assert rows_of_spark(table.read(version=1).where("is_current is not null")) == before
    history_from_stream(spark, src, out)
    assert table.version() == 2


def test_streams_without_rows(spark, sf001, scratch_dir):
    pubs = spark.read.parquet(f"{sf001}/publications.parquet").limit(0)
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    for run in ("first", "second"):
        assert history_from_stream(spark, src, f"{scratch_dir}/history").isEmpty(), run
        assert h_index_from_stream(spark, pubs, src, f"{scratch_dir}/metrics").isEmpty(), run


def test_history_keeps_every_version_of_a_hot_paper(spark):
    """320,000 changes, most of one paper, against a plain window per paper."""
    n = 320_000
    paper = F.when(F.col("id") % 5 > 0, F.lit("hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 3000).cast("string")))
    changes = spark.range(n, numPartitions=16).select(
        F.col("id").alias("change_id"), paper.alias("_id"),
        F.timestamp_seconds(F.lit(1_600_000_000) + F.pmod(F.xxhash64("id"), F.lit(9_000_000))).alias("updated_at"),
        F.pmod(F.xxhash64("id"), F.lit(7)).cast("string").alias("title"),
    )
    order = Window.partitionBy("_id").orderBy("updated_at", "change_id")
    kept = changes.where("title is not null").withColumn("before", F.lag("title").over(order)).where("before is null or before != title")
    want = kept.select("change_id", "_id", F.lead("updated_at").over(order).alias("valid_to"))
    got = CH.scd2_history(changes, tracked=("title",)).select("change_id", "_id", "valid_to")
    assert want.count() == got.count() > 200_000
    assert want.exceptAll(got).isEmpty()
