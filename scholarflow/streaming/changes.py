"""Change records read from a stream, and what they make of a keyed table.

A stream adds every new change file to a **change log**: a Parquet table written by
Structured Streaming's file sink, which records each finished micro-batch. A restart
or replay therefore adds nothing twice. The log is split by run, so each run's changes
can be merged into stored tables (``streaming.snapshots``) without reading earlier ones.

Two kinds of table follow from changes:

- a **type 2 history** of chosen columns (one validity interval per version), and
- a **type 1 upsert** of whole records (the last change per key replaces every row
  of that key; nothing is deleted).

Results do not depend on arrival order: late changes are placed by their own
timestamps, and changes that a table already holds have no effect when merged again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarflow.config import written

HISTORY_COLUMNS = ("change_id", "_id", "title", "n_citation", "valid_from", "valid_to", "is_current")
APPLIED = ("_applied_arrived", "_applied_updated", "_applied_change")

# Change files carry timestamps with microseconds (ISO 8601 with offset).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_change_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                       files_per_batch: int = 32) -> DataFrame:
    """JSON-lines change files in ``source_dir`` (any depth) as a stream with a
    declared schema, at most ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(source_dir)
    )


def log_changes(spark: SparkSession, source_dir: str, log_dir: str, checkpoint: str,
                schema: T.StructType, run: int, files_per_batch: int = 32) -> DataFrame:
    """Add every new change file in ``source_dir`` to the change log as part of ``run``,
    stop, and return the changes of that run.

    A run that was cut off is resumed by calling it again with the same number.
    """
    query = (
        read_change_stream(spark, source_dir, schema, files_per_batch)
        .withColumn("_run", F.lit(run))
        .writeStream.format("parquet")
        .partitionBy("_run")
        .option("path", log_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    logged = T.StructType([*schema.fields, T.StructField("_run", T.IntegerType())])
    return spark.read.schema(logged).parquet(log_dir).where(F.col("_run") == run).drop("_run")


def distinct_changes(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """Exact replays removed (rows with the same change id are copies)."""
    return changes.dropDuplicates([change_id])


def with_neighbors(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``_prev_<c>`` and ``_next_<c>`` for each column in ``cols``: the values of
    the row before and after it among the rows of the same ``key`` in ``order``.

    The first column of ``order`` is a timestamp. Its day splits the rows of a key into
    ordered segments, so a key with very many rows is no single window partition.
    Neighbors are taken inside each segment; the first and last row of a segment get
    theirs from a per-(key, day) summary.
    """
    day = F.coalesce(F.to_date(order[0]), F.lit("0001-01-01").cast("date"))
    ranged = df.withColumn("_seg", day)
    inside = Window.partitionBy(key, "_seg").orderBy(*order)
    whole = Window.partitionBy(key, "_seg")
    local = ranged.select(
        "*",
        *[F.lag(c).over(inside).alias(f"_lp_{c}") for c in cols],
        *[F.lead(c).over(inside).alias(f"_ln_{c}") for c in cols],
        F.row_number().over(inside).alias("_i"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    edge = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])
    segments = ranged.groupBy(key, "_seg").agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    by_seg = Window.partitionBy(key).orderBy("_seg")
    bounds = segments.select(
        key, "_seg", F.lag("_last").over(by_seg).alias("_before"), F.lead("_first").over(by_seg).alias("_after")
    )
    joined = local.join(bounds, [key, "_seg"])
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_i") == 1, F.col("_before")[f"_v_{c}"]).otherwise(F.col(f"_lp_{c}")).alias(f"_prev_{c}")
          for c in cols],
        *[F.when(F.col("_i") == F.col("_n"), F.col("_after")[f"_v_{c}"]).otherwise(F.col(f"_ln_{c}")).alias(f"_next_{c}")
          for c in cols],
        (F.col("_i") == 1).alias("_seg_first"), F.col("_before").isNull().alias("_no_before"),
    )
    return out.withColumn("_is_first", F.col("_seg_first") & F.col("_no_before")).drop("_seg_first", "_no_before")


def scd2_history(changes: DataFrame, key: str = "_id", ts: str = "updated_at", tiebreak: str = "change_id",
                 tracked: Sequence[str] = ("title", "n_citation"), keep_unchanged: bool = False) -> DataFrame:
    """Type 2 history: per key, changes ordered by (``ts``, ``tiebreak``); a change
    equal in every tracked column (NULL equal to NULL) to the one before it is
    dropped; each remaining change is valid from its ``ts`` until the next version's.

    ``keep_unchanged`` returns the dropped changes as well, with ``is_current`` NULL. A
    stored history needs them: a late change may come between two equal ones.
    """
    rows = distinct_changes(changes.where(F.col(key).isNotNull()), tiebreak).select(tiebreak, key, ts, *tracked)
    marked = with_neighbors(rows, key, (ts, tiebreak), tracked)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    if keep_unchanged:
        marked = written(marked, "marked-changes")
    is_version = F.col("_is_first") | ~same
    versions = marked.where(is_version).select(tiebreak, key, ts, *tracked)
    closed = with_neighbors(versions, key, (ts, tiebreak), (ts,))
    history = closed.select(
        tiebreak, key, *tracked, F.col(ts).alias("valid_from"), F.col(f"_next_{ts}").alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())
    if not keep_unchanged:
        return history
    return history.union(marked.where(~is_version).select(
        tiebreak, key, *tracked, F.col(ts), F.lit(None).cast("timestamp"), F.lit(None).cast("boolean")
    ))


def last_changes(changes: DataFrame, key: str = "_id",
                 order: Sequence[str] = ("arrived_at", "updated_at", "change_id")) -> DataFrame:
    """Per non-NULL key the change that comes last in ``order`` (one row per key)."""
    rows = changes.where(F.col(key).isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in rows.columns]).alias("_row")))
    return rows.groupBy(key).agg(best.alias("_b")).select("_b._row.*")


def with_applied(target: DataFrame) -> DataFrame:
    """The table with the ``_applied_*`` columns, NULL where it has none yet."""
    missing = [c for c in APPLIED if c not in target.columns]
    return target.select("*", *[
        F.lit(None).cast("long" if c == "_applied_change" else "timestamp").alias(c) for c in missing
    ])


def upsert(target: DataFrame, changes: DataFrame, key: str = "_id",
           order: Sequence[str] = ("arrived_at", "updated_at", "change_id")) -> DataFrame:
    """Type 1 upsert of record columns (``target``'s columns).

    The last change per key (by ``order``) replaces every target row of that key, or
    is inserted; a target key that already holds a later change keeps it (stored in
    the ``_applied_*`` columns). Changes with a NULL key are inserted once per change
    id. Nothing is deleted.
    """
    record_cols = [c for c in target.columns if c not in APPLIED]
    tgt = with_applied(target)
    changes = distinct_changes(changes)
    winners = last_changes(changes, key, order).select(
        *record_cols, *[F.col(o).alias(a) for o, a in zip(order, APPLIED)]
    )
    applied_key = F.struct(*[F.col(a) for a in APPLIED])
    applied = tgt.where(F.col(key).isNotNull() & F.col("_applied_change").isNotNull())
    current = applied.groupBy(key).agg(F.max(applied_key).alias("_cur"))
    incoming = winners.join(current, key, "left").where(
        F.col("_cur").isNull() | (applied_key > F.col("_cur"))
    ).drop("_cur")
    kept = tgt.where(F.col(key).isNotNull()).join(incoming.select(key), key, "left_anti")
    unkeyed = tgt.where(F.col(key).isNull())
    new_unkeyed = (
        changes.where(F.col(key).isNull())
        .select(*record_cols, *[F.col(o).alias(a) for o, a in zip(order, APPLIED)])
        .join(unkeyed.select("_applied_change").where(F.col("_applied_change").isNotNull()), "_applied_change", "left_anti")
    )
    return kept.unionByName(unkeyed).unionByName(incoming).unionByName(new_unkeyed)


def record_columns(df: DataFrame) -> DataFrame:
    """The table without the bookkeeping columns of applied changes."""
    return df.drop(*APPLIED)
