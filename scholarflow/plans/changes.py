"""Jobs over the publication change feed: type 2 history of title and citation
count, the current publications, and the author h-index over them.

The streaming jobs read change files (JSON lines) from a folder as they arrive,
with a declared schema and a checkpoint. Each call takes in what is new and merges
it into stored tables, of which it rewrites only the parts that changed; between
calls, and during them, the tables stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarflow.config import new_output_dir, written
from scholarflow.operators import authorship as A
from scholarflow.sources.files import write_table
from scholarflow.sources.schemas import CHANGE_SCHEMA
from scholarflow.sources.tables import load_table
from scholarflow.streaming import changes as CH
from scholarflow.streaming.snapshots import PARTS, SnapshotTable

HISTORY_SCHEMA = (
    T.StructType().add("change_id", "long").add("_id", "string").add("title", "string").add("n_citation", "string")
    .add("valid_from", "timestamp").add("valid_to", "timestamp").add("is_current", "boolean")
)
COUNTS = T.ArrayType(T.StructType().add("c", "long").add("n", "long"))
AUTHOR_SCHEMA = (
    T.StructType().add("author_id", "string").add("papers", "long").add("h_index", "long").add("counts", COUNTS)
)


def publication_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of every paper's title and citation count, written as a table."""
    out = new_output_dir(spark, "publication_history")
    history = CH.scd2_history(load_table(spark, folder, "publication_changes"))
    write_table(history.select(*CH.HISTORY_COLUMNS), out)
    return spark.read.parquet(out)


def in_few_files(log: DataFrame) -> DataFrame:
    """Logged changes stored once more: the log has many small files, and a merge reads them several times."""
    return written(log.hint("rebalance"), "changes")


def history_table(spark: SparkSession, out: str, parts: int = PARTS) -> SnapshotTable:
    """The stored history below ``out``. Rows with ``is_current`` NULL are changes that made no version."""
    return SnapshotTable(spark, f"{out}/history", HISTORY_SCHEMA, F.col("_id"), parts)


def history_from_stream(spark: SparkSession, source_dir: str, out: str | None = None,
                        files_per_batch: int = 32, parts: int = PARTS) -> DataFrame:
    """Merge every new change file in ``source_dir`` into the stored type 2 history and
    return it. Calling it again with the same ``out`` resumes from the checkpoint."""
    out = out or new_output_dir(spark, "publication_history_stream")
    table = history_table(spark, out, parts)
    run = (table.version() or 0) + 1
    log = CH.log_changes(spark, source_dir, f"{out}/log", f"{out}/checkpoint", CHANGE_SCHEMA, run, files_per_batch)

    columns = ["change_id", "_id", "title", "n_citation", "updated_at"]

    def combine(stored: DataFrame, changes: DataFrame) -> DataFrame:
        known = stored.withColumnRenamed("valid_from", "updated_at").select(columns)
        return CH.scd2_history(known.union(changes), keep_unchanged=True)

    table.merge(run, in_few_files(log.where("_id is not null").select(columns)), combine)
    return table.read().where("is_current is not null")


def update_publications(spark: SparkSession, records: DataFrame, source_dir: str, out: str,
                        files_per_batch: int = 32, parts: int = PARTS) -> SnapshotTable:
    """Merge every new change file in ``source_dir`` into the stored publications below
    ``out``, which start as ``records``."""
    start = CH.with_applied(records)
    # Rows without an id are kept apart by title, so that equal ones share a part.
    table = SnapshotTable(spark, f"{out}/publications", start.schema, F.coalesce("_id", "title"), parts)
    if table.version() is None:
        table.merge(0, start, lambda _, loaded: loaded)
    run = (table.version() or 0) + 1
    log = CH.log_changes(spark, source_dir, f"{out}/log", f"{out}/checkpoint", CHANGE_SCHEMA, run, files_per_batch)
    table.merge(run, in_few_files(log), CH.upsert)
    return table


def upserted_from_stream(spark: SparkSession, records: DataFrame, source_dir: str, out: str | None = None,
                         files_per_batch: int = 32, parts: int = PARTS) -> DataFrame:
    """The publications kept current from the change files in ``source_dir`` (record
    columns only). ``records`` is their first state; the same ``out`` resumes from the checkpoint."""
    out = out or new_output_dir(spark, "publications_current")
    return CH.record_columns(update_publications(spark, records, source_dir, out, files_per_batch, parts).read())


def update_author_metrics(publications: SnapshotTable, out: str, parts: int = PARTS) -> SnapshotTable:
    """Bring the stored author metrics below ``out`` up to the latest version of ``publications``.

    The table holds, per author, how many papers have each citation count. The parts of
    the publications that changed are counted before and after; only authors for whom
    the difference is not zero get new counts and a new h-index.
    """
    spark = publications.spark
    table = SnapshotTable(spark, f"{out}/authors", AUTHOR_SCHEMA, F.col("author_id"), parts)
    since, until = table.version(), publications.version()
    if until is None or since == until:
        return table
    changed = publications.changed_parts(since, until)
    sides = [(until, 1)] if since is None else [(until, 1), (since, -1)]
    difference = None
    for version, sign in sides:
        papers = CH.record_columns(publications.read(version, changed))
        side = A.paper_authorships(papers).select("author_id", "c", F.lit(sign).cast("long").alias("n"))
        difference = side if difference is None else difference.union(side)
    difference = difference.groupBy("author_id", "c").agg(F.sum("n").alias("n")).where("n != 0")

    def combine(stored: DataFrame, difference: DataFrame) -> DataFrame:
        authors = difference.select("author_id").distinct()
        known = stored.join(authors, "author_id", "left_semi").select("author_id", F.inline("counts"))
        counts = known.union(difference).groupBy("author_id", "c").agg(F.sum("n").alias("n")).where("n != 0")
        lists = counts.groupBy("author_id").agg(F.collect_list(F.struct("c", "n")).alias("counts"))
        renewed = lists.join(A.h_index_of_counts(counts), "author_id", "left")
        return stored.join(authors, "author_id", "left_anti").unionByName(renewed)

    table.merge(until, written(difference, "author-count-changes"), combine)
    return table


def h_index_from_stream(spark: SparkSession, records: DataFrame, source_dir: str, out: str | None = None,
                        files_per_batch: int = 32, parts: int = PARTS) -> DataFrame:
    """The author h-index kept current from the change files in ``source_dir``, as in
    ``upserted_from_stream``. Authors without a known citation count give no row."""
    out = out or new_output_dir(spark, "author_metrics_current")
    publications = update_publications(spark, records, source_dir, out, files_per_batch, parts)
    metrics = update_author_metrics(publications, out, parts).read()
    return metrics.where("h_index is not null").select("author_id", "papers", "h_index")


def h_index_of(records: DataFrame) -> DataFrame:
    """Author h-index over a publication table."""
    return A.h_index(A.paper_authorships(records, "author_id"), "author_id")
