"""Keyed tables kept in versions, where a new version rewrites only the parts it touches.

Rows are dealt to a fixed number of parts by a hash of their key. A merge reads the parts that
hold changed keys, writes them anew as Parquet and then adds one file to the list of versions,
which names the folder of each rewritten part. Readers follow that list, so they see whole
versions only, and earlier versions stay readable. A merge that failed halfway left no trace in
the list and can be repeated; a version that is in the list is never applied again.

Each table has one writer at a time. Folders of earlier versions are kept; give them a retention
rule that spares every folder still in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Choose it so that a part holds a few GB: what a batch rewrites is whole parts.
PARTS = 16

VERSIONS = "version int, part int, parts int, folder string"


class SnapshotTable:
    """A table below ``path``; ``parts`` counts only when the table is new."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Column, parts: int = PARTS):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(f"{path}/versions")
        self.parts = self._versions().agg(F.max("parts")).first()[0] or parts

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")

    def version(self) -> int | None:
        """The latest version, or None for a table without any."""
        return self._versions().agg(F.max("version")).first()[0]

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each part that has rows, in the latest or an earlier version."""
        listed = self._versions() if version is None else self._versions().where(F.col("version") <= version)
        latest = listed.groupBy("part").agg(F.max(F.struct("version", "folder"))["folder"].alias("folder"))
        return {part: folder for part, folder in latest.collect() if folder}

    def read(self, version: int | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """The latest or an earlier version, whole or only some of its parts."""
        folders = self.folders(version)
        paths = [folders[p] for p in sorted(folders if parts is None else folders.keys() & set(parts))]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def changed_parts(self, since: int | None, until: int) -> list[int]:
        """Parts that differ between two versions (``since`` None: all parts with rows)."""
        before = {} if since is None else self.folders(since)
        after = self.folders(until)
        return [p for p in before.keys() | after.keys() if before.get(p) != after.get(p)]

    def merge(self, version: int, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Make ``version`` of the parts that hold keys of ``changes``: ``combine(their rows, changes)``.

        Nothing happens if the table has that version already, or if there are no changes.
        """
        latest = self.version()
        if latest is not None and latest >= version:
            return
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        touched = [p for p, in changes.select(part).distinct().collect()]
        if not touched:
            return
        folder = f"{self.path}/data/{version}-{uuid.uuid4().hex}"
        rows = combine(self.read(parts=touched), changes).select(*self.schema.names, part.alias("_part"))
        # Rebalancing gives a small part one file and splits a large one over several tasks.
        rows.hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        filled = {p for p, in self.spark.read.schema("_part int").parquet(folder).distinct().collect()}
        entries = [(version, p, self.parts, f"{folder}/_part={p}" if p in filled else None) for p in touched]
        self.spark.createDataFrame(entries, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
