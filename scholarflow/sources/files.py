"""File sources and sinks.

All readers are lazy scans; all writers are distributed (one file per task), except
``export_csv`` which is meant for small, already-limited results.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON string literal (escapes included, matched possessively) or a
# ``NumberInt(n)`` wrapper. Replacing every match with "$1$2" keeps strings as
# they are and unwraps the number outside strings (JSON numbers have no plus sign).
_NUMBER_INT = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|NumberInt\(\+?(-?[0-9]+)\)'

CORRUPT_COLUMN = "_corrupt_record"


def read_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """JSON lines from a file, folder or glob; the schema is inferred unless declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV exports as one table; every column a string unless a schema is given.

    Each path is read by its own header, so exports may order or lack columns differently;
    the files of one folder share a header.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    exports = [reader.csv(path) for path in ([paths] if isinstance(paths, str) else paths)]
    table = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)
    if schema is None:
        return table
    return table.select(*[
        (F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema
    ])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan (vector columns included)."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Parquet sink."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_chunks(df: DataFrame, path: str, rows: int = 250_000, mode: str = "overwrite") -> None:
    """JSON-lines files holding at most ``rows`` records each, written in parallel."""
    df.write.mode(mode).option("maxRecordsPerFile", rows).json(path)


def export_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """A small result as one CSV file (no header by default).

    Coalescing to one task is only sound for results that are already bounded,
    such as a top-n list.
    """
    df.coalesce(1).write.mode(mode).option("header", header).csv(path)


def unwrap_number_int(text: Column) -> Column:
    """Replace ``NumberInt(n)`` by ``n`` outside JSON strings; strings stay untouched."""
    return F.regexp_replace(text, _NUMBER_INT, "$1$2")


def ingest_dump(records: DataFrame, schema: T.StructType, body: str = "body") -> DataFrame:
    """Parse raw dump records (one JSON object per row) into typed rows.

    ``NumberInt(n)`` wrappers are unwrapped outside strings first. Records that do
    not parse keep their text in ``_corrupt_record`` and NULL in every field, so
    callers can count or route them instead of losing them silently.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    parsed = F.from_json(
        unwrap_number_int(F.col(body)),
        with_corrupt,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )
    others = [c for c in records.columns if c != body]
    return records.select(*others, parsed.alias("_r")).select(*others, "_r.*")
