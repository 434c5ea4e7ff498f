"""Compare a Spark result with the same question asked of DuckDB.

Rows are compared as multisets after normalizing values: doubles rounded,
timestamps made naive, nested values turned into plain Python structures.
"""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

from scholarflow.plans import reference_sql

TABLES = (
    "publications", "publication_changes", "dump_records", "flights", "title_catalog",
    "venue_names", "given_names", "lemmas", "search_queries",
)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_duckdb(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same(spark_df, folder: str, name: str, digits: int = 6) -> None:
    con = duckdb_for(folder)
    expected = rows_of_duckdb(con, reference_sql(name), digits)
    got = rows_of_spark(spark_df, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
