"""Set operations and ordered limits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(dfs: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Bag union of many tables, by position or by column name."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    return reduce(lambda a, b: a.unionByName(b) if by_name else a.union(b), dfs)


def union_distinct(dfs: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Set union (each distinct row once)."""
    return union_all(dfs, by_name).distinct()


def head(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a total order (sort and limit stay adjacent, so
    Spark plans a top-k rather than a full sort)."""
    return df.orderBy(*order_by).limit(n)
