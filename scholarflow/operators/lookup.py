"""Joins against lookup tables supplied by the caller (venue search hits, name
labels, lemmas).

A lookup table is embedded in the plan only after its row count has been checked
against ``MAX_LOOKUP_ROWS``: as a broadcast join side, or as broadcast Arrow columns
in which the elements of array columns are looked up a batch at a time. Above the
bound the same result comes from shuffle joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from scholarflow.config import MAX_LOOKUP_ROWS


def is_small(table: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> bool:
    """True when the table has at most ``limit`` rows (counted, not estimated)."""
    return table.limit(limit + 1).count() <= limit


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Equi-join to a lookup table, broadcasting it when its size is proven small."""
    side = F.broadcast(lookup) if is_small(lookup) else lookup
    return df.join(side, on, how)


def first_hits(hits: DataFrame, key: Column, rank: str, value: str, out: str) -> DataFrame:
    """One row per normalized key: the ``value`` of the lowest ``rank``, ties to the
    smallest non-NULL value (NULL last). Columns ``_key`` and ``out``."""
    best = F.min(F.struct(F.col(rank).alias("r"), F.col(value).isNull().alias("n"), F.col(value).alias("v")))
    return (
        hits.select(key.alias("_key"), rank, value)
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(best.alias("_best"))
        .select("_key", F.col("_best.v").alias(out))
    )


def _element_lookup(table: Broadcast, keep_unmatched: bool):
    @arrow_udf("array<string>")
    def look_up(lists: pa.Array) -> pa.Array:
        keys, values = table.value
        elements = lists.flatten().cast(pa.string())
        found = values.take(pc.index_in(elements, value_set=keys))
        if keep_unmatched:
            found = pc.coalesce(found, elements)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), found, mask=lists.is_null())

    return look_up


def map_array(df: DataFrame, col: str, table: DataFrame, key: str, value: str, out: str,
              keep_unmatched: bool = False) -> DataFrame:
    """Replace every element of array column ``col`` by ``table[key] -> value``.

    Unmatched elements become NULL, or stay as they are with ``keep_unmatched``.
    Order and repeats are kept; a NULL array stays NULL. ``key`` must be unique.
    """
    pairs = table.select(F.col(key).alias("k"), F.col(value).alias("v")).where(F.col("k").isNotNull())
    if is_small(pairs):
        known = pairs.toArrow()
        columns = [known[c].combine_chunks().cast(pa.string()) for c in ("k", "v")]
        bc = df.sparkSession.sparkContext.broadcast(columns)
        return df.withColumn(out, _element_lookup(bc, keep_unmatched)(F.col(col)))
    keyed = df.withColumn("_row", F.monotonically_increasing_id())
    exploded = keyed.select("_row", F.posexplode(col).alias("_pos", "k"))
    matched = exploded.join(pairs, "k", "left")
    mapped = matched.select(
        "_row", F.struct("_pos", (F.coalesce("v", "k") if keep_unmatched else F.col("v")).alias("v")).alias("_e")
    )
    regrouped = mapped.groupBy("_row").agg(F.sort_array(F.collect_list("_e")).alias("_es"))
    empty = F.array().cast("array<string>")
    return (
        keyed.join(regrouped, "_row", "left")
        .withColumn(out, F.when(F.col(col).isNull(), None).otherwise(F.coalesce(F.col("_es.v"), empty)))
        .drop("_row", "_es")
    )
