"""Near-duplicate vectors by cosine, found block by block.

Vectors are scaled to length 1 and rotated, so that differences spread evenly over the
coordinates, and then split into blocks of few dimensions. If two vectors are within the squared
distance that the cosine allows, they are within a proportional part of it in at least one block.
So each block is range-joined by itself: its first coordinates are cut into cells of twice the
radius, and a vector also visits the lower neighboring cells within its reach. Every pair that
meets in a cell is checked with the full vectors in double precision.

A pair counts only in the first block in which it is close, so no list of pairs is ever
made: each cell returns link counts and one link per vector to its local group. Large cells are
split into chunks that are compared two by two. Equal vectors are joined to one class first.

Vectors that are null, zero, or hold a null or non-finite number link with nothing, and so do
those whose label is null. All other vectors must have the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from scholarflow.llm.components import connected_components
from scholarflow.llm.storage import stored
from scholarflow.sources.tables import load_table

MIN_COSINE = 0.98
BLOCK_DIMS = 4
CELL_DIMS = 2
CHUNK = 2000
SEED = 11


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after a random sign change and a Hadamard rotation (length padded to 2^k).

    Only element-wise sums are used, so a vector gives the same numbers in every batch.
    """
    width = 1 << max(2, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    for turn in range(2):
        x *= np.random.default_rng(SEED + turn).choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
            half *= 2
        x /= math.sqrt(width)
    return x


def unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column as rows of length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def budget(min_cosine: float, width: int) -> float:
    """Squared distance that one block may take, with room for rounding."""
    return (2 - 2 * min_cosine) * BLOCK_DIMS / width * (1 + 1e-9) + 1e-12


def cells_of(vectors: pa.Array, min_cosine: float) -> pa.Array:
    """For each vector, the (block, cell, home) places where it must be compared."""
    if not len(vectors):
        return pa.array([], CELLS)
    x = rotated(unit(vectors))
    reach = math.sqrt(budget(min_cosine, x.shape[1]))
    x = x.reshape(len(x), -1, BLOCK_DIMS)[:, :, :CELL_DIMS]
    home = np.floor(x / (2 * reach)).astype(np.int64)
    low = np.floor((x - reach) / (2 * reach)).astype(np.int64)
    high = np.floor((x + reach) / (2 * reach)).astype(np.int64)
    places = []
    for h, a, b in zip(home.tolist(), low.tolist(), high.tolist(), strict=True):
        row = []
        for block, ((h0, h1), (a0, a1), (b0, b1)) in enumerate(zip(h, a, b, strict=True)):
            for c0 in range(a0, b0 + 1):
                for c1 in range(a1, b1 + 1):
                    if (c0, c1) <= (h0, h1):
                        row.append((block, c0 * 100_003 + c1, (c0, c1) == (h0, h1)))
        places.append(row)
    return pa.array(places, CELLS)


CELLS = pa.list_(pa.struct([("block", pa.int32()), ("cell", pa.int64()), ("home", pa.bool_())]))
FOUND = "node string, links bigint, friend string"


def compare(group: pa.Table, min_cosine: float) -> pa.Table:
    """Link counts and local groups of the vectors that meet in one cell.

    Pairs need at least one vector at home here, and, in a pair of chunks, one from each.
    """
    x = unit(group["vec"])
    turned = rotated(x)
    block, first, second = (group[c][0].as_py() for c in ("block", "first", "second"))
    limit = budget(min_cosine, turned.shape[1])
    home, chunk = group["home"].to_numpy(), group["chunk"].to_numpy()
    copies = group["copies"].to_numpy()
    links = np.zeros(len(x), np.int64)
    left, right = [], []
    for start in range(0, len(x), 256):
        rows = np.arange(start, min(start + 256, len(x)))
        i, j = np.nonzero(x[rows] @ x[start:].T >= min_cosine - 1e-9)
        i, j = i + start, j + start
        keep = (i < j) & (home[i] | home[j])
        if first != second:
            keep &= chunk[i] != chunk[j]
        i, j = i[keep], j[keep]
        for part in range(0, len(i), 20_000):
            a, b = i[part : part + 20_000], j[part : part + 20_000]
            near = ((turned[a] - turned[b]) ** 2).reshape(len(a), -1, BLOCK_DIMS).sum(axis=2) <= limit
            counts = (near.argmax(axis=1) == block) & near[:, block]
            counts &= (x[a] * x[b]).sum(axis=1) >= min_cosine
            left.append(a[counts])
            right.append(b[counts])
    a, b = (np.concatenate(side or [np.zeros(0, np.int64)]) for side in (left, right))
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    label, before = np.arange(len(x)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
    linked = np.flatnonzero(links)
    return pa.table({
        "node": group["node"].take(linked).cast(pa.string()),
        "links": links[linked],
        "friend": group["node"].take(label[linked]).cast(pa.string()),
    })


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows of the same label with a cosine of at least ``min_cosine``;
    ``component_id`` is the smallest id reachable over such links, the row's own included.
    Rows that share an id are compared like any others.
    """
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.when(F.col(label).isNotNull() & sound, F.md5(F.to_json(F.struct(F.col(label).alias("l"), F.col(vector).alias("v"))))).alias("node"),
        F.col(label).alias("label"), F.col(vector).alias("vec"),
    )
    classes = stored(
        rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.min(F.struct("label", "vec")).alias("m"))
        .select("node", "copies", "first_id", "m.*"),
        "vectors",
    )
    places = arrow_udf("array<struct<block:int,cell:bigint,home:boolean>>")(lambda v: cells_of(v, min_cosine))
    placed = classes.select("node", "copies", "vec", "label", F.explode(places("vec")).alias("p")).select("node", "copies", "vec", "label", "p.*")
    cell = ["label", "block", "cell"]
    large = stored(placed.groupBy(*cell).count().where(F.col("count") > CHUNK).withColumn("chunks", F.ceil(F.col("count") / CHUNK)).drop("count"), "cells")
    chunks = F.coalesce("chunks", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), (chunks - 1).cast("int")))
    units = (
        placed.join(large, cell, "left").withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int")).withColumn("other", other)
        .withColumn("first", F.least("chunk", "other")).withColumn("second", F.greatest("chunk", "other"))
    )
    found = stored(units.groupBy(*cell, "first", "second").applyInArrow(lambda table: compare(table, min_cosine), FOUND), "links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "friend"))
    named = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    resolved = named.join(names, "component").join(counts, "node", "left").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "node").join(resolved, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return near_duplicate_vectors(load_table(spark, folder, "embeddings"))
