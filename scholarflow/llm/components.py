"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scholarflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the two-column table ``links``.

    The component is named by its smallest node. Alternating star steps re-link all neighbors
    of a node to the smallest one, so long chains shrink geometrically; the loop ends when a
    step changes nothing. Links may repeat, run either way or join a node to itself. Nulls are
    ignored.
    """
    a, b = links.toDF("a", "b").columns
    links = links.toDF(a, b)
    now = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    print_of = lambda df: df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    before, after = None, print_of(now)
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(smaller.unionByName(lowest.toDF("a", "b")).distinct(), "links")
        before, after = after, print_of(now)
    return now.toDF("node", "component").unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
