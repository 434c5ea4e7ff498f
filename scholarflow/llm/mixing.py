"""Mix sources to target weights: how many tokens each source gives, and which documents.

Sources form a tree (domain, language, source by default). A token budget flows down it: each
node splits its share among its children by weight. A child that has too few tokens, repeated
epochs included, gives what it has, and its siblings take the rest by weight; only what a whole
family cannot supply goes back to the parent's siblings. Each leaf then takes whole epochs of
its documents and, from one more epoch in seeded random order, the longest prefix that fits.

A document's tokens are its words (runs of non-blank characters) and one end mark, so null and
empty texts count one. Null names are ordinary tree nodes. Rows with equal id and text are taken
or left together. All steps are DataFrame expressions; per-document rows are summed in slices of
their random order, so no leaf is ever sorted as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scholarflow.llm.storage import stored
from scholarflow.sources.tables import load_table

MAX_EPOCHS = 4
SLICES = 1024
# Share of each top-level domain; every other node weighs the same as its siblings.
DOMAIN_WEIGHTS = {("english",): 0.6, ("multilingual",): 0.4}


def node(levels: Sequence[Column]) -> Column:
    """Name of a tree node: the JSON array of the names from the root down, nulls included."""
    return F.to_json(F.array(*[level.cast("string") for level in levels]))


def weight_of(path: Column, weights: Mapping[tuple, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    pairs = [F.lit(x) for names, w in weights.items() for x in (json.dumps(names, ensure_ascii=False, separators=(",", ":")), float(w))]
    return F.coalesce(F.create_map(*pairs)[path], F.lit(1.0))


def leaf_budgets(leaves: DataFrame, depth: int, budget: Column, weights: Mapping[tuple, float], epochs: int) -> DataFrame:
    """Split ``budget`` over a table of leaves (columns ``node_1`` to ``node_<depth>``, ``tokens``).

    Among siblings the common level is the highest of (budget left) / (weight left) when they
    are taken in order of supply per weight; each gets its weight times that level, at most its
    supply.
    """
    shares = leaves.withColumn("share", budget)
    for level in range(1, depth + 1):
        parent = [f"node_{k}" for k in range(1, level)]
        family = shares.groupBy(*parent, f"node_{level}").agg(
            F.sum("tokens").alias("supply"), F.first("share").alias("given")
        ).withColumns({"supply": F.col("supply") * epochs, "weight": weight_of(F.col(f"node_{level}"), weights)})
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        order = siblings.orderBy(F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")).otherwise(F.lit(float("inf"))), f"node_{level}")
        before = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        family = (
            family.withColumn("level", F.when(left > 0, (F.col("given") - before) / left))
            .withColumn("level", F.coalesce(F.max("level").over(siblings), F.lit(0.0)))
            .select(*parent, f"node_{level}", F.least("supply", F.col("weight") * F.col("level")).alias("share"))
        )
        shares = shares.drop("share").join(family, [*parent, f"node_{level}"])
    return shares


def mixed_sources(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float] | None = None,
    keep: float = 1.0, epochs: int = MAX_EPOCHS, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``docs`` mixed to ``weights``: each row once per epoch that takes it, with column ``epoch``.

    ``levels`` names the tree from the top; ``weights`` maps paths of names to the weight among
    siblings (1 where absent). The budget is ``keep`` times all tokens of ``docs``.
    """
    columns = [c for c in docs.columns if c != "epoch"]
    paths = {f"node_{k}": node(list(levels.values())[:k]) for k in range(1, len(levels) + 1)}
    leaf = f"node_{len(levels)}"
    key = F.xxhash64(F.col(doc_id), F.col(text))
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)) + 1
    sizes = stored(docs.select(*[c.alias(n) for n, c in paths.items()], key.alias("key"), tokens.cast("long").alias("tokens")), "tokens")

    leaves = sizes.groupBy(*paths).agg(F.sum("tokens").alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    plan = stored(
        leaf_budgets(leaves, len(levels), F.lit(float(total * keep)), weights or {}, epochs)
        .withColumn("whole", F.least(F.lit(epochs), F.floor(F.col("share") / F.col("tokens") + 1e-9)).cast("int"))
        .select(leaf, "whole", (F.col("share") - F.col("whole") * F.col("tokens")).alias("rest")),
        "budgets",
    )
    order = lambda whole, k: F.xxhash64(F.lit(seed), whole, k)
    part = lambda place: F.pmod(place, F.lit(SLICES))

    # The random order is by slice, then by hash. Whole slices are summed first; only the slice in
    # which a leaf's budget ends is ordered by document.
    ranked = sizes.join(plan, leaf).select(leaf, "rest", "tokens", order("whole", "key").alias("order")).withColumn("slice", part("order"))
    slices = ranked.groupBy(leaf, "slice").agg(F.sum("tokens").alias("size"), F.first("rest").alias("rest"))
    upto = F.sum("size").over(Window.partitionBy(leaf).orderBy("slice"))
    ends = slices.withColumn("upto", upto).where("upto > rest").groupBy(leaf).agg(F.min(F.struct("slice", (F.col("rest") - F.col("upto") + F.col("size")).alias("room"))).alias("end")).select(leaf, "end.*")
    ends = stored(ends, "slices")
    last = ranked.join(ends, [leaf, "slice"]).withColumn("upto", F.sum("tokens").over(Window.partitionBy(leaf).orderBy("order")))
    cuts = last.where("upto <= room").groupBy(leaf).agg(F.max("order").alias("cut"))
    plan = stored(plan.join(ends.select(leaf, "slice"), leaf, "left").join(cuts, leaf, "left").toDF("_leaf", "_whole", "_rest", "_last", "_cut"), "cuts")

    picked = docs.select(*columns, paths[leaf].alias("_leaf"), key.alias("_key")).join(plan, "_leaf").withColumn("_order", order("_whole", "_key"))
    place, last = part("_order"), F.col("_last")
    fits = last.isNull() | (place < last) | ((place == last) & (F.col("_order") <= F.col("_cut")))
    times = F.col("_whole") + F.when(F.coalesce(fits, F.lit(False)) & (F.col("_whole") < epochs), 1).otherwise(0)
    return picked.select(*columns, F.explode(F.when(times > 0, F.sequence(F.lit(1), times))).alias("epoch"))


def language_tree() -> dict[str, Column]:
    """Levels of the document table: English or not, language, source."""
    return {
        "domain": F.when(F.col("lang") == "en", "english").otherwise("multilingual"),
        "language": F.col("lang"),
        "source": F.col("source"),
    }


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that fill the language and source tree's token budgets, by epoch."""
    docs = load_table(spark, folder, "documents")
    return mixed_sources(docs, language_tree(), DOMAIN_WEIGHTS)
