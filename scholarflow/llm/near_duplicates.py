"""Near-duplicate documents by MinHash: same five-word shingles in most of both texts.

Each text gets a similarity sketch made by rounds of hashed bin placement: in every round each
shingle drops a value into one random bin, bins keep their smallest value, and rounds go on
until every bin is filled (after as many rounds as bins, the empty ones take the smallest
value of one more round each). Large texts finish in one round. Texts that agree on all bins
of a band are candidates, and a link is confirmed on the complete shingle sets.

Identical shingle sets are collapsed to one class first. In each band's bucket every class is
compared with the bucket's center only; after the links found so far are merged into components,
classes still apart from their center are compared with the rest of their bucket. Either way, two
classes are compared in full only if their sketches agree almost as often as the threshold
demands. Centers are the first classes of a few random orders, shared by all buckets. So a large
group of copies costs a few links per member and is joined by any of several centers, and links
between different groups are found as well.

A text's words are separated by ASCII white space, with A-Z lower-cased. A text with fewer
than five words has its whole word sequence as one shingle. Null and empty texts have none and
link with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from scholarflow.llm.components import connected_components
from scholarflow.llm.storage import having_key, stored
from scholarflow.sources.tables import load_table

SHINGLE_WORDS = 5
# Chance that a pair exactly at the threshold shares no band, and the most bands allowed.
MISS = 1e-6
MAX_BANDS = 48
# Bins of a sketch at least; bands use as many of them as they need.
MIN_BINS = 1024
# Sketches are also compared by one bit of each bin. A pair at the threshold falls below the demanded
# agreement with a chance of about 3 in 100,000 (this many standard deviations).
DEVIATIONS = 4
# Random orders from which buckets take their centers.
CENTER_ORDERS = 4

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = text.encode().lower().split() if text else []
    if len(words) < SHINGLE_WORDS:
        whole = b" ".join(words)
        return np.array([xxhash.xxh3_64_intdigest(whole, seed=1)] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    joined = hashed[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        joined = joined * MIX_1 + hashed[k : k + n]
    return np.unique(mixed(joined))


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """``bins`` values; two sketches agree in a bin with a chance equal to the sets' similarity."""
    empty = np.uint64(2**64 - 1)
    filled = np.full(bins, empty)
    at_once = max(1, math.ceil(bins * (math.log(bins) + 3) / len(items)))
    start = 0
    while start < bins and (filled == empty).any():
        rounds = np.arange(start, min(bins, start + at_once), dtype=np.uint64)[:, None]
        x = mixed(items[None, :] + (rounds + np.uint64(1)) * GOLDEN)
        place = ((x >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        value = (rounds << np.uint64(32)) | (x & np.uint64(0xFFFFFFFF))
        np.minimum.at(filled, place.ravel().astype(np.int64), value.ravel())
        start += at_once
    left = np.flatnonzero(filled == empty)
    if len(left):
        rounds = (left + bins).astype(np.uint64)[:, None]
        x = mixed(items[None, :] + (rounds + np.uint64(1)) * GOLDEN)
        filled[left] = ((rounds << np.uint64(32)) | (x & np.uint64(0xFFFFFFFF))).min(axis=1)
    return filled


def banding(percent: int) -> tuple[int, int]:
    """(rows, bands): the longest bands that miss a pair at the threshold with chance ``MISS``."""
    plan = (1, MAX_BANDS)
    for rows in range(1, 17):
        agree = (percent / 100) ** rows
        bands = 1 if agree >= 1 else math.ceil(math.log(MISS) / math.log1p(-agree))
        if bands <= MAX_BANDS:
            plan = rows, bands
    return plan


def digest_of(items: np.ndarray) -> int | None:
    """Signed 64-bit number of a shingle set."""
    return xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63 if len(items) else None


def short_sketch(values: np.ndarray) -> np.ndarray:
    """The lowest bit of each bin, packed into 64-bit numbers."""
    low = np.zeros(-(-len(values) // 64) * 64, np.uint8)
    low[: len(values)] = values & np.uint64(1)
    return np.packbits(low).view(np.int64)


def agreeing(a: str, b: str, bins: int, percent: int) -> Column:
    """Whether two short sketches agree in as many bins as a pair at the threshold would.

    Bins with different values still have equal bits half of the time.
    """
    differ = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(-(-bins // 64))), F.lit(0))
    unequal = (1 - percent / 100) / 2
    return differ <= bins * unequal + DEVIATIONS * math.sqrt(bins * unequal * (1 - unequal))


def fingerprint(text: Column, rows: int, bands: int) -> Column:
    """(n, digest, bands, bits) of a text: its shingle count, set digest, band keys, short sketch."""

    @arrow_udf("struct<n:int,digest:bigint,bands:array<bigint>,bits:array<bigint>>")
    def prints(texts: pa.Array) -> pa.Array:
        order = np.arange(bands, dtype=np.uint64)
        sizes, digests, keys, bits = [], [], [], []
        for text in texts:
            items = shingles(text.as_py())
            sizes.append(len(items))
            digests.append(digest_of(items))
            if not len(items):
                keys.append([])
                bits.append([])
                continue
            key, bins = order, sketch(items, max(MIN_BINS, rows * bands))
            for column in bins[: rows * bands].reshape(bands, rows).T:
                key = mixed(key * MIX_2 + column)
            keys.append(key.view(np.int64))
            bits.append(short_sketch(bins))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(digests, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["n", "digest", "bands", "bits"],
        )

    return prints(text)


def shingle_set(text: Column) -> Column:
    """(digest, items) of a text, with its complete set of shingle hashes."""

    @arrow_udf("struct<digest:bigint,items:array<bigint>>")
    def sets(texts: pa.Array) -> pa.Array:
        found = [shingles(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array(map(digest_of, found), pa.int64()), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))],
            ["digest", "items"],
        )

    return sets(text)


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The stored ``pairs`` (a, b) of class digests whose full shingle sets are similar enough."""
    ends = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    keys = stored(classes.join(ends, "digest", "left_semi").select("key"), "candidates")
    sets = (
        having_key(docs, F.xxhash64("doc_id", "text"), keys)
        .select(shingle_set(F.col("text")).alias("s")).select("s.*").dropDuplicates(["digest"])
    )
    sets = stored(sets, "shingles")
    shared = F.size(F.array_intersect("a_items", "b_items"))
    return (
        pairs.join(sets.toDF("a", "a_items"), "a").join(sets.toDF("b", "b_items"), "b")
        .where(100 * shared >= percent * (F.size("a_items") + F.size("b_items") - shared))
        .select("a", "b")
    )


def linked_rows(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, key, n, component, component_id) for every row of ``docs`` (doc_id, text).

    ``key`` is the hash of id and text. ``component`` is one set digest for all rows that links
    connect, and null for a text without shingles; ``component_id`` is the smallest id among them.
    """
    rows, bands = banding(percent)
    prints = stored(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), fingerprint(F.col("text"), rows, bands).alias("f"))
        .select("doc_id", "key", "f.*"),
        "fingerprints",
    )
    classes = stored(
        prints.where("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("key", "n", "bands", "bits")).alias("m"))
        .select("digest", "first_id", "m.*"),
        "classes",
    )
    bins = max(MIN_BINS, rows * bands)
    alike = lambda m, n: 100 * F.least(m, n) >= percent * F.greatest(m, n)
    sketches = classes.select("digest", "n", "bits")

    placed = classes.select("digest", "n", F.explode("bands").alias("band"))
    turn = F.xxhash64("digest", F.pmod("band", F.lit(CENTER_ORDERS)))
    buckets = placed.groupBy("band").agg(F.min(F.struct(turn, "digest"))["digest"].alias("center"), F.count("*").alias("size")).where("size > 1")
    members = stored(placed.join(buckets.drop("size"), "band"), "buckets")

    stars = members.where("digest != center").select(F.least("center", "digest").alias("a"), F.greatest("center", "digest").alias("b")).distinct()
    stars = stored(
        stars.join(sketches.toDF("a", "n_a", "bits_a"), "a").join(sketches.toDF("b", "n_b", "bits_b"), "b")
        .where(alike(F.col("n_a"), F.col("n_b")) & agreeing("bits_a", "bits_b", bins, percent)).select("a", "b"),
        "pairs",
    )
    links = stored(confirmed(stars, classes, docs, percent), "confirmed")
    groups = connected_components(links)

    label = lambda df, column, into: (
        df.join(groups.toDF(column, "_group"), column, "left").withColumn(into, F.coalesce("_group", column)).drop("_group")
    )
    grouped = label(label(members, "digest", "group"), "center", "center_group")
    apart = grouped.where("group != center_group")
    sketches = classes.select("digest", "bands", "bits")
    left = apart.join(sketches, "digest").select("band", *[F.col(c).alias(f"{c}_a") for c in ("digest", "n", "group", "bands", "bits")])
    right = grouped.where("digest != center").join(apart.select("band").distinct(), "band", "left_semi").join(sketches, "digest")
    rest = stored(
        left.join(right, "band").where(
            (F.col("group_a") != F.col("group")) & ((F.col("group") == F.col("center_group")) | (F.col("digest_a") < F.col("digest")))
            & alike(F.col("n_a"), F.col("n")) & agreeing("bits_a", "bits", bins, percent)
            & (F.array_intersect("bands_a", "bands")[0] == F.col("band"))
        )
        .select(F.least("digest_a", "digest").alias("a"), F.greatest("digest_a", "digest").alias("b")).distinct(),
        "pairs",
    )
    if not rest.isEmpty():
        more = stored(confirmed(rest, classes, docs, percent), "confirmed")
        groups = connected_components(links.unionByName(more))

    named = classes.select("digest", "first_id").join(groups.withColumnRenamed("node", "digest"), "digest")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("digest", "component", "component_id")
    named = classes.select("digest", "first_id").join(named, "digest", "left").select(
        "digest", F.coalesce("component", "digest").alias("component"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.select("doc_id", "key", "n", "digest").join(named, "digest", "left").drop("digest")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` hundredths of their
    union. ``component_id`` is the smallest id reachable over links, the document's own
    included; ``kept`` marks the document of that id. Rows that share an id are kept apart. A
    null id is never a component's name if a linked row has an id.
    """
    found = linked_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), percent)
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: that of the smallest doc_id.

    A row without an id stays only if no row of its group has one. Different texts that share an
    id are different documents. Texts without words form no groups; of those with equal id and
    text one stays.
    """
    rows = linked_rows(docs.select("doc_id", "text"), percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key")
    chosen = rows.where("component is not null").groupBy("component").agg(first).select("key")
    kept = stored(chosen.unionByName(rows.where("component is null").select("key")).distinct(), "kept")
    marked = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return marked.join(kept.toDF("_key"), "_key", "left_semi").dropDuplicates(["doc_id", "_key"]).select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, linked at a similarity of 0.85."""
    return near_duplicate_groups(load_table(spark, folder, "documents"))
