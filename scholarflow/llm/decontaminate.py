"""Find passages of evaluation sets inside training documents, word for word.

Training texts are handled in shards (one Arrow batch each). A shard's words become numbers of
the benchmark's vocabulary, and a suffix array orders the positions at which a benchmark
passage could begin. Every suffix of the benchmark is then looked up by binary search; hits
that continue each other are joined into the longest verbatim matches, with their locations.

Words are runs of ASCII digits, ASCII letters (case ignored) and characters beyond ASCII. A
match has at least ``WINDOW`` words, or all words of a shorter benchmark text. Null texts and
texts without words match nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from scholarflow.llm.storage import stored
from scholarflow.sources.tables import load_table

WINDOW = 10
# The benchmark is sent to the tasks in blocks of about this many characters, one pass over the texts each.
BLOCK_CHARS = 4_000_000
# Pairs of a place in a text and an item that matches there that a task holds at a time.
PAIRS_AT_ONCE = 4_000_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MATCHES = "struct<n_words:int,matches:array<struct<item_id:string,first:int,words:int>>>"
MATCH_TYPE = pa.struct([("item_id", pa.string()), ("first", pa.int32()), ("words", pa.int32())])


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if text else []


class Passages:
    """The distinct windows of a block of benchmark texts, as numbers that sort like their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        # Words of each item's windows.
        self.length = np.zeros(len(items), np.int64)
        windows, item = [np.zeros((0, window), np.uint32)], [np.zeros(0, np.int64)]
        for k, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            n = self.length[k] = min(window, len(ids))
            if n:
                rows = np.lib.stride_tricks.sliding_window_view(np.array(ids, np.uint32), n)
                windows.append(np.pad(rows, ((0, 0), (0, window - n))))
                item.append(np.full(len(rows), k))
        self.low, number = np.unique(packed(np.concatenate(windows), window), return_inverse=True)
        words = self.low.view(">u4").reshape(-1, window)
        self.high = packed(np.where(words > 0, words, 2**32 - 1), window)
        # Window k occurs in the items self.items[self.bounds[k] : self.bounds[k + 1]].
        pairs = np.unique(number * max(1, len(items)) + np.concatenate(item))
        self.items = pairs % max(1, len(items))
        self.bounds = np.searchsorted(pairs // max(1, len(items)), np.arange(len(self.low) + 1))
        # Words that must follow in the vocabulary for a window to begin with each word.
        self.need = np.full(len(self.vocabulary) + 1, 2**40)
        np.minimum.at(self.need, words[:, 0].astype(np.int64), (words > 0).sum(axis=1))


def packed(rows, window: int) -> np.ndarray:
    """Each row of word numbers as one byte string; byte order is word order."""
    table = np.ascontiguousarray(np.asarray(rows, dtype=">u4").reshape(-1, window))
    return table.view(f"S{4 * window}").ravel()


def matches_in(texts: list[str | None], passages: Passages) -> tuple[list[int], list[list]]:
    """Word counts and longest verbatim matches (item, first word, words) of each text."""
    get, w = passages.vocabulary.get, passages.window
    ids, starts, at = [], [], 0
    counts = []
    for text in texts:
        words = words_of(text)
        starts.append(at)
        counts.append(len(words))
        ids += [np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)), np.zeros(1, np.uint32)]
        at += len(words) + 1
    found: list[list] = [[] for _ in texts]
    ids = np.concatenate([*ids, np.zeros(w, np.uint32)])
    # Known words that follow each position without a gap; texts end with a gap.
    gaps = np.flatnonzero(ids == 0)
    run = gaps[np.searchsorted(gaps, np.arange(at))] - np.arange(at)
    positions = np.flatnonzero(run >= passages.need[ids[:at]])
    if not len(positions):
        return counts, found
    suffixes = packed(np.lib.stride_tricks.sliding_window_view(ids, w)[positions], w)
    order = np.argsort(suffixes, kind="stable")
    suffixes, positions = suffixes[order], positions[order]
    low = np.searchsorted(suffixes, passages.low, "left")
    times = np.searchsorted(suffixes, passages.high, "right") - low
    hit = np.repeat(np.arange(len(low)), times)
    if not len(hit):
        return counts, found
    place = positions[np.arange(len(hit)) - np.repeat(np.cumsum(times) - times - low, times)]
    item, first, last = runs_by_item(hit, place, passages)
    text_of = np.searchsorted(starts, first, "right") - 1
    words = last - first + passages.length[item]
    for t, k, p, n in zip(text_of.tolist(), item.tolist(), first.tolist(), words.tolist(), strict=True):
        found[t].append((passages.names[k], p - starts[t], n))
    return counts, found


def runs_by_item(hit: np.ndarray, place: np.ndarray, passages: Passages) -> tuple[np.ndarray, ...]:
    """Item, first and last place of each run of neighboring places where windows of the item begin.

    Windows are paired with their items for a bounded number of pairs at a time.
    """
    order = np.argsort(place, kind="stable")
    hit, place = hit[order], place[order]
    size = passages.bounds[hit + 1] - passages.bounds[hit]
    slices = np.flatnonzero(np.diff((np.cumsum(size) - 1) // PAIRS_AT_ONCE, prepend=-1))
    runs = []
    for begin, end in zip(slices, [*slices[1:], len(hit)], strict=True):
        n = size[begin:end]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item = passages.items[np.repeat(passages.bounds[hit[begin:end]], n) + within]
        at = np.repeat(place[begin:end], n)
        runs.append(joined_runs(item, at, at))
    return joined_runs(*map(np.concatenate, zip(*runs, strict=True)))


def joined_runs(item: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of the same item that follow each other without a gap, as one."""
    order = np.lexsort((first, item))
    item, first, last = item[order], first[order], last[order]
    begin = np.flatnonzero(np.append(True, (np.diff(item) != 0) | (first[1:] != last[:-1] + 1)))
    return item[begin], first[begin], last[np.append(begin[1:], len(item)) - 1]


def overlap_with(text: Column, passages: Passages) -> Column:
    """Word count of ``text`` and its longest verbatim matches with ``passages``."""

    @arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        counts, found = matches_in(texts.to_pylist(), passages)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int32()), pa.array(found, pa.list_(MATCH_TYPE))], ["n_words", "matches"]
        )

    return search(text)


def passage_blocks(
    benchmark: DataFrame, item_id: str, text: str, window: int, block_chars: int
) -> tuple[int, Iterator[Passages]]:
    """The number of blocks, and the blocks one after the other; each is read when its turn comes."""
    size = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    items = benchmark.select(F.col(item_id).cast("string"), F.col(text)).toDF("item", "text")
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return blocks, (Passages([tuple(r) for r in items.where(part == k).collect()], window) for k in range(blocks))


def with_overlap(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, into: str = "overlap", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add column ``into``: (n_words, n_hit, matches) of each document against the benchmark.

    ``matches`` lists (item_id, first, words) with word positions in the document: the longest
    runs of words of which every window occurs in the item. ``n_hit`` counts the words inside
    any match. Rows are kept as they are, repeated ones included. An empty benchmark gives no
    matches.

    The driver and the tasks hold one block of the benchmark at a time. With several blocks the
    matches of each are stored and brought back to their rows at the end.
    """
    columns = [c for c in docs.columns if c != into]
    count, blocks = passage_blocks(benchmark, item_id, item_text, window, block_chars)
    found, row = f"{into}_found", f"{into}_row"
    if count == 1:
        docs = docs.withColumn(found, overlap_with(F.col(text), next(blocks)))
    else:
        docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
        parts = [
            stored(docs.select(row, overlap_with(F.col(text), block).alias(found)), "benchmark-matches")
            for block in blocks
        ]
        by_row = reduce(DataFrame.union, parts).groupBy(row).agg(
            F.struct(
                F.max(f"{found}.n_words").alias("n_words"),
                F.array_sort(F.flatten(F.collect_list(f"{found}.matches"))).alias("matches"),
            ).alias(found)
        )
        docs = docs.join(by_row, row)
    matches = F.col(found)["matches"]
    by_place = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["first"].alias("first"), (m["first"] + m["words"]).alias("end")))
    )
    covered = F.aggregate(
        by_place,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda s, m: F.struct(
            F.greatest(s["end"], m["end"]).alias("end"),
            (s["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(s["end"], m["first"]))).alias("hit"),
        ),
        lambda s: s["hit"],
    )
    return docs.select(
        *columns,
        F.struct(
            F.col(found)["n_words"].alias("n_words"), covered.alias("n_hit"), matches.alias("matches")
        ).alias(into),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document: words, words hit, and the items found."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    marked = with_overlap(docs, load_table(spark, folder, "benchmark")).select("doc_id", "overlap.*")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return marked.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )
