"""Group the spellings of words: link words that differ by one letter and follow them to the commonest form.

Words are runs of Latin letters, with A to Z in lower case, that are long and frequent enough. Two
words are near if one inserted, deleted or replaced letter turns one into the other.

Near words are found by partition and enumeration (PartEnum). Seen as a set of numbered letters
(``banana`` as a1 a2 a3 b1 n1 n2), a word changes by at most two members with one such edit. The members
are dealt by hash to ``PARTS`` parts, so at most two parts differ, and near words agree on all the
others. One edit also leaves the first two or the last two letters as they are. So each word gets two
signatures for every choice of two parts to leave out: what is in the others, with either end of the
word. Words that share a signature are compared, so none is missed.

Null texts have no words. Words of equal frequency rank by their letters.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import cache, reduce
from operator import xor

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from scholarflow.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 5, 3
PARTS = 6
# A task passes its counts on when it holds more than this many different runs of letters.
TASK_WORDS = 1_000_000
# A near word must be this many times as frequent to be a word's form.
FORM_RATIO = 2


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the words in column ``text``."""
    run = re.compile(f"[{LETTERS}]{{{MIN_LENGTH},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["run", "n"])
        counts = Counter()
        for text in (t for b in batches for t in b.column(0).to_pylist()):
            counts.update(run.findall(text or ""))
            if len(counts) > TASK_WORDS:
                yield table()
                counts.clear()
        yield table()

    # F.lower would also change letters beyond Z.
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    counted = docs.select("text").mapInArrow(count, "run string, n bigint")
    return counted.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


@cache
def hashed(member: tuple) -> int:
    return int.from_bytes(hashlib.blake2b(repr(member).encode(), digest_size=8).digest(), "big", signed=True)


def signatures(words: pd.Series) -> pd.Series:
    """For each two parts left out, hashes of the numbered letters in all others with either end of the word."""
    choices = [(a, b, hashed((a, b))) for a, b in itertools.combinations(range(PARTS), 2)]

    def of_word(word: str) -> list[int]:
        parts, seen = [0] * PARTS, Counter()
        for letter in word:
            seen[letter] += 1
            member = hashed((letter, seen[letter]))
            parts[member % PARTS] ^= member
        joint = reduce(xor, parts)
        ends = hashed(("start", word[:2])), hashed(("end", word[-2:]))
        return [joint ^ parts[a] ^ parts[b] ^ choice ^ end for a, b, choice in choices for end in ends]

    return words.map(of_word)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): each word of the one-column table with every word one letter away, both ways round."""
    signed = stored(words.toDF("word").select("word", F.explode(pandas_udf(signatures, "array<bigint>")("word")).alias("signature")), "signatures")
    other = signed.withColumnRenamed("word", "near")
    pairs = signed.join(other, "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("x")).select("x.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following the links (word, form) ends. Each round doubles the links followed."""
    roots = stored(forms.toDF("word", "root"), "forms")
    while True:
        onward = stored(roots.join(roots.toDF("root", "next"), "root").select("word", F.col("next").alias("root")), "forms")
        if onward.isEmpty():
            return roots
        roots = stored(roots.join(onward.select("word"), "word", "left_anti").unionByName(onward), "forms")


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The words of all texts: word, form, root, n, n_near and form_n.

    ``form`` is the most frequent near word if it is ``FORM_RATIO`` times as frequent as the word,
    else null. ``root`` is the last of the chain of forms, or the word itself.
    """
    words = stored(word_counts(docs), "words")
    pairs = near_words(words.select("word")).join(words.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= FORM_RATIO * F.col("n")
    known = stored(
        words.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        ), "spellings"
    )
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
