"""Spelling variants against comparing all words, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from scholarflow.llm.spellings import near_words, spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def expected(texts: list[str | None]) -> dict[str, tuple]:
    runs = (run for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in words.items():
        near = [(-words[w], w) for w in words if one_edit(word, w)]
        form = min(near, default=(0, None))
        found[word] = (form[1], n, len(near), -form[0]) if -form[0] >= 2 * n else (None, n, len(near), None)
    rows = {}
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = (form, root, *rest)
    return rows


def check(spark, texts):
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string").repartition(3)
    assert {r.word: tuple(r)[1:] for r in spelling_forms(docs).collect()} == expected(texts)


def test_forms_equal_comparing_all_words(spark):
    rng = random.Random(4)
    texts = [None, "", "12 !", "x" * 100_000]
    for _ in range(60):
        word = "".join(rng.choices("abcdeÉéß", k=rng.randrange(4, 9)))
        for _ in range(6):
            letters = list(word)
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randrange(2)] = rng.choices("abcé", k=rng.randrange(2))
            texts.append(f"{''.join(letters)}, ".title() * rng.choice([1, 2, 3, 6, 12, 30]))
    check(spark, texts)


def test_chains_of_forms_and_ties(spark):
    chain = ["aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb", "bbbbbb", "bbbbbbb"]
    texts = [f"{w} " * (3 * 2**k) for k, w in enumerate(chain)] + ["house " * 9 + "mouse " * 9 + "louse " * 4]
    check(spark, texts)


def test_near_words_of_repeated_letters(spark):
    words = ["banana", "bananas", "bananaa", "anana", "panama", "canada", "banane"]
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "w string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_no_words(spark):
    check(spark, [None, "", "a b"])
    check(spark, [])
