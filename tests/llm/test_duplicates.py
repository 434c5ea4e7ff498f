"""Near-duplicate texts and vectors against comparing all pairs, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from scholarflow.llm import embedding_duplicates
from scholarflow.llm.components import connected_components
from scholarflow.llm.near_duplicates import near_duplicate_groups, sketch, without_near_duplicates


def smallest_reachable(ids, linked):
    names = dict(zip(range(len(ids)), ids, strict=True))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(names[i], names[j])
            changed |= names[i] != names[j]
            names[i] = names[j] = low
    return [names[i] for i in range(len(ids))]


def test_text_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    texts += ["one two", "One  two", "", None, "  ", texts[0], texts[0].upper()]
    rows = list(enumerate(texts))

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = smallest_reachable([k for k, _ in rows], linked)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert [got[k].component_id for k, _ in rows] == want
    assert [got[k].n_shingles for k, _ in rows] == [len(s) for s in sets]
    assert [got[k].kept for k, _ in rows] == [k == w for (k, _), w in zip(rows, want, strict=True)]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(50))
    rows = [(2, long, "x"), (2, long, "x"), (1, long + " end", "y"), (3, None, None), (4, "", None), (None, "alone", None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest string"))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 4, None]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_near_duplicates(empty).isEmpty()


def test_repeated_and_missing_ids_lose_no_text_and_keep_no_copy(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [
        (1, text("a")), (5, text("a") + " end"), (5, text("b")), (6, text("b") + " end"), (5, text("c")),
        (None, text("d")), (None, text("d") + " end"), (None, text("a") + " more"), (None, text("e")), (None, None), (None, None), (7, None), (7, ""),
    ]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, (r.text or "-")[0]) for r in kept), key=str) == sorted(
        [(1, "a"), (5, "b"), (5, "c"), (None, "d"), (None, "e"), (None, "-"), (7, "-"), (7, "-")], key=str
    )


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**63, 1300).astype(np.uint64)
    agree = np.mean(sketch(np.sort(items[:1000]), 512) == sketch(np.sort(items[300:]), 512))
    assert abs(agree - 700 / 1300) < 0.1
    assert (sketch(items[:1], 64) != 2**64 - 1).all()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (None, 3), (3, 2)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CHUNK", 20)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(6, 24))
    vectors = np.concatenate([np.repeat(centers, 15, axis=0) + rng.normal(size=(90, 24)) * rng.uniform(0, 0.25, (90, 1)), rng.normal(size=(30, 24))]).astype(np.float32)
    vectors[5] = vectors[6]
    labels = [k % 2 for k in range(120)]
    odd = [(200, None, 0), (201, [0.0] * 24, 0), (202, [float("nan")] + [1.0] * 23, 0), (203, [None] + [1.0] * 23, 0), (204, vectors[0].tolist(), None)]
    rows = [(k, v.tolist(), labels[k]) for k, v in enumerate(vectors)] + odd
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    linked = [(i, j) for i in range(120) for j in range(i) if near[i, j] and labels[i] == labels[j]]
    want = smallest_reachable(list(range(120)), linked)
    counts = np.bincount(np.array(linked).ravel(), minlength=120)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.near_duplicate_vectors(df).collect()}
    assert got == {k: (counts[k], want[k], want[k] == k) for k in range(120)} | {k: (0, k, True) for k in range(200, 205)}
