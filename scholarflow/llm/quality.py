"""Find documents unfit for training by co-training two classifiers.

One classifier sees a document's text (its words, their beginnings and a few shape measures), the
other its metadata (language, source, length). Both are logistic models over hashed features and
start from the same labels. In each round both score all unlabelled documents, and each lends the
other the ones it is most sure of, ``LENT`` of either class, as extra training rows. How much a
lent row counts depends on what the lender knows: nothing if its calibrated probability is the
overall share of unfit documents, as much as a true label if it is certain, and less if it explains
little of the labels kept for calibration. So a view without signal does not spoil the other. At the end both are
calibrated on labelled documents that neither was trained on, and combined into one probability
for every document.

Models are fitted on about ``MAX_LABELLED`` labelled documents at most, chosen by hash, and the lent
ones; only their feature numbers are gathered. Everything else covers all documents and whole
texts. Null texts count as empty, null metadata as a value of its own. Without labels of both
classes nothing can be learned, and the probability is null.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from scholarflow.llm.storage import stored
from scholarflow.sources.tables import load_table

MAX_LABELLED = 16_000
ROUNDS = 2
# Documents of either class that a classifier lends in a round.
LENT = 1000
# One labelled document in so many is kept for calibration.
CALIBRATION_PART = 4
FEATURES = 1 << 17
# Lengths of the word beginnings that count as features. They stand for all forms of a word, of which each may be rare.
BEGINNINGS = (4, 5, 7)
# Features seen fewer times in training are ignored.
MIN_DOCUMENTS = 12
# Features whose log-ratio of frequencies in both classes is closer to zero are ignored.
MIN_RATIO = 0.3
# Steps of a first fit, and of one that goes on from an earlier model.
STEPS, MORE_STEPS = 150, 40
REJECT = 0.5
# Words whose weight a task remembers at most.
KNOWN_WORDS = 300_000

NO_SYMBOLS = re.compile(r"[\w\s.,;:]+")
PAGE = ["lang", "source", "n_chars"]


def hashed(names: Iterable[str]) -> list[int]:
    return [zlib.crc32(n.encode()) % FEATURES for n in names]


def word_features(word: str) -> list[int]:
    return hashed([word, *(word[:n] + " " for n in BEGINNINGS if len(word) > n)])


def distinct_words(text: str) -> tuple[set[str], list[int]]:
    """The words of a text, and feature numbers of its share of symbols and its variety of words."""
    words = text.lower().replace(".", " ").replace(",", " ").replace(";", " ").replace(":", " ").split()
    distinct, symbols = set(words), min(0.3, len(NO_SYMBOLS.sub("", text)) / max(1, len(text)))
    long = np.log2(max(1, len(distinct))) / max(1.0, np.log2(max(1, len(words))))
    shape = f" symbols {int(50 * symbols)}", f" variety {10 * len(distinct) // max(1, len(words))}", f" variety for length {int(20 * long)}"
    return distinct, hashed(shape)


def text_features(text: str | None) -> list[int]:
    words, shape = distinct_words(text or "")
    return [number for word in words for number in word_features(word)] + shape


def page_features(lang: str | None, source: str | None, n_chars: float | None) -> list[int]:
    """Feature numbers of the language, the source, both together, and the magnitude of the length."""
    size = "?" if n_chars is None or n_chars != n_chars else int(2 * np.log2(max(1, n_chars)))
    return hashed([f"lang {lang}", f"source {source}", f"both {lang} {source}", f"size {size}"])


@dataclass
class Rows:
    """Training rows: their feature numbers one after the other, how many each has, labels and weights."""

    numbers: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def odds(self, model: np.ndarray) -> np.ndarray:
        """Sum of the model's weights over each row's features; the last weight is the intercept."""
        ends = np.concatenate([[0], np.cumsum(self.lengths)])
        return np.diff(np.concatenate([[0.0], np.cumsum(model[self.numbers], dtype=np.float64)])[ends]) + model[-1]

    def only(self, features: np.ndarray) -> Rows:
        """The rows without all other features."""
        kept = features[self.numbers]
        ends = np.concatenate([[0], np.cumsum(self.lengths)])
        return Rows(self.numbers[kept], np.diff(np.concatenate([[0], np.cumsum(kept)])[ends]), self.labels, self.weights)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Sum per feature of a value given for each row."""
        found = np.bincount(self.numbers, np.repeat(values, self.lengths), FEATURES + 1)
        found[-1] = values.sum()
        return found


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fitted(rows: list[Rows], earlier: np.ndarray | None = None) -> np.ndarray:
    """Weights of a logistic model, by Adam steps over all rows with a small penalty.

    Each feature is scaled by the log-ratio of its frequencies in both classes. So the few telling
    words of a small group, such as one language's insults, are not lost among all others.
    """
    seen, bad = (sum(r.spread(x) for r, x in zip(rows, values, strict=True)) for values in ([r.weights for r in rows], [r.weights * r.labels for r in rows]))
    total = seen[-1]
    ratio = np.log((bad + 1) / (bad[-1] + 2)) - np.log((seen - bad + 1) / (total - bad[-1] + 2))
    ratio[(seen < MIN_DOCUMENTS) | (np.abs(ratio) < MIN_RATIO)] = 0
    ratio[-1] = 1
    rows = [r.only(ratio != 0) for r in rows]
    weights, mean, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    if earlier is not None:
        np.divide(earlier, ratio, out=weights, where=ratio != 0)
    for step in range(1, (STEPS if earlier is None else MORE_STEPS) + 1):
        slope = sum(r.spread(r.weights * (probability(r.odds(weights * ratio)) - r.labels)) for r in rows)
        slope = slope * ratio / total + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-3)
    return weights * ratio


def calibrated(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and slopes that turn the views' log-odds (columns) into one calibrated value."""
    x = np.column_stack([np.ones(len(odds)), odds])
    found = np.zeros(x.shape[1])
    for _ in range(25):
        p = probability(x @ found)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(found))
        found += np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * found)
    return found


def explained(p: np.ndarray, labels: np.ndarray) -> float:
    """Share of the labels' entropy that the probabilities ``p`` explain, 0 to 1."""
    surprise = lambda q: -np.mean(np.log(np.clip(np.where(labels == 1, q, 1 - q), 1e-9, 1)))
    return max(0.0, 1 - surprise(p) / surprise(labels.mean()))


def bounded(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are fewer, chosen by the hash in ``rank``."""
    return rows.where(F.pmod("rank", F.lit(1_000_000)) < int(1_000_000 * min(1, size / max(1, rows.count()))))


def bad_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, bad): low-quality and toxic documents are unfit. Of repeated labels the worst counts."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    return labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(bad.cast("int")).alias("bad"))


def gathered(docs: DataFrame) -> dict[str, list[Rows]]:
    """Training rows for both views from ``docs`` with ``label`` and ``weight``, in slices."""

    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    def of_page(langs: pd.Series, sources: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([page_features(*x) for x in zip(langs, sources, sizes, strict=True)])

    text, page = (pandas_udf(f, "array<int>") for f in (of_text, of_page))
    found = {"text": [], "page": []}
    for batch in docs.select("label", "weight", text("text").alias("text"), page(*PAGE).alias("page")).toArrow().to_batches(1000):
        for view, rows in found.items():
            lists = batch[view]
            rows.append(Rows(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), batch["label"].to_numpy(), batch["weight"].to_numpy()))
    return found


def log_odds(model: dict[str, np.ndarray]) -> Column:
    """Both views' log-odds that a document is unfit, from its columns text, lang, source and n_chars."""

    def text_scorer() -> Callable[[str | None], float]:
        weights, known = model["text"].tolist(), {}
        total = lambda features: sum(map(weights.__getitem__, features))

        def score(text: str | None) -> float:
            words, shape = distinct_words(text or "")
            if len(known) > KNOWN_WORDS:
                known.clear()
            known.update((w, total(word_features(w))) for w in words if w not in known)
            return sum(map(known.__getitem__, words)) + total(shape) + weights[-1]

        return score

    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        of_text = text_scorer()
        for text, *page in batches:
            of_page = [float(model["page"][page_features(*x)].sum() + model["page"][-1]) for x in zip(*page, strict=True)]
            yield pd.DataFrame({"text": [of_text(t) for t in text], "page": of_page}, dtype=float)

    return pandas_udf(score, "text double, page double")("text", *PAGE)


def lent_documents(docs: DataFrame, known: DataFrame, model: dict[str, np.ndarray], scales: dict[str, tuple], share: float) -> dict[str, list[Rows]]:
    """Training rows that each view lends the other: of either class the ``LENT`` unlabelled documents it is surest of.

    ``scales`` has intercept and slope that calibrate each view's log-odds and how much they explain,
    and ``share`` is the overall share of unfit documents.
    """
    key = F.xxhash64("doc_id", "text")
    loose = docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti")
    scored = stored(loose.select(key.alias("key"), log_odds(model).alias("odds")), "odds").select("key", "odds.*")
    lent = {}
    for view, other in (("text", "page"), ("page", "text")):
        ends = [scored.orderBy(order(view), "key").limit(LENT).select("key", view) for order in (F.asc, F.desc)]
        start, slope, skill = map(float, scales[view])
        p = F.lit(1.0) / (1 + F.exp(-(F.lit(start) + slope * F.col(view))))
        chosen = stored(ends[0].unionByName(ends[1]).distinct().select("key", p.alias("p")), "lent")
        lift = F.when(F.col("p") > share, (F.col("p") - share) / (1 - share)).otherwise((share - F.col("p")) / share)
        rows = docs.withColumn("key", key).join(F.broadcast(chosen), "key").dropDuplicates(["key"])
        rows = rows.withColumn("label", (F.col("p") > share).cast("double")).withColumn("weight", skill * lift * lift)
        lent[other] = gathered(rows)[other]
    return lent


def co_trained(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | None:
    """Weights of both views and their combination, learned from ``labels`` (doc_id, bad)."""
    docs = docs.select("doc_id", "text", *PAGE)
    known = stored(bounded(stored(labels.withColumn("rank", F.xxhash64("doc_id")), "labels"), MAX_LABELLED), "known")
    # Rows kept for calibration have no weight in training.
    trained = (F.pmod(F.shiftright("rank", 20), F.lit(CALIBRATION_PART)) > 0).cast("double")
    rows = gathered(docs.join(F.broadcast(known), "doc_id").withColumn("label", F.col("bad").cast("double")).withColumn("weight", trained))
    labels, weights = (np.concatenate([np.zeros(0), *(getattr(r, x) for r in rows["text"])]) for x in ("labels", "weights"))
    held = weights == 0
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        return None
    odds = lambda view: np.concatenate([r.odds(model[view]) for r in rows[view]])[held]
    model = {view: fitted(rows[view]) for view in rows}

    def scale(view: str) -> tuple:
        start, slope = calibrated(odds(view), labels[held])
        return start, slope, explained(probability(start + slope * odds(view)), labels[held])

    for _ in range(ROUNDS):
        lent = lent_documents(docs, known, model, {view: scale(view) for view in rows}, float(labels.mean()))
        model = {view: fitted(rows[view] + lent[view], model[view]) for view in rows}
    return model | {"combined": calibrated(np.column_stack([odds("text"), odds("page")]), labels[held])}


def probability_of_bad(model: dict[str, np.ndarray]) -> Column:
    """Probability that a document is unfit, from its columns text, lang, source and n_chars."""
    start, *slopes = map(float, model["combined"])
    combine = lambda odds: F.lit(1.0) / (1 + F.exp(-(F.lit(start) + slopes[0] * odds["text"] + slopes[1] * odds["page"])))
    return F.transform(F.array(log_odds(model)), combine)[0]


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``p_bad`` and ``rejected`` (``p_bad`` of at least one half)."""
    model = co_trained(docs, bad_labels(labels))
    scored = docs.withColumn("p_bad", probability_of_bad(model) if model else F.lit(None).cast("double"))
    return scored.withColumn("rejected", F.coalesce(F.col("p_bad") >= REJECT, F.lit(False)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is unfit for training, and the decision."""
    docs = load_table(spark, folder, "documents")
    return with_quality(docs, load_table(spark, folder, "labels")).select("doc_id", "p_bad", "rejected")
