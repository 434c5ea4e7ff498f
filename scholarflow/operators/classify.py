"""Flight preparation, class-balanced sampling, categorical encoding and classifiers.

Only class counts (one number per class) and fitted models reach the driver.
Sampling and splitting use seeded per-row random draws in one pass, persisted
once, so every model of a comparison sees the same rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.operators.cleaning import project
from scholarflow.operators.lookup import join_lookup

MODEL_COLUMNS = (
    "fl_date", "op_carrier", "origin", "dest", "crs_dep_time", "crs_arr_time",
    "crs_elapsed_time", "distance", "cancelled", "cancellation_code",
)
CATEGORICAL = ("op_carrier", "origin", "dest")
LABEL = "cancelled"


def prepare_flights(df: DataFrame) -> DataFrame:
    """Model columns only; NULL ``cancelled`` and ``cancellation_code`` read as '0';
    rows with any other NULL dropped; ``cancelled`` read as a decimal number and
    truncated to an integer (text that is not a number drops the row)."""
    lower = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    kept = project(lower, keep=list(MODEL_COLUMNS), drop_containing="unnamed")
    filled = kept.fillna("0", subset=["cancelled", "cancellation_code"])
    typed = filled.withColumn(LABEL, F.col(LABEL).try_cast("double").try_cast("int"))
    return typed.dropna(subset=list(MODEL_COLUMNS))


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class (one small aggregate; the number of classes is bounded)."""
    return {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}


def class_fractions(counts: dict[int, int], target: str = "half") -> dict[int, float]:
    """Per class ``min(floor(total / 2) / count, 1)`` (``'half'``), or the fraction
    that cuts every class to the smallest one (``'minority'``)."""
    total = sum(counts.values())
    if target == "minority":
        smallest = min(counts.values())
        return {c: min(smallest / n, 1.0) for c, n in counts.items()}
    return {c: min((total // 2) / n, 1.0) for c, n in counts.items()}


def class_fraction_table(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``(label, count, fraction)`` computed in Spark from the class counts."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        label, "count",
        F.least(F.floor(total / 2) / F.col("count"), F.lit(1.0)).cast("double").alias("fraction"),
    )


def _fraction_of(label: str, fractions: dict[int, float]):
    expr = F.lit(0.0)
    for c, f in fractions.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(f))).otherwise(expr)
    return expr


def repeatable_draw(df: DataFrame, seed: int, into: str = "_draw") -> DataFrame:
    """Add a number in [0, 1) per row that depends on the row and ``seed`` alone.

    Identical rows are counted and numbered, so each gets its own number; neither file
    splits nor partitions change the result.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    draw = F.pmod(F.xxhash64(F.lit(seed), text, "_copy"), F.lit(1 << 40)) / float(1 << 40)
    return numbered.withColumn(into, draw).drop("_copies", "_copy")


def stratified_sample(df: DataFrame, fractions: dict[int, float], label: str = LABEL, seed: int = 42) -> DataFrame:
    """Keep each row of class c independently with probability ``fractions[c]``."""
    return repeatable_draw(df, seed).where(F.col("_draw") < _fraction_of(label, fractions)).drop("_draw")


def split_sides(df: DataFrame, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``side`` = 'train' with probability ``train_fraction``, else 'test'.

    The draw is salted away from the sampling seed so that sampling and split are
    independent.
    """
    drawn = repeatable_draw(df, seed * 7919 + 104729)
    return drawn.withColumn("side", F.when(F.col("_draw") < train_fraction, F.lit("train")).otherwise(F.lit("test"))).drop("_draw")


def sampled_split(prepared: DataFrame, seed: int = 42, train_fraction: float = 0.7, label: str = LABEL) -> DataFrame:
    """Class-sampled rows with a ``side`` column, persisted for reuse."""
    fractions = class_fractions(class_counts(prepared, label))
    sided = split_sides(stratified_sample(prepared, fractions, label, seed), train_fraction, seed)
    return sided.persist(StorageLevel.MEMORY_AND_DISK)


def category_indexes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, idx, count)``: per column, values by descending count, ties
    by ascending value, idx from 0. Sizes are bounded by the distinct values."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("_s")
    ).select("_s.column", "_s.value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"), "count")


def feature_pipeline(cols: Sequence[str] = CATEGORICAL) -> Pipeline:
    """Frequency-ordered indexers (unseen or NULL values skip the row), one-hot
    encoders (last category all zeros) and an assembler into ``features``."""
    idx = [f"{c}_idx" for c in cols]
    vec = [f"{c}_vec" for c in cols]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(cols), outputCols=idx, handleInvalid="skip", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        VectorAssembler(inputCols=vec, outputCol="features"),
    ])


def classifier(kind: str, label: str = LABEL, seed: int = 42):
    """The four classifiers with the hyperparameters of the comparison."""
    if kind == "logistic":
        return LogisticRegression(labelCol=label, maxIter=100, regParam=0.0, tol=1e-6, threshold=0.5)
    if kind == "tree":
        return DecisionTreeClassifier(labelCol=label, maxDepth=5, impurity="gini", maxBins=32, seed=seed)
    if kind == "forest":
        return RandomForestClassifier(labelCol=label, numTrees=20, maxDepth=5, impurity="gini",
                                      featureSubsetStrategy="auto", maxBins=32, seed=seed)
    if kind == "gbt":
        return GBTClassifier(labelCol=label, maxIter=20, stepSize=0.1, maxDepth=5, lossType="logistic",
                             maxBins=32, seed=seed)
    raise ValueError(f"unknown classifier {kind!r}")


MODEL_KINDS = ("logistic", "tree", "forest", "gbt")


def counted(rows: DataFrame, cols: Sequence[str], label: str = LABEL) -> DataFrame:
    """Rows alike in ``cols`` and the label as one row each, with their number as ``flights``."""
    # These rows are small for the work that they make, so the number of tasks is not left to their size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alike = rows.groupBy(*cols, label).agg(F.count("*").cast("double").alias("flights"))
    return alike.repartition(tasks, *cols).sortWithinPartitions(*cols, label)


@dataclass
class Comparison:
    """Fitted models on one split, with the encoded rows; a training row counts ``flights`` times."""
    features: PipelineModel
    train: DataFrame
    test: DataFrame
    majority: int
    models: dict[str, PipelineModel]


def fit_models(sided: DataFrame, kinds: Sequence[str], cols: Sequence[str] = CATEGORICAL,
               label: str = LABEL, seed: int = 42) -> Comparison:
    """Fit encoders on the training rows only, then each classifier on one persisted,
    encoded training set. Each returned model holds its encoders and classifier.

    Flights with the same features and label are one training row with their number as its
    weight, so training takes as long as there are different ones.
    """
    train_rows = sided.where(F.col("side") == "train")
    features = feature_pipeline(cols).fit(train_rows)
    train = features.transform(counted(train_rows, cols, label)).select(label, "flights", "features").persist(StorageLevel.MEMORY_AND_DISK)
    test = features.transform(sided.where(F.col("side") == "test"))
    counts = dict(train.groupBy(label).agg(F.sum("flights")).collect())
    majority = max(sorted(counts), key=lambda c: (counts[c], -c)) if counts else 0

    def fit(kind: str) -> PipelineModel:
        return PipelineModel(stages=[*features.stages, classifier(kind, label, seed).setWeightCol("flights").fit(train)])

    # Independent fits over the same persisted rows run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(kinds))) as pool:
        models = dict(zip(kinds, pool.map(fit, kinds)))
    return Comparison(features, train, test, majority, models)


def accuracy_expr(label: str = LABEL, prediction: str = "prediction", weight: str | None = None):
    """Share of rows predicted right; with ``weight``, a row counts that many times."""
    times = F.lit(1.0) if weight is None else F.col(weight)
    return F.sum((F.col(prediction) == F.col(label)).cast("double") * times) / F.sum(times)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Batch predictions of a saved-and-reloaded (or fitted) model."""
    return model.transform(df)


# Known before departure: single facts and pairs of them whose past cancellation rates predict new cancellations.
RISK_GROUPS = (
    ("op_carrier",), ("origin",), ("dest",), ("month",), ("weekday",), ("hour",), ("haul",),
    ("op_carrier", "month"), ("origin", "month"), ("dest", "month"), ("op_carrier", "origin"), ("origin", "hour"),
)
# A group's rate counts like this many flights with the overall rate besides its own.
PRIOR_FLIGHTS = 100
FOLDS = 5


def schedule_facts(flights: DataFrame) -> DataFrame:
    """Add month, weekday, departure hour and distance class of prepared flights."""
    date, time = F.col("fl_date").try_cast("date"), F.col("crs_dep_time").try_cast("double")
    return flights.withColumns({
        "month": F.month(date), "weekday": F.weekday(date), "hour": F.floor(time / 100).cast("int"),
        "haul": F.floor(F.log2(F.greatest(F.lit(1.0), F.col("distance").try_cast("double")))).cast("int"),
    })


def group_rates(facts: DataFrame, label: str = LABEL) -> DataFrame:
    """(grp, value, fold, n, hits): flights and cancellations per value of each of ``RISK_GROUPS`` and fold.

    ``facts`` has a column ``fold``. The table has as many rows as there are values, not flights.
    """
    return functools.reduce(DataFrame.unionByName, [
        facts.groupBy(F.lit(" ".join(g)).alias("grp"), F.concat_ws("|", *g).alias("value"), "fold")
        .agg(F.count("*").alias("n"), F.sum((F.col(label) == 1).cast("long")).alias("hits")) for g in RISK_GROUPS
    ])


def with_risk_features(facts: DataFrame, rates: DataFrame, share: float, out_of_fold: bool) -> DataFrame:
    """Add ``features``: the log-odds of each group's smoothed cancellation rate.

    A training flight gets the rates of the other folds (``out_of_fold``), so that its own outcome
    is not among its features. Values without flights get the overall ``share``.
    """
    rate = (F.col("hits") + PRIOR_FLIGHTS * share) / (F.col("n") + PRIOR_FLIGHTS)
    odds = F.log(rate / (1 - rate))
    for k, group in enumerate(RISK_GROUPS):
        own = rates.where(F.col("grp") == " ".join(group))
        total = own.groupBy("value").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        keys = ["value"]
        if out_of_fold:
            keys.append("fold")
            other = own.select("value", "fold", F.col("n").alias("own_n"), F.col("hits").alias("own_hits"))
            total = total.join(other, "value").select("value", "fold", (F.col("n") - F.col("own_n")).alias("n"), (F.col("hits") - F.col("own_hits")).alias("hits"))
        facts = join_lookup(facts.withColumn("value", F.concat_ws("|", *group)), total.select(*keys, odds.alias(f"risk{k}")), keys).drop("value")
    names = [f"risk{k}" for k in range(len(RISK_GROUPS))]
    filled = facts.fillna(math.log(share / (1 - share)), subset=names)
    return VectorAssembler(inputCols=names, outputCol="features").transform(filled).drop(*names)
