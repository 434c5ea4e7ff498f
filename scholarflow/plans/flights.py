"""Flight cancellation jobs: preparation, summaries, sampling, encoding and four
classifiers compared against a majority-class baseline.

Models are saved with their fitted encoders as one ``PipelineModel`` under a
fresh folder of the output root, so scoring later needs no refit and no new split.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.config import new_output_dir
from scholarflow.operators import classify as K
from scholarflow.operators import stats as S
from scholarflow.sources.files import read_csv, write_table
from scholarflow.sources.tables import load_table


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    return K.prepare_flights(load_table(spark, folder, "flights"))


def prepare_flight_exports(spark: SparkSession, paths: str | Sequence[str], out: str | None = None) -> DataFrame:
    """Read yearly headered CSV exports as one all-string table, prepare them and
    write the prepared table; returns the written table."""
    out = out or new_output_dir(spark, "flights_prepared")
    write_table(K.prepare_flights(read_csv(spark, paths)), out)
    return spark.read.parquet(out)


def flights_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared flights from the stored table, written as a Parquet table."""
    out = new_output_dir(spark, "flights_prepared")
    write_table(prepared(spark, folder), out)
    return spark.read.parquet(out)


def top_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_categories(prepared(spark, folder), "op_carrier", 10).select("rank", "op_carrier", "count")


def cancellation_reason_share(spark: SparkSession, folder: str) -> DataFrame:
    return S.category_share(prepared(spark, folder), "cancellation_code")


def carrier_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder).groupBy("op_carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
    ).select("op_carrier", "flights", "cancelled", (F.col("cancelled") / F.col("flights")).alias("rate"))


def class_fractions(spark: SparkSession, folder: str) -> DataFrame:
    return K.class_fraction_table(prepared(spark, folder))


def cancellation_baseline(spark: SparkSession, folder: str) -> DataFrame:
    counts = prepared(spark, folder).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("cancelled") == 0).alias("_zero"),
    )
    majority_count = F.greatest(F.col("_zero"), F.col("rows") - F.col("_zero"))
    return counts.select(
        "rows", "cancelled",
        F.when(F.col("rows") - F.col("_zero") > F.col("_zero"), F.lit(1)).otherwise(F.lit(0)).alias("majority_class"),
        F.try_divide(majority_count, F.col("rows")).alias("majority_share"),
    )


def stratified_flight_sample(spark: SparkSession, folder: str) -> DataFrame:
    rows = prepared(spark, folder)
    return K.stratified_sample(rows, K.class_fractions(K.class_counts(rows)))


def flight_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    sided = K.sampled_split(prepared(spark, folder))
    return sided.select("side", "fl_date", "op_carrier", "origin", "dest", "cancelled", "cancellation_code")


def flight_category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    return K.category_indexes(prepared(spark, folder), ("op_carrier", "origin", "dest", "cancellation_code"))


def flight_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot positions of carrier, origin and destination per prepared flight.

    Index sizes come from one small aggregate; the positions are then computed by
    the fitted indexers on the executors.
    """
    rows = prepared(spark, folder)
    indexer = K.feature_pipeline().getStages()[0].fit(rows)
    sizes = [len(labels) for labels in indexer.labelsArray]
    indexed = indexer.transform(rows)
    offset, parts = 0, []
    for col, n in zip(K.CATEGORICAL, sizes):
        idx = F.col(f"{col}_idx").cast("int")
        parts.append(F.when(idx < n - 1, F.array(idx + F.lit(offset))).otherwise(F.array().cast("array<int>")))
        offset += n - 1
    return indexed.select(
        *K.CATEGORICAL, "cancelled", F.concat(*parts).alias("active"), F.lit(offset).cast("int").alias("width")
    )


def _evaluate(spark: SparkSession, folder: str, kinds: Sequence[str], cols: Sequence[str], name: str):
    sided = K.sampled_split(prepared(spark, folder))
    comp = K.fit_models(sided, kinds, cols)
    out = new_output_dir(spark, name)
    test = K.counted(sided.where(F.col("side") == "test"), cols).withColumn("majority", F.lit(comp.majority)).persist()

    def save_and_score(item):
        kind, model = item
        model.write().overwrite().save(f"{out}/{kind}")
        right, base = K.accuracy_expr(weight="flights"), K.accuracy_expr(prediction="majority", weight="flights")
        m = model.transform(test).agg(F.sum("flights").alias("n"), right.alias("acc"), base.alias("base")).first()
        return kind, int(m["n"] or 0), float(m["acc"] or 0.0), float(m["base"] or 0.0)

    with ThreadPoolExecutor(max_workers=max(1, len(comp.models))) as pool:
        results = list(pool.map(save_and_score, comp.models.items()))
    train_rows = int(comp.train.agg(F.sum("flights")).first()[0])
    comp.train.unpersist()
    test.unpersist()
    sided.unpersist()
    return results, train_rows, out


def _single(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    results, train_rows, _ = _evaluate(spark, folder, [kind], K.CATEGORICAL, f"cancellation_{kind}")
    kind, n, acc, base = results[0]
    return spark.createDataFrame(
        [(kind, train_rows, n, acc, base)],
        "model string, train_rows bigint, test_rows bigint, accuracy double, baseline double",
    )


def fit_logistic_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "logistic")


def fit_tree_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "tree")


def fit_forest_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "forest")


def fit_gbt_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "gbt")


def flight_cancellation_models(spark: SparkSession, folder: str) -> DataFrame:
    """The four classifiers and the training-majority baseline on one split."""
    results, _, _ = _evaluate(spark, folder, K.MODEL_KINDS, K.CATEGORICAL, "cancellation_models")
    rows = [(kind, acc) for kind, _, acc, _ in results]
    rows.append(("baseline", results[0][3]))
    return spark.createDataFrame(rows, "model string, accuracy double")


def cancellation_models_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The four classifiers with the cancellation code as a feature (it reveals the label)."""
    results, _, _ = _evaluate(spark, folder, K.MODEL_KINDS, (*K.CATEGORICAL, "cancellation_code"),
                              "cancellation_models_with_code")
    return spark.createDataFrame([(kind, acc) for kind, _, acc, _ in results], "model string, accuracy double")


def flight_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Save the boosted-trees model with its encoders, reload it and score every
    prepared flight; counts per (label, prediction)."""
    _, _, out = _evaluate(spark, folder, ["gbt"], K.CATEGORICAL, "cancellation_scoring")
    model = PipelineModel.load(f"{out}/gbt")
    scored = model.transform(prepared(spark, folder))
    return scored.groupBy(
        F.col("cancelled").alias("label"), F.col("prediction").cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("count"))


def next_year_cancellation_risk(spark: SparkSession, folder: str, parts: int = 10) -> DataFrame:
    """The latest year's flights in ten equal parts by their risk of cancellation.

    The risk is learned from all earlier years and uses only what is known before departure. The
    model is saved with the cancellation rates that encode its features.
    """
    schema = "tenth int, flights bigint, cancelled bigint, mean_risk double"
    facts = K.schedule_facts(prepared(spark, folder)).withColumn("year", F.year(F.col("fl_date").try_cast("date")))
    latest = facts.agg(F.max("year")).first()[0]
    past = facts.where(F.col("year") < latest).withColumn("fold", F.pmod(F.xxhash64(*K.MODEL_COLUMNS), F.lit(K.FOLDS)))
    flights, share = past.agg(F.count("*"), F.avg((F.col(K.LABEL) == 1).cast("double"))).first()
    if not flights:
        return spark.createDataFrame([], schema)
    share = min(max(share, 1 / (flights + 2)), 1 - 1 / (flights + 2))
    out = new_output_dir(spark, "next_year_risk")
    write_table(K.group_rates(past), f"{out}/rates")
    rates = spark.read.parquet(f"{out}/rates")
    known = K.with_risk_features(past, rates, share, out_of_fold=True).select("features", (F.col(K.LABEL) == 1).cast("int").alias("label"))
    LogisticRegression(regParam=1e-4, maxIter=50).fit(known).write().save(f"{out}/model")

    coming = K.with_risk_features(facts.where(F.col("year") == latest), rates, share, out_of_fold=False)
    scored = LogisticRegressionModel.load(f"{out}/model").transform(coming)
    risk = vector_to_array("probability")[1].alias("risk")
    placed = S.numbered(scored.select(risk, (F.col(K.LABEL) == 1).cast("long").alias("hit"), F.xxhash64(*[c for c in K.MODEL_COLUMNS if c not in (K.LABEL, "cancellation_code")]).alias("tie")), F.desc("risk"), "tie")
    size, larger = divmod(placed.count(), parts)
    border = larger * (size + 1)
    place = F.col("position")
    tenth = F.when(place < border, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - border) / max(1, size))) + 1
    return placed.groupBy(tenth.cast("int").alias("tenth")).agg(F.count("*").alias("flights"), F.sum("hit").alias("cancelled"), F.avg("risk").alias("mean_risk"))
