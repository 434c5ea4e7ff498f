"""Prepare a document table for language-model training.

The stages run in order, each on all rows that the one before kept, written as Parquet between
them: unfit documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, secrets are blanked out, and sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scholarflow.llm.decontaminate import with_overlap
from scholarflow.llm.mixing import DOMAIN_WEIGHTS, language_tree, mixed_sources
from scholarflow.llm.near_duplicates import without_near_duplicates
from scholarflow.llm.quality import with_quality
from scholarflow.llm.secret_scan import redacted
from scholarflow.llm.storage import stored
from scholarflow.sources.tables import load_table


def drop_unfit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return with_quality(docs, load_table(spark, folder, "labels")).where(~F.col("rejected")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    marked = with_overlap(docs, load_table(spark, folder, "benchmark"), into="overlap")
    return marked.where("overlap.n_hit = 0").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    cleaned = docs.withColumn("text", redacted(F.col("text")))
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents by epoch, in the proportions of the language and source tree."""
    return mixed_sources(docs, language_tree(), DOMAIN_WEIGHTS)


STAGES = [
    ("quality classifier", drop_unfit),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret scan", blank_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
