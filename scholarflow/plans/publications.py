"""Jobs over the crawled publication records: cleaning, warehouse tables and
author metrics.

Each job takes the Spark session and the folder that holds the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarflow.config import new_output_dir
from scholarflow.functions.publication import (
    author_first_names as first_names_expr,
)
from scholarflow.functions.publication import (
    citation_count,
    clean_number,
    publication_type,
)
from scholarflow.operators import authorship as A
from scholarflow.operators import cleaning as C
from scholarflow.operators import stats as S
from scholarflow.sources.files import write_table
from scholarflow.sources.tables import load_table

PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def publications(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "publications")


def author_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """Papers (authorships) and h-index per author id over valid, de-duplicated papers."""
    return A.h_index(A.paper_authorships(publications(spark, folder), "author_id"), "author_id")


def h_index_by_author_name(spark: SparkSession, folder: str) -> DataFrame:
    """The same metric grouped by the author name as written, merging namesakes."""
    return A.h_index(A.paper_authorships(publications(spark, folder), "author_name"), "author_name")


def top_h_index_authors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k authors with the highest h-index (then most papers, then smallest id)."""
    metrics = author_h_index(spark, folder)
    order = [F.col("h_index").desc(), F.col("papers").desc(), F.col("author_id").asc()]
    top = metrics.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "author_id", "papers", "h_index",
    )


def authorships_with_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """Authorship rows of valid papers joined to their author's h-index.

    The metrics are computed from the same authorship rows that they are joined to.
    """
    slim_authors = F.transform("authors", lambda a: F.struct(a["_id"].alias("_id"), a["name"].alias("name")))
    papers = A.valid_papers(publications(spark, folder), keep=("title", "n_citation", slim_authors.alias("authors")))
    rows = papers.select(
        "_id", "title", "n_citation", citation_count("n_citation").alias("c"), F.explode("authors").alias("_a")
    ).select(
        "_id", "title", "n_citation", "c",
        F.col("_a._id").alias("author_id"), F.col("_a.name").alias("author_name"),
    ).where(F.col("author_id").isNotNull())
    metrics = A.h_index(rows.select("author_id", "c"), "author_id")
    return A.attach_h_index(rows, metrics).select(
        "_id", "title", "n_citation", "author_id", "author_name", "h_index"
    )


def author_citation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per author id, its known citation counts, highest first."""
    return A.author_citations(A.paper_authorships(publications(spark, folder), "author_id"), "author_id")


def top_cited_papers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k valid papers with the most citations (largest known count per _id)."""
    papers = A.valid_papers(publications(spark, folder), keep=(citation_count("n_citation").alias("c"),))
    per_paper = (
        papers.where(F.col("c").isNotNull())
        .groupBy("_id")
        .agg(F.max("c").alias("citations"))
    )
    return S.rank_by(per_paper, "citations", "_id", k).select("rank", "_id", "citations")


def authorship_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened fact: one row per paper and author element, with byline position."""
    return A.explode_authors(publications(spark, folder)).select(
        "_id", "author_rank", "author_id", "author_name", "author_org"
    )


def author_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return A.author_dimension(A.explode_authors(publications(spark, folder)))


def keyword_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return A.array_dimension(publications(spark, folder), "keywords", "keyword")


def field_of_study_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return A.array_dimension(publications(spark, folder), "fos", "field_of_study")


def english_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.row_counts(publications(spark, folder), english=F.col("lang") == "en")


def _known_counts(spark: SparkSession, folder: str) -> DataFrame:
    papers = A.valid_papers(publications(spark, folder), keep=(citation_count("n_citation").alias("c"),))
    return papers.select("c")


def citation_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of known citation counts of valid papers."""
    return S.profile(_known_counts(spark, folder), "c")


def citation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return S.histogram(spark, _known_counts(spark, folder), "c")


def approx_citation_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_percentiles(_known_counts(spark, folder).where(F.col("c").isNotNull()), "c", PERCENTILES)


def approx_author_count(spark: SparkSession, folder: str) -> DataFrame:
    ids = publications(spark, folder).select(F.explode(F.transform("authors", lambda a: a["_id"])).alias("id"))
    return S.approx_distinct(ids, "id")


def numeric_issn_papers(spark: SparkSession, folder: str) -> DataFrame:
    return C.numeric_issn(publications(spark, folder)).select("_id", "issn")


def papers_with_volume_issue(spark: SparkSession, folder: str) -> DataFrame:
    return C.require_present(publications(spark, folder), ("volume", "issue")).select("_id", "volume", "issue")


def papers_with_unnamed_author(spark: SparkSession, folder: str) -> DataFrame:
    unnamed = F.exists("authors", lambda a: a["name"].isNull())
    return C.distinct_records(publications(spark, folder), where=unnamed, keep=[
        "_id", "title",
        F.size("authors").cast("int").alias("n_authors"),
        F.size(F.filter("authors", lambda a: a["name"].isNull())).cast("int").alias("unnamed"),
    ])


def clean_volume_issue(spark: SparkSession, folder: str) -> DataFrame:
    return publications(spark, folder).select(
        "_id", clean_number("volume").alias("volume_clean"), clean_number("issue").alias("issue_clean")
    )


def publication_types(spark: SparkSession, folder: str) -> DataFrame:
    return publications(spark, folder).select("_id", publication_type().alias("pub_type"))


def author_first_names(spark: SparkSession, folder: str) -> DataFrame:
    return (
        publications(spark, folder)
        .where(F.col("authors").isNotNull())
        .select("_id", first_names_expr("authors").alias("first_names"))
    )


def publication_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    typed = A.valid_papers(publications(spark, folder), keep=(
        publication_type().alias("pub_type"), citation_count("n_citation").alias("c"),
    ))
    return S.grouped_profile(typed, "pub_type", "c")


def publication_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table (one row per paper and author, byline rank) and the author,
    keyword and field-of-study dimensions, written as Parquet; returns the fact."""
    out = new_output_dir(spark, "warehouse")
    for name, table in A.build_warehouse(publications(spark, folder)).items():
        write_table(table, f"{out}/{name}")
    return spark.read.parquet(f"{out}/fact")
