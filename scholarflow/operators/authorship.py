"""Authorship fact, warehouse dimensions and per-author citation metrics.

The h-index is computed without ever gathering an author's papers in one place:
authorships are first reduced to (author, citation count) -> multiplicity with a
map-side combine, so a prolific author with a third of all rows shrinks to at most
one row per distinct count before any shuffle. A running sum over those few rows
(highest count first) gives, per count c, how many papers have at least c
citations; the h-index is the largest ``min(c, papers with >= c)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.functions.publication import citation_count, is_valid_publication
from scholarflow.operators.cleaning import distinct_records

# Authorship rows of one author that a single task joins to the author's metrics.
ROWS_PER_TASK = 1_000_000


def explode_authors(df: DataFrame, keep: tuple[str, ...] = ("_id",)) -> DataFrame:
    """One row per (paper, author element) with its 1-based byline position.

    Adds ``author_rank``, ``author_id``, ``author_name`` and ``author_org``. Papers
    with NULL or empty author lists give no rows.
    """
    return df.select(*keep, F.posexplode("authors").alias("_pos", "_a")).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("author_rank"),
        F.col("_a._id").alias("author_id"),
        F.col("_a.name").alias("author_name"),
        F.col("_a.org").alias("author_org"),
    )


def author_rank_by_record(df: DataFrame, tiebreak: str = "title") -> DataFrame:
    """Number the records of each ``_id`` (1, 2, ... for re-crawls), as a window
    before exploding authors; every author of a unique record gets rank 1."""
    w = Window.partitionBy("_id").orderBy(F.col(tiebreak).asc_nulls_last())
    return df.withColumn("author_rank", F.row_number().over(w))


def author_dimension(authorships: DataFrame) -> DataFrame:
    """Distinct (author_id, author_rank) pairs; NULL ids form their own pairs."""
    return authorships.select("author_id", "author_rank").distinct()


def array_dimension(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct elements of an array column over papers with at least one author.

    Elements compare as exact strings; a NULL element is one value.
    """
    return (
        df.where(F.size("authors") > 0)
        .select(F.explode(col).alias(name))
        .distinct()
    )


def valid_papers(publications: DataFrame, keep: tuple[str | Column, ...]) -> DataFrame:
    """Publications without exact repeats that have authors and a 2+ piece title.

    Validity is a property of the row, so it is checked before the repeat removal
    and only ``keep`` (plus ``_id``; names or aliased expressions) is shuffled; the
    repeat check uses a fingerprint of the whole row.
    """
    return distinct_records(publications, keep=["_id", *keep], where=is_valid_publication())


def paper_authorships(publications: DataFrame, key: str = "author_id") -> DataFrame:
    """Authorship rows of valid papers with the parsed citation count ``c``.

    ``key`` is ``author_id`` (element ``_id``) or ``author_name`` (element name);
    elements with a NULL key are dropped. Only the array of keys and the count
    cross the repeat-removal shuffle.
    """
    field = "_id" if key == "author_id" else "name"
    papers = valid_papers(publications, keep=(
        F.transform("authors", lambda a: a[field]).alias("_keys"),
        citation_count("n_citation").alias("c"),
    ))
    return papers.select("c", F.explode("_keys").alias(key)).where(F.col(key).isNotNull())


def h_index(authorships: DataFrame, key: str = "author_id", citations: str = "c") -> DataFrame:
    """Per key: ``papers`` (authorships) and ``h_index`` over known counts.

    Keys none of whose authorships has a known (non-NULL) count give no row.
    """
    return h_index_of_counts(authorships.groupBy(key, citations).agg(F.count(F.lit(1)).alias("_n")), key, citations, "_n")


def h_index_of_counts(per_count: DataFrame, key: str = "author_id", citations: str = "c", times: str = "n") -> DataFrame:
    """``h_index`` from one row per key and citation count, with the number of such authorships."""
    running = Window.partitionBy(key).orderBy(F.col(citations).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_ge = per_count.withColumn("_ge", F.sum(times).over(running))
    return (
        with_ge.groupBy(key)
        .agg(
            F.sum(times).alias("papers"),
            F.sum(F.when(F.col(citations).isNotNull(), F.col(times))).alias("_known"),
            F.max(F.when(F.col(citations).isNotNull(), F.least(F.col(citations), F.col("_ge")))).alias("_h"),
        )
        .where(F.col("_known") > 0)
        .select(key, F.col("papers").cast("bigint"), F.greatest(F.col("_h"), F.lit(0)).cast("bigint").alias("h_index"))
    )


def author_citations(authorships: DataFrame, key: str = "author_id", citations: str = "c") -> DataFrame:
    """Per key, the known citation counts of its authorships, highest first.

    The list holds one value per authorship. Authorships are first reduced to
    (key, count) -> multiplicity with a map-side combine, so what is shuffled and
    gathered per key is bounded by its number of distinct counts; the list is
    expanded from those pairs at the end.
    """
    pairs = (
        authorships.where(F.col(citations).isNotNull())
        .groupBy(key, citations)
        .agg(F.count(F.lit(1)).cast("int").alias("_n"))
    )
    grouped = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(citations).alias("c"), F.col("_n").alias("n"))), asc=False).alias("_p")
    )
    return grouped.select(key, F.flatten(F.transform("_p", lambda p: F.array_repeat(p["c"], p["n"]))).alias("citations"))


def attach_h_index(authorship_rows: DataFrame, metrics: DataFrame, key: str = "author_id",
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner equi-join of authorship rows to the ``h_index`` table (authors without a
    row there drop out).

    The rows of an author with more than ``rows_per_task`` papers are dealt to several
    tasks and the author's metrics are copied to each. Only one author in every
    ``rows_per_task`` rows can have so many, so the list of them is broadcast.
    """
    salts = F.ceil(F.col("papers") / rows_per_task).cast("int")
    prolific = metrics.where(F.col("papers") > rows_per_task).select(key, salts.alias("_salts"))
    salt = F.pmod(F.xxhash64(*authorship_rows.columns), F.coalesce("_salts", F.lit(1)))
    rows = authorship_rows.join(F.broadcast(prolific), key, "left").withColumn("_salt", salt).drop("_salts")
    copies = metrics.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts.cast("long") - 1)))
    return rows.join(copies, [key, "_salt"]).drop("_salt")


def build_warehouse(papers: DataFrame) -> dict[str, DataFrame]:
    """Fact table (one row per paper and author, byline rank) and three dimensions."""
    fact = papers.select("*", F.posexplode("authors").alias("_pos", "_a")).select(
        *[c for c in papers.columns if c != "authors"],
        (F.col("_pos") + 1).cast("int").alias("author_rank"),
        F.col("_a._id").alias("author_id"),
    )
    return {
        "fact": fact,
        "authors": author_dimension(fact),
        "keywords": array_dimension(papers, "keywords", "keyword"),
        "fields_of_study": array_dimension(papers, "fos", "field_of_study"),
    }
