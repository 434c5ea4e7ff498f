"""Row filters and projections over publication and flight records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.publication import (
    is_numeric_issn,
    is_present,
    is_valid_publication,
    row_fingerprint,
)


def distinct_records(df: DataFrame, key: str = "_id", keep: Sequence[str | Column] | None = None,
                     where: Column | None = None) -> DataFrame:
    """Drop exact repeated rows, comparing every column (nested ones included).

    Each row is fingerprinted on the executors (two hashes of its JSON form) and
    only ``keep`` (column names or aliased expressions) plus the fingerprint is
    shuffled: rows are repeats when ``key`` and both hashes agree. ``where``, a
    condition on the row's own values, is applied before the shuffle (repeats
    agree on it). With ``keep=None`` all columns are kept.
    """
    cols = df.columns
    keep = list(cols if keep is None else keep)
    if not any(isinstance(k, str) and k == key for k in keep):
        keep = [key] + keep
    source = df if where is None else df.where(where)
    return (
        source.select(*keep, *row_fingerprint(*cols))
        .dropDuplicates([key, "_fp1", "_fp2"])
        .drop("_fp1", "_fp2")
    )


def valid_publications(df: DataFrame, min_words: int = 2, drop_empty_authors: bool = False) -> DataFrame:
    """Rows with non-NULL authors and a title of ``min_words``+ pieces split on one space.

    An empty author list passes unless ``drop_empty_authors``; 'a ' has two pieces.
    """
    cond = is_valid_publication(min_words)
    if drop_empty_authors:
        cond = cond & (F.size("authors") > 0)
    return df.where(cond)


def numeric_issn(df: DataFrame, col: str = "issn") -> DataFrame:
    """Rows whose ISSN is non-empty and only digits."""
    return df.where(is_numeric_issn(col))


def require_present(df: DataFrame, cols: Sequence[str] = ("volume", "issue")) -> DataFrame:
    """Rows where every listed column is not NULL, '' or 'null'."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c)
    return df.where(cond)


def with_unnamed_author(df: DataFrame) -> DataFrame:
    """Rows where some author has a NULL name."""
    return df.where(F.exists("authors", lambda a: a["name"].isNull()))


def filter_language(df: DataFrame, lang: str = "en") -> DataFrame:
    """Exact, case-sensitive language filter (pushed down to the scan)."""
    return df.where(F.col("lang") == lang)


def non_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose array column is NULL or empty."""
    return df.where(F.size(col) > 0)


def project(df: DataFrame, keep: Sequence[str] | None = None, drop_containing: str | None = "unnamed") -> DataFrame:
    """Drop columns whose name contains a marker (case-insensitive), then keep a list."""
    if drop_containing:
        marker = drop_containing.lower()
        df = df.select(*[c for c in df.columns if marker not in c.lower()])
    return df.select(*keep) if keep is not None else df


def fill_nulls(df: DataFrame, values: Mapping[str, str] | str) -> DataFrame:
    """Per-column or all-string defaults for NULLs."""
    return df.fillna(values)


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column."""
    return df.dropna(subset=list(cols))
