"""Column expressions over publication records.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = ("", "null")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def citation_count(n_citation: str | Column = "n_citation") -> Column:
    """Citation count as a bigint: the text trimmed of spaces when it is an
    optionally signed decimal integer, else NULL ('', 'null', '1,024', NULL)."""
    t = F.trim(_col(n_citation))
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("bigint"))


def title_pieces(title: str | Column = "title") -> Column:
    """Number of pieces of the title split on single spaces (NULL for a NULL title)."""
    return F.size(F.split(_col(title), " "))


def is_valid_publication(min_words: int = 2) -> Column:
    """Authors present (an empty list passes) and a title of ``min_words`` or more pieces."""
    return F.col("authors").isNotNull() & (title_pieces("title") >= min_words)


def is_present(c: str | Column) -> Column:
    """Not NULL, not '' and not the text 'null' (case-sensitive)."""
    v = _col(c)
    return v.isNotNull() & ~v.isin(*MISSING_TEXT)


def is_numeric_issn(issn: str | Column = "issn") -> Column:
    """Non-empty and only ASCII digits."""
    return _col(issn).rlike(r"\A[0-9]+\z")


def clean_number(c: str | Column) -> Column:
    """Keep only digits and dots, in order: '12-13' -> '1213', 'Vol. 7' -> '.7'."""
    return F.regexp_replace(_col(c), r"[^0-9.]", "")


def publication_type(raw: str | Column = "venue.raw", volume: str | Column = "volume",
                     issue: str | Column = "issue") -> Column:
    """'workshop' when the venue text has '@'; else 'journal' when volume or issue is
    neither NULL nor ''; else 'conference'."""
    r, v, i = _col(raw), _col(volume), _col(issue)
    has_at = F.coalesce(F.instr(r, "@") > 0, F.lit(False))
    numbered = (v.isNotNull() & (v != "")) | (i.isNotNull() & (i != ""))
    return F.when(has_at, "workshop").when(numbered, "journal").otherwise("conference")


def first_name(name: str | Column) -> Column:
    """Text before the first space ('' when the name starts with one)."""
    return F.substring_index(_col(name), " ", 1)


def author_first_names(authors: str | Column = "authors") -> Column:
    """Comma-joined first names of the authors in byline order; NULL names skipped."""
    named = F.filter(_col(authors), lambda a: a["name"].isNotNull())
    return F.array_join(F.transform(named, lambda a: F.substring_index(a["name"], " ", 1)), ",")


def primary_domain(fos: str | Column = "fos") -> Column:
    """First field of study; NULL for a NULL or empty list."""
    return F.get(_col(fos), 0)


def document_text(title: str | Column = "title", abstract: str | Column = "abstract") -> Column:
    """Title and abstract joined by one space, NULLs read as ''."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(abstract), F.lit("")))


def row_fingerprint(*cols: str) -> list[Column]:
    """Two independent hashes of the JSON form of the given columns.

    JSON keeps NULLs and nesting apart (unlike chaining column hashes, where a
    value moving between two NULL-able columns hashes the same). Together with a
    key column they identify exact repeats without shuffling whole rows.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in cols]))
    return [F.xxhash64(doc).alias("_fp1"), F.hash(doc).alias("_fp2")]
