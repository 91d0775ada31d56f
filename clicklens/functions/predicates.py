"""Row predicates used by the reports, as JVM-side Column expressions.

All of them are plain Spark expressions, so they stay inside whole-stage
code generation.  Each is written as ``col IS NOT NULL AND <test>``: that is
never NULL (FALSE AND NULL is FALSE), so it composes safely inside
``count_if`` and under negation, and both parts reach the Parquet scan as
pushed filters when used in ``where``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.functions.text import as_col

# Characters before which a Java regex '.' stops matching: a keyword holding
# one of them is never URL-like under the whole-string pattern match.
LINE_BREAK_CHARS = "\n\r\u0085\u2028\u2029"


def non_empty(col: str | Column) -> Column:
    """True when the value is neither NULL nor the empty string.

    A value of only spaces is not empty.  NULL yields false, never NULL, so the
    predicate composes safely inside ``count_if``.
    """
    c = as_col(col)
    return c.isNotNull() & (c != F.lit(""))


def keyword_is(col: str | Column, term: str) -> Column:
    """Exact, byte-for-byte equality with ``term``."""
    return as_col(col) == F.lit(term)


def rank_at_most(col: str | Column, max_rank: int = 10) -> Column:
    """Rank not NULL and at most ``max_rank``; negative ranks included."""
    c = as_col(col)
    return c.isNotNull() & (c <= F.lit(max_rank))


def is_ranked(col: str | Column) -> Column:
    """Rank not NULL and >= 0 (zero is a valid rank)."""
    c = as_col(col)
    return c.isNotNull() & (c >= F.lit(0))


def looks_like_url(col: str | Column, marker: str = "www") -> Column:
    """Keyword contains ``marker`` as a case-sensitive substring."""
    c = as_col(col)
    return c.isNotNull() & c.contains(F.lit(marker))


def looks_like_url_whole_match(col: str | Column, marker: str = "www") -> Column:
    """The legacy whole-string pattern match ``.*www.*``.

    A regex '.' does not cross line breaks, so a keyword holding one of
    ``LINE_BREAK_CHARS`` never matches even if it contains the marker.
    """
    c = as_col(col)
    no_breaks = ~c.rlike("[" + LINE_BREAK_CHARS + "]")
    return c.isNotNull() & c.contains(F.lit(marker)) & no_breaks
