"""Grouped and global counting operators.

These work on any DataFrame.  Every grouped count is a hash aggregate with a
partial (map-side) step, so a hot key (one user holding a tenth of all rows)
is combined inside each task before the shuffle and costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import as_col

Keys = Sequence[str | Column]


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key.  Empty and NULL keys are groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_counts(df: DataFrame, keys: Keys, counts: str = "n", name: str = "n") -> DataFrame:
    """Sum an existing count column per key (or globally when ``keys`` is empty)."""
    total = F.coalesce(F.sum(counts), F.lit(0)).cast("bigint").alias(name)
    if not keys:
        return df.agg(total)
    return df.groupBy(*keys).agg(total)


def count_where(df: DataFrame, **predicates: Column) -> DataFrame:
    """Several conditional counts in one pass, one output column per predicate.

    The result always has one row; an empty input gives zeros.
    """
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def frequent_groups(df: DataFrame, keys: Keys, more_than: int, name: str = "n") -> DataFrame:
    """Groups holding strictly more than ``more_than`` rows, with their counts."""
    return count_by(df, *keys, name=name).where(F.col(name) > F.lit(more_than))


def count_groups(df: DataFrame, keys: Keys, having: Callable[[Column], Column],
                 name: str = "n") -> DataFrame:
    """Number of groups whose row count passes ``having`` (e.g. ``lambda n: n == 1``)."""
    sizes = count_by(df, *keys, name="_size")
    return sizes.agg(F.count_if(having(F.col("_size"))).alias(name))


def distinct_count(df: DataFrame, col: str | Column, name: str = "n") -> DataFrame:
    """Exact number of distinct non-NULL values; Spark plans it as two aggregation levels."""
    return df.agg(F.count_distinct(as_col(col)).alias(name))


def share(df: DataFrame, part: Column, whole: Column | None = None,
          name: str = "ratio") -> DataFrame:
    """Rows passing ``part`` among rows passing ``whole``, in one pass.

    NULL when no row passes ``whole``.  ``part`` is applied within ``whole``.
    """
    whole = F.lit(True) if whole is None else whole
    return df.agg(F.try_divide(F.count_if(whole & part).cast("double"),
                               F.nullif(F.count_if(whole), F.lit(0)).cast("double")).alias(name))


def smaller_over_larger(a: str | Column, b: str | Column) -> Column:
    """min(a, b) / max(a, b) as a double; NULL when the larger is zero."""
    a, b = as_col(a).cast("double"), as_col(b).cast("double")
    return F.try_divide(F.least(a, b), F.nullif(F.greatest(a, b), F.lit(0.0)))


