"""Bounded-memory summaries for approximate answers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, k: int, error: float) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with estimated counts: (``key``, ``count``).

    Each estimate is within ``error`` x N of the true count, N being the number
    of rows.  The frequent-items sketch behind it errs by at most 3.5 over the
    size of its table, which has room for a third more than the tracked items.
    """
    tracked = max(k, math.ceil(3.5 / error))
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF(key, "count")


def approx_distinct(col: str, relative_error: float = 0.01) -> F.Column:
    """HyperLogLog++ distinct count with the given relative standard deviation."""
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: str, probabilities: list[float], rank_error: float) -> F.Column:
    """Greenwald-Khanna quantiles whose rank error is at most ``rank_error``."""
    accuracy = max(100, int(round(10.0 / rank_error)))
    return F.percentile_approx(col, probabilities, accuracy)
