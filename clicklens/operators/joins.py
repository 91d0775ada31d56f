"""Pairing two keyed counts and dividing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ratio_of(numerator: DataFrame, denominator: DataFrame, on: Sequence[str],
             numerator_col: str = "numerator", denominator_col: str = "denominator",
             name: str = "ratio") -> DataFrame:
    """Inner-join two count tables on ``on`` and divide.

    Both inputs must be unique on ``on``; a key missing on either side gives no
    row, and a zero denominator gives NULL.  The join is left to the planner:
    adaptive execution broadcasts a side only when its runtime size is small.
    """
    joined = numerator.join(denominator, list(on), "inner")
    ratio = F.try_divide(F.col(numerator_col).cast("double"),
                         F.nullif(F.col(denominator_col).cast("double"), F.lit(0.0)))
    return joined.select(*on, numerator_col, denominator_col, ratio.alias(name))
