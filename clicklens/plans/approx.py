"""Approximate reports with stated error bounds.

These trade exactness for bounded memory and less shuffling on very large
logs: HyperLogLog++ for distinct users (sketches merge instead of shuffling
every user), a frequent-items sketch for the top keywords, Greenwald-Khanna
quantiles for user activity, and Bernoulli row sampling for click shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.predicates import is_ranked, non_empty, rank_at_most
from clicklens.functions.text import access_day
from clicklens.operators.counting import count_by
from clicklens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five deviations.
DISTINCT_RSD = 0.01


def approx_distinct_users(log: DataFrame, relative_error: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-empty users."""
    users = log.where(non_empty("uid"))
    return users.agg(approx_distinct("uid", relative_error).cast("double").alias("n_estimate"))


def approx_distinct_users_daily(log: DataFrame, relative_error: float = DISTINCT_RSD) -> DataFrame:
    """Per access day: estimated distinct non-empty users and the exact row count."""
    rows = log.select(access_day().alias("day"), "uid").where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        approx_distinct(F.when(non_empty("uid"), F.col("uid")), relative_error)
        .cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("rows"))


def approx_top_keywords(log: DataFrame, k: int = 50, error: float = 0.001) -> DataFrame:
    """The k keywords with the highest estimated counts, each estimate within ``error`` x N.

    N is the number of rows with a keyword.
    """
    top = heavy_hitters(log.where(non_empty("keyword")), "keyword", k, error)
    return top.select("keyword", F.col("count").cast("double").alias("n_estimate"))


def approx_user_activity_quantiles(log: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                                   rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles of rows per non-empty user, one row per probability."""
    per_user = count_by(log.where(non_empty("uid")), "uid", name="c")
    qs = per_user.agg(approx_quantiles("c", list(probabilities), rank_error).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probabilities]).alias("q"),
                         F.col("values").alias("value"))
    return qs.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value"))


def sampled_click_counters(log: DataFrame, fraction: float = 0.01, seed: int = 17,
                           max_rank: int = 10) -> DataFrame:
    """Top-rank click share estimated from a random sample of rows.

    A row enters the sample with probability ``fraction``, by a hash of the seed
    and the row's place in its Parquet file.  So the same seed over the same
    files gives the same sample, however Spark splits them; ``log`` must come
    straight from Parquet.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    ranked = log.where((draw < F.lit(fraction * (1 << 32))) & is_ranked("rank"))
    return ranked.agg(
        F.count(F.lit(1)).alias("sampled_ranked"),
        F.try_divide(F.count_if(rank_at_most("rank", max_rank)).cast("double"),
                     F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double")).alias("share_estimate"))
