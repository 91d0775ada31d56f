"""Help while typing: completions of what was typed so far, and corrections of slips.

Queries are normalised keywords (no surrounding white space, lower case), and their
popularity is the number of users who searched them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.predicates import non_empty
from clicklens.functions.text import normalize_keyword
from clicklens.operators.ranking import top_k_per_group
from clicklens.plans.analytics import WHITE_SPACE_CODE_POINTS
from clicklens.session import ScratchTables


def query_users(log: DataFrame) -> DataFrame:
    """Every query with the number of its users."""
    searched = log.where(non_empty("uid")).select(normalize_keyword("keyword").alias("query"), "uid")
    return searched.where(non_empty("query")).distinct().groupBy("query").agg(F.count(F.lit(1)).alias("users"))


def query_completions(log: DataFrame, k: int = 10, max_typed: int = 20) -> DataFrame:
    """The ``k`` most popular queries for each beginning of up to ``max_typed`` characters."""
    longest = F.least(F.length("query") - 1, F.lit(max_typed))
    begun = query_users(log).where(F.length("query") > 1).select(
        F.explode(F.sequence(F.lit(1), longest)).alias("_typed"), "query", "users")
    typed = begun.select(F.substring("query", F.lit(1), F.col("_typed")).alias("typed"), "query", "users")
    return top_k_per_group(typed, ["typed"], [F.col("users").desc(), F.col("query").asc()], k)


_QUERY_USERS_SQL = """
q AS (SELECT query, count(DISTINCT uid) AS users FROM (
  SELECT lower(trim(keyword, """ + " || ".join(f"chr({c})" for c in WHITE_SPACE_CODE_POINTS) + """)) AS query, uid
  FROM search_log WHERE uid <> '') k
WHERE query <> '' GROUP BY query)
"""

QUERY_COMPLETIONS_SQL = "WITH " + _QUERY_USERS_SQL + """,
c AS (SELECT substring(query, 1, n) AS typed, query, users
      FROM (SELECT *, unnest(range(1, least(length(query) - 1, 20) + 1)) AS n FROM q) t)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY typed ORDER BY users DESC, query) AS INTEGER) AS position FROM c) o
WHERE position <= 10
"""

#: Odd number whose powers weigh the characters in ``shortened``.
_BASE = 0x9E3779B97F4A7C15


def shortened(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text and of what is left of it without each of its characters, and these characters.

    Hashes are sums of characters times powers of a number, so that all of them
    follow from two running sums.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    powers = np.full(len(chars), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    scrambled = (chars + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    scrambled ^= scrambled >> np.uint64(31)
    before = np.append(np.uint64(0), np.cumsum(scrambled * powers, dtype=np.uint64))
    one_back = np.uint64(pow(_BASE, -1, 1 << 64))
    return np.append(before[-1], before[:-1] + (before[-1] - before[1:]) * one_back), chars


def _slips(queries: DataFrame) -> DataFrame:
    """For each query a row for itself (``at`` -1) and for each character left out: (id, users, rest, at, letter)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text, users in zip(*(batch[c].to_pylist() for c in ("id", "query", "users"))):
                rest, chars = shortened(text)
                columns = (np.full(len(rest), number), np.full(len(rest), users), rest.view(np.int64),
                           np.arange(-1, len(chars)), np.append(0, chars).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["id", "users", "rest", "at", "letter"])

    return queries.mapInArrow(run, "id long, users long, rest long, at long, letter long")


def spelling_corrections(log: DataFrame, ratio: int = 10, min_length: int = 4) -> DataFrame:
    """The most popular query one slip away from each query that has at most a ``ratio``-th of its users.

    Two queries one slip apart become equal when the right character is left out of one or of
    both, so they meet on what is left.  Only queries of at least ``ratio`` users can correct others.
    """
    scratch = ScratchTables(log.sparkSession, "spelling-corrections")
    queries, _, seen = scratch.write(
        query_users(log).where(F.length("query") >= min_length).withColumn("id", F.monotonically_increasing_id()),
        "queries", most=F.max("users"))
    rare = _slips(queries.where(F.col("users") * ratio <= F.lit(seen["most"])))
    known = _slips(queries.where(F.col("users") >= ratio)).select(
        "rest", F.col("id").alias("known_id"), F.col("users").alias("known_users"),
        F.col("at").alias("known_at"), F.col("letter").alias("known_letter"))
    apart = F.col("at") - F.col("known_at")
    one_slip = ((F.col("at") == -1) | (F.col("known_at") == -1) | (apart == 0)
                | ((F.abs(apart) == 1) & (F.col("letter") == F.col("known_letter"))))
    met = rare.join(known, "rest").where((F.col("known_users") >= F.col("users") * ratio) & one_slip)
    pairs, _ = scratch.write(met.select("id", "known_id", "at", "known_at").dropDuplicates(["id", "known_id"]), "pairs")

    def without(text: str, at: str) -> F.Column:
        """The text without the character at the place, counted from 0; whole if that is -1."""
        left = F.concat(F.substring(text, F.lit(1), F.col(at)), F.substring(text, F.col(at) + 2, F.length(text)))
        return F.when(F.col(at) < 0, F.col(text)).otherwise(left)

    # Hashes may agree by chance, so the texts decide.
    known_queries = queries.select(F.col("id").alias("known_id"), F.col("query").alias("correction"),
                                   F.col("users").alias("correction_users"))
    sure = (pairs.join(queries, "id").join(known_queries, "known_id")
            .where(without("query", "at") == without("correction", "known_at")))
    best = top_k_per_group(sure, ["id"], [F.col("correction_users").desc(), F.col("correction").asc()], 1)
    return best.select("query", "users", "correction", "correction_users")


SPELLING_CORRECTIONS_SQL = "WITH " + _QUERY_USERS_SQL + """,
c AS (SELECT a.query, a.users, b.query AS correction, b.users AS correction_users
      FROM q a JOIN q b ON b.users >= 10 * a.users AND abs(length(a.query) - length(b.query)) <= 1
       AND length(a.query) >= 4 AND length(b.query) >= 4
      WHERE a.query <> b.query AND damerau_levenshtein(a.query, b.query) = 1)
SELECT query, users, correction, correction_users
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY correction_users DESC, correction) AS n FROM c) o WHERE n = 1
"""
