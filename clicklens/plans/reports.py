"""The ten click-log reports.

Each report is a function from a click-log DataFrame (columns of
``clicklens.schema.SEARCH_LOG_SCHEMA``; extra columns are ignored) to a small
result DataFrame.  Parameters default to the values the reports have always
used.  A ``*_compat`` variant keeps the legacy semantics behind report output
saved by earlier runs, so new results can be compared with old ones:

* its emptiness guards are always true, so empty users and keywords count;
* its record key joins fields with '_', so different tuples can collide;
* its top-k keeps one keyword per distinct count;
* its ratio step divides the smaller count by the larger, and negative ranks
  enter the numerators of the click shares but not their denominator;
* its URL test is a whole-string regex match, which line breaks defeat.

Every report is one scan of the columns it needs and at most one shuffle of
pre-aggregated rows.  The ``*_SQL`` constants state the same results in SQL
over a table named ``search_log`` (or ``log_lines``) and are used as
independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.predicates import (
    is_ranked, keyword_is, looks_like_url, looks_like_url_whole_match, non_empty, rank_at_most)
from clicklens.functions.text import null_as_empty
from clicklens.operators.counting import count_by, count_groups, distinct_count, share, smaller_over_larger
from clicklens.operators.ranking import top_k, top_k_frequencies
from clicklens.schema import DEFAULT_TERM, RECORD_KEY

# ---------------------------------------------------------------- report 1


def total_records(lines: DataFrame) -> DataFrame:
    """Number of raw log lines that are not the empty string (nothing is parsed)."""
    return lines.agg(F.count_if(non_empty("value")).alias("n"))


TOTAL_RECORDS_SQL = """
SELECT count(*) FILTER (WHERE value <> '') AS n FROM log_lines
"""

# ---------------------------------------------------------------- report 2


def nonempty_queries(log: DataFrame) -> DataFrame:
    """Rows whose keyword is neither NULL nor empty."""
    return log.agg(F.count_if(non_empty("keyword")).alias("n"))


def nonempty_queries_compat(log: DataFrame) -> DataFrame:
    """All rows: the legacy emptiness guard never rejects one."""
    return log.agg(F.count(F.lit(1)).alias("n"))


NONEMPTY_QUERIES_SQL = """
SELECT count(*) FILTER (WHERE keyword <> '') AS n FROM search_log
"""

NONEMPTY_QUERIES_COMPAT_SQL = """
SELECT count(*) AS n FROM search_log
"""

# ---------------------------------------------------------------- report 3


def record_key_counts(log: DataFrame) -> DataFrame:
    """Rows per record key (access_time, uid, keyword, url); NULL equals NULL."""
    return count_by(log, *RECORD_KEY)


def unrepeated_records(log: DataFrame) -> DataFrame:
    """Record keys held by exactly one row (not a distinct count).

    The record key is nearly unique, so this is the one report that shuffles
    about as many rows as it reads; partial aggregation still folds exact
    repeats that share a task.
    """
    return count_groups(log, RECORD_KEY, lambda n: n == 1)


def unrepeated_records_compat(log: DataFrame) -> DataFrame:
    """Report 3 keyed by the fields joined with '_', so tuples can collide."""
    joined = F.concat_ws("_", *[null_as_empty(c) for c in RECORD_KEY])
    return count_groups(log, [joined.alias("record")], lambda n: n == 1)


UNREPEATED_RECORDS_SQL = """
SELECT count(*) AS n FROM (
  SELECT 1 FROM search_log GROUP BY access_time, uid, keyword, url HAVING count(*) = 1) g
"""

UNREPEATED_RECORDS_COMPAT_SQL = """
SELECT count(*) AS n FROM (
  SELECT 1 FROM search_log
  GROUP BY coalesce(access_time, '') || '_' || coalesce(uid, '') || '_' || coalesce(keyword, '')
           || '_' || coalesce(url, '')
  HAVING count(*) = 1) g
"""

# ---------------------------------------------------------------- report 4


def distinct_users(log: DataFrame) -> DataFrame:
    """Exact number of distinct non-empty users."""
    return distinct_count(log.where(non_empty("uid")), "uid")


def distinct_users_compat(log: DataFrame) -> DataFrame:
    """Distinct users with NULL read as the empty string, which counts as a user."""
    return distinct_count(log, null_as_empty("uid"))


DISTINCT_USERS_SQL = """
SELECT count(DISTINCT uid) AS n FROM search_log WHERE uid <> ''
"""

DISTINCT_USERS_COMPAT_SQL = """
SELECT count(DISTINCT coalesce(uid, '')) AS n FROM search_log
"""

# ---------------------------------------------------------------- report 5


def keyword_counts(log: DataFrame) -> DataFrame:
    """Rows per exact keyword; the empty string and NULL are groups of their own."""
    return count_by(log, "keyword")


def top_keywords(log: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent non-empty keywords, ties by keyword in byte order."""
    counts = count_by(log.where(non_empty("keyword")), "keyword")
    return top_k(counts, "keyword", k)


def top_keywords_compat(log: DataFrame, k: int = 50) -> DataFrame:
    """The k highest distinct counts, each with the byte-wise greatest keyword holding it."""
    counts = count_by(log, null_as_empty("keyword").alias("keyword"))
    return top_k_frequencies(counts, "keyword", k)


TOP_KEYWORDS_SQL = """
SELECT keyword, count(*) AS n FROM search_log WHERE keyword <> ''
GROUP BY keyword ORDER BY n DESC, keyword LIMIT 50
"""

TOP_KEYWORDS_COMPAT_SQL = """
SELECT max(keyword) AS keyword, n FROM (
  SELECT coalesce(keyword, '') AS keyword, count(*) AS n FROM search_log
  GROUP BY coalesce(keyword, '')) g
GROUP BY n ORDER BY n DESC LIMIT 50
"""

# ---------------------------------------------------------------- report 6


def user_counts(log: DataFrame) -> DataFrame:
    """Rows per user; the empty string and NULL are groups of their own."""
    return count_by(log, "uid")


def heavy_user_count(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Non-empty users with strictly more than ``more_than`` rows."""
    return count_groups(log.where(non_empty("uid")), ["uid"], lambda n: n > more_than)


def heavy_user_count_compat(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Heavy users with NULL read as the empty user, who counts too."""
    return count_groups(log, [null_as_empty("uid").alias("uid")], lambda n: n > more_than)


HEAVY_USER_COUNT_SQL = """
SELECT count(*) AS n FROM (
  SELECT uid FROM search_log WHERE uid <> '' GROUP BY uid HAVING count(*) > 2) g
"""

HEAVY_USER_COUNT_COMPAT_SQL = """
SELECT count(*) AS n FROM (
  SELECT coalesce(uid, '') FROM search_log GROUP BY coalesce(uid, '') HAVING count(*) > 2) g
"""

# ---------------------------------------------------------------- report 7


def _heavy_share(per_user: DataFrame, more_than: int) -> DataFrame:
    return per_user.agg(
        F.try_divide(F.count_if(F.col("n") > more_than).cast("double"),
                     F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double")).alias("ratio"))


def heavy_user_share(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Heavy users over all non-empty users; NULL when there is no user."""
    return _heavy_share(count_by(log.where(non_empty("uid")), "uid"), more_than)


def heavy_user_share_compat(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Report 7 with the empty user counted in both numerator and denominator."""
    return _heavy_share(count_by(log, null_as_empty("uid").alias("uid")), more_than)


HEAVY_USER_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE n > 2) AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM (SELECT count(*) AS n FROM search_log WHERE uid <> '' GROUP BY uid) g
"""

HEAVY_USER_SHARE_COMPAT_SQL = """
SELECT CAST(count(*) FILTER (WHERE n > 2) AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM (SELECT count(*) AS n FROM search_log GROUP BY coalesce(uid, '')) g
"""

# ---------------------------------------------------------------- report 8


def top_rank_click_share(log: DataFrame, max_rank: int = 10) -> DataFrame:
    """Ranked rows (rank >= 0) with rank <= ``max_rank``, over ranked rows."""
    return share(log, rank_at_most("rank", max_rank), whole=is_ranked("rank"))


def top_rank_click_share_compat(log: DataFrame, max_rank: int = 10) -> DataFrame:
    """Rows with rank <= max_rank (negatives too) against ranked rows, smaller over larger."""
    counts = log.agg(F.count_if(rank_at_most("rank", max_rank)).alias("a"),
                     F.count_if(is_ranked("rank")).alias("b"))
    return counts.select(smaller_over_larger("a", "b").alias("ratio"))


TOP_RANK_CLICK_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE rank <= 10) AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM search_log WHERE rank >= 0
"""

TOP_RANK_CLICK_SHARE_COMPAT_SQL = """
SELECT CAST(least(a, b) AS DOUBLE) / nullif(greatest(a, b), 0) AS ratio FROM (
  SELECT count(*) FILTER (WHERE rank <= 10) AS a, count(*) FILTER (WHERE rank >= 0) AS b
  FROM search_log) g
"""

# ---------------------------------------------------------------- report 9


def direct_url_share(log: DataFrame, marker: str = "www") -> DataFrame:
    """Ranked rows whose keyword contains ``marker``, over ranked rows."""
    return share(log, looks_like_url("keyword", marker), whole=is_ranked("rank"))


def direct_url_share_compat(log: DataFrame, marker: str = "www") -> DataFrame:
    """Whole-string pattern matches at any rank against ranked rows, smaller over larger."""
    counts = log.agg(F.count_if(looks_like_url_whole_match("keyword", marker)).alias("a"),
                     F.count_if(is_ranked("rank")).alias("b"))
    return counts.select(smaller_over_larger("a", "b").alias("ratio"))


DIRECT_URL_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE contains(keyword, 'www')) AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM search_log WHERE rank >= 0
"""

DIRECT_URL_SHARE_COMPAT_SQL = """
SELECT CAST(least(a, b) AS DOUBLE) / nullif(greatest(a, b), 0) AS ratio FROM (
  SELECT count(*) FILTER (WHERE contains(keyword, 'www')
                          AND NOT regexp_matches(keyword, '[\\n\\r\\x{85}\\x{2028}\\x{2029}]')) AS a,
         count(*) FILTER (WHERE rank >= 0) AS b
  FROM search_log) g
"""

# ---------------------------------------------------------------- report 10


def repeat_searchers(log: DataFrame, keyword: str = DEFAULT_TERM, more_than: int = 3) -> DataFrame:
    """Users with strictly more than ``more_than`` rows for one exact keyword.

    The equality reaches the Parquet scan as a pushed filter.  A NULL user is
    read as the empty string, a user of its own.
    """
    rows = log.where(keyword_is("keyword", keyword))
    counts = count_by(rows, null_as_empty("uid").alias("uid"))
    return (counts.where(F.col("n") > more_than)
            .select("uid", F.lit(keyword).alias("keyword"), "n"))


REPEAT_SEARCHERS_SQL = """
SELECT coalesce(uid, '') AS uid, keyword, count(*) AS n FROM search_log
WHERE keyword = '仙剑奇侠传'
GROUP BY coalesce(uid, ''), keyword HAVING count(*) > 3
"""
