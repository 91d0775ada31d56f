"""Count tables and click analytics over the click log.

Each function takes a click-log DataFrame and returns a lazily built result.
Grouped counts aggregate partially before the shuffle, so hot users and hot
keywords cost one row per task.  Totals used as denominators come from scalar
subqueries (one small extra job), never from a cross join or a window over
the whole table.  The ``*_SQL`` constants state the same results over a table
named ``search_log`` and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.predicates import is_ranked, looks_like_url, non_empty, rank_at_most
from clicklens.functions.text import access_day, access_hour, click_timestamp, normalize_keyword, null_as_empty, url_host
from clicklens.operators.counting import count_by, count_where, frequent_groups, sum_counts
from clicklens.operators.ranking import top_k_per_group
from clicklens.schema import RECORD_KEY
from clicklens.session import ScratchTables


def record_counts(log: DataFrame) -> DataFrame:
    """Rows per record key (access_time, uid, keyword, url)."""
    return count_by(log, *RECORD_KEY)


RECORD_COUNTS_SQL = """
SELECT access_time, uid, keyword, url, count(*) AS n FROM search_log
GROUP BY access_time, uid, keyword, url
"""


def summed_counts(log: DataFrame) -> DataFrame:
    """Per-record counts rolled up to per-user totals by summing them."""
    return sum_counts(record_counts(log), ["uid"])


USER_COUNTS_SQL = """
SELECT uid, count(*) AS n FROM search_log GROUP BY uid
"""

KEYWORD_COUNTS_SQL = """
SELECT keyword, count(*) AS n FROM search_log GROUP BY keyword
"""


def heavy_users(log: DataFrame, more_than: int = 2) -> DataFrame:
    """Users (empty and NULL included as groups) with more than ``more_than`` rows."""
    return frequent_groups(log, ["uid"], more_than)


HEAVY_USERS_SQL = """
SELECT uid, count(*) AS n FROM search_log GROUP BY uid HAVING count(*) > 2
"""


def click_counters(log: DataFrame, max_rank: int = 10, marker: str = "www") -> DataFrame:
    """Top-ranked clicks, ranked clicks and URL-like queries, counted in one pass."""
    return count_where(
        log,
        top_rank_clicks=rank_at_most("rank", max_rank),
        ranked_clicks=is_ranked("rank"),
        url_like_queries=looks_like_url("keyword", marker),
    )


CLICK_COUNTERS_SQL = """
SELECT count(*) FILTER (WHERE rank <= 10) AS top_rank_clicks,
       count(*) FILTER (WHERE rank >= 0) AS ranked_clicks,
       count(*) FILTER (WHERE contains(keyword, 'www')) AS url_like_queries
FROM search_log
"""


def rank_histogram(log: DataFrame) -> DataFrame:
    """Rows per rank value (NULL is a value) and each value's share of all rows."""
    total = log.select(F.count(F.lit(1))).scalar()
    return (count_by(log, "rank")
            .select("rank", "n", F.try_divide(F.col("n").cast("double"), total).alias("share")))


RANK_HISTOGRAM_SQL = """
SELECT rank, count(*) AS n, count(*) / (SELECT count(*) FROM search_log) AS share
FROM search_log GROUP BY rank
"""


def url_like_keywords(log: DataFrame, marker: str = "www") -> DataFrame:
    """Keywords containing ``marker`` with their rows and ranked rows."""
    rows = log.where(looks_like_url("keyword", marker))
    return rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(is_ranked("rank")).alias("ranked"))


URL_LIKE_KEYWORDS_SQL = """
SELECT keyword, count(*) AS n, count(*) FILTER (WHERE rank >= 0) AS ranked
FROM search_log WHERE contains(keyword, 'www') GROUP BY keyword
"""


def keyword_user_counts(log: DataFrame) -> DataFrame:
    """Rows per (user, keyword) pair."""
    return count_by(log, "uid", "keyword")


KEYWORD_USER_COUNTS_SQL = """
SELECT uid, keyword, count(*) AS n FROM search_log GROUP BY uid, keyword
"""


def repeat_searchers_all_keywords(log: DataFrame, more_than: int = 3) -> DataFrame:
    """For every non-empty keyword, users with more than ``more_than`` rows of it."""
    rows = log.where(non_empty("keyword"))
    return frequent_groups(rows, [null_as_empty("uid").alias("uid"), "keyword"], more_than)


REPEAT_SEARCHERS_ALL_KEYWORDS_SQL = """
SELECT coalesce(uid, '') AS uid, keyword, count(*) AS n FROM search_log
WHERE keyword <> '' GROUP BY coalesce(uid, ''), keyword HAVING count(*) > 3
"""


def top_keywords_per_day(log: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent non-empty keywords of each access day, numbered 1..k.

    Spark pushes the per-day limit below the shuffle, so a task sends at most
    k keywords per day however many keywords a day has.
    """
    rows = log.where(non_empty("keyword")).select(access_day().alias("day"), "keyword")
    counts = count_by(rows.where(F.col("day").isNotNull()), "day", "keyword")
    ranked = top_k_per_group(counts, ["day"], [F.col("n").desc(), F.col("keyword").asc()], k)
    return ranked.select("day", "keyword", "n", F.col("position").cast("int"))


TOP_KEYWORDS_PER_DAY_SQL = """
SELECT day, keyword, n, CAST(position AS INTEGER) AS position FROM (
  SELECT day, keyword, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, keyword) AS position
  FROM (SELECT substr(access_time, 1, 8) AS day, keyword, count(*) AS n FROM search_log
        WHERE regexp_full_match(access_time, '[0-9]{14}') AND keyword <> ''
        GROUP BY 1, 2) c) r
WHERE position <= 50
"""


def keyword_url_clicks(log: DataFrame) -> DataFrame:
    """Clicks per (keyword, url) and each url's share of its keyword's clicks.

    Keyword totals are written first and joined back.  The join then reads plain
    shuffles, so adaptive execution can split a keyword with very many urls.
    """
    rows = log.where(non_empty("keyword") & non_empty("url"))
    pairs = count_by(rows, "keyword", "url")
    totals, _ = ScratchTables(log.sparkSession, "keyword-urls").write(count_by(rows, "keyword", name="total"), "totals")
    return (pairs.join(totals, "keyword")
            .select("keyword", "url", "n", (F.col("n") / F.col("total")).alias("share")))


KEYWORD_URL_CLICKS_SQL = """
SELECT keyword, url, n, n / sum(n) OVER (PARTITION BY keyword) AS share FROM (
  SELECT keyword, url, count(*) AS n FROM search_log
  WHERE keyword <> '' AND url <> '' GROUP BY keyword, url) p
"""


def host_clicks(log: DataFrame) -> DataFrame:
    """Clicks and distinct non-empty users per clicked web host."""
    rows = log.select(url_host("url").alias("host"), "uid").where(F.col("host").isNotNull())
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct(F.when(non_empty("uid"), F.col("uid"))).alias("users"))


HOST_CLICKS_SQL = """
SELECT host, count(*) AS clicks, count(DISTINCT uid) FILTER (WHERE uid <> '') AS users FROM (
  SELECT translate(regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*', 0),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, uid
  FROM search_log WHERE strpos(url, '://') > 0) h
GROUP BY host
"""


def normalized_keyword_counts(log: DataFrame) -> DataFrame:
    """Counts per keyword after trimming white space and lower-casing, with spellings merged."""
    rows = log.select(normalize_keyword("keyword").alias("norm"), "keyword")
    return (rows.where(non_empty("norm"))
            .groupBy("norm").agg(F.count(F.lit(1)).alias("n"),
                                 F.count_distinct("keyword").alias("spellings")))


# The Unicode White_Space characters, as code points: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE_CODE_POINTS = (9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196,
                           8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)

NORMALIZED_KEYWORD_COUNTS_SQL = """
SELECT norm, count(*) AS n, count(DISTINCT keyword) AS spellings FROM (
  SELECT lower(trim(keyword, """ + " || ".join(f"chr({c})" for c in WHITE_SPACE_CODE_POINTS) + """)) AS norm,
         keyword
  FROM search_log) k
WHERE norm <> '' GROUP BY norm
"""


def user_keyword_diversity(log: DataFrame) -> DataFrame:
    """Per non-empty user: rows, distinct non-empty keywords and rows per keyword."""
    rows = log.where(non_empty("uid"))
    per_user = rows.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(non_empty("keyword"), F.col("keyword"))).alias("keywords"))
    return per_user.withColumn(
        "per_keyword", F.try_divide(F.col("n").cast("double"),
                                    F.nullif(F.col("keywords"), F.lit(0)).cast("double")))


USER_KEYWORD_DIVERSITY_SQL = """
SELECT uid, count(*) AS n, count(DISTINCT keyword) FILTER (WHERE keyword <> '') AS keywords,
       count(*) / nullif(count(DISTINCT keyword) FILTER (WHERE keyword <> ''), 0) AS per_keyword
FROM search_log WHERE uid <> '' GROUP BY uid
"""


def daily_new_users(log: DataFrame) -> DataFrame:
    """Active and first-seen users per access day.

    Both counts come from the same (day, user) aggregate, whose shuffle Spark
    reuses; no window over a user's history is needed.
    """
    rows = (log.where(non_empty("uid"))
            .select(access_day().alias("day"), "uid").where(F.col("day").isNotNull()))
    user_days = rows.distinct()
    active = count_by(user_days, "day", name="active")
    first = user_days.groupBy("uid").agg(F.min("day").alias("day"))
    new = count_by(first, "day", name="new_users")
    return (active.join(new, "day", "left")
            .select("day", "active", F.coalesce("new_users", F.lit(0)).alias("new_users")))


DAILY_NEW_USERS_SQL = """
WITH d AS (SELECT DISTINCT substr(access_time, 1, 8) AS day, uid FROM search_log
           WHERE regexp_full_match(access_time, '[0-9]{14}') AND uid <> ''),
     f AS (SELECT uid, min(day) AS day FROM d GROUP BY uid)
SELECT a.day, a.active, coalesce(n.new_users, 0) AS new_users
FROM (SELECT day, count(*) AS active FROM d GROUP BY day) a
LEFT JOIN (SELECT day, count(*) AS new_users FROM f GROUP BY day) n ON a.day = n.day
"""


def late_rows_by_day(log: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per access day: rows, rows stored more than ``lateness_seconds`` after the click,
    and the largest delay in whole seconds (rounded down, may be negative)."""
    clicked = click_timestamp("access_time")
    delay_us = F.unix_micros("received_at") - F.unix_micros(clicked)
    rows = (log.select(access_day().alias("day"), delay_us.alias("delay_us"))
            .where(F.col("day").isNotNull()))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_us") > F.lit(lateness_seconds * 1_000_000)).alias("late"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))


LATE_ROWS_BY_DAY_SQL = """
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT substr(access_time, 1, 8) AS day,
             epoch_us(received_at) - epoch_us(try_strptime(access_time, '%Y%m%d%H%M%S')) AS delay_us
      FROM search_log WHERE regexp_full_match(access_time, '[0-9]{14}')) r
GROUP BY day
"""


def suspected_bots(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Non-empty users holding more than ``min_share`` of all rows."""
    total = log.select(F.count(F.lit(1))).scalar()
    per_user = log.where(non_empty("uid")).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(access_hour()).alias("hours"))
    share = F.try_divide(F.col("n").cast("double"), total)
    return (per_user.where(F.col("n") > F.lit(min_share) * total)
            .select("uid", "n", share.alias("share"), "hours"))


SUSPECTED_BOTS_SQL = """
SELECT uid, count(*) AS n, count(*) / (SELECT count(*) FROM search_log) AS share,
       count(DISTINCT CASE WHEN regexp_full_match(access_time, '[0-9]{14}')
                           THEN substr(access_time, 1, 10) END) AS hours
FROM search_log WHERE uid <> '' GROUP BY uid
HAVING count(*) > 0.01 * (SELECT count(*) FROM search_log)
"""


def top_users(log: DataFrame, k: int = 20) -> DataFrame:
    """The k non-empty users with the most rows, ties by uid, numbered 1..k."""
    counts = count_by(log.where(non_empty("uid")), "uid")
    top = counts.orderBy(F.col("n").desc(), F.col("uid").asc()).limit(k)
    return top_k_per_group(top, [], [F.col("n").desc(), F.col("uid").asc()], k).select(
        "uid", "n", F.col("position").cast("int"))


TOP_USERS_SQL = """
SELECT uid, n, CAST(row_number() OVER (ORDER BY n DESC, uid) AS INTEGER) AS position FROM (
  SELECT uid, count(*) AS n FROM search_log WHERE uid <> '' GROUP BY uid) u
ORDER BY n DESC, uid LIMIT 20
"""


def click_position_by_keyword(log: DataFrame, max_rank: int = 10) -> DataFrame:
    """Per non-empty keyword with ranked rows: ranked rows, top-ranked rows and their share."""
    rows = log.where(non_empty("keyword") & is_ranked("rank"))
    per_kw = rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("ranked"),
                                         F.count_if(rank_at_most("rank", max_rank)).alias("top"))
    return per_kw.withColumn("share", F.col("top") / F.col("ranked"))


CLICK_POSITION_BY_KEYWORD_SQL = """
SELECT keyword, count(*) AS ranked, count(*) FILTER (WHERE rank <= 10) AS top,
       count(*) FILTER (WHERE rank <= 10) / count(*) AS share
FROM search_log WHERE keyword <> '' AND rank >= 0 GROUP BY keyword
"""


def dedup_rows(log: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL, all columns compared."""
    return log.dropDuplicates()


DEDUP_CLICK_LOG_SQL = """
SELECT DISTINCT * FROM search_log
"""


def judgment_majority(judgments: DataFrame) -> DataFrame:
    """One navigational label per judged keyword: the majority, NULL on a tie."""
    rows = judgments.where(F.col("navigational").isNotNull())
    votes = rows.groupBy("keyword").agg(F.count_if(F.col("navigational")).alias("yes"),
                                        F.count_if(~F.col("navigational")).alias("no"))
    label = (F.when(F.col("yes") > F.col("no"), F.lit(True))
             .when(F.col("no") > F.col("yes"), F.lit(False)))
    return votes.withColumn("label", label)


JUDGMENT_MAJORITY_SQL = """
SELECT keyword, count(*) FILTER (WHERE navigational) AS yes,
       count(*) FILTER (WHERE NOT navigational) AS no,
       CASE WHEN count(*) FILTER (WHERE navigational) > count(*) FILTER (WHERE NOT navigational) THEN true
            WHEN count(*) FILTER (WHERE navigational) < count(*) FILTER (WHERE NOT navigational) THEN false
       END AS label
FROM query_judgments WHERE navigational IS NOT NULL GROUP BY keyword
"""


def keyword_first_click_rank(log: DataFrame) -> DataFrame:
    """Per keyword, how many searches' first clicks it has and their mean rank."""
    first = log.where((F.col("click_order") == F.lit(1)) & is_ranked("rank") & non_empty("keyword"))
    return first.groupBy("keyword").agg(F.count(F.lit(1)).alias("first_clicks"), F.avg("rank").alias("mean_rank"))


KEYWORD_FIRST_CLICK_RANK_SQL = """
SELECT keyword, count(*) AS first_clicks, avg(rank) AS mean_rank FROM search_log
WHERE click_order = 1 AND rank >= 0 AND keyword <> '' GROUP BY keyword
"""
