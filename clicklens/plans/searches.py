"""Searches and how they end.

A search is a longest run of clicks of one user with one keyword, without a long break.  Runs
are numbered within ten-minute slots first, and the slots of a user are then joined up, so
that no task takes all clicks of a very active user.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.predicates import non_empty
from clicklens.plans.sessions import GAP_SECONDS, SLOT_SECONDS, TIMED_SQL, timed_clicks


def numbered_clicks(log: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Every different click with the number of its ``search`` among those of the user.

    ``rephrased`` is true for a search's last click if the user's next click has another
    keyword and comes at most the gap later.
    """
    clicks = timed_clicks(log.where(non_empty("keyword")).distinct(), "keyword", "url", "click_order")
    # Both sides of the join below read one shuffle of these rows, as long as both filter them alike.
    slotted = clicks.withColumn("slot", F.floor(F.col("at") / SLOT_SECONDS)).where(F.col("slot").isNotNull())

    def follows(now: str, before: str) -> F.Column:
        return F.col(f"{now}.at") - F.col(f"{before}.at") <= F.lit(gap_seconds)

    def begins(now: str, before: str) -> F.Column:
        return (F.col(f"{now}.keyword") != F.col(f"{before}.keyword")) | ~follows(now, before)

    def rephrases(now: str, before: str) -> F.Column:
        return (F.col(f"{now}.keyword") != F.col(f"{before}.keyword")) & follows(now, before)

    # Within a slot: the first click has no earlier one and begins nothing yet, and nothing follows the last.
    in_slot = Window.partitionBy("uid", "slot").orderBy("at", "keyword")

    def neighbour(shift: Callable[[str], F.Column]) -> F.Column:
        return F.struct(*[shift(name).over(in_slot).alias(name) for name in ("at", "keyword")])

    marked = (slotted.withColumn("_before", neighbour(F.lag)).withColumn("_next", neighbour(F.lead))
              .withColumn("click", F.struct("at", "keyword"))
              .withColumn("_begins", F.coalesce(begins("click", "_before"), F.lit(False)).cast("int"))
              .withColumn("_rephrased", rephrases("_next", "click"))
              .withColumn("_part", F.sum("_begins").over(in_slot)))

    of_user = Window.partitionBy("uid").orderBy("slot")
    ends = marked.groupBy("uid", "slot").agg(F.min("click").alias("first"), F.max("click").alias("last"),
                                             F.max("_part").alias("parts"))
    linked = (ends.withColumn("_before", F.lag("last").over(of_user)).withColumn("_next", F.lead("first").over(of_user))
              .withColumn("_begins", F.coalesce(begins("first", "_before"), F.lit(True)).cast("int")))
    earlier = F.coalesce(F.sum("parts").over(of_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = linked.select("uid", "slot", (F.sum("_begins").over(of_user) + earlier).alias("_start"),
                          rephrases("_next", "last").alias("_last_rephrased"))
    return marked.join(slots, ["uid", "slot"]).select(
        "uid", (F.col("_start") + F.col("_part")).alias("search"), "keyword", "at", "click_order", "url",
        F.coalesce("_rephrased", "_last_rephrased", F.lit(False)).alias("rephrased"))


def search_outcomes(log: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per keyword: its searches and clicks, how many searches one click answered and how many were rephrased."""
    searches = numbered_clicks(log, gap_seconds).groupBy("uid", "search", "keyword").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("rephrased").alias("rephrased"))
    per_keyword = searches.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.sum("clicks").alias("clicks"),
        F.count_if((F.col("clicks") == 1) & ~F.col("rephrased")).alias("answered"),
        F.count_if("rephrased").alias("rephrased"))
    return per_keyword.withColumn("answered_share", F.col("answered") / F.col("searches"))


SEARCHES_SQL = TIMED_SQL.replace("FROM search_log", "FROM (SELECT DISTINCT * FROM search_log)").replace(
    "SELECT uid,", "SELECT url, click_order, uid,") + """,
b AS (SELECT *, lag(keyword) OVER w AS k, lag(secs) OVER w AS s FROM t WHERE keyword <> ''
      WINDOW w AS (PARTITION BY uid ORDER BY secs, keyword)),
n AS (SELECT *, sum(CASE WHEN k = keyword AND secs - s <= 1800 THEN 0 ELSE 1 END)
               OVER (PARTITION BY uid ORDER BY secs, keyword ROWS UNBOUNDED PRECEDING) AS search FROM b)
"""

SEARCH_OUTCOMES_SQL = "WITH " + SEARCHES_SQL + """,
e AS (SELECT uid, search, min(keyword) AS keyword, count(*) AS clicks, min(secs) AS a, max(secs) AS z FROM n GROUP BY uid, search),
r AS (SELECT *, coalesce(lead(keyword) OVER w <> keyword AND lead(a) OVER w - z <= 1800, false) AS re
      FROM e WINDOW w AS (PARTITION BY uid ORDER BY search))
SELECT keyword, count(*) AS searches, CAST(sum(clicks) AS BIGINT) AS clicks, count_if(clicks = 1 AND NOT re)::BIGINT AS answered,
       count_if(re)::BIGINT AS rephrased, count_if(clicks = 1 AND NOT re) / count(*) AS answered_share
FROM r GROUP BY keyword
"""
