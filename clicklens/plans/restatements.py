"""How each day's published report values move while its late rows arrive.

Nothing is recounted for each date.  A row changes a day's values on the date it arrives:
a user's first row adds a user, the row that takes a user over the limit adds a heavy one, a
record's first row adds an unrepeated record and its second removes it again.  These changes
are summed for each day and date, and a running sum over the dates gives the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.predicates import is_ranked, looks_like_url, non_empty, rank_at_most
from clicklens.functions.text import access_day, null_as_empty, utc_day
from clicklens.operators.counting import count_by
from clicklens.plans.suite import SuiteParams
from clicklens.schema import RECORD_KEY


def _before(keys: list[str]) -> Column:
    """Rows of the same key that arrived on earlier dates; a key has one row a date here."""
    earlier = Window.partitionBy(*keys).orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(earlier), F.lit(0))


def daily_report_restatements(log: DataFrame, params: SuiteParams | None = None) -> DataFrame:
    """The scalar reports of each click day as they stood on every date that brought rows of that day."""
    p = params or SuiteParams()
    rows = (log.withColumns({"day": access_day(), "as_of": utc_day(F.unix_seconds("received_at"))})
            .where(F.col("day").isNotNull()))
    ranked = is_ranked("rank")
    users = rows.groupBy("day", null_as_empty("uid").alias("uid"), "as_of").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(non_empty("keyword")).alias("nonempty"),
        F.count_if(ranked).alias("ranked"), F.count_if(ranked & rank_at_most("rank", p.max_rank)).alias("top"),
        F.count_if(ranked & looks_like_url("keyword", p.marker)).alias("url"))
    users = users.withColumn("before", _before(["day", "uid"]))
    is_user, limit = F.col("uid") != F.lit(""), F.lit(p.more_than)
    by_users = users.groupBy("day", "as_of").agg(
        F.sum("n").alias("arrived"), *[F.sum(c).alias(c) for c in ("nonempty", "ranked", "top", "url")],
        F.count_if(is_user & (F.col("before") == F.lit(0))).alias("users"),
        F.count_if(is_user & (F.col("before") <= limit) & (F.col("before") + F.col("n") > limit)).alias("heavy"))

    records = count_by(rows, "day", *RECORD_KEY, "as_of").withColumn("before", _before(["day", *RECORD_KEY]))
    change = (F.when((F.col("before") == F.lit(0)) & (F.col("n") == F.lit(1)), F.lit(1))
              .when(F.col("before") == F.lit(1), F.lit(-1)).otherwise(F.lit(0)))
    by_records = records.groupBy("day", "as_of").agg(F.sum(change).alias("once"))

    so_far = Window.partitionBy("day").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    sums = by_users.join(by_records, ["day", "as_of"]).select(
        "day", "as_of", "arrived",
        *[F.sum(c).over(so_far).alias(name) for c, name in (
            ("arrived", "total_records"), ("nonempty", "nonempty_queries"), ("once", "unrepeated_records"),
            ("users", "distinct_users"), ("heavy", "heavy_user_count"),
            ("ranked", "_ranked"), ("top", "_top"), ("url", "_url"))])

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.nullif(F.col(b), F.lit(0)).cast("double"))

    return sums.select(
        "day", "as_of", "arrived", "total_records", "nonempty_queries", "unrepeated_records", "distinct_users",
        "heavy_user_count", ratio("heavy_user_count", "distinct_users").alias("heavy_user_share"),
        ratio("_top", "_ranked").alias("top_rank_click_share"), ratio("_url", "_ranked").alias("direct_url_share"))


DAILY_REPORT_RESTATEMENTS_SQL = """
WITH d AS (SELECT *, substr(access_time, 1, 8) AS day, strftime(received_at, '%Y%m%d') AS received FROM search_log
           WHERE regexp_full_match(access_time, '[0-9]{14}')),
dates AS (SELECT day, received AS as_of, count(*) AS arrived FROM d GROUP BY day, received),
r AS (SELECT dates.as_of, dates.arrived, d.* FROM dates JOIN d ON d.day = dates.day AND d.received <= dates.as_of),
c AS (SELECT day, as_of, arrived, count(*) AS total_records, count(*) FILTER (WHERE keyword <> '') AS nonempty_queries,
             count(DISTINCT nullif(uid, '')) AS distinct_users, count(*) FILTER (WHERE rank >= 0) AS ranked,
             count(*) FILTER (WHERE rank BETWEEN 0 AND 10) AS top,
             count(*) FILTER (WHERE rank >= 0 AND contains(keyword, 'www')) AS url FROM r GROUP BY day, as_of, arrived),
o AS (SELECT day, as_of, count(*) AS once FROM
        (SELECT day, as_of FROM r GROUP BY day, as_of, access_time, uid, keyword, url HAVING count(*) = 1) x
      GROUP BY day, as_of),
h AS (SELECT day, as_of, count(*) AS heavy FROM
        (SELECT day, as_of FROM r WHERE uid <> '' GROUP BY day, as_of, uid HAVING count(*) > 2) x GROUP BY day, as_of)
SELECT day, as_of, arrived, total_records, nonempty_queries, coalesce(once, 0) AS unrepeated_records, distinct_users,
       coalesce(heavy, 0) AS heavy_user_count, coalesce(heavy, 0) / nullif(distinct_users, 0) AS heavy_user_share,
       top / nullif(ranked, 0) AS top_rank_click_share, url / nullif(ranked, 0) AS direct_url_share
FROM c LEFT JOIN o USING (day, as_of) LEFT JOIN h USING (day, as_of)
"""
