"""All ten reports in one job, published as text reports and a keyed results table.

The reports share work instead of scanning the log ten times:

* one aggregation per user (user key = uid with NULL read as '') yields the
  row, keyword, rank and URL counters and the distinct and heavy user counts
  (reports 1, 2, 4, 6-9);
* one aggregation per record key yields report 3;
* one aggregation per keyword with a bounded top-k yields report 5;
* the repeat searchers (report 10) read only the rows of their keyword, whose
  equality filter reaches the Parquet scan.

The scalar results are turned into rows with ``unpivot`` (no extra scan) and
the three parts are unioned into ``(report, row_key, value)``.  The result is
written once; the text reports and the store load read that small written
table, so nothing is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.predicates import (
    is_ranked, looks_like_url, looks_like_url_whole_match, non_empty, rank_at_most)
from clicklens.functions.text import access_day, null_as_empty
from clicklens.operators.counting import count_by
from clicklens.plans import reports as R
from clicklens.schema import DEFAULT_TERM, RECORD_KEY, REPORTS, REPORTS_BY_NAME
from clicklens.sources import store as S
from clicklens.sources.raw_log import ingest, read_clicks, read_quarantine
from clicklens.sources.report_files import union_reports, writable_labels

RESULT_COLUMNS = ("report", "row_key", "value")

RESULTS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("raw", T.StringType()),
])


@dataclass(frozen=True)
class SuiteParams:
    """Parameters of the ten reports, defaulting to their standard values."""

    more_than: int = 2          # heavy users: strictly more rows than this
    k: int = 50                 # top keywords
    max_rank: int = 10          # top-ranked clicks
    marker: str = "www"         # URL-like keywords
    term: str = DEFAULT_TERM    # repeat searchers' keyword
    term_more_than: int = 3     # repeat searchers: strictly more rows than this


def _per_user(log: DataFrame, p: SuiteParams, compat: bool) -> DataFrame:
    ranked = is_ranked("rank")
    if compat:
        top = rank_at_most("rank", p.max_rank)
        url = looks_like_url_whole_match("keyword", p.marker)
    else:
        top = ranked & rank_at_most("rank", p.max_rank)
        url = ranked & looks_like_url("keyword", p.marker)
    return log.groupBy(null_as_empty("uid").alias("uid")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(non_empty("keyword")).alias("nonempty"),
        F.count_if(ranked).alias("ranked"),
        F.count_if(top).alias("top"),
        F.count_if(url).alias("url"))


def _scalars_from_users(per_user: DataFrame, p: SuiteParams, compat: bool) -> DataFrame:
    is_user = F.lit(True) if compat else (F.col("uid") != F.lit(""))
    heavy = is_user & (F.col("rows") > F.lit(p.more_than))
    totals = per_user.agg(
        F.sum("rows").alias("rows"), F.sum("nonempty").alias("nonempty"),
        F.sum("ranked").alias("ranked"), F.sum("top").alias("top"), F.sum("url").alias("url"),
        F.count_if(is_user).alias("users"), F.count_if(heavy).alias("heavy"))

    def share(part: str, whole: str) -> F.Column:
        a, b = F.coalesce(F.col(part), F.lit(0)).cast("double"), F.coalesce(F.col(whole), F.lit(0)).cast("double")
        if compat and part != "heavy":
            return F.try_divide(F.least(a, b), F.nullif(F.greatest(a, b), F.lit(0.0)))
        return F.try_divide(a, F.nullif(b, F.lit(0.0)))

    def count(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    wide = totals.select(
        count("rows").alias("total_records"),
        (count("rows") if compat else count("nonempty")).alias("nonempty_queries"),
        count("users").alias("distinct_users"),
        count("heavy").alias("heavy_user_count"),
        share("heavy", "users").alias("heavy_user_share"),
        share("top", "ranked").alias("top_rank_click_share"),
        share("url", "ranked").alias("direct_url_share"))
    names = [c for c in wide.columns]
    long = wide.unpivot([], names, "report", "value")
    label = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(REPORTS_BY_NAME[n].label))])
    return long.select("report", label[F.col("report")].alias("row_key"), "value")


def _repeat_searcher_rows(log: DataFrame, p: SuiteParams) -> DataFrame:
    rows = R.repeat_searchers(log, p.term, p.term_more_than)
    return rows.select(F.lit("repeat_searchers").alias("report"),
                       F.concat(F.col("uid"), F.lit("_"), F.col("keyword")).alias("row_key"),
                       F.col("n").cast("double").alias("value"))


def compute_reports(log: DataFrame, params: SuiteParams | None = None, compat: bool = False) -> DataFrame:
    """The ten reports over a click log as rows (report, row_key, value).

    Scalar reports give one row keyed by their label; top keywords give one row
    per keyword and repeat searchers one per user (row key ``uid_keyword``).
    A zero count is 0.0 and a ratio with a zero divisor is NULL.  With
    ``compat`` every report takes its legacy-semantics value.
    """
    p = params or SuiteParams()
    per_user = _per_user(log, p, compat)
    scalars = _scalars_from_users(per_user, p, compat)
    searchers = _repeat_searcher_rows(log, p)
    unrepeated_df = R.unrepeated_records_compat(log) if compat else R.unrepeated_records(log)
    unrepeated = unrepeated_df.select(
        F.lit("unrepeated_records").alias("report"),
        F.lit(REPORTS_BY_NAME["unrepeated_records"].label).alias("row_key"),
        F.col("n").cast("double").alias("value"))
    top_df = R.top_keywords_compat(log, p.k) if compat else R.top_keywords(log, p.k)
    top = top_df.select(F.lit("top_keywords").alias("report"),
                        F.col("keyword").alias("row_key"), F.col("n").cast("double").alias("value"))
    return union_reports(scalars, unrepeated, top, searchers)


def single_report(name: str, rows: DataFrame, params: SuiteParams | None = None) -> DataFrame:
    """One report with its parameters; ``rows`` are clicks, or raw lines for ``total_records``."""
    p = params or SuiteParams()
    values = {"top_keywords": [p.k], "heavy_user_count": [p.more_than], "heavy_user_share": [p.more_than],
              "top_rank_click_share": [p.max_rank], "direct_url_share": [p.marker],
              "repeat_searchers": [p.term, p.term_more_than]}
    return getattr(R, name)(rows, *values.get(name, []))


def as_report_lines(name: str, result: DataFrame) -> DataFrame:
    """A single report's result as (label, value), the fields of its saved lines."""
    label = {"top_keywords": F.col("keyword"), "repeat_searchers": F.concat_ws("_", "uid", "keyword")}
    return result.select(label.get(name, F.lit(REPORTS_BY_NAME[name].label)).alias("label"),
                         F.col(result.columns[-1]).alias("value"))


def with_report_lines(results: DataFrame) -> DataFrame:
    """Add ``raw``, the saved text line of each result (NULL when nothing is written).

    Counts are written as integers and shares as Java-style doubles.
    """
    kinds = {r.name: r.kind for r in REPORTS}
    is_ratio = F.col("report").isin([n for n, k in kinds.items() if k == "ratio"])
    text = F.when(is_ratio, F.col("value").cast("string")).otherwise(
        F.col("value").cast("bigint").cast("string"))
    raw = F.when(F.col("value").isNotNull(), F.concat(F.col("row_key"), F.lit("\t"), text))
    return results.withColumn("raw", raw)


def write_text_reports(results: DataFrame, out_dir: str) -> None:
    """Write every report's lines into its own folder below ``out_dir``, such as ``4_IndependentUID``.

    Top keywords come highest first and other lines in label order, over as
    many files as a report's size needs.  A report without lines gets an empty
    folder.  Lines whose label cannot round-trip through text are skipped.
    """
    rows = results.where(F.col("raw").isNotNull() & writable_labels("row_key"))
    for report in REPORTS:
        first = [F.col("value").desc()] if report.name == "top_keywords" else []
        (rows.where(F.col("report") == F.lit(report.name)).orderBy(*first, "row_key")
         .select(F.col("raw").alias("value"))
         .write.mode("errorifexists").option("lineSep", "\n").text(f"{out_dir}/{report.directory}"))


def load_results(spark: SparkSession, results: DataFrame, store: str) -> str:
    """Upsert (report, row_key) results into the versioned keyed store; returns the new version."""
    updates = results.select(*RESULTS_SCHEMA.names)
    current = S.read_latest(spark, store, RESULTS_SCHEMA)
    if current is None:
        return S.write_version(updates, store)
    return S.write_version(S.upsert(current, updates, ["report", "row_key"]), store)


def publish(spark: SparkSession, results: DataFrame, out_dir: str, store: str | None = None,
            write_text: bool = True) -> DataFrame:
    """Write the results once, then the text reports and the store from that copy."""
    path = f"{out_dir}/results"
    with_report_lines(results).write.mode("errorifexists").parquet(path)
    written = spark.read.schema(RESULTS_SCHEMA).parquet(path)
    if write_text:
        write_text_reports(written, out_dir)
    if store is not None:
        load_results(spark, written, store)
    return written.select(*RESULT_COLUMNS)


def report_suite(spark: SparkSession, log: DataFrame, out_dir: str, store: str | None = None,
                 params: SuiteParams | None = None) -> DataFrame:
    """Run the ten reports and publish them; returns (report, row_key, value)."""
    return publish(spark, compute_reports(log, params), out_dir, store)


def report_suite_compat(spark: SparkSession, log: DataFrame, out_dir: str,
                        params: SuiteParams | None = None) -> DataFrame:
    """The ten reports with legacy semantics, written as text reports."""
    return publish(spark, compute_reports(log, params, compat=True), out_dir, None)


def click_log_reports(spark: SparkSession, lines: DataFrame, out_dir: str, store: str | None = None,
                      params: SuiteParams | None = None, on_error: str = "quarantine") -> DataFrame:
    """Raw log lines in; typed table, quarantine, text reports and store load out.

    The raw text is parsed once and written; report 1 counts every non-blank
    line (good or bad) of that written table, the other reports use the good
    lines only.
    """
    written = ingest(lines, f"{out_dir}/ingest", on_error=on_error)
    clicks = read_clicks(spark, written["clicks"])
    all_lines = clicks.select("file_name").unionAll(read_quarantine(spark, written["quarantine"]).select("file_name"))
    results = compute_reports(clicks, params)
    total = all_lines.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("total_records").alias("report"),
        F.lit(REPORTS_BY_NAME["total_records"].label).alias("row_key"), "value")
    results = results.where(F.col("report") != F.lit("total_records")).unionByName(total)
    return publish(spark, results, out_dir, store)


# ------------------------------------------------------------ per-day scalar reports


def scalar_reports(rows: DataFrame, keys: Sequence[str], params: SuiteParams | None = None) -> DataFrame:
    """The one-value reports over each group of rows, one row a group and one column a report.

    One aggregation per (group, user) gives every counter; one per record key
    gives the unrepeated records; the two results are joined on the group.
    """
    p = params or SuiteParams()
    keys = list(keys)
    ranked = is_ranked("rank")
    per_user = rows.groupBy(*keys, null_as_empty("uid").alias("uid")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(non_empty("keyword")).alias("nonempty"),
        F.count_if(ranked).alias("ranked"),
        F.count_if(ranked & rank_at_most("rank", p.max_rank)).alias("top"),
        F.count_if(ranked & looks_like_url("keyword", p.marker)).alias("url"))
    is_user = F.col("uid") != F.lit("")
    per_group = per_user.groupBy(*keys).agg(
        F.sum("rows").alias("total_records"),
        F.sum("nonempty").alias("nonempty_queries"),
        F.count_if(is_user).alias("distinct_users"),
        F.count_if(is_user & (F.col("rows") > F.lit(p.more_than))).alias("heavy_user_count"),
        F.sum("ranked").alias("_ranked"), F.sum("top").alias("_top"), F.sum("url").alias("_url"))
    unrepeated = (count_by(rows, *keys, *RECORD_KEY)
                  .groupBy(*keys).agg(F.count_if(F.col("n") == 1).alias("unrepeated_records")))

    def ratio(a: str, b: str) -> F.Column:
        return F.try_divide(F.col(a).cast("double"), F.nullif(F.col(b), F.lit(0)).cast("double"))

    return per_group.join(unrepeated, keys).select(
        *keys, "total_records", "nonempty_queries", "unrepeated_records", "distinct_users",
        "heavy_user_count",
        ratio("heavy_user_count", "distinct_users").alias("heavy_user_share"),
        ratio("_top", "_ranked").alias("top_rank_click_share"),
        ratio("_url", "_ranked").alias("direct_url_share"))


def daily_report_suite(log: DataFrame, params: SuiteParams | None = None) -> DataFrame:
    """The scalar reports computed over each access day's rows."""
    rows = log.withColumn("day", access_day()).where(F.col("day").isNotNull())
    return scalar_reports(rows, ["day"], params)


DAILY_REPORT_SUITE_SQL = """
WITH d AS (SELECT *, substr(access_time, 1, 8) AS day FROM search_log
           WHERE regexp_full_match(access_time, '[0-9]{14}')),
u AS (SELECT day, count(DISTINCT uid) FILTER (WHERE uid <> '') AS distinct_users FROM d GROUP BY day),
h AS (SELECT day, count(*) AS heavy_user_count FROM
        (SELECT day, uid FROM d WHERE uid <> '' GROUP BY day, uid HAVING count(*) > 2) x GROUP BY day),
r AS (SELECT day, count(*) AS unrepeated_records FROM
        (SELECT day FROM d GROUP BY day, access_time, uid, keyword, url HAVING count(*) = 1) x GROUP BY day),
c AS (SELECT day, count(*) AS total_records, count(*) FILTER (WHERE keyword <> '') AS nonempty_queries,
             CAST(count(*) FILTER (WHERE rank >= 0 AND rank <= 10) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE rank >= 0), 0) AS top_rank_click_share,
             CAST(count(*) FILTER (WHERE rank >= 0 AND contains(keyword, 'www')) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE rank >= 0), 0) AS direct_url_share
      FROM d GROUP BY day)
SELECT c.day, c.total_records, c.nonempty_queries, coalesce(r.unrepeated_records, 0) AS unrepeated_records,
       u.distinct_users, coalesce(h.heavy_user_count, 0) AS heavy_user_count,
       CAST(coalesce(h.heavy_user_count, 0) AS DOUBLE) / nullif(u.distinct_users, 0) AS heavy_user_share,
       c.top_rank_click_share, c.direct_url_share
FROM c JOIN u USING (day) LEFT JOIN h USING (day) LEFT JOIN r USING (day)
"""


def _suite_sql(compat: bool) -> str:
    """The suite's rows in SQL, assembled from the reports' own statements."""
    def scalar(name: str, sql: str, column: str) -> str:
        label = REPORTS_BY_NAME[name].label
        return f"SELECT '{name}' AS report, '{label}' AS row_key, CAST({column} AS DOUBLE) AS value FROM ({sql}) s"

    pick = (lambda plain, as_coded: as_coded) if compat else (lambda plain, as_coded: plain)
    parts = [
        scalar("total_records", "SELECT count(*) AS n FROM search_log", "n"),
        scalar("nonempty_queries", pick(R.NONEMPTY_QUERIES_SQL, R.NONEMPTY_QUERIES_COMPAT_SQL), "n"),
        scalar("unrepeated_records", pick(R.UNREPEATED_RECORDS_SQL, R.UNREPEATED_RECORDS_COMPAT_SQL), "n"),
        scalar("distinct_users", pick(R.DISTINCT_USERS_SQL, R.DISTINCT_USERS_COMPAT_SQL), "n"),
        "SELECT 'top_keywords' AS report, keyword AS row_key, CAST(n AS DOUBLE) AS value FROM ("
        + pick(R.TOP_KEYWORDS_SQL, R.TOP_KEYWORDS_COMPAT_SQL) + ") t",
        scalar("heavy_user_count", pick(R.HEAVY_USER_COUNT_SQL, R.HEAVY_USER_COUNT_COMPAT_SQL), "n"),
        scalar("heavy_user_share", pick(R.HEAVY_USER_SHARE_SQL, R.HEAVY_USER_SHARE_COMPAT_SQL), "ratio"),
        scalar("top_rank_click_share", pick(R.TOP_RANK_CLICK_SHARE_SQL, R.TOP_RANK_CLICK_SHARE_COMPAT_SQL), "ratio"),
        scalar("direct_url_share", pick(R.DIRECT_URL_SHARE_SQL, R.DIRECT_URL_SHARE_COMPAT_SQL), "ratio"),
        "SELECT 'repeat_searchers' AS report, uid || '_' || keyword AS row_key, CAST(n AS DOUBLE) AS value FROM ("
        + R.REPEAT_SEARCHERS_SQL + ") q",
    ]
    return "\nUNION ALL\n".join(parts)


REPORT_SUITE_SQL = _suite_sql(compat=False)

REPORT_SUITE_COMPAT_SQL = _suite_sql(compat=True)

# The good lines of the raw log, parsed as the ingestion job parses them.
GOOD_LINES_SQL = """
SELECT parts[1] AS access_time, parts[2] AS uid, parts[3] AS keyword,
       TRY_CAST(trim(parts[4], ' ') AS INTEGER) AS rank, parts[6] AS url
FROM (SELECT string_split(value, chr(9)) AS parts FROM log_lines WHERE value <> '') l
WHERE len(parts) >= 6 AND regexp_full_match(trim(parts[4], ' '), '-?[0-9]+')
  AND TRY_CAST(trim(parts[4], ' ') AS INTEGER) IS NOT NULL
"""

CLICK_LOG_REPORTS_SQL = (
    "WITH search_log AS (" + GOOD_LINES_SQL + ")\n"
    "SELECT 'total_records' AS report, 'QueryTotalNumber' AS row_key,"
    " CAST((SELECT count(*) FROM log_lines WHERE value <> '') AS DOUBLE) AS value\n"
    "UNION ALL\n"
    "SELECT * FROM (" + REPORT_SUITE_SQL + ") s WHERE report <> 'total_records'")
