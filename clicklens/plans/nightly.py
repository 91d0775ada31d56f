"""The nightly cycle: every front end's reports of every log day, saved as text and loaded into one results store.

A run is the log of one front end (``source``) on one day (``run_date``), told from the
names of its files: ``.../<run_date>/<source>-<writer>.log``.  All runs at hand are
computed together, grouped by run, so a month of logs costs one pass as a single night does.

Each run's reports are saved below ``<out>/<source>/<run_date>/<report folder>``.  Spark
writes all of them at once to a staging folder, and each report then moves to its place in one
step.  The share of heavy users is computed from the saved reports of heavy and of distinct
users.  The store is loaded from the saved folders too; a cell keeps the value of its latest
run, so repeated runs and runs loaded in another order leave the same store.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.predicates import keyword_is, non_empty
from clicklens.functions.text import after_first_tab, null_as_empty, parse_decimal
from clicklens.operators.counting import count_by
from clicklens.operators.ranking import top_k_per_group
from clicklens.plans import saved
from clicklens.plans.suite import SuiteParams, scalar_reports, with_report_lines
from clicklens.schema import REPORTS, REPORTS_BY_NAME
from clicklens.sources.raw_log import ingest, read_clicks, read_quarantine
from clicklens.sources.report_files import read_report_dirs, union_reports
from clicklens.sources.store import file_system, read_latest

RUN = ("source", "run_date")

_LOG_FILE = r"([^/]+)/([^/]+)-[^-/]*\z"


def with_runs(lines: DataFrame) -> DataFrame:
    """Add each line's run; lines of files that are not named after a run are left out."""
    runs = lines.withColumns({"source": F.regexp_extract("file_name", _LOG_FILE, 2),
                              "run_date": F.regexp_extract("file_name", _LOG_FILE, 1)})
    return runs.where(F.col("source") != F.lit(""))


def run_reports(lines: DataFrame, clicks: DataFrame, runs: DataFrame, params: SuiteParams) -> DataFrame:
    """All reports but the share of heavy users, as rows (source, run_date, report, row_key, value).

    ``lines`` are the non-blank lines and ``clicks`` the typed ones, both with their run;
    ``runs`` holds every run, so one without clicks gets its zero counts.
    """
    totals = count_by(lines, *RUN, name="total_records")
    scalars = scalar_reports(clicks, RUN, params).drop("total_records", "heavy_user_share")
    ratios = [r.name for r in REPORTS if r.kind == "ratio"]
    names = ["total_records", *(c for c in scalars.columns if c not in RUN)]
    wide = runs.join(totals, list(RUN), "left").join(scalars, list(RUN), "left").select(
        *RUN, *[F.col(n) if n in ratios else F.coalesce(F.col(n), F.lit(0)).cast("double").alias(n) for n in names])
    label = F.create_map(*[F.lit(x) for n in names for x in (n, REPORTS_BY_NAME[n].label)])
    long = wide.unpivot(list(RUN), names, "report", "value")
    keywords = count_by(clicks.where(non_empty("keyword")), *RUN, "keyword")
    top = top_k_per_group(keywords, RUN, [F.col("n").desc(), F.col("keyword").asc()], params.k)
    searchers = count_by(clicks.where(keyword_is("keyword", params.term)), *RUN, null_as_empty("uid").alias("uid"))
    return union_reports(
        long.select(*RUN, "report", label[F.col("report")].alias("row_key"), "value"),
        top.select(*RUN, F.lit("top_keywords").alias("report"), F.col("keyword").alias("row_key"),
                   F.col("n").cast("double").alias("value")),
        searchers.where(F.col("n") > F.lit(params.term_more_than)).select(
            *RUN, F.lit("repeat_searchers").alias("report"),
            F.concat("uid", F.lit("_"), F.lit(params.term)).alias("row_key"), F.col("n").cast("double").alias("value")))


def save_reports(results: DataFrame, runs: list[tuple[str, str]], reports: list[str], out: str) -> None:
    """Save the named reports of the given runs, each in its own new folder below ``out``.

    A report without lines gets an empty folder.  Lines are written as they are, so labels
    may hold anything but tabs and line feeds, which no field of a log line holds.
    """
    spark = results.sparkSession
    folder = F.create_map(*[F.lit(x) for name in reports for x in (name, REPORTS_BY_NAME[name].directory)])
    rows = with_report_lines(results).where(F.col("raw").isNotNull()).select(
        *RUN, folder[F.col("report")].alias("folder"), F.col("raw").alias("value"),
        F.when(F.col("report") == F.lit("top_keywords"), -F.col("value")).alias("first"), "row_key")
    staging = f"{out}/_staging-{uuid.uuid4().hex}"
    (rows.repartition(*RUN, "folder").sortWithinPartitions(*RUN, "folder", "first", "row_key")
     .drop("first", "row_key").write.partitionBy(*RUN, "folder").option("lineSep", "\n").text(staging))

    fs, staged = file_system(spark, staging)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def inside(path) -> list[tuple[str, object]]:
        """Values and paths of the partition folders in ``path``."""
        return [(unquote(s.getPath().getName().partition("=")[2]), s.getPath())
                for s in fs.listStatus(path) if s.isDirectory()]

    written = {(source, day, name): path for source, a in inside(staged) for day, b in inside(a) for name, path in inside(b)}
    for source, day in runs:
        for report in reports:
            name = REPORTS_BY_NAME[report].directory
            target = new_path(f"{out}/{source}/{day}/{name}")
            if fs.exists(target):
                raise FileExistsError(f"{target} holds a saved report already")
            if (source, day, name) in written:
                fs.mkdirs(target.getParent())
                fs.rename(written[source, day, name], target)
            else:
                fs.mkdirs(target)
    fs.delete(staged, True)


def saved_heavy_user_shares(spark: SparkSession, runs: list[tuple[str, str]], out: str) -> DataFrame:
    """The share of heavy users of each run, from its two saved counts."""
    folders = [REPORTS_BY_NAME[name].directory for name in ("heavy_user_count", "distinct_users")]
    lines = read_report_dirs(spark, [f"{out}/{source}/{day}/{folder}" for source, day in runs for folder in folders])
    return saved.keyed_ratio(lines).select(
        *RUN, F.lit("heavy_user_share").alias("report"), F.lit(REPORTS_BY_NAME["heavy_user_share"].label).alias("row_key"),
        F.col("ratio").alias("value"))


def nightly_reports(spark: SparkSession, lines: DataFrame, out: str, store: str,
                    params: SuiteParams = SuiteParams()) -> DataFrame:
    """Save the reports of all runs in ``lines`` below ``out`` and load them into ``store``; returns the store's rows.

    ``lines`` are raw log lines (file_name, byte_offset, value).  They are parsed once; the
    typed clicks and the bad lines stay in ``out/_clicks-<id>``.
    """
    written = ingest(lines, f"{out}/_clicks-{uuid.uuid4().hex}")
    clicks, bad = read_clicks(spark, written["clicks"]), read_quarantine(spark, written["quarantine"])
    runs = with_runs(lines.select("file_name").distinct()).select(*RUN).distinct()
    found = sorted(map(tuple, runs.collect()))  # one row for each front end and day
    runs = spark.createDataFrame(found, "source string, run_date string")
    all_lines = with_runs(clicks.select("file_name").unionAll(bad.select("file_name")))
    save_reports(run_reports(all_lines, with_runs(clicks), runs, params), found,
                 [r.name for r in REPORTS if r.name != "heavy_user_share"], out)
    save_reports(saved_heavy_user_shares(spark, found, out), found, ["heavy_user_share"], out)
    saved.load_saved_runs(spark, [f"{out}/{source}/{day}/*" for source, day in found], store)
    return results(spark, store)


def results(spark: SparkSession, store: str) -> DataFrame:
    """The store's numbers: (source, row_key, value, from_run)."""
    return read_latest(spark, store).select("source", "row_key", parse_decimal(after_first_tab("raw")).alias("value"),
                                            "from_run")


NIGHTLY_REPORTS_SQL = """
WITH l AS (SELECT value, string_split(value, chr(9)) AS p,
                  regexp_extract(file_name, '([^/]+)/([^/]+)-[^-/]*$', 2) AS source,
                  regexp_extract(file_name, '([^/]+)/([^/]+)-[^-/]*$', 1) AS run_date FROM log_lines),
g AS (SELECT source, run_date, p[1] AS access_time, p[2] AS uid, p[3] AS keyword,
             TRY_CAST(trim(p[4], ' ') AS INTEGER) AS rank, p[6] AS url FROM l
      WHERE value <> '' AND len(p) >= 6 AND regexp_full_match(trim(p[4], ' '), '-?[0-9]+')
        AND TRY_CAST(trim(p[4], ' ') AS INTEGER) IS NOT NULL),
runs AS (SELECT source, run_date, count(*) FILTER (WHERE value <> '') AS total FROM l GROUP BY source, run_date),
users AS (SELECT source, run_date, uid, count(*) AS n FROM g WHERE uid <> '' GROUP BY source, run_date, uid),
u AS (SELECT source, run_date, count(*) AS users, count(*) FILTER (WHERE n > 2) AS heavy FROM users GROUP BY source, run_date),
once AS (SELECT source, run_date, count(*) AS once FROM
           (SELECT source, run_date FROM g GROUP BY source, run_date, access_time, uid, keyword, url HAVING count(*) = 1) x
         GROUP BY source, run_date),
c AS (SELECT source, run_date, count(*) FILTER (WHERE keyword <> '') AS filled, count(*) FILTER (WHERE rank >= 0) AS ranked,
             count(*) FILTER (WHERE rank BETWEEN 0 AND 10) AS top,
             count(*) FILTER (WHERE rank >= 0 AND contains(keyword, 'www')) AS url FROM g GROUP BY source, run_date),
w AS (SELECT * FROM runs LEFT JOIN u USING (source, run_date) LEFT JOIN once USING (source, run_date)
      LEFT JOIN c USING (source, run_date)),
k AS (SELECT source, run_date, keyword, count(*) AS n FROM g WHERE keyword <> '' GROUP BY source, run_date, keyword),
saved AS (
  SELECT source, run_date, 1 AS place, 'QueryTotalNumber' AS row_key, CAST(total AS DOUBLE) AS value FROM w
  UNION ALL SELECT source, run_date, 2, 'NotNullQueryTotalNumber', coalesce(filled, 0) FROM w
  UNION ALL SELECT source, run_date, 3, 'NotRepeatQueryTotalNumber', coalesce(once, 0) FROM w
  UNION ALL SELECT source, run_date, 4, 'independentUID', coalesce(users, 0) FROM w
  UNION ALL SELECT source, run_date, 5, keyword, n FROM
    (SELECT *, row_number() OVER (PARTITION BY source, run_date ORDER BY n DESC, keyword) AS nth FROM k) t WHERE nth <= 50
  UNION ALL SELECT source, run_date, 6, 'NumQueGreTwo', coalesce(heavy, 0) FROM w
  UNION ALL SELECT source, run_date, 7, 'userDutyThanTwn', heavy / users FROM w WHERE users > 0
  UNION ALL SELECT source, run_date, 8, 'numberOfRankTen', top / ranked FROM w WHERE ranked > 0
  UNION ALL SELECT source, run_date, 9, 'subInputURLPer', url / ranked FROM w WHERE ranked > 0
  UNION ALL SELECT source, run_date, 10, uid || '_' || keyword, count(*) FROM g WHERE keyword = '仙剑奇侠传'
    GROUP BY source, run_date, uid, keyword HAVING count(*) > 3)
SELECT source, row_key, arg_max(value, (run_date, place)) AS value, max(run_date) AS from_run
FROM saved GROUP BY source, row_key
"""
