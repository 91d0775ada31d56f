"""Working with saved report output and the keyed results store.

Saved report lines come as a table (path, line_no, value) of every line of
every saved report file.  These plans parse them, pair and compare saved
values across reports and runs, and load them into the keyed results store.
All of them are single-pass aggregations or joins of aggregates keyed by run,
so their cost grows with the number of saved lines only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.text import first_field, null_as_empty
from clicklens.operators.counting import count_by
from clicklens.operators.joins import ratio_of
from clicklens.schema import REPORTS
from clicklens.sources.report_files import parse_report_lines, path_part, read_report_dirs, report_dir_order
from clicklens.sources.store import read_latest, to_keyed_rows, write_version

RUN = ("source", "run_date")


def keyword_count_lines(log: DataFrame) -> DataFrame:
    """Rows per keyword as (label, value), a NULL keyword counted as the empty one."""
    counts = count_by(log, null_as_empty("keyword").alias("label"), name="value")
    return counts


WRITE_REPORT_SQL = """
SELECT coalesce(keyword, '') AS label, count(*) AS value FROM search_log
GROUP BY coalesce(keyword, '')
HAVING NOT regexp_matches(coalesce(keyword, ''), '[\t\n\r]')
"""


def read_report_lines(lines: DataFrame) -> DataFrame:
    """Every saved line with its run, report folder, label and numeric value."""
    return parse_report_lines(lines)


READ_REPORT_SQL = """
SELECT path, line_no,
       split_part(path, '/', 3) AS source, split_part(path, '/', 4) AS run_date,
       split_part(path, '/', 5) AS report_dir,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS label,
       CASE WHEN strpos(value, chr(9)) > 0
             AND regexp_full_match(trim(substr(value, strpos(value, chr(9)) + 1), ' '),
                                   '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(substr(value, strpos(value, chr(9)) + 1), ' ') AS DOUBLE) END AS value
FROM report_lines
"""


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Store cells for saved lines: row key = text before the first tab, cell = the line."""
    return to_keyed_rows(lines.select("path", "line_no", "value")).select(
        "path", "line_no", "row_key", "family", "qualifier", "raw")


KEYED_ROWS_SQL = """
SELECT path, line_no,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS row_key,
       'info' AS family, 'raw' AS qualifier, value AS raw
FROM report_lines
"""


def report_union(lines: DataFrame,
                 report_dirs: tuple[str, ...] = ("4_IndependentUID", "6_QueriesGreaterThan2")) -> DataFrame:
    """The saved lines of the given report folders, from every run, repeats kept.

    One scan with a folder filter gives the union of the folders' lines.
    """
    parsed = parse_report_lines(lines)
    return parsed.where(F.col("report_dir").isin(list(report_dirs)))


REPORT_UNION_SQL = (
    "SELECT * FROM (" + READ_REPORT_SQL + ") r "
    "WHERE report_dir IN ('4_IndependentUID', '6_QueriesGreaterThan2')")


def _saved_value(parsed: DataFrame, report_dir: str, label: str, name: str) -> DataFrame:
    """One value per run for a (folder, label) line; runs without a non-NULL value drop out."""
    rows = parsed.where((F.col("report_dir") == F.lit(report_dir)) & (F.col("label") == F.lit(label))
                        & F.col("value").isNotNull())
    return rows.groupBy(*RUN).agg(F.max_by("value", "line_no").alias(name))


def keyed_ratio(lines: DataFrame) -> DataFrame:
    """Per run: saved heavy users over saved distinct users."""
    parsed = parse_report_lines(lines)
    heavy = _saved_value(parsed, "6_QueriesGreaterThan2", "NumQueGreTwo", "numerator")
    users = _saved_value(parsed, "4_IndependentUID", "independentUID", "denominator")
    return ratio_of(heavy, users, RUN)


_SAVED_VALUES_CTE = """
WITH r AS (""" + READ_REPORT_SQL + """),
num AS (SELECT source, run_date, arg_max(value, line_no) AS numerator FROM r
        WHERE report_dir = '6_QueriesGreaterThan2' AND label = 'NumQueGreTwo' AND value IS NOT NULL
        GROUP BY source, run_date),
den AS (SELECT source, run_date, arg_max(value, line_no) AS denominator FROM r
        WHERE report_dir = '4_IndependentUID' AND label = 'independentUID' AND value IS NOT NULL
        GROUP BY source, run_date),
sav AS (SELECT source, run_date, arg_max(value, line_no) AS saved FROM r
        WHERE report_dir = '7_RatioOfQueriesGreaterThan2' AND label = 'userDutyThanTwn' AND value IS NOT NULL
        GROUP BY source, run_date)
"""

KEYED_RATIO_SQL = _SAVED_VALUES_CTE + """
SELECT source, run_date, numerator, denominator, numerator / nullif(denominator, 0) AS ratio
FROM num JOIN den USING (source, run_date)
"""


def saved_ratio_mismatches(lines: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Runs whose saved heavy-user share differs from its own saved counts."""
    parsed = parse_report_lines(lines)
    ratios = keyed_ratio(lines).where(F.col("denominator") != F.lit(0.0))
    saved = _saved_value(parsed, "7_RatioOfQueriesGreaterThan2", "userDutyThanTwn", "saved")
    both = ratios.join(saved, list(RUN))
    return (both.where(F.abs(F.col("saved") - F.col("ratio")) > F.lit(tolerance))
            .select(*RUN, "saved", F.col("ratio").alias("expected")))


SAVED_RATIO_MISMATCHES_SQL = _SAVED_VALUES_CTE + """
SELECT source, run_date, saved, numerator / denominator AS expected
FROM num JOIN den USING (source, run_date) JOIN sav USING (source, run_date)
WHERE denominator <> 0 AND abs(saved - numerator / denominator) > 1e-9
"""

_SCALAR_PAIRS = tuple((r.directory, r.label) for r in REPORTS if r.label is not None)


def report_diff(lines: DataFrame) -> DataFrame:
    """For each one-line report value, its change since the previous run of the same source.

    The window is per (source, label), holding one row per run, so its size
    grows with the number of runs only.
    """
    parsed = parse_report_lines(lines).where(F.col("value").isNotNull())
    own_dir = F.lit(False)
    for directory, label in _SCALAR_PAIRS:
        own_dir = own_dir | ((F.col("report_dir") == F.lit(directory)) & (F.col("label") == F.lit(label)))
    per_run = (parsed.where(own_dir)
               .groupBy("source", "label", "run_date")
               .agg(F.max_by("value", "line_no").alias("value")))
    w = Window.partitionBy("source", "label").orderBy("run_date")
    with_prev = per_run.select(
        "source", "label", "run_date",
        F.lag("run_date").over(w).alias("previous_run"),
        "value",
        F.lag("value").over(w).alias("previous_value"))
    return (with_prev.where(F.col("previous_run").isNotNull())
            .withColumn("change", F.col("value") - F.col("previous_value")))


REPORT_DIFF_SQL = """
WITH r AS (""" + READ_REPORT_SQL + """),
v AS (SELECT source, label, run_date, arg_max(value, line_no) AS value FROM r
      WHERE value IS NOT NULL AND (report_dir, label) IN (""" + ", ".join(
    f"('{d}', '{lab}')" for d, lab in _SCALAR_PAIRS) + """)
      GROUP BY source, label, run_date),
p AS (SELECT *, lag(run_date) OVER w AS previous_run, lag(value) OVER w AS previous_value FROM v
      WINDOW w AS (PARTITION BY source, label ORDER BY run_date))
SELECT source, label, run_date, previous_run, value, previous_value, value - previous_value AS change
FROM p WHERE previous_run IS NOT NULL
"""


def load_positions(lines: DataFrame) -> DataFrame:
    """Saved lines with their store cell and a sortable load position."""
    return lines.select(
        path_part("path", 2).alias("source"),
        path_part("path", 3).alias("run_date"),
        report_dir_order(path_part("path", 4)).alias("dir_order"),
        "line_no",
        first_field("value").alias("row_key"),
        F.col("value").alias("raw"))


def results_load(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """The keyed store after loading every saved run into the current cells.

    Per (source, row_key) the last write wins, runs applied in run_date order,
    reports in load order, lines in line order.  Cells that no line writes stay;
    so do those of a later run than the lines', and cells without ``from_run``
    count as older than any run.  Loading runs again or in another order
    therefore gives the same store.  One union and one aggregation: a shuffle
    on the key after partial aggregation.
    """
    new = load_positions(lines).select(
        "source", "row_key", "raw", F.col("run_date").alias("from_run"),
        F.struct("run_date", F.lit(1).alias("side"), "dir_order", "line_no").alias("_order"))
    from_run = (F.col("from_run") if "from_run" in cells.columns else F.lit(None)).cast("string")
    old = cells.select(
        "source", "row_key", "raw", from_run.alias("from_run"),
        F.struct(from_run.alias("run_date"), F.lit(0).alias("side"),
                 F.lit(None).cast("int").alias("dir_order"),
                 F.lit(None).cast("int").alias("line_no")).alias("_order"))
    both = new.unionByName(old)
    won = both.groupBy("source", "row_key").agg(
        F.max_by(F.struct("raw", "from_run"), "_order").alias("_w"))
    return won.select("source", "row_key", "_w.raw", "_w.from_run")


def results_store_history(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Every value that the store's cells hold while all saved runs are loaded, oldest first.

    ``version`` counts from 1, the value that was there before being the first;
    ``replaced_by_run`` is the run that wrote the next version, NULL for the
    current one.  The windows are per cell, with a row for each run that wrote it.
    """
    written = load_positions(lines).groupBy("source", "row_key", F.col("run_date").alias("from_run")).agg(
        F.max_by("raw", F.struct("dir_order", "line_no")).alias("raw"))
    before = cells.select("source", "row_key", F.lit(None).cast("string").alias("from_run"), "raw")
    by_run = Window.partitionBy("source", "row_key").orderBy(F.col("from_run").asc_nulls_first())
    return written.unionByName(before).select(
        "source", "row_key", F.row_number().over(by_run).alias("version"), "raw", "from_run",
        F.lead("from_run").over(by_run).alias("replaced_by_run"),
        (F.col("raw") != F.lag("raw").over(by_run)).alias("changed"))


def load_saved_runs(spark: SparkSession, dirs: Sequence[str], store: str) -> str:
    """Load saved report folders (paths or patterns) into a store of (source, row_key) cells.

    Writes a new version of the store and returns its path.
    """
    cells = read_latest(spark, store)
    if cells is None:
        cells = spark.createDataFrame([], "source string, row_key string, raw string")
    elif "source" not in cells.columns:
        raise ValueError(f"{store} holds the results of one report suite, not cells by source")
    return write_version(results_load(read_report_dirs(spark, dirs), cells), store)


_LOAD_ORDER_SQL = """
SELECT split_part(path, '/', 3) AS source, split_part(path, '/', 4) AS run_date,
       CASE split_part(path, '/', 5) WHEN '2_QueryTotalNumber' THEN 1 WHEN '2_NotNullQueryTotalNumber' THEN 2
            ELSE TRY_CAST(regexp_extract(split_part(path, '/', 5), '^([0-9]+)_', 1) AS INTEGER) END AS dir_order,
       line_no,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS row_key,
       value AS raw
FROM report_lines
"""

RESULTS_LOAD_SQL = """
WITH n AS (""" + _LOAD_ORDER_SQL + """),
w AS (SELECT source, row_key, arg_max(raw, (run_date, dir_order, line_no)) AS raw,
             max(run_date) AS from_run FROM n GROUP BY source, row_key)
SELECT source, row_key, raw, from_run FROM w
UNION ALL
SELECT c.source, c.row_key, c.raw, NULL AS from_run FROM result_cells c
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.source = c.source AND w.row_key = c.row_key)
"""


RESULTS_STORE_HISTORY_SQL = """
WITH n AS (""" + _LOAD_ORDER_SQL + """),
v AS (SELECT source, row_key, run_date AS from_run, arg_max(raw, (dir_order, line_no)) AS raw
      FROM n GROUP BY source, row_key, run_date
      UNION ALL SELECT source, row_key, NULL, raw FROM result_cells)
SELECT source, row_key, CAST(row_number() OVER w AS INTEGER) AS version, raw, from_run,
       lead(from_run) OVER w AS replaced_by_run, raw <> lag(raw) OVER w AS changed
FROM v WINDOW w AS (PARTITION BY source, row_key ORDER BY from_run NULLS FIRST)
"""


def results_load_compat(lines: DataFrame) -> DataFrame:
    """The legacy load: one key space for all reports and sources, last write wins.

    Runs apply by run_date then source, so a top keyword spelled like a report
    label replaces that report's cell.
    """
    rows = load_positions(lines)
    order = F.struct("run_date", "source", "dir_order", "line_no")
    return rows.groupBy("row_key").agg(F.max_by("raw", order).alias("raw"))


RESULTS_LOAD_COMPAT_SQL = """
SELECT row_key, arg_max(raw, (run_date, source, dir_order, line_no)) AS raw
FROM (""" + _LOAD_ORDER_SQL + """) n GROUP BY row_key
"""
