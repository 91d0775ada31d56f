"""Which saved reports must be computed again before results can be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.plans.saved import RUN, SAVED_RATIO_MISMATCHES_SQL, saved_ratio_mismatches
from clicklens.schema import REPORTS
from clicklens.sources.report_files import parse_report_lines

#: Reports computed from the saved lines of others.
BUILT_ON = {
    "7_RatioOfQueriesGreaterThan2": ("4_IndependentUID", "6_QueriesGreaterThan2"),
    "9_RatioOfDirectInputURL": ("8_RatioOfClickTimesInTen",),
}

#: Rightly without a line when no user searched the keyword often enough.
MAY_BE_EMPTY = "10_QuerySearch"


def rerun_plan(lines: DataFrame) -> DataFrame:
    """One row per report to compute again, with the reason: ``missing``, ``input`` or ``stale``.

    A source is due a run each day from its first run to the latest run of any source.
    """
    run_day = F.try_to_date("run_date", "yyyyMMdd")
    folders = [r.directory for r in REPORTS]
    runs = (parse_report_lines(lines).where(run_day.isNotNull()).groupBy(*RUN)
            .agg(F.collect_set(F.when(F.col("report_dir").isin(folders), F.col("report_dir"))).alias("saved")))
    latest = runs.agg(F.max("run_date")).first()[0]
    due = runs.groupBy("source").agg(F.min("run_date").alias("first")).select("source", F.explode(F.sequence(
        F.to_date("first", "yyyyMMdd"), F.to_date(F.lit(latest), "yyyyMMdd"))).alias("day"))
    stale = saved_ratio_mismatches(lines).select(*RUN, F.lit(True).alias("stale"))
    known = (due.select("source", F.date_format("day", "yyyyMMdd").alias("run_date"))
             .join(runs, list(RUN), "left").join(stale, list(RUN), "left"))

    def is_missing(folder: str) -> F.Column:
        if folder == MAY_BE_EMPTY:
            return F.col("saved").isNull()
        return ~F.coalesce(F.array_contains("saved", folder), F.lit(False))

    def reason(folder: str) -> F.Column:
        found = F.when(is_missing(folder), "missing")
        for other in BUILT_ON.get(folder, ()):
            found = found.when(is_missing(other), "input")
        return found.when(F.col("stale"), "stale") if folder == "7_RatioOfQueriesGreaterThan2" else found

    each = F.array(*[F.struct(F.lit(f).alias("report_dir"), reason(f).alias("reason")) for f in folders])
    return known.select(*RUN, F.explode(each).alias("report")).select(*RUN, "report.*").where("reason IS NOT NULL")


RERUN_PLAN_SQL = """
WITH l AS (SELECT DISTINCT split_part(path, '/', 3) AS source, split_part(path, '/', 4) AS run_date,
                  split_part(path, '/', 5) AS report_dir FROM report_lines),
d AS (SELECT source, strftime(unnest(generate_series(strptime(min(run_date), '%Y%m%d'),
        (SELECT strptime(max(run_date), '%Y%m%d') FROM l), INTERVAL 1 DAY)), '%Y%m%d') AS run_date FROM l GROUP BY source),
r AS (SELECT unnest([""" + ", ".join(f"'{r.directory}'" for r in REPORTS) + """]) AS report_dir),
m AS (SELECT d.*, r.report_dir, CASE WHEN r.report_dir = '10_QuerySearch'
        THEN NOT EXISTS (SELECT 1 FROM l WHERE l.source = d.source AND l.run_date = d.run_date)
        ELSE NOT EXISTS (SELECT 1 FROM l WHERE l.source = d.source AND l.run_date = d.run_date AND l.report_dir = r.report_dir)
        END AS missing FROM d CROSS JOIN r),
s AS (""" + SAVED_RATIO_MISMATCHES_SQL + """),
e AS (SELECT source, run_date, report_dir, CASE WHEN missing THEN 'missing'
        WHEN report_dir LIKE '7%' AND EXISTS (SELECT 1 FROM m o WHERE o.source = m.source AND o.run_date = m.run_date AND o.missing
             AND o.report_dir IN ('4_IndependentUID', '6_QueriesGreaterThan2')) THEN 'input'
        WHEN report_dir LIKE '9%' AND EXISTS (SELECT 1 FROM m o WHERE o.source = m.source AND o.run_date = m.run_date AND o.missing
             AND o.report_dir = '8_RatioOfClickTimesInTen') THEN 'input'
        WHEN report_dir LIKE '7%' AND (source, run_date) IN (SELECT (source, run_date) FROM s) THEN 'stale' END AS reason FROM m)
SELECT * FROM e WHERE reason IS NOT NULL
"""
