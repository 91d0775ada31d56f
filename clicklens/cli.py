"""Command line: run the report suite over a click log and publish it.

Examples::

    # ten reports over a typed click log (Parquet), text reports + keyed store
    python -m clicklens suite --log /data/search_log.parquet --out /data/run-20260301 \\
        --store /data/results-store

    # the whole job from raw tab-separated log files
    python -m clicklens raw --text /logs/20260301/ --out /data/run-20260301 --store /data/results-store

    # the legacy semantics, for comparison with earlier saved output
    python -m clicklens suite --log /data/search_log.parquet --out /data/compat-run --compat

    # every front end's reports of every day, from /logs/<date>/<front end>-<writer>.log
    python -m clicklens nightly --text '/logs/202603*/' --out /output --store /data/saved-store

    # load saved reports, /output/<source>/<date>/<report>/part-*, into a store by source
    python -m clicklens load --runs /output --store /data/saved-store
    python -m clicklens load --reports /output/fe1/20260301/5_QueryFreRankTop50 --store /data/saved-store

    # one report with its parameters, saved as text
    python -m clicklens report top_keywords --log /data/search_log.parquet --k 20 --text --out /data/top-20

Spark settings come from the usual ``spark-submit`` options or
``--conf key=value``; the master defaults to whatever the environment sets.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clicklens.plans import nightly, saved, suite
from clicklens.schema import DEFAULT_TERM, REPORTS, SEARCH_LOG_SCHEMA, TABLE_SCHEMAS
from clicklens.sources.raw_log import with_split_starts
from clicklens.sources.report_files import write_report
from clicklens.sources.tables import read_lines, table_path


def _params(args: argparse.Namespace) -> suite.SuiteParams:
    return suite.SuiteParams(more_than=args.more_than, k=args.k, max_rank=args.max_rank,
                             marker=args.marker, term=args.term, term_more_than=args.term_more_than)


def _session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("clicklens")
    for item in args.conf or []:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    return builder.getOrCreate()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicklens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def settings(p: argparse.ArgumentParser) -> None:
        p.add_argument("--conf", action="append", help="Spark setting key=value (repeatable)")

    def parameters(p: argparse.ArgumentParser) -> None:
        p.add_argument("--more-than", type=int, default=2, help="heavy users: more rows than this")
        p.add_argument("--k", type=int, default=50, help="number of top keywords")
        p.add_argument("--max-rank", type=int, default=10, help="top-ranked clicks: rank at most this")
        p.add_argument("--marker", default="www", help="substring marking URL-like keywords")
        p.add_argument("--term", default=DEFAULT_TERM, help="keyword of the repeat-searcher report")
        p.add_argument("--term-more-than", type=int, default=3, help="repeat searchers: more rows than this")
        settings(p)

    def common(p: argparse.ArgumentParser) -> None:
        p.add_argument("--out", required=True, help="new folder for this run's outputs")
        p.add_argument("--store", help="keyed results store to upsert into (versioned folder)")
        parameters(p)
        p.add_argument("--show", action="store_true", help="print the result rows")

    p_suite = sub.add_parser("suite", help="ten reports over a typed click log")
    p_suite.add_argument("--log", required=True, nargs="+", help="Parquet click log path(s)")
    p_suite.add_argument("--compat", action="store_true", help="compute the legacy-semantics results")
    common(p_suite)

    p_raw = sub.add_parser("raw", help="ten reports from raw tab-separated log text")
    p_raw.add_argument("--text", required=True, nargs="+", help="log text files or folders")
    p_raw.add_argument("--on-error", choices=["quarantine", "fail"], default="quarantine")
    common(p_raw)

    p_nightly = sub.add_parser("nightly", help="ten reports for each front end and day of a raw log")
    p_nightly.add_argument("--text", required=True, nargs="+", help="log files <date>/<front end>-<writer>.log")
    p_nightly.add_argument("--out", required=True, help="folder of saved runs, <source>/<date>/<report>/part-*")
    p_nightly.add_argument("--store", required=True, help="results store by source (versioned folder)")
    parameters(p_nightly)

    p_load = sub.add_parser("load", help="load saved report files into a results store")
    which = p_load.add_mutually_exclusive_group(required=True)
    which.add_argument("--runs", help="folder of saved runs, <source>/<date>/<report>/part-*")
    which.add_argument("--reports", nargs="+", help="single report folders, .../<source>/<date>/<report>")
    p_load.add_argument("--store", required=True, help="results store by source (versioned folder)")
    settings(p_load)

    p_report = sub.add_parser("report", help="one report")
    p_report.add_argument("name", choices=[r.name for r in REPORTS])
    source = p_report.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding search_log.parquet and log_lines.parquet")
    source.add_argument("--log", nargs="+", help="Parquet table(s) of clicks; of raw lines for total_records")
    p_report.add_argument("--text", action="store_true", help="save label TAB value lines, not Parquet")
    p_report.add_argument("--out", required=True, help="new folder for the result")
    parameters(p_report)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = _session(args)
    if args.command == "load":
        saved.load_saved_runs(spark, args.reports or [f"{args.runs.rstrip('/')}/*/*/[0-9]*_*"], args.store)
        return 0
    if args.command == "nightly":
        lines = with_split_starts(read_lines(spark, args.text, line_sep="\n"))
        nightly.nightly_reports(spark, lines, args.out, args.store, _params(args))
        return 0
    if args.command == "report":
        table = "log_lines" if args.name == "total_records" else "search_log"
        rows = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*(args.log or [table_path(args.data, table)]))
        result = suite.single_report(args.name, rows, _params(args))
        if args.text:
            write_report(suite.as_report_lines(args.name, result), args.out, order_by=[F.col("value").desc(), "label"])
        else:
            result.write.parquet(args.out)
        return 0
    if args.command == "suite":
        log = spark.read.schema(SEARCH_LOG_SCHEMA).parquet(*args.log)
        if args.compat:
            result = suite.report_suite_compat(spark, log, args.out, _params(args))
        else:
            result = suite.report_suite(spark, log, args.out, args.store, _params(args))
    else:
        lines = with_split_starts(read_lines(spark, args.text))
        result = suite.click_log_reports(spark, lines, args.out, args.store, _params(args), args.on_error)
    if args.show:
        result.orderBy("report", "row_key").show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
