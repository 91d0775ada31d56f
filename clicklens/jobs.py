"""Ready-to-run jobs: each takes a session and a folder of Parquet tables.

A job reads the tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``),
applies one of the library's plans with its standard parameters and returns
the result as a DataFrame.  Jobs that publish files write them under the
session's checkpoint folder (see ``clicklens.session``) and return the
published result read back from storage.
"""

from __future__ import annotations

import os
import secrets

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clicklens.plans import (
    analytics, approx, graphs, incremental, navigational, nightly, related, reports, reruns, restatements, saved,
    searches, sessions, sharing, suggestions, suite, trends)
from clicklens.schema import SEARCH_LOG_SCHEMA, TABLE_SCHEMAS
from clicklens.session import work_path
from clicklens.sources import raw_log, report_files
from clicklens.sources import store as store_io
from clicklens.sources.tables import is_folder, read_table, table_path
from clicklens.streaming import queries as streams
from clicklens.streaming import sinks


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


# ------------------------------------------------------------ the ten reports

def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: non-empty lines of the raw log."""
    return reports.total_records(read_table(spark, data_dir, "log_lines"))


def nonempty_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: rows with a non-empty keyword."""
    return reports.nonempty_queries(_log(spark, data_dir))


def nonempty_queries_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2, legacy semantics: every row counts, whatever its keyword."""
    return reports.nonempty_queries_compat(_log(spark, data_dir))


def unrepeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: record keys seen exactly once."""
    return reports.unrepeated_records(_log(spark, data_dir))


def unrepeated_records_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3, legacy semantics: record keys joined with '_' before counting."""
    return reports.unrepeated_records_compat(_log(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: exact distinct non-empty users."""
    return reports.distinct_users(_log(spark, data_dir))


def distinct_users_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4, legacy semantics: the empty (or NULL) user counts as a user."""
    return reports.distinct_users_compat(_log(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: the 50 most frequent non-empty keywords."""
    return reports.top_keywords(_log(spark, data_dir))


def top_keywords_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5, legacy semantics: one keyword per distinct count, the greatest one."""
    return reports.top_keywords_compat(_log(spark, data_dir))


def heavy_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: users with more than two rows."""
    return reports.heavy_user_count(_log(spark, data_dir))


def heavy_user_count_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6, legacy semantics: the empty user counts too."""
    return reports.heavy_user_count_compat(_log(spark, data_dir))


def heavy_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7: heavy users over all users."""
    return reports.heavy_user_share(_log(spark, data_dir))


def heavy_user_share_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7, legacy semantics: the empty user counts in both counts."""
    return reports.heavy_user_share_compat(_log(spark, data_dir))


def top_rank_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8: ranked clicks on the first ten results."""
    return reports.top_rank_click_share(_log(spark, data_dir))


def top_rank_click_share_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8, legacy semantics: smaller count over larger, negative ranks in the numerator."""
    return reports.top_rank_click_share_compat(_log(spark, data_dir))


def direct_url_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9: ranked clicks whose keyword looks like a web address."""
    return reports.direct_url_share(_log(spark, data_dir))


def direct_url_share_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9, legacy semantics: whole-keyword match at any rank, smaller count over larger."""
    return reports.direct_url_share_compat(_log(spark, data_dir))


def repeat_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10: users who searched the fixed keyword more than three times."""
    return reports.repeat_searchers(_log(spark, data_dir))


# ------------------------------------------------------------ count tables and analytics

def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user; empty and NULL users are groups of their own."""
    return reports.user_counts(_log(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact keyword; empty and NULL keywords are groups of their own."""
    return reports.keyword_counts(_log(spark, data_dir))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per record key (access_time, uid, keyword, url)."""
    return analytics.record_counts(_log(spark, data_dir))


def summed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record counts summed up to per-user totals."""
    return analytics.summed_counts(_log(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than two rows, with their row counts."""
    return analytics.heavy_users(_log(spark, data_dir))


def click_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ranked clicks, ranked clicks and URL-like queries in one pass."""
    return analytics.click_counters(_log(spark, data_dir))


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per clicked rank and each rank's share of all rows."""
    return analytics.rank_histogram(_log(spark, data_dir))


def url_like_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords containing 'www' with their rows and ranked rows."""
    return analytics.url_like_keywords(_log(spark, data_dir))


def keyword_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (user, keyword) pair."""
    return analytics.keyword_user_counts(_log(spark, data_dir))


def repeat_searchers_all_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every keyword, users who searched it more than three times."""
    return analytics.repeat_searchers_all_keywords(_log(spark, data_dir))


def top_keywords_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent keywords of each click day, numbered."""
    return analytics.top_keywords_per_day(_log(spark, data_dir))


def keyword_url_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (keyword, url) and each url's share of its keyword's clicks."""
    return analytics.keyword_url_clicks(_log(spark, data_dir))


def host_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per clicked web host."""
    return analytics.host_clicks(_log(spark, data_dir))


def normalized_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts after trimming white space and lower-casing, with spellings merged."""
    return analytics.normalized_keyword_counts(_log(spark, data_dir))


def user_keyword_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct keywords and rows per keyword."""
    return analytics.user_keyword_diversity(_log(spark, data_dir))


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and first-seen users per click day."""
    return analytics.daily_new_users(_log(spark, data_dir))


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click day: rows, rows stored over an hour late, and the largest delay."""
    return analytics.late_rows_by_day(_log(spark, data_dir))


def suspected_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding more than 1% of all rows, with their active hours."""
    return analytics.suspected_bots(_log(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most rows, numbered."""
    return analytics.top_users(_log(spark, data_dir))


def click_position_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: ranked clicks, clicks in the top ten and their share."""
    return analytics.click_position_by_keyword(_log(spark, data_dir))


def judgment_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """One majority navigational label per judged keyword (NULL on a tie)."""
    return analytics.judgment_majority(read_table(spark, data_dir, "query_judgments"))


# ------------------------------------------------------------ raw log ingestion

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def parse_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank raw line with typed fields; malformed ones keep NULLs and ok = false."""
    return raw_log.parse_click_log(_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cannot become click rows, with the reason."""
    return raw_log.malformed_lines(_lines(spark, data_dir))


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: blank, bad and good lines."""
    return raw_log.line_quality_by_file(_lines(spark, data_dir))


def ingest_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log once, write the typed click table and the quarantine, return the table."""
    written = raw_log.ingest(_lines(spark, data_dir), work_path(spark, "ingest_click_log"))
    return raw_log.read_clicks(spark, written["clicks"])


def dedup_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click log without exact repeated rows and return the written table."""
    out = work_path(spark, "dedup_click_log")
    analytics.dedup_rows(_log(spark, data_dir)).write.parquet(out)
    return spark.read.schema(SEARCH_LOG_SCHEMA).parquet(out)


# ------------------------------------------------------------ saved reports and the store

def _report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved report lines as (path, line_no, source, run_date, report_dir, label, value)."""
    return saved.read_report_lines(_report_lines(spark, data_dir))


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved report lines as keyed store cells: first field as row key, whole line as cell."""
    return saved.keyed_rows(_report_lines(spark, data_dir))


def report_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved distinct-user and heavy-user report lines of every run, in one table."""
    return saved.report_union(_report_lines(spark, data_dir))


def keyed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: saved heavy users over saved distinct users."""
    return saved.keyed_ratio(_report_lines(spark, data_dir))


def saved_ratio_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose saved heavy-user share disagrees with their saved counts."""
    return saved.saved_ratio_mismatches(_report_lines(spark, data_dir))


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every saved one-line report value since the previous run of its source."""
    return saved.report_diff(_report_lines(spark, data_dir))


def results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved runs into the current store; write it as a new version and return it."""
    store = work_path(spark, "results_load")
    cells = read_table(spark, data_dir, "result_cells")
    loaded = saved.results_load(_report_lines(spark, data_dir), cells)
    path = store_io.write_version(loaded, store)
    return spark.read.parquet(path)


def results_load_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy store load: one key space for all reports and sources."""
    return saved.results_load_compat(_report_lines(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts written as label TAB count text, then read back."""
    out = work_path(spark, "write_report")
    counts = saved.keyword_count_lines(_log(spark, data_dir))
    report_files.write_report(counts, out)
    return report_files.read_report(spark, out, value_type="bigint")


# ------------------------------------------------------------ report suites

def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten reports: text reports and a keyed results table; returns (report, row_key, value)."""
    out = work_path(spark, "report_suite")
    return suite.report_suite(spark, _log(spark, data_dir), out, store=f"{out}/store")


def report_suite_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reports with legacy semantics, also written as text reports."""
    out = work_path(spark, "report_suite_compat")
    return suite.report_suite_compat(spark, _log(spark, data_dir), out)


def click_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log in; typed table, quarantine, ten text reports and the keyed store out."""
    out = work_path(spark, "click_log_reports")
    return suite.click_log_reports(spark, _lines(spark, data_dir), out, store=f"{out}/store")


def daily_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalar reports computed for each click day."""
    return suite.daily_report_suite(_log(spark, data_dir))


def nightly_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten saved reports for every front end and log day, loaded into one store; returns its values."""
    out = work_path(spark, "nightly_report_runs")
    return nightly.nightly_reports(spark, _lines(spark, data_dir), f"{out}/output", f"{out}/store")


def daily_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalar reports of each click day as they stood on every date that brought late rows."""
    return restatements.daily_report_restatements(_log(spark, data_dir))


def results_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each cell of the results store held while the saved runs were loaded."""
    return saved.results_store_history(_report_lines(spark, data_dir), read_table(spark, data_dir, "result_cells"))


def rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved reports to compute again: missing ones, those built on them, and stale ones."""
    return reruns.rerun_plan(_report_lines(spark, data_dir))


# ------------------------------------------------------------ sessions and related queries

def click_sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search sessions of each user and day, cut at breaks of 30 minutes."""
    return sessions.click_sessions_per_user(_log(spark, data_dir))


def next_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which query follows which within 30 minutes, and how often."""
    return sessions.next_queries(_log(spark, data_dir))


def related_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keywords most like each keyword by the urls clicked for them."""
    return related.related_queries(_log(spark, data_dir))


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, how many searches one click answered and how many were rephrased."""
    return searches.search_outcomes(_log(spark, data_dir))


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular queries for each beginning of up to 20 characters."""
    return suggestions.query_completions(_log(spark, data_dir))


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query that looks misspelled, the far more popular one a slip away."""
    return suggestions.spelling_corrections(_log(spark, data_dir))


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 keywords of each day that gained most users over the week before."""
    return trends.trending_keywords(_log(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new users come back, by days later."""
    return trends.user_retention(_log(spark, data_dir))


def keyword_first_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rank of each keyword's first clicks."""
    return analytics.keyword_first_click_rank(_log(spark, data_dir))


def anonymized_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log in a form that can be shared, and return it as written.

    The secret behind the pseudonyms comes from the environment variable CLICKLENS_SECRET.
    Without it a new one is drawn, and pseudonyms can't be matched with those of other runs.
    """
    secret = os.environ.get("CLICKLENS_SECRET", "").encode() or secrets.token_bytes(32)
    path = work_path(spark, "anonymized_click_log")
    sharing.anonymized_click_log(_log(spark, data_dir), secret).write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ approximate reports

def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users (HyperLogLog, about 1% standard error)."""
    return approx.approx_distinct_users(_log(spark, data_dir))


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and exact rows per click day."""
    return approx.approx_distinct_users_daily(_log(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 keywords from a bounded-memory summary, counts within 0.1% of all rows."""
    return approx.approx_top_keywords(_log(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rows per user."""
    return approx.approx_user_activity_quantiles(_log(spark, data_dir))


def sampled_click_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-rank click share estimated from a 1% row sample."""
    return approx.sampled_click_counters(_log(spark, data_dir))


# ------------------------------------------------------------ click graph

def query_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords grouped into components of the keyword-url click graph."""
    return graphs.query_clusters(_log(spark, data_dir))


def url_walk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk importance of keywords and urls on the weighted click graph."""
    return graphs.url_walk_scores(_log(spark, data_dir))


# ------------------------------------------------------------ navigational queries

def _saved_classifier(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Train on the judgments and save the model; returns it as loaded from its files."""
    path = work_path(spark, "navigational_classifier")
    navigational.train(read_table(spark, data_dir, "query_judgments"), path)
    return PipelineModel.load(path)


def navigational_query_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the judgments, save the model, and score every distinct log keyword."""
    return navigational.classify_log_keywords(_log(spark, data_dir), _saved_classifier(spark, data_dir))


def learned_navigational_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ranked clicks on queries the trained classifier calls navigational."""
    return navigational.learned_navigational_share(_log(spark, data_dir), _saved_classifier(spark, data_dir))


# ------------------------------------------------------------ incremental and streaming jobs

def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log's files not yet ingested; a repeated run adds nothing."""
    target = work_path(spark, "incremental_ingest")
    lines = _lines(spark, data_dir)
    incremental.ingest_new_files(spark, lines, target)
    incremental.ingest_new_files(spark, lines, target)
    return incremental.read_ingested(spark, target)[0]


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table as a stream of its files, whether it is one file or a folder of them."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return streams.read_stream(spark, path, TABLE_SCHEMAS[table])
    return streams.read_stream(spark, data_dir, TABLE_SCHEMAS[table], glob=f"{table}.parquet")


def _run(query) -> None:
    sinks.run_to_end(query)


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines read as a stream into the typed table (and quarantine)."""
    out = work_path(spark, "streaming_ingest")
    _run(streams.start_ingest(_stream(spark, data_dir, "log_lines"), out))
    return streams.read_ingested(spark, out)[0]


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log read as a stream with repeated rows dropped."""
    out = work_path(spark, "streaming_dedup")
    _run(streams.start_dedup(_stream(spark, data_dir, "search_log"), out))
    return streams.read_dedup(spark, out)


def streaming_report_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global counters and shares kept up to date over the streaming log."""
    out = work_path(spark, "streaming_report_counters")
    _run(streams.start_report_counters(_stream(spark, data_dir, "search_log"), out))
    return streams.read_report_counters(spark, out)


def streaming_keyword_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts per click hour over the streaming log; late rows count."""
    out = work_path(spark, "streaming_keyword_counts_hourly")
    _run(streams.start_keyword_counts_hourly(_stream(spark, data_dir, "search_log"), out))
    return streams.read_keyword_counts_hourly(spark, out)


def streaming_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and rows per click day over the streaming log."""
    out = work_path(spark, "streaming_distinct_users_daily")
    _run(streams.start_distinct_users_daily(_stream(spark, data_dir, "search_log"), out))
    return streams.read_distinct_users_daily(spark, out)


def streaming_repeat_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat searchers of the fixed keyword, kept up to date over the stream."""
    out = work_path(spark, "streaming_repeat_searchers")
    _run(streams.start_repeat_searchers(_stream(spark, data_dir, "search_log"), out))
    return streams.read_repeat_searchers(spark, out)


def streaming_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved report lines upserted into the keyed store as they stream in."""
    out = work_path(spark, "streaming_results_upsert")
    _run(streams.start_results_upsert(_stream(spark, data_dir, "report_lines"), out))
    return streams.read_results_store(spark, out, read_table(spark, data_dir, "result_cells"))


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed results table after loading the ten reports: (report, row_key, value, raw)."""
    out = work_path(spark, "results_table")
    suite.report_suite(spark, _log(spark, data_dir), out, store=f"{out}/store")
    return store_io.read_latest(spark, f"{out}/store", suite.RESULTS_SCHEMA)
