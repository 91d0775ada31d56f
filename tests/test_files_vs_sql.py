"""Ingestion, saved-report and suite jobs agree with their reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from clicklens import jobs
from clicklens.plans import analytics, saved, suite
from clicklens.sources import raw_log
from data_folder import data_root
from oracle import assert_same

CASES = {
    "parse_click_log": raw_log.PARSE_CLICK_LOG_SQL,
    "ingest_click_log": raw_log.INGEST_CLICK_LOG_SQL,
    "malformed_lines": raw_log.MALFORMED_LINES_SQL,
    "line_quality_by_file": raw_log.LINE_QUALITY_BY_FILE_SQL,
    "dedup_click_log": analytics.DEDUP_CLICK_LOG_SQL,
    "read_report": saved.READ_REPORT_SQL,
    "keyed_rows": saved.KEYED_ROWS_SQL,
    "report_union": saved.REPORT_UNION_SQL,
    "keyed_ratio": saved.KEYED_RATIO_SQL,
    "saved_ratio_mismatches": saved.SAVED_RATIO_MISMATCHES_SQL,
    "report_diff": saved.REPORT_DIFF_SQL,
    "results_load": saved.RESULTS_LOAD_SQL,
    "results_load_compat": saved.RESULTS_LOAD_COMPAT_SQL,
    "report_suite": suite.REPORT_SUITE_SQL,
    "report_suite_compat": suite.REPORT_SUITE_COMPAT_SQL,
    "click_log_reports": suite.CLICK_LOG_REPORTS_SQL,
    "daily_report_suite": suite.DAILY_REPORT_SUITE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])
