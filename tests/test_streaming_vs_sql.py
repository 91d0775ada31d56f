"""Streaming and incremental jobs, run to the end of their input, agree with the batch SQL."""

from __future__ import annotations

import os

import pytest

from clicklens import jobs
from clicklens.plans import analytics, reports, saved
from clicklens.sources import raw_log
from clicklens.streaming import queries as streams
from data_folder import data_root
from oracle import assert_same

CASES = {
    "incremental_ingest": raw_log.INGEST_CLICK_LOG_SQL,
    "streaming_ingest": raw_log.INGEST_CLICK_LOG_SQL,
    "streaming_dedup": analytics.DEDUP_CLICK_LOG_SQL,
    "streaming_report_counters": streams.REPORT_COUNTERS_SQL,
    "streaming_keyword_counts_hourly": streams.KEYWORD_COUNTS_HOURLY_SQL,
    "streaming_distinct_users_daily": streams.DISTINCT_USERS_DAILY_SQL,
    "streaming_repeat_searchers": reports.REPEAT_SEARCHERS_SQL,
    "streaming_results_upsert": saved.RESULTS_LOAD_SQL,
    "write_report": saved.WRITE_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])
