"""Every report and count table agrees with its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from clicklens import jobs
from clicklens.plans import analytics, reports
from oracle import assert_same

CASES = {
    "total_records": reports.TOTAL_RECORDS_SQL,
    "nonempty_queries": reports.NONEMPTY_QUERIES_SQL,
    "nonempty_queries_compat": reports.NONEMPTY_QUERIES_COMPAT_SQL,
    "unrepeated_records": reports.UNREPEATED_RECORDS_SQL,
    "unrepeated_records_compat": reports.UNREPEATED_RECORDS_COMPAT_SQL,
    "distinct_users": reports.DISTINCT_USERS_SQL,
    "distinct_users_compat": reports.DISTINCT_USERS_COMPAT_SQL,
    "top_keywords": reports.TOP_KEYWORDS_SQL,
    "top_keywords_compat": reports.TOP_KEYWORDS_COMPAT_SQL,
    "heavy_user_count": reports.HEAVY_USER_COUNT_SQL,
    "heavy_user_count_compat": reports.HEAVY_USER_COUNT_COMPAT_SQL,
    "heavy_user_share": reports.HEAVY_USER_SHARE_SQL,
    "heavy_user_share_compat": reports.HEAVY_USER_SHARE_COMPAT_SQL,
    "top_rank_click_share": reports.TOP_RANK_CLICK_SHARE_SQL,
    "top_rank_click_share_compat": reports.TOP_RANK_CLICK_SHARE_COMPAT_SQL,
    "direct_url_share": reports.DIRECT_URL_SHARE_SQL,
    "direct_url_share_compat": reports.DIRECT_URL_SHARE_COMPAT_SQL,
    "repeat_searchers": reports.REPEAT_SEARCHERS_SQL,
    "user_counts": analytics.USER_COUNTS_SQL,
    "keyword_counts": analytics.KEYWORD_COUNTS_SQL,
    "record_counts": analytics.RECORD_COUNTS_SQL,
    "summed_counts": analytics.USER_COUNTS_SQL,
    "heavy_users": analytics.HEAVY_USERS_SQL,
    "click_counters": analytics.CLICK_COUNTERS_SQL,
    "rank_histogram": analytics.RANK_HISTOGRAM_SQL,
    "url_like_keywords": analytics.URL_LIKE_KEYWORDS_SQL,
    "keyword_user_counts": analytics.KEYWORD_USER_COUNTS_SQL,
    "repeat_searchers_all_keywords": analytics.REPEAT_SEARCHERS_ALL_KEYWORDS_SQL,
    "top_keywords_per_day": analytics.TOP_KEYWORDS_PER_DAY_SQL,
    "keyword_url_clicks": analytics.KEYWORD_URL_CLICKS_SQL,
    "host_clicks": analytics.HOST_CLICKS_SQL,
    "user_keyword_diversity": analytics.USER_KEYWORD_DIVERSITY_SQL,
    "normalized_keyword_counts": analytics.NORMALIZED_KEYWORD_COUNTS_SQL,
    "daily_new_users": analytics.DAILY_NEW_USERS_SQL,
    "late_rows_by_day": analytics.LATE_ROWS_BY_DAY_SQL,
    "suspected_bots": analytics.SUSPECTED_BOTS_SQL,
    "top_users": analytics.TOP_USERS_SQL,
    "click_position_by_keyword": analytics.CLICK_POSITION_BY_KEYWORD_SQL,
    "judgment_majority": analytics.JUDGMENT_MAJORITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    import os
    from data_folder import data_root
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])
