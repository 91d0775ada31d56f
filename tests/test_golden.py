"""The ten reports on a 12-row log that sits on every threshold, in both modes."""

from __future__ import annotations

import pytest

from clicklens.plans import reports as R
from clicklens.plans import suite
from clicklens.schema import CLICK_SCHEMA

TERM = "仙剑奇侠传"

# A hand-made log: the first two rows share a record key, users a, b and c have
# 4, 3 and 2 rows, ranks include -1, 0, 10 and 11, and user and keyword are each
# empty once.
GOLDEN_ROWS = [
    ("t1", "a", TERM, 1, 1, "x"),
    ("t1", "a", TERM, 2, 2, "x"),
    ("t2", "a", TERM, 10, 1, "x"),
    ("t3", "a", TERM, 11, 1, "x"),
    ("t1", "b", TERM, 0, 1, "x"),
    ("t2", "b", TERM, 1, 1, "x"),
    ("t3", "b", TERM, 1, 1, "x"),
    ("t1", "c", "www.a.example", 1, 1, "x"),
    ("t2", "c", "WWW.A.EXAMPLE", 20, 1, "x"),
    ("t1", "d", "awww", -1, 1, "x"),
    ("t1", "", "news", 3, 1, "x"),
    ("t1", "e", "", 30, 1, "x"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(GOLDEN_ROWS, CLICK_SCHEMA)


def scalar(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_total_records(spark):
    lines = spark.createDataFrame([("\t".join(map(str, r)),) for r in GOLDEN_ROWS], "value string")
    assert scalar(R.total_records(lines)) == 12


@pytest.mark.parametrize("fn, expected", [
    (R.nonempty_queries, 11), (R.nonempty_queries_compat, 12),
    (R.unrepeated_records, 10), (R.unrepeated_records_compat, 10),
    (R.distinct_users, 5), (R.distinct_users_compat, 6),
    (R.heavy_user_count, 2), (R.heavy_user_count_compat, 2),
])
def test_counts(log, fn, expected):
    assert scalar(fn(log)) == expected


@pytest.mark.parametrize("fn, expected", [
    (R.heavy_user_share, 2 / 5), (R.heavy_user_share_compat, 2 / 6),
    (R.top_rank_click_share, 8 / 11), (R.top_rank_click_share_compat, 9 / 11),
    (R.direct_url_share, 1 / 11), (R.direct_url_share_compat, 2 / 11),
])
def test_ratios(log, fn, expected):
    assert scalar(fn(log)) == pytest.approx(expected)


def test_top_keywords(log):
    got = [tuple(r) for r in R.top_keywords(log).collect()]
    assert got == [(TERM, 7), ("WWW.A.EXAMPLE", 1), ("awww", 1), ("news", 1), ("www.a.example", 1)]


def test_top_keywords_compat_keeps_one_keyword_per_count(log):
    got = sorted(tuple(r) for r in R.top_keywords_compat(log).collect())
    assert got == sorted([(TERM, 7), ("www.a.example", 1)])


def test_repeat_searchers(log):
    assert [tuple(r) for r in R.repeat_searchers(log).collect()] == [("a", TERM, 4)]


def test_suite_rows_equal_single_reports(log):
    rows = {(r.report, r.row_key): r.value for r in suite.compute_reports(log).collect()}
    assert rows[("total_records", "QueryTotalNumber")] == 12
    assert rows[("nonempty_queries", "NotNullQueryTotalNumber")] == 11
    assert rows[("unrepeated_records", "NotRepeatQueryTotalNumber")] == 10
    assert rows[("distinct_users", "independentUID")] == 5
    assert rows[("heavy_user_count", "NumQueGreTwo")] == 2
    assert rows[("heavy_user_share", "userDutyThanTwn")] == pytest.approx(0.4)
    assert rows[("top_rank_click_share", "numberOfRankTen")] == pytest.approx(8 / 11)
    assert rows[("direct_url_share", "subInputURLPer")] == pytest.approx(1 / 11)
    assert rows[("top_keywords", TERM)] == 7
    assert rows[("repeat_searchers", f"a_{TERM}")] == 4
    assert len(rows) == 7 + 1 + 5 + 1


def test_suite_compat_rows(log):
    rows = {(r.report, r.row_key): r.value for r in suite.compute_reports(log, compat=True).collect()}
    assert rows[("nonempty_queries", "NotNullQueryTotalNumber")] == 12
    assert rows[("distinct_users", "independentUID")] == 6
    assert rows[("heavy_user_share", "userDutyThanTwn")] == pytest.approx(2 / 6)
    assert rows[("top_rank_click_share", "numberOfRankTen")] == pytest.approx(9 / 11)
    assert rows[("direct_url_share", "subInputURLPer")] == pytest.approx(2 / 11)
    assert rows[("top_keywords", "www.a.example")] == 1
