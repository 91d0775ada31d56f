"""Physical plans: one pruned scan per report, pushed filters, bounded top-k, no Python."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from clicklens.plans import analytics, approx, reports, suite
from data_folder import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M))


@pytest.fixture(scope="module")
def log(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "search_log.parquet"))


REPORTS = [reports.nonempty_queries, reports.unrepeated_records, reports.distinct_users,
           reports.top_keywords, reports.heavy_user_count, reports.heavy_user_share,
           reports.top_rank_click_share, reports.direct_url_share, reports.repeat_searchers,
           reports.top_keywords_compat, reports.direct_url_share_compat, reports.unrepeated_records_compat]


@pytest.mark.parametrize("fn", REPORTS, ids=lambda f: f.__name__)
def test_reports_scan_once_without_python(log, fn):
    plan = plan_of(fn(log))
    assert scans(plan) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(log):
    assert "ReadSchema: struct<uid:string>" in plan_of(reports.distinct_users(log))
    assert "ReadSchema: struct<rank:int>" in plan_of(reports.top_rank_click_share(log))
    assert "ReadSchema: struct<access_time:string,uid:string,keyword:string,url:string>" in plan_of(
        reports.unrepeated_records(log))


def test_repeat_searcher_filter_reaches_the_scan(log):
    plan = plan_of(reports.repeat_searchers(log))
    assert "PushedFilters: [IsNotNull(keyword), EqualTo(keyword,仙剑奇侠传)]" in plan


def test_top_k_without_global_sort(log):
    plan = plan_of(reports.top_keywords(log))
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan.split("\n\n")[0]


def test_per_day_top_k_limits_before_the_shuffle(log):
    plan = plan_of(analytics.top_keywords_per_day(log))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_grouped_counts_aggregate_before_shuffle(log):
    plan = plan_of(reports.heavy_user_count(log))
    assert "partial_count" in plan


def test_suite_reads_each_needed_table_shape_without_python(log):
    plan = plan_of(suite.compute_reports(log))
    assert not any(node in plan for node in PYTHON_NODES)
    assert scans(plan) == 4


def test_sketches_have_no_python_step(log):
    plan = plan_of(approx.approx_top_keywords(log))
    assert "approx_top_k" in plan and not any(node in plan for node in PYTHON_NODES)
