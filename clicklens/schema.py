"""Schemas of the click log and its derived tables, and the report catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The six positional fields of one tab-separated log line.
CLICK_FIELDS = ("access_time", "uid", "keyword", "rank", "click_order", "url")

# A record is identified by these fields; rank and click order are ignored.
RECORD_KEY = ("access_time", "uid", "keyword", "url")

CLICK_SCHEMA = T.StructType([
    T.StructField("access_time", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("click_order", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

SEARCH_LOG_SCHEMA = T.StructType(
    CLICK_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])

TYPED_LINES_SCHEMA = T.StructType(
    LOG_LINES_SCHEMA.fields[:2] + CLICK_SCHEMA.fields)

REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

RESULT_CELLS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

QUERY_JUDGMENTS_SCHEMA = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("navigational", T.BooleanType()),
    T.StructField("judge", T.StringType()),
    T.StructField("judged_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "search_log": SEARCH_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
    "result_cells": RESULT_CELLS_SCHEMA,
    "query_judgments": QUERY_JUDGMENTS_SCHEMA,
}


@dataclass(frozen=True)
class Report:
    """One of the ten saved reports: its function name, line label and folder."""

    name: str
    label: str | None  # None for list reports, whose lines carry their own labels
    directory: str
    kind: str  # "count", "ratio" or "list"


# The ten reports in load order.  Labels and folder names are the ones the
# saved report files use, including the folder prefix 2 that report 1 is
# saved under and the label spelling "userDutyThanTwn".
REPORTS = (
    Report("total_records", "QueryTotalNumber", "2_QueryTotalNumber", "count"),
    Report("nonempty_queries", "NotNullQueryTotalNumber", "2_NotNullQueryTotalNumber", "count"),
    Report("unrepeated_records", "NotRepeatQueryTotalNumber", "3_NotRepeatQueryTotalNumber", "count"),
    Report("distinct_users", "independentUID", "4_IndependentUID", "count"),
    Report("top_keywords", None, "5_QueryFreRankTop50", "list"),
    Report("heavy_user_count", "NumQueGreTwo", "6_QueriesGreaterThan2", "count"),
    Report("heavy_user_share", "userDutyThanTwn", "7_RatioOfQueriesGreaterThan2", "ratio"),
    Report("top_rank_click_share", "numberOfRankTen", "8_RatioOfClickTimesInTen", "ratio"),
    Report("direct_url_share", "subInputURLPer", "9_RatioOfDirectInputURL", "ratio"),
    Report("repeat_searchers", None, "10_QuerySearch", "list"),
)

REPORTS_BY_NAME = {r.name: r for r in REPORTS}

# Labels of the one-line (scalar) reports, in load order.
SCALAR_LABELS = tuple(r.label for r in REPORTS if r.label is not None)

# The keyword the repeat-searcher report looks for by default.
DEFAULT_TERM = "仙剑奇侠传"
