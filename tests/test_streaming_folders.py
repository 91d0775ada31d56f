"""Streams over tables of several files, also with the newest rows arriving first."""

from __future__ import annotations

from datetime import datetime

from clicklens import jobs
from clicklens.schema import SEARCH_LOG_SCHEMA
from clicklens.streaming import queries as streams
from clicklens.streaming import sinks


def _row(day: int, uid: str = "u", time: str = "20260301120000"):
    return time, uid, "weather", 1, 1, "http://a.example/", datetime(2026, 3, day)


def test_jobs_read_folder_tables(spark, tmp_path):
    rows = [_row(1), _row(1), _row(2), _row(3, "v", "20260301236100")]
    spark.createDataFrame(rows, SEARCH_LOG_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/search_log.parquet")
    assert jobs.streaming_report_counters(spark, str(tmp_path)).first()["rows"] == 4
    assert jobs.streaming_dedup(spark, str(tmp_path)).count() == 3
    days = jobs.streaming_distinct_users_daily(spark, str(tmp_path)).collect()
    assert [(r.day, r.users, r.rows) for r in days] == [("20260301", 2, 4)]


def test_dedup_keeps_late_rows(spark, tmp_path):
    for day in (28, 14, 1, 28):  # newest first, and the newest again
        spark.createDataFrame([_row(day), _row(day)], SEARCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        log = streams.read_stream(spark, f"{tmp_path}/in", SEARCH_LOG_SCHEMA, max_files_per_trigger=1)
        sinks.run_to_end(streams.start_dedup(log, f"{tmp_path}/out"))
    assert sorted(r.received_at.day for r in streams.read_dedup(spark, f"{tmp_path}/out").collect()) == [1, 14, 28]
