"""Streaming and incremental jobs survive stops: input arriving in pieces, queries restarted
from their checkpoints, end with exactly the batch answer."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from clicklens.plans import incremental, reports, saved
from clicklens.plans.analytics import dedup_rows
from clicklens.schema import LOG_LINES_SCHEMA, REPORT_LINES_SCHEMA, SEARCH_LOG_SCHEMA
from clicklens.sources import raw_log
from clicklens.streaming import queries as Q
from data_folder import data_root

FOLDER = "odd"


def _read(spark, table):
    return spark.read.parquet(os.path.join(data_root(), FOLDER, f"{table}.parquet"))


def _drop_file(df, landing: str, name: str) -> None:
    """Write ``df`` as one Parquet file ``name`` in the landing folder."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/t")
    part = glob.glob(staging + "/t/part-*.parquet")[0]
    shutil.copy(part, os.path.join(landing, name))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _chunks_by_arrival(spark, log, pieces=3):
    """The log cut into pieces by arrival time, in arrival order."""
    bounds = log.approxQuantile("received_at_us", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at_us") > lo)
        if hi is not None:
            cond = cond & (F.col("received_at_us") <= hi)
        out.append(log.where(cond).drop("received_at_us"))
    return out


@pytest.fixture(scope="module")
def arrivals(spark):
    log = _read(spark, "search_log").withColumn("received_at_us", F.unix_micros("received_at").cast("double"))
    return _chunks_by_arrival(spark, log)


def _run_in_two_sessions(spark, arrivals, start, extra_first=None):
    """Feed the first piece, stop; feed the rest, restart from the checkpoint."""
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _drop_file(arrivals[0] if extra_first is None else extra_first, landing, "piece-0.parquet")
    stream = Q.read_stream(spark, landing, SEARCH_LOG_SCHEMA, max_files_per_trigger=1)
    Q.sinks.run_to_end(start(stream, out))
    for i, piece in enumerate(arrivals[1:], start=1):
        _drop_file(piece, landing, f"piece-{i}.parquet")
    stream = Q.read_stream(spark, landing, SEARCH_LOG_SCHEMA, max_files_per_trigger=1)
    Q.sinks.run_to_end(start(stream, out))
    # A third start with nothing new must change nothing.
    Q.sinks.run_to_end(start(Q.read_stream(spark, landing, SEARCH_LOG_SCHEMA), out))
    return out


def test_repeat_searchers_stream(spark, arrivals):
    out = _run_in_two_sessions(spark, arrivals, Q.start_repeat_searchers)
    assert _rows(Q.read_repeat_searchers(spark, out)) == _rows(reports.repeat_searchers(_read(spark, "search_log")))


def test_report_counters_stream(spark, arrivals):
    out = _run_in_two_sessions(spark, arrivals, Q.start_report_counters)
    got = Q.read_report_counters(spark, out).first()
    log = _read(spark, "search_log")
    assert got.rows == log.count()
    assert got.top_rank_click_share == pytest.approx(reports.top_rank_click_share(log).first().ratio)
    assert got.direct_url_share == pytest.approx(reports.direct_url_share(log).first().ratio)


def test_hourly_keyword_counts_stream(spark, arrivals):
    out = _run_in_two_sessions(spark, arrivals, Q.start_keyword_counts_hourly)
    got = {(r.window_start, r.keyword): r.n for r in Q.read_keyword_counts_hourly(spark, out).collect()}
    log = _read(spark, "search_log").where("keyword <> '' AND access_time RLIKE '^[0-9]{14}$'")
    hour = F.to_timestamp(F.substring("access_time", 1, 10), "yyyyMMddHH")
    expected = {(r.h, r.keyword): r["count"] for r in log.groupBy(hour.alias("h"), "keyword").count().collect()}
    assert got == expected


def test_distinct_users_daily_stream(spark, arrivals):
    out = _run_in_two_sessions(spark, arrivals, Q.start_distinct_users_daily)
    got = {r.day: (r.users, r.rows) for r in Q.read_distinct_users_daily(spark, out).collect()}
    log = _read(spark, "search_log").where("uid <> '' AND access_time RLIKE '^[0-9]{14}$'")
    expected = {r.day: (r.u, r.n) for r in log.groupBy(F.substring("access_time", 1, 8).alias("day"))
                .agg(F.count_distinct("uid").alias("u"), F.count("*").alias("n")).collect()}
    assert got == expected


def test_dedup_stream_with_repeats_in_later_pieces(spark, arrivals):
    # Re-deliver some rows of the first piece inside the second piece.
    again = arrivals[0].limit(25)
    pieces = [arrivals[0], arrivals[1].unionByName(again), *arrivals[2:]]
    out = _run_in_two_sessions(spark, pieces, Q.start_dedup)
    assert _rows(Q.read_dedup(spark, out)) == _rows(dedup_rows(_read(spark, "search_log")))


def test_ingest_stream_by_file(spark):
    lines = _read(spark, "log_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    half = len(files) // 2
    for i, name in enumerate(files[:half]):
        _drop_file(lines.where(F.col("file_name") == name), landing, f"file-{i:03d}.parquet")
    Q.sinks.run_to_end(Q.start_ingest(Q.read_stream(spark, landing, LOG_LINES_SCHEMA, max_files_per_trigger=2), out))
    for i, name in enumerate(files[half:], start=half):
        _drop_file(lines.where(F.col("file_name") == name), landing, f"file-{i:03d}.parquet")
    Q.sinks.run_to_end(Q.start_ingest(Q.read_stream(spark, landing, LOG_LINES_SCHEMA, max_files_per_trigger=2), out))
    clicks, bad = Q.read_ingested(spark, out)
    assert _rows(clicks) == _rows(raw_log.good_lines(raw_log.parse_lines(lines)))
    assert _rows(bad) == _rows(raw_log.malformed_lines(lines))


def test_results_upsert_stream_ignores_late_older_runs(spark):
    lines = _read(spark, "report_lines")
    cells = _read(spark, "result_cells")
    run_date = F.split("path", "/").getItem(3)
    newest_first = [lines.where(run_date >= "20260315"), lines.where(run_date < "20260315")]
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, piece in enumerate(newest_first):
        _drop_file(piece, landing, f"piece-{i}.parquet")
        Q.sinks.run_to_end(Q.start_results_upsert(
            Q.read_stream(spark, landing, REPORT_LINES_SCHEMA, max_files_per_trigger=1), out))
    assert _rows(Q.read_results_store(spark, out, cells)) == _rows(saved.results_load(lines, cells))


def test_incremental_ingest_with_an_interrupted_run(spark):
    lines = _read(spark, "log_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    target = tempfile.mkdtemp(prefix="incremental-")
    groups = [files[:3], files[3:10], files[10:]]
    available = lines.where(F.col("file_name").isin(groups[0]))
    assert incremental.ingest_new_files(spark, available, target) == 0
    available = lines.where(F.col("file_name").isin(groups[0] + groups[1]))
    assert incremental.ingest_new_files(spark, available, target) == 1
    # Pretend the run stopped before it committed: its manifest entry is missing.
    shutil.rmtree(os.path.join(target, "manifest", "batch=1"))
    available = lines
    assert incremental.ingest_new_files(spark, available, target) == 1
    assert incremental.ingest_new_files(spark, available, target) is None
    clicks, bad = incremental.read_ingested(spark, target)
    assert _rows(clicks) == _rows(raw_log.good_lines(raw_log.parse_lines(lines)))
    assert _rows(bad) == _rows(raw_log.malformed_lines(lines))
    manifest = incremental.read_manifest(spark, target)
    assert manifest.count() == manifest.select("file_name").distinct().count() == len(files)


def test_compacted_delta_log_reads_the_same(spark, arrivals):
    out = _run_in_two_sessions(spark, arrivals, Q.start_repeat_searchers)
    before = _rows(Q.read_repeat_searchers(spark, out))
    batches = sorted({r.batch for r in Q.sinks.read_batches(spark, f"{out}/deltas", Q.SEARCHER_COUNTS_SCHEMA)
                      .select("batch").collect()})
    Q.sinks.compact_deltas(spark, f"{out}/deltas", Q.SEARCHER_COUNTS_SCHEMA, ["uid"], batches[0])
    assert _rows(Q.read_repeat_searchers(spark, out)) == before
    Q.sinks.compact_deltas(spark, f"{out}/deltas", Q.SEARCHER_COUNTS_SCHEMA, ["uid"], batches[-1])
    assert _rows(Q.read_repeat_searchers(spark, out)) == before
