"""Nightly runs, sessions, related queries, restatements and the shareable log: SQL, laws and hot keys.

All log rows written here are made up."""

from __future__ import annotations

import glob
import hashlib
import hmac
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicklens import cli, jobs
from clicklens.plans import nightly, related, restatements, sharing, suite
from clicklens.schema import CLICK_SCHEMA
from clicklens.sources.store import read_latest
from data_folder import data_root
from oracle import assert_same


def log_of(spark, rows):
    return spark.createDataFrame(rows, CLICK_SCHEMA).repartition(6)


# ------------------------------------------------------------ nightly runs

def test_runs_in_any_order_and_repeated_leave_the_same_store(spark, tmp_path):
    lines = [(f"/logs/2026030{day}/fe-{fe}-w{w}.log", i, f"2026030{day}00000{i}\tu{i % 3}\tk{(i * day) % 4}\t{i % 12}\t1\thttp://a/")
             for day in (1, 2, 3) for fe in "ab" for w in (1, 2) for i in range(6 - day)]
    lines += [("/logs/20260304/fe-a-w1.log", 0, "")]  # a run without a click
    table = spark.createDataFrame(lines, "file_name string, byte_offset long, value string")
    at_once = nightly.nightly_reports(spark, table, f"{tmp_path}/one", f"{tmp_path}/one-store").collect()
    for number, day in enumerate((4, 2, 3, 1, 2)):
        some = table.where(F.col("file_name").contains(f"/2026030{day}/"))
        by_day = nightly.nightly_reports(spark, some, f"{tmp_path}/night-{number}", f"{tmp_path}/store").collect()
    assert sorted(by_day) == sorted(at_once)
    cells = {(r.source, r.row_key): (r.value, r.from_run) for r in at_once}
    assert cells["fe-a", "QueryTotalNumber"] == (0.0, "20260304")
    assert cells["fe-b", "QueryTotalNumber"] == (6.0, "20260303")
    assert cells["fe-a", "userDutyThanTwn"][1] == "20260303"  # the last run that had users

    saved_dirs = {os.path.basename(d) for d in glob.glob(f"{tmp_path}/one/fe-b/20260302/*")}
    assert saved_dirs == {r.directory for r in suite.REPORTS}
    with pytest.raises(FileExistsError):
        nightly.nightly_reports(spark, table, f"{tmp_path}/one", f"{tmp_path}/one-store")


def test_nightly_report_and_load_commands(spark, tmp_path):
    day = tmp_path / "logs" / "20260301"
    day.mkdir(parents=True)
    (day / "fe1-w1.log").write_text("".join(f"2026030100000{i}\tu{i % 2}\tgame\t{i}\t1\thttp://a.example/\n" for i in range(5)))
    out, store = str(tmp_path / "out"), str(tmp_path / "store")
    assert cli.main(["nightly", "--text", str(day), "--out", out, "--store", store, "--more-than", "1"]) == 0
    cells = {r.row_key: r.value for r in nightly.results(spark, store).collect()}
    assert cells["game"] == 5 and cells["NumQueGreTwo"] == 2 and cells["userDutyThanTwn"] == 1
    again = str(tmp_path / "again")
    assert cli.main(["load", "--reports", f"{out}/fe1/20260301/4_IndependentUID", "--store", again]) == 0
    assert [tuple(r) for r in read_latest(spark, again).collect()] == [("fe1", "independentUID", "independentUID\t2", "20260301")]

    rows = [("20260301000001", "u", k, 1, 1, "http://a/") for k in "aabbbc"]
    log_of(spark, rows).write.parquet(str(tmp_path / "log"))
    top = str(tmp_path / "top")
    assert cli.main(["report", "top_keywords", "--log", str(tmp_path / "log"), "--k", "2", "--text", "--out", top]) == 0
    assert [r.value for r in spark.read.text(top).collect()] == ["b\t3", "a\t2"]


# ------------------------------------------------------------ sessions


# ------------------------------------------------------------ related queries

@pytest.mark.parametrize("popular", [1, 5, 10_000])
def test_related_queries_with_a_url_that_a_third_share(spark, popular):
    draw = random.Random(popular)
    urls = defaultdict(set)
    for i in range(150):
        keyword = draw.choice("aBÄ ") + str(draw.randrange(10**6))
        urls[keyword] = {f"u{draw.randrange(60)}" for _ in range(draw.randint(1, 5))}
        if i % 3 == 0:
            urls[keyword] |= {"hot"} | ({"warm"} if i % 2 else set())
    rows = [("20260301000000", "u", k, 1, 1, u) for k, found in urls.items() for u in found]
    expected = set()
    for a, x in urls.items():
        near = sorted((-len(x & y) / len(x | y), b.encode(), b, len(x & y)) for b, y in urls.items() if b != a and x & y)
        expected |= {(a, b, both, -s, at) for at, (s, _, b, both) in enumerate(near[:4], 1)}
    got = related.related_queries(log_of(spark, rows + rows[:50]), k=4, popular=popular)
    assert {tuple(r) for r in got.collect()} == expected


# ------------------------------------------------------------ restatements

def test_last_restatement_of_a_day_is_its_daily_report(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/search_log.parquet")
    rows = restatements.daily_report_restatements(log)
    last = rows.groupBy("day").agg(F.max("as_of").alias("as_of")).join(rows, ["day", "as_of"]).drop("as_of", "arrived")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, suite.daily_report_suite(log).collect()))


# ------------------------------------------------------------ the shareable log

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_log_has_all_clicks_without_rare_values(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(jobs.anonymized_click_log(spark, data_dir).drop("user"), data_dir, sharing.SHARED_COLUMNS_SQL)


def test_pseudonyms_need_the_secret(spark, tmp_path):
    # A made-up secret for the test.
    secret = b"correct-horse-battery-staple"
    rows = [("20260301000000", uid, "k", 1, 1, "u") for uid in ("a", "a", "A", "", None, "ü")]
    shared = sharing.anonymized_click_log(log_of(spark, rows), secret, min_users=1)
    shared.write.parquet(f"{tmp_path}/shared")
    users = Counter(r.user for r in spark.read.parquet(f"{tmp_path}/shared").collect())
    assert users == Counter(hmac.new(secret, uid.encode(), hashlib.sha256).hexdigest() if uid else None
                            for _, uid, *_ in rows)
    plan = shared._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in secret)
    for trace in (secret, inner, secret.hex().encode(), inner.hex().encode()):
        assert trace.lower() not in plan.lower().encode("latin-1", "replace")
        for file in glob.glob(f"{tmp_path}/**", recursive=True):
            assert os.path.isdir(file) or trace not in open(file, "rb").read()
