"""The command line runs the whole job: raw text or a Parquet log in, reports and store out."""

from __future__ import annotations

import os

from clicklens import cli
from clicklens.plans import saved
from clicklens.schema import CLICK_SCHEMA
from clicklens.sources import store as S
from clicklens.sources.report_files import read_report_files


def test_raw_command_publishes_reports_and_store(spark, tmp_path):
    # A made-up three-user log with one blank line and one line whose rank is not a number.
    lines = [
        "20260301000001\tu1\tgame\t1\t1\thttp://a.example/",
        "20260301000002\tu1\tgame\t2\t1\thttp://a.example/",
        "20260301000003\tu1\tgame\tx\t1\thttp://a.example/",
        "",
        "20260301000004\tu2\twww.x.example\t12\t1\thttp://x.example/",
        "20260301000005\tu1\tgame\t3\t2\thttp://b.example/",
    ]
    log = tmp_path / "day.log"
    log.write_text("\n".join(lines) + "\n", encoding="utf-8")
    out, store = tmp_path / "run", tmp_path / "store"
    assert cli.main(["raw", "--text", str(log), "--out", str(out), "--store", str(store)]) == 0
    table = {(r.report, r.row_key): r.value for r in S.read_latest(spark, str(store)).collect()}
    assert table[("total_records", "QueryTotalNumber")] == 5
    assert table[("distinct_users", "independentUID")] == 2
    assert table[("heavy_user_count", "NumQueGreTwo")] == 1
    assert table[("top_keywords", "game")] == 3
    assert {"2_QueryTotalNumber", "5_QueryFreRankTop50"} <= set(os.listdir(out))
    assert spark.read.parquet(str(out / "ingest" / "lines" / "status=bad")).count() == 1


def test_suite_command_with_parameters(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "search_log.parquet")
    out = tmp_path / "run"
    assert cli.main(["suite", "--log", data, "--out", str(out), "--k", "5", "--compat"]) == 0
    written = spark.read.parquet(str(out / "results"))
    assert written.where("report = 'top_keywords'").count() == 5


def test_saved_runs_load_into_a_store_and_give_their_ratio(spark, tmp_path):
    # A made-up log: u1 has three rows, u2 one, so half of the users are heavy.
    rows = [("20260301000001", uid, "game", 1, 1, "http://a.example/") for uid in ("u1", "u1", "u1", "u2")]
    log, runs, store = tmp_path / "log", tmp_path / "output", tmp_path / "store"
    spark.createDataFrame(rows, CLICK_SCHEMA).write.parquet(str(log))
    assert cli.main(["suite", "--log", str(log), "--out", str(runs / "fe1" / "20260301")]) == 0
    lines = read_report_files(spark, str(runs))
    assert [tuple(r) for r in saved.keyed_ratio(lines).collect()] == [("fe1", "20260301", 1.0, 2.0, 0.5)]
    for _ in range(2):
        assert cli.main(["load", "--runs", str(runs), "--store", str(store)]) == 0
    cells = {r.row_key: tuple(r) for r in S.read_latest(spark, str(store)).collect()}
    assert cells["independentUID"] == ("fe1", "independentUID", "independentUID\t2", "20260301")
    assert cells["game"] == ("fe1", "game", "game\t4", "20260301")
    assert len(cells) == 9  # eight single values and the one keyword


def test_report_command_writes_one_report(spark, sf_dir, tmp_path):
    assert cli.main(["report", "distinct_users", "--data", sf_dir, "--out", str(tmp_path / "users")]) == 0
    users = spark.read.parquet(f"{sf_dir}/search_log.parquet").where("uid <> ''").select("uid").distinct().count()
    assert spark.read.parquet(str(tmp_path / "users")).first().n == users
