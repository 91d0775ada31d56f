"""Edge cases: empty input, malformed lines, key collisions, ties, line breaks, reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from clicklens.plans import reports as R
from clicklens.plans import suite
from clicklens.schema import CLICK_SCHEMA
from clicklens.sources import raw_log, report_files
from clicklens.sources import store as S


def scalar(df):
    return df.collect()[0][0]


def lines_df(spark, values):
    return spark.createDataFrame([("f.log", i, v) for i, v in enumerate(values)],
                                 "file_name string, byte_offset bigint, value string")


def test_empty_log_gives_zero_counts_and_null_ratios(spark):
    empty = spark.createDataFrame([], CLICK_SCHEMA)
    for fn in (R.nonempty_queries, R.unrepeated_records, R.distinct_users, R.heavy_user_count):
        assert scalar(fn(empty)) == 0
    for fn in (R.heavy_user_share, R.top_rank_click_share, R.direct_url_share,
               R.top_rank_click_share_compat, R.direct_url_share_compat):
        assert scalar(fn(empty)) is None
    assert R.top_keywords(empty).count() == 0
    assert R.repeat_searchers(empty).count() == 0
    rows = {r.report: r.value for r in suite.compute_reports(empty).collect()}
    assert rows["total_records"] == 0.0 and rows["heavy_user_share"] is None


def test_no_heavy_user_gives_zero_share(spark):
    one = spark.createDataFrame([("t", "u", "k", 1, 1, "x")], CLICK_SCHEMA)
    assert scalar(R.heavy_user_count(one)) == 0
    assert scalar(R.heavy_user_share(one)) == 0.0


def test_blank_and_whitespace_lines(spark):
    lines = lines_df(spark, ["", " ", "\t\t"])
    assert scalar(R.total_records(lines)) == 2
    bad = {r.value: r.reason for r in raw_log.malformed_lines(lines).collect()}
    assert bad == {" ": "too_few_fields", "\t\t": "too_few_fields"}


def test_parse_rules(spark):
    values = [
        "t\tu",                          # too few fields
        "t\tu\tk\tx\t1\turl",            # rank not an integer
        "t\tu\tk\t３\t1\turl",            # full-width digit
        "t\tu\tk\t3.0\t1\turl",          # not an integer
        "t\tu\tk\t 5\t1\turl",           # spaces around are allowed
        "t\tu\tk\t99999999999\t1\turl",  # out of int range
        "t\tu\tk\t1\tx\t",               # bad click order is NULL, empty url kept
        "t\tu\t\"k\"\t-1\t2\turl\textra\tmore",  # quotes kept, extra fields ignored
    ]
    parsed = {r.byte_offset: r for r in raw_log.parse_click_log(lines_df(spark, values)).collect()}
    assert not parsed[0].ok and parsed[0].keyword is None
    assert [parsed[i].ok for i in (1, 2, 3, 5)] == [False] * 4
    assert parsed[4].ok and parsed[4].rank == 5
    assert parsed[6].ok and parsed[6].click_order is None and parsed[6].url == ""
    assert parsed[7].ok and parsed[7].keyword == '"k"' and parsed[7].rank == -1 and parsed[7].url == "url"
    reasons = {r.byte_offset: r.reason for r in raw_log.malformed_lines(lines_df(spark, values)).collect()}
    assert reasons == {0: "too_few_fields", 1: "bad_rank", 2: "bad_rank", 3: "bad_rank", 5: "bad_rank"}


def test_ingest_fail_mode_raises(spark, tmp_path):
    lines = lines_df(spark, ["t\tu\tk\t1\t1\turl", "t\tu"])
    with pytest.raises(Exception):
        raw_log.ingest(lines, str(tmp_path / "out"), on_error="fail")
    written = raw_log.ingest(lines, str(tmp_path / "out"))  # the failed run doesn't block its folder
    with pytest.raises(AnalysisException):
        raw_log.ingest(lines, str(tmp_path / "out"))
    assert raw_log.read_clicks(spark, written["clicks"]).count() == 1
    assert raw_log.read_quarantine(spark, written["quarantine"]).count() == 1


def test_reports_of_a_log_of_blank_lines(spark, tmp_path):
    results = suite.click_log_reports(spark, lines_df(spark, ["", ""]), str(tmp_path / "run"))
    values = {r.report: r.value for r in results.collect()}
    assert values["total_records"] == 0.0 and values["distinct_users"] == 0.0
    assert values["heavy_user_share"] is None and "top_keywords" not in values


def test_record_key_collision(spark):
    rows = [("t", "a_b", "c", 1, 1, "x"), ("t", "a", "b_c", 1, 1, "x")]
    log = spark.createDataFrame(rows, CLICK_SCHEMA)
    assert scalar(R.unrepeated_records(log)) == 2
    assert scalar(R.unrepeated_records_compat(log)) == 0


def test_doubling_the_log_makes_every_record_repeated(spark):
    rows = [("t1", "a", "k", 1, 1, "x"), ("t2", "b", "k", 2, 1, "y"), ("t2", None, None, None, None, None)]
    log = spark.createDataFrame(rows + rows, CLICK_SCHEMA)
    assert scalar(R.unrepeated_records(log)) == 0
    single = spark.createDataFrame(rows, CLICK_SCHEMA)
    assert scalar(R.distinct_users(log)) == scalar(R.distinct_users(single))
    assert scalar(R.top_rank_click_share(log)) == scalar(R.top_rank_click_share(single))


def test_all_tied_keywords(spark):
    rows = [("t", "u", f"k{i:02d}", 1, 1, "x") for i in range(60)]
    log = spark.createDataFrame(rows, CLICK_SCHEMA)
    assert [r.keyword for r in R.top_keywords(log).collect()] == [f"k{i:02d}" for i in range(50)]
    assert [r.keyword for r in R.top_keywords_compat(log).collect()] == ["k59"]


def test_many_frequencies_keep_the_highest(spark):
    rows = [("t", "u", f"k{c:02d}", 1, 1, "x") for c in range(1, 61) for _ in range(c)]
    log = spark.createDataFrame(rows, CLICK_SCHEMA).repartition(7)
    assert [r.n for r in R.top_keywords(log).collect()] == list(range(60, 10, -1))


def test_flipped_ratio(spark):
    log = spark.createDataFrame([("t", "u", "k", -1, 1, "x"), ("t", "u", "k", -1, 1, "x"),
                                 ("t", "u", "k", 1, 1, "x")], CLICK_SCHEMA)
    assert scalar(R.top_rank_click_share(log)) == 1.0
    assert scalar(R.top_rank_click_share_compat(log)) == pytest.approx(1 / 3)


def test_line_separator_defeats_whole_string_match(spark):
    log = spark.createDataFrame([("t", "u", "www ", 1, 1, "x")], CLICK_SCHEMA)
    assert scalar(R.direct_url_share(log)) == 1.0
    assert scalar(R.direct_url_share_compat(log)) == 0.0


def test_upsert_keeps_old_keys_and_takes_new_values(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    merged = {r.k: r.v for r in S.upsert(current, updates, ["k"]).collect()}
    assert merged == {"a": 1, "b": 3, "c": 4}


def test_store_versions_and_rerun(spark, tmp_path):
    store = str(tmp_path / "store")
    log = spark.createDataFrame([("t", "u", "k", 1, 1, "x")] * 3, CLICK_SCHEMA)
    results = suite.with_report_lines(suite.compute_reports(log))
    suite.load_results(spark, results.select(*suite.RESULTS_SCHEMA.names), store)
    first = sorted(tuple(r) for r in S.read_latest(spark, store).collect())
    suite.load_results(spark, results.select(*suite.RESULTS_SCHEMA.names), store)
    assert S.committed_versions(spark, store) == [0, 1]
    assert sorted(tuple(r) for r in S.read_latest(spark, store).collect()) == first


def test_write_report_round_trip_and_refuses_existing_folder(spark, tmp_path):
    # Made-up labels: one with a tab and one with a line break cannot round-trip.
    rows = [("plain", 3), ("", 1), (" spaced ", 2), ("tab\there", 5), ("line\nbreak", 6), ("cr\ronly", 7),
            ("仙剑奇侠传", 4), ("sep x", 8)]
    df = spark.createDataFrame(rows, "label string, value bigint")
    out = str(tmp_path / "report")
    report_files.write_report(df, out)
    back = sorted(tuple(r) for r in report_files.read_report(spark, out, value_type="bigint").collect())
    assert back == sorted([("plain", 3), ("", 1), (" spaced ", 2), ("仙剑奇侠传", 4), ("sep x", 8)])
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert [line.split("\t")[0] for line in text.split("\n") if line] == sorted(
        ["plain", "", " spaced ", "仙剑奇侠传", "sep x"], key=lambda s: s.encode())
    with pytest.raises(AnalysisException):
        report_files.write_report(df, out)


def test_saved_report_text_written_per_report(spark):
    log = spark.createDataFrame([("t", "u", "www.k", 1, 1, "x")] * 4, CLICK_SCHEMA)
    out = tempfile.mkdtemp(prefix="suite-")
    suite.report_suite(spark, log, out + "/run", store=out + "/store")
    assert [r.value for r in spark.read.text(out + "/run/4_IndependentUID").collect()] == ["independentUID\t1"]
    assert spark.read.text(out + "/run/10_QuerySearch").count() == 0
    text = spark.read.text(out + "/run/8_RatioOfClickTimesInTen").collect()
    assert [r.value for r in text] == ["numberOfRankTen\t1.0"]


def test_report_value_parsing(spark):
    lines = spark.createDataFrame([
        ("/output/fe/20260301/4_IndependentUID/part-r-00000", 0, "independentUID\t 12 "),
        ("/output/fe/20260301/9_RatioOfDirectInputURL/part-r-00000", 0, "subInputURLPer\t5.0E-4"),
        ("/output/fe/20260301/5_QueryFreRankTop50/part-r-00000", 0, "\t7"),
        ("/output/fe/20260301/5_QueryFreRankTop50/part-r-00000", 1, "no tab here"),
        ("/output/fe/20260301/5_QueryFreRankTop50/part-r-00000", 2, "x\tNaN"),
    ], "path string, line_no int, value string")
    from clicklens.sources.report_files import parse_report_lines
    got = [(r.source, r.run_date, r.report_dir, r.label, r.value)
           for r in parse_report_lines(lines).orderBy("report_dir", "line_no").collect()]
    assert got[0] == ("fe", "20260301", "4_IndependentUID", "independentUID", 12.0)
    assert got[1][3:] == ("", 7.0) and got[2][3:] == ("no tab here", None) and got[3][3:] == ("x", None)
    assert got[4][4] == pytest.approx(5.0e-4)


def test_text_lines_get_file_offsets(spark, tmp_path):
    path = tmp_path / "day.log"
    path.write_bytes("a\tb\n仙剑\tc\n\nlast".encode())
    lines = raw_log.with_line_ids(spark.read.text(str(path)))
    got = [(r.byte_offset, r.value) for r in lines.orderBy("byte_offset").collect()]
    assert got == [(0, "a\tb"), (4, "仙剑\tc"), (13, ""), (14, "last")]


def test_text_offsets_across_many_splits(spark, tmp_path):
    import random

    rnd = random.Random(7)
    expected = {}
    for f in range(3):
        lines = ["".join(rnd.choice("ab仙\t ") for _ in range(rnd.randint(0, 60))) for _ in range(300)]
        path = tmp_path / f"f{f}.log"
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        offset = 0
        for line in lines:
            expected[(str(path), offset)] = line
            offset += len(line.encode()) + 1
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        text = spark.read.text(str(tmp_path))
        assert text.rdd.getNumPartitions() > 3
        got = {(r.file_name.replace("file://", ""), r.byte_offset): r.value
               for r in raw_log.with_line_ids(text).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_click_log_text_round_trip(spark, tmp_path):
    from pyspark.sql import functions as F

    from clicklens.sources.tables import read_lines

    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "search_log.parquet"))
    fields = ["access_time", "uid", "keyword", "rank", "click_order", "url"]
    # Only rows whose text fields hold no tab or line break can be written as one log line.
    clean = log.where(~F.concat_ws("", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
                      .rlike("[\t\n\r]"))
    text = clean.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
                        .alias("value"))
    text.write.option("lineSep", "\n").text(str(tmp_path / "log"))
    parsed = raw_log.parse_click_log(raw_log.with_line_ids(read_lines(spark, str(tmp_path / "log"))))
    good = parsed.where("ok").select(*fields)

    def as_text(c):
        return F.coalesce(F.col(c), F.lit(""))

    expected = clean.where(F.col("rank").isNotNull()).select(
        as_text("access_time").alias("access_time"), as_text("uid").alias("uid"),
        as_text("keyword").alias("keyword"), "rank", "click_order", as_text("url").alias("url"))
    assert sorted(map(tuple, good.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert parsed.where("NOT ok").count() == clean.where(F.col("rank").isNull()).count()


def test_results_table_holds_every_report_line(spark):
    from clicklens import jobs

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = {(r.report, r.row_key): (r.value, r.raw) for r in jobs.results_table(spark, data_dir).collect()}
    suite_rows = {(r.report, r.row_key): r.value for r in jobs.report_suite(spark, data_dir).collect()}
    assert {k: v for k, (v, _) in table.items()} == suite_rows
    for (report, row_key), (value, raw) in table.items():
        assert raw is None if value is None else raw.startswith(row_key + "\t")
