"""The reusable operators on small hand-built tables, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.functions.predicates import is_ranked, looks_like_url, non_empty, rank_at_most
from clicklens.functions.text import access_day, click_timestamp, normalize_keyword, parse_decimal, parse_int, url_host
from clicklens.operators.counting import (
    count_by, count_groups, count_where, distinct_count, frequent_groups, share, smaller_over_larger, sum_counts)
from clicklens.operators.joins import ratio_of
from clicklens.sources.report_files import union_reports
from clicklens.sources.store import to_keyed_rows, upsert


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5), ("", 6), ("c", None)], "k string, v int")


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_count_by_keeps_null_and_empty_groups(rows):
    assert as_set(count_by(rows, "k")) == as_set(
        rows.sparkSession.createDataFrame([("a", 2), ("b", 1), (None, 1), ("", 2), ("c", 1)], "k string, n bigint"))


def test_sum_counts_global_and_grouped(spark):
    counts = spark.createDataFrame([("x", "u", 2), ("y", "u", 3), ("z", "w", 1)], "r string, k string, n bigint")
    assert as_set(sum_counts(counts, ["k"])) == [("u", 5), ("w", 1)]
    assert sum_counts(counts, []).first().n == 6
    assert sum_counts(counts.where("n > 10"), []).first().n == 0


def test_group_thresholds(rows):
    assert as_set(frequent_groups(rows, ["k"], 1)) == [("", 2), ("a", 2)]
    assert count_groups(rows, ["k"], lambda n: n == 1).first().n == 3
    assert distinct_count(rows, "k").first().n == 4


def test_conditional_counts_and_shares(rows):
    got = count_where(rows, present=non_empty("k"), big=F.col("v") > 3).first()
    assert (got.present, got.big) == (4, 3)
    assert share(rows, F.col("v") > 3, whole=non_empty("k")).first().ratio == pytest.approx(0.0)
    assert share(rows.where("v > 100"), F.lit(True)).first().ratio is None
    pair = rows.sparkSession.createDataFrame([(3, 9), (0, 0)], "a int, b int")
    assert [r.x for r in pair.select(smaller_over_larger("a", "b").alias("x")).collect()] == [pytest.approx(1 / 3), None]


def test_predicates_never_return_null(spark):
    df = spark.createDataFrame([(None, None), ("", -1), ("awww", 0), ("WWW", 11)], "k string, r int")
    got = df.select(non_empty("k").alias("a"), is_ranked("r").alias("b"),
                    rank_at_most("r").alias("c"), looks_like_url("k").alias("d")).collect()
    assert [tuple(r) for r in got] == [(False, False, False, False), (False, False, True, False),
                                       (True, True, True, True), (True, True, False, False)]


def test_ratio_of_drops_missing_keys_and_zero_divisors(spark):
    num = spark.createDataFrame([("r1", 2.0), ("r2", 1.0), ("r3", 5.0)], "run string, numerator double")
    den = spark.createDataFrame([("r1", 4.0), ("r2", 0.0)], "run string, denominator double")
    got = {r.run: r.ratio for r in ratio_of(num, den, ["run"]).collect()}
    assert got == {"r1": 0.5, "r2": None}


def test_union_keeps_repeats(spark):
    a = spark.createDataFrame([("l", 1.0)], "label string, value double")
    assert union_reports(a, a, a).count() == 3


def test_keyed_rows_and_upsert_order(spark):
    lines = spark.createDataFrame([("k1\t5",), ("\t7",), ("no tab",)], "value string")
    cells = {r.raw: r.row_key for r in to_keyed_rows(lines).collect()}
    assert cells == {"k1\t5": "k1", "\t7": "", "no tab": "no tab"}
    current = spark.createDataFrame([("a", "old")], "k string, v string")
    updates = spark.createDataFrame([("a", "first", 1), ("a", "second", 2)], "k string, v string, seq int")
    merged = upsert(current, updates.select("k", "v"), ["k"], order=F.lit(0))
    assert merged.count() == 1
    ordered = upsert(current, updates.drop("seq"), ["k"], order=F.col("v"))
    assert ordered.first().v == "second"


def test_text_functions(spark):
    df = spark.createDataFrame([(" 12 ", "5.0E-4", "20260301235959", "HTTP://WWW.X.Example:80/p?q#f", " Ａb ")],
                               "i string, d string, t string, u string, k string")
    got = df.select(parse_int("i").alias("i"), parse_decimal("d").alias("d"), access_day("t").alias("day"),
                    click_timestamp("t").isNotNull().alias("ts"), url_host("u").alias("host"),
                    normalize_keyword("k").alias("norm")).first()
    assert (got.i, got.day, got.ts, got.host, got.norm) == (12, "20260301", True, "www.x.example:80", "ａb")
    assert got.d == pytest.approx(5e-4)
    bad = spark.createDataFrame([("+3",), ("3.0",), ("",), ("2147483648",), ("-2147483648",)], "i string")
    assert [r.x for r in bad.select(parse_int("i").alias("x")).collect()] == [None, None, None, None, -2147483648]
