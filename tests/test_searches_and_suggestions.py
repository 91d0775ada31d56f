"""Search outcomes, suggestions, trends, retention and reruns: SQL, brute force and hot users.

All log rows written here are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from clicklens.plans import reruns, searches, suggestions
from clicklens.schema import CLICK_SCHEMA, REPORTS


def searched(spark, users):
    """A log in which each query has that many users."""
    rows = [("20260301000000", f"u{i}", query, 1, 1, "http://a/") for query, n in users.items() for i in range(n)]
    return spark.createDataFrame(rows + rows[::3], CLICK_SCHEMA).repartition(5)


# ------------------------------------------------------------ searches


def test_search_outcomes_read_the_log_once(spark, tmp_path):
    clicks = [(f"202603011{i % 6}{i % 60:02d}00", f"u{i % 7}", f"k{i % 3}", 1, 1, "http://a/") for i in range(200)]
    spark.createDataFrame(clicks, CLICK_SCHEMA).write.parquet(f"{tmp_path}/log")
    found = searches.search_outcomes(spark.read.parquet(f"{tmp_path}/log"))
    assert found.collect() and all(f"{tmp_path}/log/" in name for name in found.inputFiles())
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Scan parquet") == 1


def test_search_outcomes_with_missing_values_and_copies(spark):
    rows = [("20260301120000", "u", "a", None, None, None), ("20260301120000", "u", "a", None, None, None),
            ("20260301120000", "u", "a", 1, None, None), ("20260301121000", "u", "b", 1, 1, "http://b/"),
            ("20260301130000", "u", "b", 1, 1, "http://b/"), ("20260301130000", None, "b", 1, 1, "http://b/"),
            ("20260301130000", "u", None, 1, 1, "http://b/"), (None, "u", "b", 1, 1, "http://b/"),
            ("20260231130000", "u", "b", 1, 1, "http://b/"), ("20260301130000", "", "b", 1, 1, "http://b/")]
    found = searches.search_outcomes(spark.createDataFrame(rows, CLICK_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("a", 1, 2, 0, 1, 0.0), ("b", 2, 2, 2, 0, 1.0)}


# ------------------------------------------------------------ suggestions

def test_completions_count_characters_and_keep_spaces(spark):
    log = searched(spark, {"map": 3, " MAP of x": 2, "Mäp": 4, "m": 9, "😀😀": 1, "x" * 30: 1, "": 5})
    got = defaultdict(list)
    for r in sorted(suggestions.query_completions(log, k=2).collect(), key=lambda r: r.position):
        got[r.typed].append((r.query, r.users))
    assert got["m"] == [("mäp", 4), ("map", 3)] and got["map"] == got["map "] == [("map of x", 2)]
    assert got["😀"] == [("😀😀", 1)] and "x" * 20 in got and "x" * 21 not in got and "mäp" not in got


def one_slip(a: str, b: str) -> bool:
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    if b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))}:
        return True
    apart = [i for i in range(len(a)) if len(a) == len(b) and a[i] != b[i]]
    swapped = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    return len(apart) == 1 or swapped


def test_corrections_equal_brute_force(spark):
    draw = random.Random(3)
    users = {"".join(draw.choice("abä😀") for _ in range(draw.randint(3, 6))): draw.choice([1, 1, 1, 2, 3, 12, 20, 40])
             for _ in range(350)}
    expected = {}
    for query, n in users.items():
        near = [(-m, other.encode(), other) for other, m in users.items()
                if min(len(query), len(other)) >= 4 and m >= 10 * n and one_slip(query, other)]
        if near:
            expected[query] = n, min(near)[2], -min(near)[0]
    got = suggestions.spelling_corrections(searched(spark, users)).collect()
    assert len(got) == len(expected) > 50
    assert {r.query: (r.users, r.correction, r.correction_users) for r in got} == expected


def test_a_very_long_query_is_corrected(spark):
    text = "".join(map(str, range(20_000)))
    log = searched(spark, {text: 10, text[:-2] + text[-1]: 1})
    assert [(r.users, r.correction) for r in suggestions.spelling_corrections(log).collect()] == [(1, text)]


def test_hashes_of_shortened_texts():
    hashes, _ = suggestions.shortened("aäb😀b")
    whole = [suggestions.shortened(t)[0][0] for t in ("aäb😀b", "äb😀b", "ab😀b", "aä😀b", "aäbb", "aäb😀")]
    assert np.array_equal(hashes, whole)


# ------------------------------------------------------------ trends


# ------------------------------------------------------------ reruns

def test_reports_to_compute_again(spark):
    def run(source, day, *without, share="0.5"):
        lines = {r.directory: f"{r.label}\t1" for r in REPORTS if r.directory not in without}
        lines |= {"4_IndependentUID": "independentUID\t4", "6_QueriesGreaterThan2": "NumQueGreTwo\t2",
                  "7_RatioOfQueriesGreaterThan2": f"userDutyThanTwn\t{share}"}
        return [(f"/output/{source}/{day}/{d}/part-r-00000", 0, line) for d, line in lines.items() if d not in without]

    lines = (run("a", "20260228", "10_QuerySearch") + run("a", "20260302", "4_IndependentUID", "8_RatioOfClickTimesInTen")
             + run("b", "20260301", share="0.7"))
    table = spark.createDataFrame(lines, "path string, line_no int, value string")
    got = {tuple(r) for r in reruns.rerun_plan(table).collect()}
    missing_runs = {("a", "20260301"), ("b", "20260302")}
    assert got == {(*r, report.directory, "missing") for r in missing_runs for report in REPORTS} | {
        ("a", "20260302", "4_IndependentUID", "missing"), ("a", "20260302", "7_RatioOfQueriesGreaterThan2", "input"),
        ("a", "20260302", "8_RatioOfClickTimesInTen", "missing"), ("a", "20260302", "9_RatioOfDirectInputURL", "input"),
        ("b", "20260301", "7_RatioOfQueriesGreaterThan2", "stale")}
    assert reruns.rerun_plan(table.limit(0)).collect() == []
