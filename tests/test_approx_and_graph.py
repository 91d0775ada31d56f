"""Approximate reports hold their stated bounds; graph results match brute force."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens import jobs
from clicklens.operators.graph import connected_components, weighted_random_walk
from clicklens.operators.sketches import heavy_hitters
from clicklens.plans import approx, graphs
from clicklens.schema import CLICK_SCHEMA
from data_folder import data_root

SF = "sf0.01"


@pytest.fixture(scope="module")
def log(spark):
    return spark.read.parquet(os.path.join(data_root(), SF, "search_log.parquet"))


def test_heavy_hitters_bound_on_skewed_data(spark):
    rnd = random.Random(5)
    values = ["hot"] * 3000 + [f"w{rnd.randint(0, 400)}" for _ in range(6000)] + [f"u{i}" for i in range(3000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(6)
    error = 0.02
    est = {r.k: r["count"] for r in heavy_hitters(df, "k", 50, error).collect()}
    true = collections.Counter(values)
    for key, n in est.items():
        assert abs(true[key] - n) <= error * len(values)
    assert max(est, key=est.get) == "hot"


def test_approx_top_keywords_bounds(log):
    kept = log.where((F.col("keyword").isNotNull()) & (F.col("keyword") != ""))
    true = {r.keyword: r["count"] for r in kept.groupBy("keyword").count().collect()}
    n = sum(true.values())
    e = 0.001 * n
    kth = sorted(true.values(), reverse=True)[49]
    got = {r.keyword: r.n_estimate for r in approx.approx_top_keywords(log).collect()}
    assert len(got) <= 50
    for keyword, estimate in got.items():
        assert abs(estimate - true[keyword]) <= e
        assert true[keyword] >= kth - 2 * e
    for keyword, count in true.items():
        if count > kth + 2 * e:
            assert keyword in got


def test_approx_distinct_users_within_five_percent(spark, log):
    exact = log.where("uid <> ''").select("uid").distinct().count()
    estimate = approx.approx_distinct_users(log).first().n_estimate
    assert abs(estimate - exact) <= 0.05 * exact
    doubled = approx.approx_distinct_users(log.unionByName(log)).first().n_estimate
    assert doubled == estimate
    daily = {r.day: r for r in approx.approx_distinct_users_daily(log).collect()}
    exact_daily = (log.where("uid <> '' AND access_time RLIKE '^[0-9]{14}$'")
                   .groupBy(F.substring("access_time", 1, 8).alias("day"))
                   .agg(F.count_distinct("uid").alias("u")).collect())
    for r in exact_daily:
        assert abs(daily[r.day].users_estimate - r.u) <= 0.05 * r.u


def test_activity_quantiles_rank_bound(log):
    counts = sorted(r["count"] for r in log.where("uid <> ''").groupBy("uid").count().collect())
    users = len(counts)
    for r in approx.approx_user_activity_quantiles(log).collect():
        below = sum(1 for c in counts if c < r.value)
        at_most = sum(1 for c in counts if c <= r.value)
        assert below <= (r.q + 0.01) * users
        assert at_most >= (r.q - 0.01) * users


def test_sampled_share_bound_and_reproducible(log):
    ranked = log.where("rank >= 0")
    total = ranked.count()
    p = ranked.where("rank <= 10").count() / total
    first = approx.sampled_click_counters(log, fraction=0.2, seed=3).first()
    again = approx.sampled_click_counters(log, fraction=0.2, seed=3).first()
    assert tuple(first) == tuple(again)
    split = log.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
    log.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    assert tuple(approx.sampled_click_counters(log, fraction=0.2, seed=3).first()) == tuple(first)
    log.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", split)
    fr = 0.2 * total
    assert abs(first.share_estimate - p) <= 4 * math.sqrt(p * (1 - p) / fr) + 2 / fr


def _union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_right = collections.defaultdict(list)
    for left, right in edges:
        by_right[right].append(left)
    for lefts in by_right.values():
        for other in lefts[1:]:
            a, b = find(lefts[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g, key=lambda s: s.encode()) for g in groups.values() for n in g}


def test_components_match_union_find_on_a_long_chain(spark):
    # A chain k00 - u0 - k01 - u1 - ... needs many rounds without pointer jumping.
    nodes = [f"k{i:02d}" for i in range(40)] + ["alone", " a", "A"]
    edges = [(f"k{i:02d}", f"u{i}") for i in range(39)] + [(f"k{i + 1:02d}", f"u{i}") for i in range(39)]
    edges += [(" a", "shared"), ("A", "shared")]
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "left string, right string")).collect()}
    assert got == _union_find_components(nodes, edges)


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_query_clusters_match_union_find(spark, folder):
    log = spark.read.parquet(os.path.join(data_root(), folder, "search_log.parquet"))
    rows = log.select("keyword", "url").collect()
    nodes = sorted({r.keyword for r in rows if r.keyword})
    edges = [(r.keyword, r.url) for r in rows if r.keyword and r.url]
    expected = _union_find_components(nodes, edges)
    sizes = collections.Counter(expected.values())
    got = {r.keyword: (r.cluster, r.size) for r in graphs.query_clusters(log).collect()}
    assert got == {k: (c, sizes[c]) for k, c in expected.items()}


def test_random_walk_matches_power_iteration(spark):
    edges = [("a", "x", 3.0), ("a", "y", 1.0), ("b", "y", 2.0), ("c", "y", 1.0), ("c", "z", 5.0)]
    got = {(r.side, r.node): r.score for r in weighted_random_walk(
        spark.createDataFrame(edges, "left string, right string, weight double"),
        max_iterations=200, tolerance=1e-12).collect()}
    names = sorted({("left", a) for a, _, _ in edges} | {("right", b) for _, b, _ in edges})
    index = {n: i for i, n in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for a, b, w in edges:
        m[index[("right", b)], index[("left", a)]] += w
        m[index[("left", a)], index[("right", b)]] += w
    m = m / m.sum(axis=0)
    score = np.full(len(names), 1 / len(names))
    for _ in range(500):
        score = 0.15 / len(names) + 0.85 * m @ score
    for n, i in index.items():
        assert got[n] == pytest.approx(score[i], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_random_walk_takes_few_rounds(spark):
    pairs = [(i, j, 1 + i % 3) for i in range(30) for j in (i, i + 1)]
    edges = spark.createDataFrame([(f"a{i}", f"b{j}", w) for i, j, w in pairs], "left string, right string, weight long")
    got = {(r.side, r.node): r.score for r in weighted_random_walk(edges, max_iterations=15).collect()}
    m = np.zeros((61, 61))
    for i, j, w in pairs:
        m[i, 30 + j] = m[30 + j, i] = w
    exact = np.linalg.solve(np.eye(61) - 0.85 * m / m.sum(axis=0), np.full(61, 0.15 / 61))
    assert sum(got.values()) == pytest.approx(1.0)
    assert sum(abs(got[("left", f"a{k}") if k < 30 else ("right", f"b{k - 30}")] - exact[k]) for k in range(61)) < 1e-4


def test_random_walk_where_every_right_node_has_one_edge(spark):
    edges = spark.createDataFrame([("a", "b", 1)], "left string, right string, weight long")
    got = {(r.side, r.node): r.score for r in weighted_random_walk(edges).collect()}
    assert got == {("left", "a"): pytest.approx(0.5, abs=1e-4), ("right", "b"): pytest.approx(0.5, abs=1e-4)}


def test_url_walk_scores_shape(spark):
    rows = [("t", "u", "kw1", 1, 1, "url1"), ("t", "u", "kw1", 1, 1, "url2"), ("t", "v", "kw2", 1, 1, "url2"),
            ("t", "v", "", 1, 1, "url3"), ("t", "v", None, 1, 1, None)]
    out = graphs.url_walk_scores(spark.createDataFrame(rows, CLICK_SCHEMA), max_iterations=100, tolerance=1e-10)
    got = {(r.kind, r.node): (r.score, r.clicks) for r in out.collect()}
    assert set(got) == {("keyword", "kw1"), ("keyword", "kw2"), ("url", "url1"), ("url", "url2")}
    assert got[("url", "url2")][0] > got[("url", "url1")][0]
    assert sum(s for s, _ in got.values()) == pytest.approx(1.0)


def test_navigational_classifier_holdout_accuracy(spark):
    from pyspark.ml.functions import vector_to_array

    from clicklens.plans import navigational as N

    judgments = spark.read.parquet(os.path.join(data_root(), "sf0.1", "query_judgments.parquet"))
    examples = N.training_examples(judgments)
    train, test = examples.randomSplit([0.7, 0.3], seed=11)
    model = N.build_pipeline().fit(train)
    scored = model.transform(test).select(
        "label", (vector_to_array("probability")[1] >= 0.5).cast("double").alias("pred"))
    accuracy = scored.where("label = pred").count() / scored.count()
    assert accuracy >= 0.85


def test_navigational_job_saves_model_and_is_repeatable(spark):
    data_dir = os.path.join(data_root(), SF)
    first = {r.keyword: r.probability for r in jobs.navigational_query_classifier(spark, data_dir).collect()}
    second = {r.keyword: r.probability for r in jobs.navigational_query_classifier(spark, data_dir).collect()}
    assert first == second
    assert all(0.0 <= p <= 1.0 for p in first.values())
    majority = {r.keyword: r.label for r in jobs.judgment_majority(spark, data_dir).collect()
                if r.label is not None and r.keyword in first}
    agree = sum(1 for k, label in majority.items() if (first[k] >= 0.5) == label)
    assert agree >= 0.85 * len(majority)
