"""Results stay exact when one user, keyword and url hold a third of the rows and
adaptive execution splits the skewed join partitions."""

from __future__ import annotations

import collections
import random

import pytest

from clicklens.plans import analytics, graphs
from clicklens.plans import reports as R
from clicklens.schema import CLICK_SCHEMA

SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        uid = "bot" if hot else f"u{rnd.randint(0, 300)}"
        keyword = "hot query" if hot else f"k{rnd.randint(0, 500)}"
        url = "http://hot.example/" if hot else f"http://s{rnd.randint(0, 800)}.example/"
        rows.append((f"2026030{1 + i % 5}000000", uid, keyword, rnd.choice([1, 2, 11, -1, None]), 1, url))
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield rows, spark.createDataFrame(rows, CLICK_SCHEMA).repartition(8)
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_keyword_url_shares_under_skew(skewed):
    rows, log = skewed
    pairs = collections.Counter((r[2], r[5]) for r in rows)
    totals = collections.Counter()
    for (k, _), n in pairs.items():
        totals[k] += n
    got = {(r.keyword, r.url): (r.n, r.share) for r in analytics.keyword_url_clicks(log).collect()}
    assert set(got) == set(pairs)
    for key, n in pairs.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(n / totals[key[0]])


def test_user_reports_under_skew(skewed):
    rows, log = skewed
    per_user = collections.Counter(r[1] for r in rows)
    assert R.distinct_users(log).first().n == len(per_user)
    assert R.heavy_user_count(log).first().n == sum(1 for n in per_user.values() if n > 2)
    bots = {r.uid: r.n for r in analytics.suspected_bots(log).collect()}
    assert bots == {u: n for u, n in per_user.items() if n > 0.01 * len(rows)}


def test_clusters_under_skew(skewed):
    rows, log = skewed
    by_url = collections.defaultdict(set)
    for r in rows:
        by_url[r[5]].add(r[2])
    parent = {r[2]: r[2] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for keywords in by_url.values():
        ks = sorted(keywords)
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    got = {r.keyword: r.cluster for r in graphs.query_clusters(log).collect()}
    assert got == {k: find(k) for k in parent}
