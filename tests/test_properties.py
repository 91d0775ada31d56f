"""Properties of the reports over generated logs (including NULLs, empties and repeats)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicklens.plans import reports as R
from clicklens.plans import suite
from clicklens.schema import CLICK_SCHEMA

# Small alphabets so that keys repeat often; None and '' stand for missing values.
text = st.sampled_from([None, "", "a", "b", "a_b", "www.x", "WWW", " a"])
rank = st.sampled_from([None, -1, 0, 1, 10, 11])
row = st.tuples(st.sampled_from(["t1", "t2"]), text, text, rank, st.sampled_from([None, 1, 2]), text)
logs = st.lists(row, min_size=0, max_size=40)


def one(df):
    return df.collect()[0][0]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_report_invariants(spark, rows):
    log = spark.createDataFrame(rows, CLICK_SCHEMA)
    n = len(rows)
    distinct_records = len({(r[0], r[1], r[2], r[5]) for r in rows})
    unrepeated = one(R.unrepeated_records(log))
    assert unrepeated <= distinct_records <= n
    assert one(R.heavy_user_count(log)) <= one(R.distinct_users(log))
    for fn in (R.heavy_user_share, R.top_rank_click_share, R.direct_url_share,
               R.top_rank_click_share_compat, R.direct_url_share_compat):
        value = one(fn(log))
        assert value is None or 0.0 <= value <= 1.0

    doubled = spark.createDataFrame(rows + rows, CLICK_SCHEMA)
    assert one(R.unrepeated_records(doubled)) == 0
    assert one(R.distinct_users(doubled)) == one(R.distinct_users(log))
    assert one(R.top_rank_click_share(doubled)) == one(R.top_rank_click_share(log))
    assert one(R.direct_url_share(doubled)) == one(R.direct_url_share(log))

    shuffled = log.repartition(5)
    rows_a = sorted(map(tuple, suite.compute_reports(log).collect()), key=repr)
    rows_b = sorted(map(tuple, suite.compute_reports(shuffled).collect()), key=repr)
    assert rows_a == rows_b
