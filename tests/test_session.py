"""Intermediate tables leave no shuffle files behind and keep the session's settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicklens.session import ScratchTables, freeing_shuffles

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_setting_returns_to_what_it_was(spark):
    before = spark.conf.get(CLEANUP, None)
    with pytest.raises(ValueError), freeing_shuffles(spark):
        assert spark.conf.get(CLEANUP) == "true"
        raise ValueError
    assert spark.conf.get(CLEANUP, None) == before


def test_written_frame_can_be_used_again(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    scratch = ScratchTables(spark, "session-test")
    first, _ = scratch.write(counts, "first")
    second, _ = scratch.write(counts.join(first.select("key"), "key"), "second")
    assert second.count() == counts.count() == 7
