"""Ingestion after an interrupted run, and reports from a saved classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from clicklens.plans import incremental, navigational
from clicklens.schema import CLICK_SCHEMA


def test_files_of_an_unfinished_manifest_are_ingested_once(spark, tmp_path):
    # Made-up lines of two log files, and a manifest as a stopped run leaves it: files, but no _SUCCESS.
    lines = spark.createDataFrame([("a.log", 0, "t\tu\tk\t1\t1\turl"), ("b.log", 0, "t\tv\tk\t2\t1\turl")],
                                  "file_name string, byte_offset long, value string")
    target = tmp_path / "ingested"
    stopped = target / "manifest" / "batch=0"
    spark.createDataFrame([("a.log", 1)], "file_name string, lines long").write.parquet(str(stopped))
    (stopped / "_SUCCESS").unlink()
    assert incremental.ingest_new_files(spark, lines, str(target)) == 0
    assert incremental.ingest_new_files(spark, lines, str(target)) is None
    clicks, bad = incremental.read_ingested(spark, str(target))
    assert sorted(r.file_name for r in clicks.collect()) == ["a.log", "b.log"] and bad.count() == 0


def test_navigational_share_from_a_saved_model(spark, tmp_path):
    # Made-up judgments: web addresses are navigational, questions are not.
    sites = [(f"www.shop{i}.example", True) for i in range(20)]
    questions = [(f"how to cook rice {i}", False) for i in range(20)]
    judgments = spark.createDataFrame(sites + questions, "keyword string, navigational boolean")
    navigational.train(judgments, str(tmp_path / "model"))
    rows = [("t", "u", keyword, rank, 1, "url") for keyword, rank in (
        ("www.shop1.example", 1), ("www.shop2.example", 2), ("www.shop2.example", 12), ("how to cook rice 3", 1),
        ("www.shop1.example", None), ("www.shop1.example", -1))]
    share = navigational.learned_navigational_share(
        spark.createDataFrame(rows, CLICK_SCHEMA), PipelineModel.load(str(tmp_path / "model")))
    assert [tuple(r) for r in share.collect()] == [(4, 3, 0.75, 0.75)]
