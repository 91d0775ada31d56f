"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before it kept, and the folder of tables; all but the last return
documents with the columns they came with.  ``run`` writes every stage's result
below ``spark.checkpoint.dir`` and reads it back for the next, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.corpus import read_corpus
from clicklens.llm.decontamination import without_leaks
from clicklens.llm.jobs import tokenizer_file
from clicklens.llm.packing import pack_documents
from clicklens.llm.quality import keep_good_documents
from clicklens.llm.secret_scan import without_secrets
from clicklens.llm.similarity_join import keep_one_of_each
from clicklens.session import freeing_shuffles, work_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and the documents that lose too much or are too short or repetitive."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that hold a benchmark item."""
    return without_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Hide passwords, tokens and keys."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences next to related ones."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_corpus(spark, data_dir)
    path = work_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, data_dir)
        with freeing_shuffles(spark):
            result.write.parquet(f"{path}/stage-{number}")
        docs = spark.read.parquet(f"{path}/stage-{number}")
    return docs
