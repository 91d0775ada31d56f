"""One job per corpus operator: each takes a session and a folder of Parquet tables.

Tokenizer files are read from the folder in the environment variable
TOKENIZER_DIR.  Written tables go below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.context_tree import model_scores
from clicklens.llm.corpus import read_corpus
from clicklens.llm.decontamination import leaks
from clicklens.llm.importance import resample
from clicklens.llm.packing import pack_documents
from clicklens.llm.quality import line_quality
from clicklens.llm.repeats import remove_repeats
from clicklens.llm.secret_scan import find_secrets
from clicklens.llm.sharding import assign_shards
from clicklens.llm.similarity_join import Similarity, near_duplicates
from clicklens.llm.token_files import read_token_files, write_token_files
from clicklens.llm.vector_codes import codebook_digest, compress, with_label_errors
from clicklens.llm.web_archive import read_archives, write_archives
from clicklens.llm.wrappers import extract_main_text
from clicklens.session import work_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place and checksum from them."""
    path = work_path(spark, "token-files")
    write_token_files(read_corpus(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the keep or reject decision of every document."""
    return line_quality(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document; shards hold at most 64 MB of text."""
    return assign_shards(read_corpus(spark, data_dir), max_bytes=64 << 20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over four-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir), Similarity(words=4, percent=85))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, exact or edited."""
    return leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur elsewhere too."""
    return remove_repeats(read_corpus(spark, data_dir), length=400)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a checksum of what the rules found."""
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("rule_spans", 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under models of the training documents."""
    return model_scores(read_corpus(spark, data_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as one byte a part, with the error of its coded form and the sum of its label's errors."""
    codes, codebooks = compress(read_corpus(spark, data_dir, "embeddings"))
    return with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return what the archives say of each."""
    path = work_path(spark, "web-archive")
    write_archives(read_corpus(spark, data_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by how much they resemble the benchmark texts, with every document's score."""
    return resample(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
