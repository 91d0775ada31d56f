"""Ingesting log files as they arrive, each file exactly once.

The target folder holds the typed lines of every ingested batch under
``lines/batch=<n>`` and a manifest of ingested files under
``manifest/batch=<n>``.  A run:

1. reads the manifest and picks the next batch number;
2. takes the lines of every file not in the manifest (an anti-join on
   ``file_name``, no collection of file lists on the driver);
3. writes their typed and quarantined lines into ``lines/batch=<n>``,
   replacing anything an interrupted earlier attempt left there;
4. writes the batch's file names into ``manifest/batch=<n>`` — the commit.

A batch is visible only once its manifest is written, so a run stopped at any
point is simply repeated by the next run under the same batch number: no file
is skipped and none is ingested twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.schema import TYPED_LINES_SCHEMA
from clicklens.sources.raw_log import staged_for_write
from clicklens.sources.store import complete_batches, path_exists

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("batch", T.LongType())])

_STAGED_SCHEMA = T.StructType(TYPED_LINES_SCHEMA.fields + [
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("batch", T.LongType()), T.StructField("status", T.StringType())])


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """The files ingested so far; a manifest that a stopped run left unfinished doesn't count."""
    path = f"{target}/manifest"
    folders = complete_batches(spark, path)
    if not folders:
        return spark.createDataFrame([], _MANIFEST_SCHEMA)
    return spark.read.schema(_MANIFEST_SCHEMA).option("basePath", path).parquet(*folders)


def ingest_new_files(spark: SparkSession, lines: DataFrame, target: str) -> int | None:
    """Ingest the lines of files not yet ingested; returns the batch number or None."""
    manifest = read_manifest(spark, target)
    last = manifest.agg(F.max("batch")).first()[0]
    batch = 0 if last is None else last + 1
    fresh = lines.join(manifest.select("file_name"), "file_name", "left_anti")
    if fresh.limit(1).count() == 0:
        return None
    staged = staged_for_write(fresh)
    staged.write.mode("overwrite").partitionBy("status").parquet(f"{target}/lines/batch={batch}")
    # Every new file is recorded, also one made only of blank lines (which yields no rows).
    entries = fresh.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    entries.write.mode("overwrite").parquet(f"{target}/manifest/batch={batch}")
    return batch


def read_ingested(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """(typed click table, quarantine) of all committed batches."""
    committed = read_manifest(spark, target).select("batch").distinct()
    if not path_exists(spark, f"{target}/lines"):
        rows = spark.createDataFrame([], _STAGED_SCHEMA)
    else:
        rows = spark.read.schema(_STAGED_SCHEMA).parquet(f"{target}/lines").join(committed, "batch", "left_semi")
    clicks = rows.where(F.col("status") == F.lit("good")).select(*TYPED_LINES_SCHEMA.names)
    bad = rows.where(F.col("status") == F.lit("bad")).select("file_name", "byte_offset", "value", "reason")
    return clicks, bad
