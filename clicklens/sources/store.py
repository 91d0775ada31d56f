"""A keyed results store kept as versioned Parquet snapshots.

Each load writes a complete new version folder ``<store>/v<number>``; Spark's
job commit drops a ``_SUCCESS`` marker into it only after every task's files
are in place.  Readers open the highest-numbered version that has the marker,
so they never see a partial load, and a failed load leaves the previous
version current.  Old versions are left for readers still using them.  One
writer at a time is assumed.

Writes never overwrite a path that is being read: the new version is always a
new folder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.text import first_field

_VERSION = re.compile(r"^v(\d+)$")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its form."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, store: str) -> list[int]:
    """Version numbers of the store whose write completed, ascending."""
    fs, jpath = file_system(spark, store)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(m.group(1)))
    return sorted(found)


def latest_version_path(spark: SparkSession, store: str) -> str | None:
    versions = committed_versions(spark, store)
    return f"{store}/v{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, store: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest complete version of the store, or None when there is none."""
    path = latest_version_path(spark, store)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_version(df: DataFrame, store: str) -> str:
    """Write ``df`` as the next version of the store and return its path.

    The next number follows every existing version folder, complete or not, so
    an interrupted write is never reused and never shadows a complete one.
    """
    spark = df.sparkSession
    fs, jpath = file_system(spark, store)
    numbers = [-1]
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            m = _VERSION.match(status.getPath().getName())
            if m:
                numbers.append(int(m.group(1)))
    path = f"{store}/v{max(numbers) + 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------------ keyed cells


def to_keyed_rows(lines: DataFrame, family: str = "info", qualifier: str = "raw",
                  value: str = "value") -> DataFrame:
    """One store cell per report line: row key = first tab field, cell = the whole line."""
    others = [c for c in lines.columns if c != value]
    return lines.select(
        *others,
        first_field(value).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.col(value).alias("raw"))


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str],
           order: Column | None = None) -> DataFrame:
    """Merge ``updates`` into ``current``: an updated key takes its new row, other keys stay.

    When ``updates`` holds several rows for a key, the one greatest under
    ``order`` wins (required then, since DataFrames have no row order).
    Written as a union and one aggregation rather than a join, so it is one
    shuffle on the key and a hot key is pre-combined inside each task.
    """
    cols = [c for c in current.columns]
    if order is None:
        order = F.lit(0)
    tagged = (current.select(*cols, F.lit(0).alias("_side"), F.lit(None).cast(order_type(updates, order)).alias("_order"))
              .unionByName(updates.select(*cols, F.lit(1).alias("_side"), order.alias("_order"))))
    payload = [c for c in cols if c not in keys]
    winner = F.max_by(F.struct(*payload), F.struct("_side", "_order"))
    merged = tagged.groupBy(*keys).agg(winner.alias("_w"))
    return merged.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload]).select(*cols)


def order_type(df: DataFrame, order: Column) -> T.DataType:
    return df.select(order.alias("_o")).schema["_o"].dataType


def complete_batches(spark: SparkSession, path: str) -> list[str]:
    """The ``batch=<number>`` folders below ``path`` that a write has finished."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith("batch=")]
    return [folder.toString() for folder in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]
