"""Exactly-once file sinks for Structured Streaming queries.

Every micro-batch is written by ``foreachBatch`` into its own folder
``<path>/batch=<id>``, replacing whatever an earlier attempt of the same batch
left there.  After a failure Spark replays the last planned batch with the same
id and the same input (its offsets are logged in the checkpoint before it
runs), so a replay rewrites the same folder instead of adding rows twice.

Two kinds of tables are built on this:

* an *append log*: every batch adds new rows; the table is all batches;
* a *delta log*: every batch writes its own partial aggregates (counts per
  key over that batch's rows only); the table is the per-key sum over all
  batches.  No streaming state is kept, so rows arriving any time late still
  count and nothing grows in the state store.

Old batches are never rewritten, so a batch's write cost is proportional to
its own input.  ``compact_deltas`` folds the batches up to a given one into a
snapshot (``<path>.snapshots/upto=<id>``); readers then read the newest
snapshot plus the later batches only, so reading stays cheap however long the
stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklens.sources.store import complete_batches


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) batch to ``path``."""
    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform is not None else df, path, batch_id)
    return run


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of all completely written batches, with the batch id in column ``batch``."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    folders = complete_batches(spark, path)
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*folders)


def append_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table an append-only sink has built: every batch's rows."""
    return read_batches(spark, path, schema).drop("batch")


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batch ids covered by the complete snapshots of a delta log, ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{path}.snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _sum_by_key(rows: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    sums = [F.coalesce(F.sum(f.name), F.lit(0)).cast(f.dataType).alias(f.name)
            for f in schema.fields if f.name not in keys]
    return rows.groupBy(*keys).agg(*sums) if keys else rows.agg(*sums)


def delta_sum(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The table a delta log has built: per key, the sum of every other column over all batches.

    Reads the newest snapshot and only the batches after it (the batch filter
    prunes the other batch folders).
    """
    rows = read_batches(spark, path, schema)
    covered = _snapshots(spark, path)
    if covered:
        upto = covered[-1]
        snapshot = spark.read.schema(schema).parquet(f"{path}.snapshots/upto={upto}")
        rows = rows.where(F.col("batch") > F.lit(upto)).drop("batch").unionByName(snapshot)
    else:
        rows = rows.drop("batch")
    return _sum_by_key(rows, schema, keys)


def compact_deltas(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                   upto_batch: int) -> str:
    """Fold every batch up to ``upto_batch`` (and any older snapshot) into a new snapshot.

    Pass a batch the query has already committed.  The snapshot becomes
    visible to readers only once complete; batch folders are left in place.
    """
    rows = read_batches(spark, path, schema)
    covered = [c for c in _snapshots(spark, path) if c <= upto_batch]
    rows = rows.where(F.col("batch") <= F.lit(upto_batch))
    if covered:
        older = spark.read.schema(schema).parquet(f"{path}.snapshots/upto={covered[-1]}")
        rows = rows.where(F.col("batch") > F.lit(covered[-1])).drop("batch").unionByName(older)
    else:
        rows = rows.drop("batch")
    target = f"{path}.snapshots/upto={upto_batch}"
    _sum_by_key(rows, schema, keys).write.mode("errorifexists").parquet(target)
    return target


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available, then stop.

    Raises the query's error if it failed.
    """
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
