"""Spark session defaults and the shared working folder for job outputs.

Jobs that write intermediate or published tables put them under the folder that
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  A folder is created only when that setting is missing and Spark runs
in local mode, as in tests and single-machine use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "clicklens",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins into broadcasts only when a side's measured
    runtime size is small.  Time zone is pinned to UTC so timestamps print the
    same everywhere.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh folder is made and
    registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="clicklens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/clicklens/{job}/{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """While this is open, every query removes its shuffle files from the executors' disks as it ends.

    For queries that write their result, which nobody runs again.  Otherwise the
    files stay until the JVM collects garbage, and a job of many steps piles them up.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class ScratchTables:
    """Intermediate tables of one iterative job, written under the checkpoint folder.

    ``write`` materialises a DataFrame as Parquet and returns it read back with
    its path.  This cuts the lineage (a lost executor recomputes from the last
    written round, not from the start) and computes each round once.  ``drop``
    removes a table this object wrote, once nothing reads it any more; nothing
    else is ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_path(spark, job)
        self._count = 0
        self._written: set[str] = set()

    def write(self, df, name: str, **metrics):
        """Write ``df``; ``metrics`` (name -> aggregate Column) are computed during the write.

        Returns (table, path) or, with metrics, (table, path, {name: value}).
        """
        from pyspark.sql import Observation

        self._count += 1
        path = f"{self.root}/{self._count:04d}-{name}"
        observation = None
        if metrics:
            observation = Observation(f"{name}-{self._count}")
            df = df.observe(observation, *[c.alias(k) for k, c in metrics.items()])
        with freeing_shuffles(self.spark):
            df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        table = self.spark.read.parquet(path)
        if observation is None:
            return table, path
        return table, path, observation.get

    def drop(self, path: str) -> None:
        if path not in self._written:
            return
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
        self._written.discard(path)
