"""Reading the stored tables with explicit schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables.

    Known tables are read with their declared schema, so a changed file fails
    loudly instead of silently changing types.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, paths: str | list[str], line_sep: str | None = None) -> DataFrame:
    """Scan text files or folders, one row per line (column ``value``).

    With the default separator Spark splits at LF, CR and CRLF, as Hadoop's
    line reader does.  The CSV reader is deliberately not used: at its defaults
    it strips quotes and turns empty fields into NULL.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(paths)
