"""Saved report files: ``label TAB value`` text, one folder per report and run.

Saved runs live under ``/output/<source>/<run_date>/<report_dir>/<file>``, one
line per report line.  Reading splits each line at its first tab: the label
is kept byte for byte, the value is trimmed of spaces and read as a number
(``78991``, ``0.43``, ``5.0E-4``); anything else reads as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.text import after_first_tab, as_col, first_field, parse_decimal
from clicklens.sources.raw_log import with_position
from clicklens.sources.store import file_system

REPORT_LINE_COLUMNS = ("path", "line_no", "source", "run_date", "report_dir", "label", "value")


def path_part(path: str | Column, index: int) -> Column:
    """Piece ``index`` of a slash-separated path; NULL when it is shorter."""
    return F.get(F.split(as_col(path), "/", -1), index)


def report_dir_order(report_dir: str | Column) -> Column:
    """Position of a report folder in load order.

    Report 1 is saved in ``2_QueryTotalNumber`` and loads first, then
    ``2_NotNullQueryTotalNumber``, then the folders numbered 3 to 10 in
    numeric order.  Unknown folders sort by their number prefix.
    """
    d = as_col(report_dir)
    number = F.regexp_extract(d, r"\A([0-9]+)_", 1).try_cast("int")
    return (F.when(d == F.lit("2_QueryTotalNumber"), F.lit(1))
            .when(d == F.lit("2_NotNullQueryTotalNumber"), F.lit(2))
            .otherwise(number))


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Saved report lines (path, line_no, value) as typed rows.

    Adds source, run_date and report_dir from the path, and splits the line
    into label and numeric value.
    """
    return lines.select(
        "path", "line_no",
        path_part("path", 2).alias("source"),
        path_part("path", 3).alias("run_date"),
        path_part("path", 4).alias("report_dir"),
        first_field("value").alias("label"),
        parse_decimal(after_first_tab("value")).alias("value"))


def read_report(spark: SparkSession, paths: str | Sequence[str], value_type: str = "double") -> DataFrame:
    """Read saved ``label TAB value`` text files back as (label, value) rows.

    Lines are split at LF only, so a label holding a lone CR stays intact.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths) if not isinstance(paths, str) else paths)
    return lines.select(first_field("value").alias("label"),
                        parse_decimal(after_first_tab("value")).cast(value_type).alias("value"))


def read_report_dirs(spark: SparkSession, dirs: Sequence[str]) -> DataFrame:
    """Every line of saved report folders ``<...>/<source>/<run_date>/<report_dir>``: (path, line_no, value).

    ``dirs`` may hold glob patterns; folders without lines give no rows.  ``path`` is
    ``/output/<source>/...`` wherever the folders lie.
    """
    patterns = [f"{d.rstrip('/')}/part-*" for d in dirs]
    fs, _ = file_system(spark, patterns[0]) if patterns else (None, None)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [pattern for pattern in patterns if fs.globStatus(new_path(pattern))]
    if not found:
        return spark.createDataFrame([], "path string, line_no int, value string")
    text = spark.read.option("lineSep", "\n").text(found)
    end = F.array_join(F.slice(F.split("file_name", "/"), -4, 4), "/")
    return with_position(text, F.lit(1), "line_no").select(
        F.concat(F.lit("/output/"), end).alias("path"), F.col("line_no").cast("int").alias("line_no"), "value")


def read_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of all saved runs below ``root``, which lie in ``<root>/<source>/<run_date>/<report_dir>/part-*``."""
    return read_report_dirs(spark, [f"{root.rstrip('/')}/*/*/[0-9]*_*"])


def writable_labels(label: str | Column) -> Column:
    """Labels that survive a text round trip: no tab, LF or CR inside."""
    return ~F.coalesce(as_col(label), F.lit("")).rlike("[\t\n\r]")


def write_report(df: DataFrame, path: str, label: str = "label", value: str = "value",
                 order_by: Sequence[str | Column] | None = None, mode: str = "errorifexists") -> None:
    """Write ``label TAB value`` lines with no header or quoting.

    NULL labels are written as the empty string; rows whose value is NULL
    write nothing, and labels that cannot round-trip (holding a tab, LF or CR)
    are skipped.  Lines are ordered by ``order_by`` (label byte order by
    default) across the part files.  By default writing into an existing
    folder is refused; ``mode="overwrite"`` replaces it.
    """
    lab = F.coalesce(F.col(label), F.lit(""))
    rows = df.where(writable_labels(label) & F.col(value).isNotNull())
    keys = list(order_by) if order_by is not None else [lab]
    text = F.concat(lab, F.lit("\t"), F.col(value).cast("string")).alias("value")
    rows.orderBy(*keys).select(text).write.mode(mode).option("lineSep", "\n").text(path)


def union_reports(*reports: DataFrame) -> DataFrame:
    """All rows of several report tables, repeats kept (UNION ALL)."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
