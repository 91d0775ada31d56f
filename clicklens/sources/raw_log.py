"""Turning raw tab-separated log lines into the typed click table.

The raw log arrives as lines ``access_time TAB uid TAB keyword TAB rank TAB
click_order TAB url``, either as a table (file_name, byte_offset, value) or as
text files.  A line is *blank* when it is the empty string; a non-blank line is
*good* when it has at least six fields and its rank is a valid integer, and
*bad* otherwise.  Bad lines are kept aside with a reason instead of failing the
whole job, unless the caller asks for failure.

Parsing is one projection of built-in expressions (split, element access,
regex check, cast), so it runs inside generated code on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.text import field, parse_int, split_fields
from clicklens.sources.store import file_system, path_exists

TOO_FEW_FIELDS = "too_few_fields"
BAD_RANK = "bad_rank"

LINE_ID = ("file_name", "byte_offset")
TYPED_COLUMNS = ("access_time", "uid", "keyword", "rank", "click_order", "url")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Give text-file lines the (file_name, byte_offset) identity of a log table.

    ``byte_offset`` is the UTF-8 offset of the line within its file: the
    lengths (plus one LF each) of the lines before it.  Assumes LF line ends,
    as the logs are written.
    """
    return with_position(lines, F.octet_length("value") + F.lit(1), "byte_offset")


def with_position(lines: DataFrame, step: Column, name: str) -> DataFrame:
    """(file_name, ``name``, value), where ``name`` sums ``step`` over the lines before each one in its file.

    Every line is read by exactly one input split, and within a split lines
    come in file order, so the position is the split's base (the sum of the
    file's earlier splits) plus a running sum inside the split.  The running
    sum is a window per split, whose size the input split size bounds, and the
    bases come from a window over one row per split, so a very large file is
    still numbered by many tasks.
    """
    rows = lines.select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
        step.alias("_step"))
    in_split = (Window.partitionBy("file_name", "_split").orderBy("_pos")
                .rowsBetween(Window.unboundedPreceding, -1))
    within = rows.withColumn("_within", F.coalesce(F.sum("_step").over(in_split), F.lit(0)))
    split_sizes = rows.groupBy("file_name", "_split").agg(F.sum("_step").alias("_size"))
    before = (Window.partitionBy("file_name").orderBy("_split")
              .rowsBetween(Window.unboundedPreceding, -1))
    bases = split_sizes.select("file_name", "_split",
                               F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    numbered = within.join(bases, ["file_name", "_split"])
    return numbered.select("file_name", (F.col("_base") + F.col("_within")).cast("bigint").alias(name), "value")


def with_split_starts(lines: DataFrame) -> DataFrame:
    """Give text-file lines their file and, as ``byte_offset``, the start of the input split that holds them.

    Enough to find a bad line again, and read in the same pass as the text;
    ``with_line_ids`` needs a shuffle for each line's own offset.
    """
    return lines.select(F.input_file_name().alias("file_name"),
                        F.input_file_block_start().cast("bigint").alias("byte_offset"), "value")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its fields typed, an ``ok`` flag and a reason.

    Missing fields and invalid integers are NULL.  Text fields keep their bytes
    exactly (no trimming, case change or normalisation).  Fields after the
    sixth are ignored.
    """
    parts = split_fields("value")
    staged = lines.where(F.col("value") != F.lit("")).select(
        *LINE_ID, "value", parts.alias("_parts"))
    p = F.col("_parts")
    rank = parse_int(field(p, 3))
    enough = F.size(p) >= F.lit(6)
    reason = F.when(~enough, F.lit(TOO_FEW_FIELDS)).when(rank.isNull(), F.lit(BAD_RANK))
    return staged.select(
        *LINE_ID,
        field(p, 0).alias("access_time"),
        field(p, 1).alias("uid"),
        field(p, 2).alias("keyword"),
        rank.alias("rank"),
        parse_int(field(p, 4)).alias("click_order"),
        field(p, 5).alias("url"),
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        "value",
    )


def parse_click_log(lines: DataFrame) -> DataFrame:
    """Every non-blank line, good or bad, with typed fields and ``ok``."""
    return parse_lines(lines).select(*LINE_ID, *TYPED_COLUMNS, "ok")


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).select(*LINE_ID, *TYPED_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select(*LINE_ID, "value", "reason")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become click rows, unchanged, with the reason."""
    return bad_lines(parse_lines(lines))


def line_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank, bad and good lines (lines = blank + bad + good)."""
    parts = split_fields("value")
    blank = F.col("value") == F.lit("")
    good = ~blank & (F.size(parts) >= F.lit(6)) & parse_int(field(parts, 3)).isNotNull()
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & ~good).alias("bad"),
        F.count_if(good).alias("good"))


def _fail_on_bad(parsed: DataFrame) -> DataFrame:
    """Abort the job at the first bad line (a filter, so it cannot be pruned away)."""
    message = F.concat(F.lit("malformed log line "), F.col("file_name"), F.lit(":"),
                       F.col("byte_offset").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    check: Column = F.when(F.col("ok"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return parsed.where(check)


def staged_for_write(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Parsed lines laid out for one write of both outputs, with a ``status`` column.

    Good lines keep their typed fields (``value`` and ``reason`` NULL); bad
    lines keep the raw ``value`` and the ``reason``.  With ``on_error="fail"``
    the job aborts at the first bad line instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    parsed = parse_lines(lines)
    if on_error == "fail":
        parsed = _fail_on_bad(parsed)
    status = F.when(F.col("ok"), F.lit("good")).otherwise(F.lit("bad"))
    return parsed.select(
        *LINE_ID, *TYPED_COLUMNS,
        F.when(~F.col("ok"), F.col("value")).alias("value"),
        "reason", status.alias("status"))


def ingest(lines: DataFrame, out_dir: str, on_error: str = "quarantine") -> dict[str, str]:
    """Parse raw lines once and write the typed click table and the quarantine.

    Good and bad lines are written in one pass as one table partitioned by
    ``status``, so the raw text is read and parsed once.  ``on_error`` is
    ``"quarantine"`` (keep bad lines aside), or ``"fail"`` (abort on the first
    bad line; nothing is published).  Returns the paths of the two tables.
    Writing into an existing folder is refused; a failed run removes the
    folder that it began, so it can be tried again.
    """
    staged = staged_for_write(lines, on_error)
    fs, folder = file_system(lines.sparkSession, f"{out_dir}/lines")
    is_new = not fs.exists(folder)
    try:
        staged.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/lines")
    except Exception:
        if is_new:
            fs.delete(folder, True)
        raise
    return {"clicks": f"{out_dir}/lines/status=good", "quarantine": f"{out_dir}/lines/status=bad"}


def read_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The typed click table written by ``ingest``."""
    from clicklens.schema import TYPED_LINES_SCHEMA

    return _read_or_empty(spark, path, TYPED_LINES_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The bad lines written by ``ingest``."""
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])
    return _read_or_empty(spark, path, schema)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table; a partition that received no rows reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# The same parse in SQL over a table named log_lines, used as an independent check.
PARSED_LINES_SQL = """
SELECT file_name, byte_offset, access_time, uid, keyword, rank, click_order, url,
       n_fields >= 6 AND rank IS NOT NULL AS ok,
       CASE WHEN n_fields < 6 THEN 'too_few_fields' WHEN rank IS NULL THEN 'bad_rank' END AS reason,
       value
FROM (SELECT file_name, byte_offset, value, len(parts) AS n_fields,
             parts[1] AS access_time, parts[2] AS uid, parts[3] AS keyword,
             CASE WHEN regexp_full_match(trim(parts[4], ' '), '-?[0-9]+')
                  THEN TRY_CAST(trim(parts[4], ' ') AS INTEGER) END AS rank,
             CASE WHEN regexp_full_match(trim(parts[5], ' '), '-?[0-9]+')
                  THEN TRY_CAST(trim(parts[5], ' ') AS INTEGER) END AS click_order,
             parts[6] AS url
      FROM (SELECT *, string_split(value, chr(9)) AS parts FROM log_lines WHERE value <> '') s) p
"""

PARSE_CLICK_LOG_SQL = (
    "SELECT file_name, byte_offset, access_time, uid, keyword, rank, click_order, url, ok FROM ("
    + PARSED_LINES_SQL + ") q")

INGEST_CLICK_LOG_SQL = (
    "SELECT file_name, byte_offset, access_time, uid, keyword, rank, click_order, url FROM ("
    + PARSED_LINES_SQL + ") q WHERE ok")

MALFORMED_LINES_SQL = (
    "SELECT file_name, byte_offset, value, reason FROM (" + PARSED_LINES_SQL + ") q WHERE NOT ok")

LINE_QUALITY_BY_FILE_SQL = """
SELECT l.file_name, count(*) AS lines, count(*) FILTER (WHERE l.value = '') AS blank,
       count(*) FILTER (WHERE l.value <> '' AND NOT coalesce(q.ok, false)) AS bad,
       count(*) FILTER (WHERE coalesce(q.ok, false)) AS good
FROM log_lines l LEFT JOIN (""" + PARSED_LINES_SQL + """) q
  ON l.file_name = q.file_name AND l.byte_offset = q.byte_offset AND l.value = q.value
GROUP BY l.file_name
"""
