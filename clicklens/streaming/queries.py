"""Structured Streaming versions of the ingestion and report jobs.

Each ``start_*`` function takes a streaming DataFrame (see ``read_stream``),
an output folder and a trigger, starts the query with its checkpoint under
``<out>/checkpoint`` and returns the running query.  The matching ``read_*``
function reads the table the query has built so far.  Stopping a query and
starting it again with the same output folder resumes from its checkpoint
without losing or repeating input (see ``clicklens.streaming.sinks``).

Aggregations keep no streaming state: every micro-batch aggregates its own
rows and appends the partial counts (a delta log), and readers add the
deltas up.  Rows that arrive any time late therefore still count, and nothing
accumulates in the state store however long the stream runs.  Only
de-duplication needs state (the rows seen so far); it is bounded by a
watermark on the arrival time, which the log store assigns in arrival order.
For very large state set ``spark.sql.streaming.stateStore.providerClass`` to
the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.predicates import is_ranked, keyword_is, looks_like_url, non_empty, rank_at_most
from clicklens.functions.text import access_day, click_timestamp, null_as_empty
from clicklens.plans.saved import load_positions
from clicklens.schema import DEFAULT_TERM, SEARCH_LOG_SCHEMA, TYPED_LINES_SCHEMA
from clicklens.sources.raw_log import staged_for_write
from clicklens.streaming import sinks

def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, max_file_age: str = "36500d") -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``glob``) as a stream.

    Spark's file source ignores a new file whose modification time is older
    than the newest file seen by more than ``max_file_age``; at a hundred years
    none is, so old files copied in late count.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df_writer, out: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", f"{out}/checkpoint")
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time is not None:
        w = w.trigger(processingTime=processing_time)
    return w.start()


# ------------------------------------------------------------ raw log ingestion

STAGED_LINES_SCHEMA = T.StructType(TYPED_LINES_SCHEMA.fields + [
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType())])


def start_ingest(lines: DataFrame, out: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Parse raw log lines as they arrive into the typed table and the quarantine."""
    def write(df: DataFrame, batch_id: int) -> None:
        staged_for_write(df).write.mode("overwrite").partitionBy("status") \
            .parquet(f"{out}/lines/batch={batch_id}")
    return _start(lines.writeStream.foreachBatch(write), out, available_now, processing_time)


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(typed click table, quarantine) built by ``start_ingest``."""
    rows = sinks.read_batches(spark, f"{out}/lines", STAGED_LINES_SCHEMA)
    clicks = rows.where(F.col("status") == F.lit("good")).select(*TYPED_LINES_SCHEMA.names)
    bad = rows.where(F.col("status") == F.lit("bad")).select("file_name", "byte_offset", "value", "reason")
    return clicks, bad


# ------------------------------------------------------------ de-duplication

DEDUP_SCHEMA = T.StructType(SEARCH_LOG_SCHEMA.fields + [T.StructField("day", T.DateType())])


def start_dedup(log: DataFrame, out: str, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Drop repeated rows (all columns equal, NULL equal to NULL) from a streaming log.

    Equal rows have equal arrival times.  So rows are written by arrival day, and
    a batch is compared with what earlier batches wrote for the days it touches,
    however late it comes.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        new = df.withColumn("day", F.to_date("received_at"))
        days = [row.day for row in new.select("day").distinct().collect()]
        touched = F.col("day").isin([day for day in days if day is not None]) | (F.lit(None in days) & F.col("day").isNull())
        old = (sinks.read_batches(spark, f"{out}/rows", DEDUP_SCHEMA)
               .where((F.col("batch") < batch_id) & touched).select(new.columns))
        new.subtract(old).write.mode("overwrite").partitionBy("day").parquet(f"{out}/rows/batch={batch_id}")
    return _start(log.writeStream.foreachBatch(write), out, available_now, processing_time)


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    return sinks.append_log(spark, f"{out}/rows", DEDUP_SCHEMA).drop("day")


# ------------------------------------------------------------ report counters

COUNTERS_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in (
    "rows", "nonempty_queries", "ranked_clicks", "top_rank_clicks", "url_like_ranked")])


def start_report_counters(log: DataFrame, out: str, max_rank: int = 10, marker: str = "www",
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Global row, keyword, rank and URL counters; each batch appends its own counts."""
    ranked = is_ranked("rank")

    def counts(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(non_empty("keyword")).alias("nonempty_queries"),
            F.count_if(ranked).alias("ranked_clicks"),
            F.count_if(ranked & rank_at_most("rank", max_rank)).alias("top_rank_clicks"),
            F.count_if(ranked & looks_like_url("keyword", marker)).alias("url_like_ranked"))
    return _start(log.writeStream.foreachBatch(sinks.batch_writer(f"{out}/deltas", counts)),
                  out, available_now, processing_time)


def read_report_counters(spark: SparkSession, out: str) -> DataFrame:
    latest = sinks.delta_sum(spark, f"{out}/deltas", COUNTERS_SCHEMA, [])
    ranked = F.nullif(F.col("ranked_clicks"), F.lit(0)).cast("double")
    return latest.select(
        *COUNTERS_SCHEMA.names,
        F.try_divide(F.col("top_rank_clicks").cast("double"), ranked).alias("top_rank_click_share"),
        F.try_divide(F.col("url_like_ranked").cast("double"), ranked).alias("direct_url_share"))


# ------------------------------------------------------------ hourly keyword counts

HOURLY_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("keyword", T.StringType()),
    T.StructField("n", T.LongType())])


def start_keyword_counts_hourly(log: DataFrame, out: str, available_now: bool = True,
                                processing_time: str | None = None) -> StreamingQuery:
    """Keyword counts per click hour; each batch appends its own counts, so late rows count."""
    def counts(df: DataFrame) -> DataFrame:
        rows = (df.where(non_empty("keyword") & click_timestamp("access_time").isNotNull())
                .select(click_timestamp("access_time", truncate_to_hour=True).alias("window_start"), "keyword"))
        return rows.groupBy("window_start", "keyword").agg(F.count(F.lit(1)).alias("n"))
    return _start(log.writeStream.foreachBatch(sinks.batch_writer(f"{out}/deltas", counts)),
                  out, available_now, processing_time)


def read_keyword_counts_hourly(spark: SparkSession, out: str) -> DataFrame:
    return sinks.delta_sum(spark, f"{out}/deltas", HOURLY_COUNTS_SCHEMA, ["window_start", "keyword"])


# ------------------------------------------------------------ distinct users per day

USER_DAY_COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()), T.StructField("uid", T.StringType()), T.StructField("n", T.LongType())])


def start_distinct_users_daily(log: DataFrame, out: str, available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Rows per (click day, user) of each batch, from which exact distinct users per day follow."""
    def counts(df: DataFrame) -> DataFrame:
        rows = df.where(non_empty("uid")).select(access_day("access_time").alias("day"), "uid").where("day IS NOT NULL")
        return rows.groupBy("day", "uid").agg(F.count(F.lit(1)).alias("n"))
    return _start(log.writeStream.foreachBatch(sinks.batch_writer(f"{out}/deltas", counts)),
                  out, available_now, processing_time)


def read_distinct_users_daily(spark: SparkSession, out: str) -> DataFrame:
    per_user = sinks.delta_sum(spark, f"{out}/deltas", USER_DAY_COUNTS_SCHEMA, ["day", "uid"])
    return per_user.groupBy("day").agg(F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("rows"))


# ------------------------------------------------------------ repeat searchers

SEARCHER_COUNTS_SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("n", T.LongType())])


def start_repeat_searchers(log: DataFrame, out: str, keyword: str = DEFAULT_TERM,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Rows of one exact keyword per user (NULL user read as ''), appended per batch."""
    def counts(df: DataFrame) -> DataFrame:
        rows = df.where(keyword_is("keyword", keyword))
        return rows.groupBy(null_as_empty("uid").alias("uid")).agg(F.count(F.lit(1)).alias("n"))
    return _start(log.writeStream.foreachBatch(sinks.batch_writer(f"{out}/deltas", counts)),
                  out, available_now, processing_time)


def read_repeat_searchers(spark: SparkSession, out: str, keyword: str = DEFAULT_TERM,
                          more_than: int = 3) -> DataFrame:
    counts = sinks.delta_sum(spark, f"{out}/deltas", SEARCHER_COUNTS_SCHEMA, ["uid"])
    return counts.where(F.col("n") > F.lit(more_than)).select("uid", F.lit(keyword).alias("keyword"), "n")


# ------------------------------------------------------------ results store upsert

CELL_UPDATES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("raw", T.StringType()), T.StructField("run_date", T.StringType()),
    T.StructField("dir_order", T.IntegerType()), T.StructField("line_no", T.IntegerType())])


def _batch_winners(lines: DataFrame) -> DataFrame:
    """Per (source, row_key), the line of this batch that loads last."""
    rows = load_positions(lines)
    order = F.struct("run_date", "dir_order", "line_no")
    won = rows.groupBy("source", "row_key").agg(F.max_by(F.struct("raw", "run_date", "dir_order", "line_no"),
                                                          order).alias("_w"))
    return won.select("source", "row_key", "_w.raw", "_w.run_date", "_w.dir_order", "_w.line_no")


def start_results_upsert(lines: DataFrame, out: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Saved report lines, reduced per batch to the last write of each cell."""
    return _start(lines.writeStream.foreachBatch(sinks.batch_writer(f"{out}/updates", _batch_winners)),
                  out, available_now, processing_time)


def read_results_store(spark: SparkSession, out: str, cells: DataFrame) -> DataFrame:
    """The store: starting cells overwritten by the updates, by load order not arrival.

    A run that arrives late never replaces a newer run's value, because cells
    are compared by (run_date, report order, line) whatever batch brought them.
    """
    updates = sinks.append_log(spark, f"{out}/updates", CELL_UPDATES_SCHEMA)
    new = updates.select("source", "row_key", "raw", F.col("run_date").alias("from_run"),
                         F.struct(F.lit(1).alias("side"), "run_date", "dir_order", "line_no").alias("_order"))
    old = cells.select("source", "row_key", "raw", F.lit(None).cast("string").alias("from_run"),
                       F.struct(F.lit(0).alias("side"), F.lit(None).cast("string").alias("run_date"),
                                F.lit(None).cast("int").alias("dir_order"),
                                F.lit(None).cast("int").alias("line_no")).alias("_order"))
    won = new.unionByName(old).groupBy("source", "row_key").agg(
        F.max_by(F.struct("raw", "from_run"), "_order").alias("_w"))
    return won.select("source", "row_key", "_w.raw", "_w.from_run")


# Final results of the streaming queries in SQL over a table named search_log,
# used as independent checks: whatever the batch boundaries, a finished stream
# equals these batch answers.
REPORT_COUNTERS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE keyword <> '') AS nonempty_queries,
       count(*) FILTER (WHERE rank >= 0) AS ranked_clicks,
       count(*) FILTER (WHERE rank >= 0 AND rank <= 10) AS top_rank_clicks,
       count(*) FILTER (WHERE rank >= 0 AND contains(keyword, 'www')) AS url_like_ranked,
       CAST(count(*) FILTER (WHERE rank >= 0 AND rank <= 10) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE rank >= 0), 0) AS top_rank_click_share,
       CAST(count(*) FILTER (WHERE rank >= 0 AND contains(keyword, 'www')) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE rank >= 0), 0) AS direct_url_share
FROM search_log
"""

KEYWORD_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', try_strptime(access_time, '%Y%m%d%H%M%S')) AS window_start, keyword, count(*) AS n
FROM search_log
WHERE regexp_full_match(access_time, '[0-9]{14}') AND keyword <> ''
  AND try_strptime(access_time, '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_USERS_DAILY_SQL = """
SELECT substr(access_time, 1, 8) AS day, count(DISTINCT uid) AS users, count(*) AS rows
FROM search_log
WHERE regexp_full_match(access_time, '[0-9]{14}') AND uid <> ''
GROUP BY 1
"""
