"""Streaming queries over a folder of tables.

Each function streams one table of ``folder`` through its incremental job
until all available input is processed, then returns the job's current
result.  Output, state and progress go to a new folder under the session's
checkpoint root, so every call is a fresh, complete run; the restart
behaviour itself is exercised in the tests with files arriving in steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwork.plans import comments, logs, pageviews, text, weather
from batchwork.session import scratch_path
from batchwork.sources.tables import read_table
from batchwork.streaming import jobs
from batchwork.streaming.sources import stream_table

# Once all input is processed, every stream's result equals its batch query.
STREAMING_WORD_COUNT_SQL = text.WORD_COUNT_SQL
STREAMING_SUBREDDIT_AVERAGE_SQL = comments.SUBREDDIT_AVERAGE_SQL
STREAMING_HOST_TRAFFIC_SQL = logs.HOST_TRAFFIC_SQL
STREAMING_HOURLY_TOP_PAGE_SQL = pageviews.HOURLY_TOP_PAGE_TIES_SQL
STREAMING_WIDEST_TEMP_RANGE_SQL = weather.WIDEST_TEMP_RANGE_SQL
STREAMING_KEYED_UPSERT_SQL = logs.KEYED_UPSERT_SQL

# Content-derived ids: SHA-256 of file name, line and occurrence number, shaped like a UUID.
LOAD_ACCESS_LOGS_REPEATABLE_SQL = f"""
WITH parsed AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line) AS occurrence FROM ({logs.PARSED_LINES_SQL})
), hashed AS (
  SELECT sha256(file_name || chr(0) || line || chr(0) || CAST(occurrence AS VARCHAR)) AS h, * FROM parsed
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
       || '-' || substr(h, 21, 12) AS id, host, datetime, path, bytes
FROM hashed
"""


def _run(queries) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept current while text lines stream in."""
    work = scratch_path(spark, "streaming-word-count")
    _run(jobs.word_count_stream(stream_table(spark, folder, "text_lines"), f"{work}/output", f"{work}/checkpoint"))
    return jobs.read_word_counts(spark, f"{work}/output")


def streaming_subreddit_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per subreddit kept current while comment records stream in."""
    work = scratch_path(spark, "streaming-subreddit-average")
    _run(jobs.subreddit_average_stream(stream_table(spark, folder, "comments"), f"{work}/output",
                                       f"{work}/checkpoint"))
    return jobs.read_subreddit_averages(spark, f"{work}/output")


def streaming_host_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-host requests and bytes kept current while log lines stream in; bad lines quarantined."""
    work = scratch_path(spark, "streaming-host-traffic")
    _run(jobs.host_traffic_stream(stream_table(spark, folder, "access_log_lines"), f"{work}/output",
                                  f"{work}/checkpoint", f"{work}/quarantine", f"{work}/quarantine-checkpoint"))
    return jobs.read_host_traffic(spark, f"{work}/output")


def streaming_hourly_top_page(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour's tied most-viewed English pages, kept current while dump lines stream in."""
    work = scratch_path(spark, "streaming-hourly-top-page")
    _run(jobs.hourly_top_page_stream(stream_table(spark, folder, "pagecount_lines"), f"{work}/output",
                                     f"{work}/checkpoint"))
    return jobs.read_hourly_top_pages(spark, f"{work}/output")


def streaming_widest_temp_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each date's widest-range stations, kept current while observations stream in."""
    work = scratch_path(spark, "streaming-widest-temp-range")
    _run(jobs.widest_temp_range_stream(stream_table(spark, folder, "observations"), f"{work}/output",
                                       f"{work}/checkpoint"))
    return jobs.read_widest_temp_ranges(spark, f"{work}/output")


def streaming_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed log table with the streamed ``log_upserts`` rows merged by (host, id)."""
    work = scratch_path(spark, "streaming-keyed-upsert")
    _run(jobs.keyed_upsert_stream(stream_table(spark, folder, "log_upserts"), f"{work}/output",
                                  f"{work}/checkpoint"))
    return jobs.read_keyed_table(spark, read_table(spark, folder, "log_table"), f"{work}/output")


def load_access_logs_repeatable(spark: SparkSession, folder: str) -> DataFrame:
    """Access logs loaded into a keyed table with content-derived ids, restartable without duplicates."""
    work = scratch_path(spark, "access-log-load")
    _run(jobs.access_log_load_stream(stream_table(spark, folder, "access_log_lines"), f"{work}/table",
                                     f"{work}/checkpoint"))
    return jobs.read_loaded_logs(spark, f"{work}/table")
