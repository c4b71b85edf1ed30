"""Queries over the ``pagecount_lines`` table (file_name, line) of hourly page-view dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwork.operators import pageviews as ops
from batchwork.session import scratch_path
from batchwork.sinks.pagecounts import load_pagecounts as load_dumps
from batchwork.sinks.pagecounts import read_daily_views, read_pagecounts, write_daily_views
from batchwork.sources.tables import read_table

PARSE_PAGECOUNTS_SQL = r"""
WITH f AS (
  SELECT regexp_extract(file_name, 'pagecounts-(\d{8}-\d{2})\d{4}(?:\.[^/]*)?$', 1) AS hour,
         string_split_regex(trim(line, ' '), ' +') AS f
  FROM pagecount_lines
)
SELECT nullif(hour, '') AS hour, f[1] AS language, f[2] AS title,
       CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views,
       CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS size
FROM f WHERE len(f) >= 3
"""

FILTER_PAGES_SQL = f"""
SELECT hour, title, views FROM ({PARSE_PAGECOUNTS_SQL})
WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
  AND views IS NOT NULL
"""

HOURLY_PEAK_VIEWS_SQL = f"""
SELECT hour, max(views) AS views FROM ({FILTER_PAGES_SQL}) GROUP BY hour ORDER BY hour
"""

HOURLY_TOP_PAGE_SQL = f"""
SELECT hour, max(title) FILTER (WHERE views = top) AS title, max(top) AS views FROM (
  SELECT hour, title, views, max(views) OVER (PARTITION BY hour) AS top FROM ({FILTER_PAGES_SQL})
) GROUP BY hour ORDER BY hour
"""

HOURLY_TOP_PAGE_TIES_SQL = f"""
SELECT hour, title, views FROM (
  SELECT hour, title, views, max(views) OVER (PARTITION BY hour) AS top FROM ({FILTER_PAGES_SQL})
) WHERE views = top ORDER BY hour, title
"""

LOAD_PAGECOUNTS_SQL = PARSE_PAGECOUNTS_SQL

REJECTED_PAGECOUNT_LINES_SQL = """
SELECT file_name, line FROM pagecount_lines WHERE len(string_split_regex(trim(line, ' '), ' +')) < 3
"""

HOURLY_TOP_PAGE_TIES_LEGACY_SQL = r"""
WITH f AS (
  SELECT regexp_replace(file_name, '\.[^.]*$', '') AS stem,
         string_split_regex(trim(line, ' '), ' +') AS f
  FROM pagecount_lines
), p AS (
  SELECT left(stem, length(stem) - 4) AS hour, f[1] AS language, f[2] AS title,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views
  FROM f WHERE len(f) >= 3
), k AS (
  SELECT hour, title, views FROM p
  WHERE language = 'en' AND title <> 'Main Page' AND NOT starts_with(title, 'Special:')
    AND views IS NOT NULL
)
SELECT hour, title, views FROM (
  SELECT *, max(views) OVER (PARTITION BY hour) AS top FROM k
) WHERE views = top ORDER BY hour, title
"""

DAILY_PAGE_VIEWS_SQL = f"""
WITH d AS (
  SELECT left(hour, 8) AS date, language, title, CAST(sum(views) AS BIGINT) AS views, count(DISTINCT hour) AS hours
  FROM ({PARSE_PAGECOUNTS_SQL}) WHERE hour IS NOT NULL AND views IS NOT NULL GROUP BY ALL
)
SELECT d.*, p.views AS previous_views FROM d LEFT JOIN d p ON p.language = d.language AND p.title = d.title
  AND p.date = strftime(try_strptime(d.date, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
"""

TRENDING_PAGES_SQL = f"""
WITH d AS (SELECT try_strptime(left(hour, 8), '%Y%m%d') AS day, title, sum(views) AS views
           FROM ({FILTER_PAGES_SQL}) WHERE try_strptime(left(hour, 8), '%Y%m%d') IS NOT NULL GROUP BY ALL),
ranked_days AS (SELECT a.day FROM (SELECT DISTINCT day FROM d) a JOIN (SELECT DISTINCT day FROM d) b
                ON b.day BETWEEN a.day - INTERVAL 7 DAY AND a.day - INTERVAL 1 DAY GROUP BY a.day HAVING count(*) = 7),
g AS (SELECT d.day, d.title, d.views, coalesce(sum(p.views), 0) AS week
      FROM d LEFT JOIN d p ON p.title = d.title AND p.day BETWEEN d.day - INTERVAL 7 DAY AND d.day - INTERVAL 1 DAY
      WHERE d.day IN (SELECT day FROM ranked_days) GROUP BY ALL)
SELECT strftime(day, '%Y%m%d') AS date, CAST(rank() OVER (PARTITION BY day ORDER BY 7 * views - week DESC) AS INTEGER) AS rank,
       title, CAST(views AS BIGINT) AS views, week / 7 AS usual_views, (7 * views - week) / 7 AS growth
FROM g WHERE 7 * views > week QUALIFY rank <= 20
"""


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_pagecounts(read_table(spark, folder, "pagecount_lines"))


def parse_pagecounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows (hour, language, title, views, size) of every line with three or more fields."""
    return _pages(spark, folder)


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """English rows without the main page and special pages."""
    return ops.filter_pages(_pages(spark, folder))


def hourly_peak_views(spark: SparkSession, folder: str) -> DataFrame:
    """The largest view count of each hour among the filtered pages."""
    return ops.hourly_peak_views(ops.filter_pages(_pages(spark, folder)))


def hourly_top_page(spark: SparkSession, folder: str) -> DataFrame:
    """One most-viewed page per hour; the greatest title wins a tie."""
    return ops.hourly_top_page(ops.filter_pages(_pages(spark, folder)))


def hourly_top_page_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every page line tied for the most views in its hour."""
    return ops.hourly_top_page_ties(ops.filter_pages(_pages(spark, folder)))


def hourly_top_page_ties_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier job's output: prefixed hour labels, and 'Main Page' (with a space) excluded."""
    lines = read_table(spark, folder, "pagecount_lines")
    pages = ops.parse_pagecounts(lines, hour=ops.legacy_hour_from_file_name(F.col("file_name")))
    kept = ops.filter_pages(pages, exclude_titles=("Main Page",))
    return ops.hourly_top_page_ties(kept)


def approx_distinct_titles_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct filtered titles per hour."""
    return ops.approx_distinct_titles(ops.filter_pages(_pages(spark, folder)))


def load_pagecounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump lines into a new hour-partitioned table (short lines quarantined); read it back."""
    work = scratch_path(spark, "pagecounts")
    load_dumps(read_table(spark, folder, "pagecount_lines"), f"{work}/table", f"{work}/quarantine")
    return read_pagecounts(spark, f"{work}/table")


def rejected_pagecount_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines with fewer than three fields, which the page-view loader puts in quarantine."""
    return ops.malformed_pagecount_lines(read_table(spark, folder, "pagecount_lines"))


def daily_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views of every page and day next to those of the day before, written by date and read back."""
    path = scratch_path(spark, "daily-page-views")
    write_daily_views(ops.daily_views(_pages(spark, folder)), path)
    return read_daily_views(spark, path)


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 English pages of each day that grew most over their mean of the week before."""
    return ops.trending_pages(ops.filter_pages(_pages(spark, folder)))
