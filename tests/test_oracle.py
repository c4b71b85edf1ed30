"""Every query whose result SQL can state is compared with DuckDB over the same tables.

Each case runs on the regular small tables and on the odd copy (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from batchwork.plans import comments, graph, logs, pageviews, streams, text, weather
from tests.oracle import assert_same_rows

# (query, SQL stating its result, columns the result must be ordered by)
CASES = {
    "word_count": (text.word_count, text.WORD_COUNT_SQL, ["word"]),
    "word_count_ascii": (text.word_count_ascii, text.WORD_COUNT_ASCII_SQL, ["word"]),
    "word_count_rebalanced": (text.word_count_rebalanced, text.WORD_COUNT_SQL, ["word"]),
    "tokenize": (text.tokenize, text.TOKENIZE_SQL, None),
    "word_count_by_file": (text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL, None),
    "top_words": (text.top_words, text.TOP_WORDS_SQL, ["rank"]),
    "read_comments": (comments.read_comments, comments.READ_COMMENTS_SQL, None),
    "invalid_comments": (comments.invalid_comments, comments.INVALID_COMMENTS_SQL, None),
    "subreddit_average": (comments.subreddit_average, comments.SUBREDDIT_AVERAGE_SQL, ["subreddit"]),
    "subreddit_average_rounded": (comments.subreddit_average_rounded,
                                  comments.SUBREDDIT_AVERAGE_ROUNDED_SQL, ["subreddit"]),
    "comments_split_by_sign": (comments.comments_split_by_sign, comments.COMMENTS_SPLIT_BY_SIGN_SQL, None),
    "comments_split_by_sign_files": (comments.comments_split_by_sign_files, comments.COMMENTS_SPLIT_BY_SIGN_SQL, None),
    "relative_score": (comments.relative_score, comments.RELATIVE_SCORE_SQL, None),
    "relative_score_broadcast": (comments.relative_score_broadcast, comments.RELATIVE_SCORE_SQL, None),
    "comments_latest_version": (comments.comments_latest_version,
                                comments.COMMENTS_LATEST_VERSION_SQL, None),
    "subreddit_average_latest": (comments.subreddit_average_latest,
                                 comments.SUBREDDIT_AVERAGE_LATEST_SQL, ["subreddit"]),
    "subreddit_score_summary": (comments.subreddit_score_summary,
                                comments.SUBREDDIT_SCORE_SUMMARY_SQL, None),
    "parse_pagecounts": (pageviews.parse_pagecounts, pageviews.PARSE_PAGECOUNTS_SQL, None),
    "filter_pages": (pageviews.filter_pages, pageviews.FILTER_PAGES_SQL, None),
    "load_pagecounts": (pageviews.load_pagecounts, pageviews.LOAD_PAGECOUNTS_SQL, None),
    "rejected_pagecount_lines": (pageviews.rejected_pagecount_lines, pageviews.REJECTED_PAGECOUNT_LINES_SQL, None),
    "hourly_peak_views": (pageviews.hourly_peak_views, pageviews.HOURLY_PEAK_VIEWS_SQL, ["hour"]),
    "hourly_top_page": (pageviews.hourly_top_page, pageviews.HOURLY_TOP_PAGE_SQL, ["hour"]),
    "hourly_top_page_ties": (pageviews.hourly_top_page_ties, pageviews.HOURLY_TOP_PAGE_TIES_SQL,
                             ["hour", "title"]),
    "hourly_top_page_ties_legacy": (pageviews.hourly_top_page_ties_legacy,
                                    pageviews.HOURLY_TOP_PAGE_TIES_LEGACY_SQL, ["hour", "title"]),
    "weather_etl": (weather.weather_etl, weather.WEATHER_ETL_SQL, None),
    "daily_temp_range": (weather.daily_temp_range, weather.DAILY_TEMP_RANGE_SQL, None),
    "widest_temp_range": (weather.widest_temp_range, weather.WIDEST_TEMP_RANGE_SQL, ["date", "station"]),
    "widest_temp_range_sql": (weather.widest_temp_range_sql, weather.WIDEST_TEMP_RANGE_SQL,
                              ["date", "station"]),
    "parse_access_logs": (logs.parse_access_logs, logs.PARSE_ACCESS_LOGS_SQL, None),
    "rejected_log_lines": (logs.rejected_log_lines, logs.REJECTED_LOG_LINES_SQL, None),
    "host_traffic": (logs.host_traffic, logs.HOST_TRAFFIC_SQL, None),
    "log_correlation": (logs.log_correlation, logs.LOG_CORRELATION_SQL, None),
    "host_traffic_from_table": (logs.host_traffic_from_table, logs.HOST_TRAFFIC_FROM_TABLE_SQL, None),
    "log_correlation_from_table": (logs.log_correlation_from_table, logs.LOG_CORRELATION_FROM_TABLE_SQL, None),
    "total_bytes": (logs.total_bytes, logs.TOTAL_BYTES_SQL, None),
    "keyed_upsert": (logs.keyed_upsert, logs.KEYED_UPSERT_SQL, None),
    "total_bytes_after_upsert": (logs.total_bytes_after_upsert, logs.TOTAL_BYTES_AFTER_UPSERT_SQL, None),
    "keyed_lookup": (logs.keyed_lookup, logs.KEYED_LOOKUP_SQL, None),
    "parse_adjacency": (graph.parse_adjacency, graph.PARSE_ADJACENCY_SQL, None),
    "bfs_distances": (graph.bfs_distances, graph.BFS_DISTANCES_SQL, None),
    "strong_components": (graph.strong_components, graph.STRONG_COMPONENTS_SQL, None),
    "comment_threads": (comments.comment_threads, comments.COMMENT_THREADS_SQL, None),
    "subreddit_overlap": (comments.subreddit_overlap, comments.SUBREDDIT_OVERLAP_SQL, None),
    "daily_page_views": (pageviews.daily_page_views, pageviews.DAILY_PAGE_VIEWS_SQL, None),
    "station_monthly_climate": (weather.station_monthly_climate, weather.STATION_MONTHLY_CLIMATE_SQL, None),
    "dry_spells": (weather.dry_spells, weather.DRY_SPELLS_SQL, None),
    "host_sessions": (logs.host_sessions, logs.HOST_SESSIONS_SQL, None),
    "next_pages": (logs.next_pages, logs.NEXT_PAGES_SQL, None),
    "path_errors": (logs.path_errors, logs.PATH_ERRORS_SQL, None),
    "subreddit_active_authors": (comments.subreddit_active_authors, comments.SUBREDDIT_ACTIVE_AUTHORS_SQL, None),
    "subreddit_keywords": (comments.subreddit_keywords, comments.SUBREDDIT_KEYWORDS_SQL, None),
    "trending_pages": (pageviews.trending_pages, pageviews.TRENDING_PAGES_SQL, None),
    "visitor_retention": (logs.visitor_retention, logs.VISITOR_RETENTION_SQL, None),
    "word_pairs": (text.word_pairs, text.WORD_PAIRS_SQL, None),
    "streaming_word_count": (streams.streaming_word_count, streams.STREAMING_WORD_COUNT_SQL, ["word"]),
    "streaming_subreddit_average": (streams.streaming_subreddit_average,
                                    streams.STREAMING_SUBREDDIT_AVERAGE_SQL, ["subreddit"]),
    "streaming_host_traffic": (streams.streaming_host_traffic, streams.STREAMING_HOST_TRAFFIC_SQL, None),
    "streaming_hourly_top_page": (streams.streaming_hourly_top_page, streams.STREAMING_HOURLY_TOP_PAGE_SQL,
                                  ["hour", "title"]),
    "streaming_widest_temp_range": (streams.streaming_widest_temp_range,
                                    streams.STREAMING_WIDEST_TEMP_RANGE_SQL, ["date", "station"]),
    "streaming_keyed_upsert": (streams.streaming_keyed_upsert, streams.STREAMING_KEYED_UPSERT_SQL, None),
    "load_access_logs_repeatable": (streams.load_access_logs_repeatable,
                                    streams.LOAD_ACCESS_LOGS_REPEATABLE_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    query, sql, ordered_by = CASES[name]
    assert_same_rows(query(spark, folder), folder, sql, ordered_by=ordered_by)
