"""Queries that must agree with each other on the same tables, whatever the partitioning."""

from __future__ import annotations

from collections import Counter

import pytest

from batchwork.plans import comments, pageviews, streams, text, weather


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rebalanced_word_count_equals_word_count(spark, folder):
    assert text.word_count(spark, folder).collect() == text.word_count_rebalanced(spark, folder, 3).collect()


def test_broadcast_relative_score_equals_shuffled(spark, folder):
    assert _bag(comments.relative_score(spark, folder)) == _bag(comments.relative_score_broadcast(spark, folder))


def test_sql_widest_range_equals_dataframe_form(spark, folder):
    assert weather.widest_temp_range(spark, folder).collect() == weather.widest_temp_range_sql(spark, folder).collect()


def test_top_page_is_one_of_the_ties(spark, folder):
    ties = _bag(pageviews.hourly_top_page_ties(spark, folder))
    top = pageviews.hourly_top_page(spark, folder).collect()
    assert all(ties[tuple(r)] > 0 for r in top)
    assert {r.hour for r in top} == {h for h, _, _ in ties}


def test_streamed_word_count_equals_batch(spark, folder):
    assert streams.streaming_word_count(spark, folder).collect() == text.word_count(spark, folder).collect()
