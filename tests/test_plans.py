"""Physical plans: no Python evaluation, pruned scans, pushed filters, per-task limits, broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwork.operators import graph as graph_ops
from batchwork.plans import comments, graph, logs, pageviews, text, weather
from batchwork.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    text.word_count, text.tokenize, text.top_words, comments.subreddit_average, comments.relative_score,
    comments.comments_latest_version, pageviews.hourly_top_page, pageviews.hourly_top_page_ties,
    weather.widest_temp_range, weather.widest_temp_range_sql, logs.host_traffic, logs.log_correlation,
    logs.keyed_upsert, graph.parse_adjacency,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(comments.subreddit_average(spark, sf_tiny))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "subreddit" in schema and "score" in schema and "body" not in schema and "author" not in schema


def test_filters_reach_the_scan(spark, sf_tiny):
    plan = _plan(weather.weather_etl(spark, sf_tiny))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "IsNull(qflag)" in pushed and "EqualTo(observation,TMAX)" in pushed and "StringStar" in pushed


def test_top_page_limits_each_task_before_shuffle(spark, sf_tiny):
    df = pageviews.hourly_top_page_ties(spark, sf_tiny)
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in physical


def test_broadcast_variant_broadcasts(spark, sf_tiny):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(comments.relative_score_broadcast(spark, sf_tiny))
        assert "BroadcastHashJoin" not in _plan(comments.relative_score(spark, sf_tiny))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_search_round_shuffles_only_the_frontier(spark, sf_tiny):
    adjacency = graph_ops.prepare_edges(graph.parse_adjacency(spark, sf_tiny))
    adjacency.count()
    frontier = materialize(spark.range(3).select(F.col("id").cast("string").alias("node")))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(graph_ops._expand(frontier, adjacency))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        adjacency.unpersist()
    above_edges = plan[:plan.index("InMemoryRelation")]
    assert "Join" in plan and above_edges.count("Exchange hashpartitioning") == 1


def test_path_is_one_chain_of_joins(spark):
    tree = materialize(spark.createDataFrame([("1", 0, None), ("2", 1, "1")], "node string, distance int, parent string"))
    assert _plan(graph_ops.trace_path(tree, "2")).count("Join") <= 6


def test_latest_average_does_not_read_bodies_for_ranking(spark, sf_tiny):
    plan = _plan(comments.subreddit_average_latest(spark, sf_tiny))
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert sum("body" in line for line in scans) == 1 < len(scans)


def test_dump_lines_are_split_once(spark, sf_tiny):
    plan = _plan(pageviews.filter_pages(spark, sf_tiny))
    assert plan.count("split(trim(") == 1


def test_widest_range_scans_once_without_a_join(spark, sf_tiny):
    for query in (weather.widest_temp_range, weather.widest_temp_range_sql):
        plan = _plan(query(spark, sf_tiny))
        assert "Join" not in plan and plan.count("Scan parquet") == 1


def test_random_ids_are_drawn_after_the_write_shuffle(spark, sf_tiny):
    from batchwork.sinks.keyed import keyed_layout
    plan = _plan(keyed_layout(logs.parse_access_logs(spark, sf_tiny), random_id="id"))
    assert plan.index("uuid(") < plan.index("Exchange rangepartitioning")


@pytest.mark.parametrize("query", [text.word_count, logs.host_traffic, comments.subreddit_average],
                         ids=lambda q: q.__name__)
def test_aggregations_combine_before_the_shuffle(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    partial = plan.index("partial_")
    assert "Exchange hashpartitioning" in plan[:partial] and "HashAggregate" in plan[partial - 200:partial]
