"""Queries whose exact output is not fixed, checked against brute-force answers on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwork.operators import keyed
from batchwork.plans import comments, graph, logs, pageviews, text
from tests.oracle import duckdb_rows


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_words(spark, folder):
    est = text.approx_distinct_words(spark, folder).first().distinct_words
    exact = text.word_count(spark, folder).count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_titles_per_hour(spark, folder):
    est = {r.hour: r.distinct_titles for r in pageviews.approx_distinct_titles_per_hour(spark, folder).collect()}
    exact = {r.hour: r.n for r in pageviews.filter_pages(spark, folder).groupBy("hour").agg(
        F.countDistinct("title").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_approx_distinct_hosts(spark, folder):
    est = logs.approx_distinct_hosts(spark, folder).first().distinct_hosts
    exact = logs.parse_access_logs(spark, folder).select("host").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def _rank_ok(values: list[int], v: int, q: float, tolerance: float) -> bool:
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return v in values and lo - tolerance * n <= target <= hi + tolerance * n


def test_approx_bytes_percentiles(spark, folder):
    row = logs.approx_bytes_percentiles(spark, folder).first()
    values = [r.bytes for r in logs.parse_access_logs(spark, folder).select("bytes").collect()]
    assert row.n == len(values)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(values, v, q, 0.005)


def test_approx_subreddit_score_median(spark, folder):
    got = {r.subreddit: (r.n, r.median_score) for r in comments.approx_subreddit_score_median(spark, folder).collect()}
    _, rows = duckdb_rows(folder, "SELECT subreddit, list(score) FROM comments "
                                  "WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY subreddit")
    exact = dict(rows)
    assert got.keys() == exact.keys()
    for name, scores in exact.items():
        n, median = got[name]
        assert n == len(scores) and _rank_ok(scores, median, 0.5, 0.01)


def test_load_access_logs_random_ids(spark, folder):
    loaded = logs.load_access_logs(spark, folder)
    rows = loaded.collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 36 and i[14] == "4" and i == i.lower() for i in ids)
    parsed = sorted((tuple(r) for r in logs.parse_access_logs(spark, folder).collect()), key=repr)
    assert sorted((tuple(r)[1:] for r in rows), key=repr) == parsed


def test_shortest_path_is_a_fewest_hop_path(spark, sf_small):
    path = [tuple(r) for r in graph.shortest_path(spark, sf_small).collect()]
    tree = {r.node: r.distance for r in graph.bfs_distances(spark, sf_small).collect()}
    edges = {tuple(r) for r in graph.parse_adjacency(spark, sf_small).collect()}
    if graph.END not in tree:
        assert path == []
        return
    assert [s for s, _ in path] == list(range(tree[graph.END] + 1))
    assert path[0][1] == graph.START and path[-1][1] == graph.END
    assert all((a, b) in edges for (_, a), (_, b) in zip(path, path[1:]))


def test_keyed_lookup_on_bucketed_table(spark, sf_small, tmp_out):
    from batchwork.sinks.keyed import write_keyed
    table = spark.read.parquet(f"{sf_small}/log_table.parquet")
    write_keyed(table, f"{tmp_out}/keyed")
    bucketed = spark.read.parquet(f"{tmp_out}/keyed")
    host = logs.KEYED_LOOKUP_HOST
    assert sorted(tuple(r) for r in keyed.lookup_host(bucketed, host).collect()) == sorted(
        tuple(r) for r in table.filter(F.col("host") == host).collect())
