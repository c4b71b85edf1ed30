"""Rare inputs on which an obvious implementation goes wrong."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchwork.operators import comments, keyed, logs, pageviews, text
from batchwork.sinks import files
from batchwork.sinks.pagecounts import load_pagecounts, read_pagecounts, read_quarantine


def test_correlation_of_a_constant_column_is_null(spark):
    """Merging partial deviations over many tasks must not make a constant column vary."""
    traffic = spark.range(392).repartition(8).select(F.lit(1).alias("requests"), (F.col("id") * 977 % 5003).alias("bytes"))
    assert tuple(logs.log_correlation(traffic).first()) == (None, None)


def test_csv_keeps_blanks_around_names(spark, tmp_out):
    out = os.path.join(tmp_out, "csv")
    names = [" news", "news ", "news"]
    files.write_csv(spark.createDataFrame([(n, 1.0) for n in names], "name string, average double"), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(f"{n},1.0" for n in names)


def test_capitals_are_lowered_one_by_one(spark):
    words = text.tokenize(spark.createDataFrame([("a", 1, "\u039f\u0394\u039f\u03a3 \u0130")],
                                                "file_name string, line_no long, value string"))
    assert [r.word for r in words.collect()] == ["\u03bf\u03b4\u03bf\u03c3", "i"]


def test_counts_with_a_line_end_are_not_numbers(spark):
    lines = spark.createDataFrame([("pagecounts-20240101-120000.gz", "en A 12\r 5")], "file_name string, line string")
    assert pageviews.parse_pagecounts(lines).first().views is None


def test_too_large_means_are_not_broadcast(spark):
    rows = spark.createDataFrame([("a", "news", 1, "x")], "id string, subreddit string, score long, author string")
    with pytest.raises(ValueError, match="relative_score without broadcast"):
        comments.relative_score(rows, broadcast=True, broadcast_max_bytes=1)


def test_equal_relative_scores_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string"), F.lit("news").alias("subreddit"),
                                      F.lit(1).alias("score"), F.lit("[deleted]").alias("author"))
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = comments.relative_score(rows).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert parts > 1


def test_same_line_in_two_batches_gets_two_ids(spark):
    rows = spark.createDataFrame([("a.log", "x", "h")], "file_name string, line string, host string")
    earlier = rows.groupBy(keyed.line_key()).agg(F.count(F.lit(1)).alias("copies"))
    first, second = keyed.with_content_ids(rows), keyed.with_content_ids(rows, earlier=earlier)
    assert first.first().id != second.first().id
    assert second.first().id in [r.id for r in keyed.with_content_ids(rows.unionAll(rows)).collect()]


def test_reloaded_dump_replaces_all_its_hour_had(spark, tmp_out):
    target, quarantine = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "quarantine")

    def load(file_name, *lines):
        load_pagecounts(spark.createDataFrame([(file_name, x) for x in lines], "file_name string, line string"),
                        target, quarantine)

    hour = "pagecounts-20240101-120000.gz"
    load(hour, "en Apple 5 1", "short")
    load(hour, "en Pear 5 1")
    assert read_quarantine(spark, quarantine).count() == 0
    load(hour, "short")
    assert read_pagecounts(spark, target).count() == 0
    load("x.gz", "en A 1 1")
    load("y.gz", "en B 1 1")
    assert {r.line for r in read_quarantine(spark, quarantine).collect()} == {"short", "en A 1 1", "en B 1 1"}
    assert read_pagecounts(spark, target).count() == 0


def test_latest_scores_settle_ties_like_whole_records(spark, odd_dir):
    rows = spark.createDataFrame(
        [("1", "a", 5, 9, "x"), ("1", "b", 5, 9, "y"), ("2", None, 1, 3, "x"), ("2", "c", 1, 3, "w"), ("3", "d", 7, 1, "x")],
        "id string, subreddit string, score long, retrieved_on long, body string")
    want = comments.latest_versions(rows).select("subreddit", "score")
    assert sorted(map(str, comments.latest_scores(rows).collect())) == sorted(map(str, want.collect()))
