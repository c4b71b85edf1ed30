"""End-to-end jobs on small raw files written by the tests, plus the edge cases of each domain.

All records below are made up for the tests.
"""

from __future__ import annotations

import glob
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from batchwork import jobs
from batchwork.operators import comments, graph, keyed, logs, pageviews, text, weather
from batchwork.sources import files as sources


def _write(path: str, lines: list[str], gz: bool = False) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as fh:
        fh.write(data)
    return path


def _read_text_output(path: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(path, "**", "part-*"), recursive=True)):
        opener = gzip.open if part.endswith(".gz") else open
        with opener(part, "rt", encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


# ---------------------------------------------------------------- text

TEXT = ["The cat; the CAT's hat_2!", "", "...", "$5+x «z»", "É y", "tab\there"]


def test_word_count_job_plain_and_gzip(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    _write(os.path.join(src, "a.txt"), TEXT[:3])
    _write(os.path.join(src, "b.txt.gz"), TEXT[3:], gz=True)
    out = os.path.join(tmp_out, "out")
    jobs.word_count(spark, src, out)
    lines = _read_text_output(out)
    assert lines == sorted(lines)
    counts = dict(line.rsplit(" ", 1) for line in lines)
    assert counts == {"2": "1", "5": "1", "cat": "2", "s": "1", "hat": "1", "the": "2", "x": "1",
                      "«z»": "1", "é": "1", "y": "1", "tab": "1", "here": "1"}
    with pytest.raises(Exception):
        jobs.word_count(spark, src, out)
    jobs.word_count(spark, src, out, overwrite=True)
    tabbed = os.path.join(tmp_out, "ascii")
    jobs.word_count(spark, src, tabbed, whitespace="ascii", partitions=3)
    assert "é\u00a0y\t1" in _read_text_output(tabbed)


def test_ascii_whitespace_keeps_unicode_blanks_inside_words(spark):
    lines = spark.createDataFrame([(v,) for v in TEXT], "value string")
    unicode_words = {r.word for r in text.word_count(lines).collect()}
    ascii_words = {r.word for r in text.word_count(lines, whitespace="ascii").collect()}
    assert {"é", "y"} <= unicode_words
    assert "é y" in ascii_words


def test_tokenize_positions_and_total(spark):
    lines = spark.createDataFrame([("f", 1, "..a, B a"), ("f", 2, "  "), ("g", 1, "x")],
                                  "file_name string, line_no long, value string")
    rows = sorted(tuple(r) for r in text.tokenize(lines).collect())
    assert rows == [("f", 1, 1, "a"), ("f", 1, 2, "b"), ("f", 1, 3, "a"), ("g", 1, 1, "x")]
    total = sum(r["count"] for r in text.word_count(lines).collect())
    assert total == len(rows)


def test_rebalanced_count_is_identical(spark):
    lines = spark.createDataFrame([(v,) for v in TEXT * 5], "value string")
    assert text.word_count(lines).collect() == text.word_count(lines, partitions=3).collect()


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_writers_round_trip(spark, tmp_out, compression):
    from batchwork.sinks import files as sinks
    # Made-up rows, including a NULL, a quote and a comma.
    df = spark.createDataFrame([("a", 1.5), ("b,\"q\"", None), ("c", -0.0625)], "k string, v double")
    csv_out, json_out, arr_out, lines_out = (os.path.join(tmp_out, f"{n}-{compression}")
                                             for n in ("csv", "json", "arr", "lines"))
    sinks.write_csv(df, csv_out, compression=compression)
    back = spark.read.schema("k string, v double").csv(csv_out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    sinks.write_json(df, json_out, compression=compression)
    assert sorted(map(tuple, spark.read.schema("k string, v double").json(json_out).collect()), key=repr) == \
        sorted(map(tuple, df.collect()), key=repr)
    sinks.write_json_arrays(df, arr_out, compression=compression)
    assert sorted(json.loads(x) for x in _read_text_output(arr_out)) == [["a", 1.5], ['b,"q"', None], ["c", -0.0625]]
    big = spark.range(1000).select(F.format_string("w%04d", "id").alias("word"), F.col("id").alias("n"))
    sinks.write_lines(big, lines_out, "%s %d", order_by="word", files=3, compression=compression)
    parts = sorted(glob.glob(os.path.join(lines_out, "part-*")))
    lines = _read_text_output(lines_out)
    assert len(parts) == 3 and lines == sorted(lines) and len(lines) == 1000


# ---------------------------------------------------------------- comments

def _comment(subreddit, score, author="u"):
    return {"subreddit": subreddit, "score": score, "author": author, "id": "x", "retrieved_on": 1}


SCORES = {"news": [6, 0, -3], "Earth": [1, 1, 2], "even": [2, -2], "low": [-1] + [0] * 15,
          "big": [2_000_000_000, 2_000_000_000]}


@pytest.fixture()
def comment_files(tmp_out):
    records = [json.dumps(_comment(s, v)) for s, vs in SCORES.items() for v in vs]
    # Made-up damage for the test: one truncated JSON line and one record without a score.
    records += ['{"subreddit": "news", "score": 1', json.dumps({"subreddit": "news", "author": "n"})]
    return _write(os.path.join(tmp_out, "comments", "part.json"), records)


def test_comment_averages(spark, comment_files):
    df = sources.read_comments(spark, comment_files)
    plain = dict(tuple(r) for r in comments.group_average(df).collect())
    assert plain["news"] == 1.0 and plain["even"] == 0.0 and plain["big"] == 2e9
    assert plain["low"] == -0.0625 and abs(plain["Earth"] - 4 / 3) < 1e-12
    rounded = dict(tuple(r) for r in comments.group_average(df, digits=3).collect())
    assert rounded["low"] == -0.062 and rounded["Earth"] == 1.333


def test_half_up_rounding_of_exact_means(spark):
    # a: 13335 / 10000 = 1.3335 exactly; b: -1 / 16 = -0.0625 exactly.
    df = spark.createDataFrame([("a", 13335)] + [("a", 0)] * 9999 + [("b", -1)] + [("b", 0)] * 15,
                               "subreddit string, score long")
    rounded = dict(tuple(r) for r in comments.group_average(df, digits=3).collect())
    assert rounded == {"a": 1.334, "b": -0.062}


def test_failfast_reader_rejects_malformed_line(spark, comment_files):
    with pytest.raises(Exception):
        sources.read_comments(spark, comment_files, mode="FAILFAST").collect()


def test_split_by_sign(spark, comment_files, tmp_out):
    df = sources.read_comments(spark, comment_files)
    routed = comments.split_by_sign(df)
    got = sorted((r.route, r.subreddit, r.score) for r in routed.collect())
    assert got == sorted([("positive", "news", 6), ("negative", "news", 0), ("negative", "news", -3),
                          ("positive", "even", 2), ("negative", "even", -2)])
    out = os.path.join(tmp_out, "split")
    jobs.comments_split_by_sign(spark, comment_files, out)
    positive = _read_text_output(os.path.join(out, "positive"))
    assert sorted(json.loads(x) for x in positive) == [["even", 2, "u"], ["news", 6, "u"]]
    assert len(_read_text_output(os.path.join(out, "negative"))) == 3


def test_relative_score_shuffle_and_broadcast_agree(spark, comment_files):
    df = sources.read_comments(spark, comment_files)
    shuffled = comments.relative_score(df)
    broadcast = comments.relative_score(df, broadcast=True)
    expect = sorted([6.0, 0.0, -3.0, 1.5, 0.75, 0.75, 1.0, 1.0])
    assert sorted(r.relative_score for r in shuffled.collect()) == expect
    assert sorted(r.relative_score for r in broadcast.collect()) == expect
    values = [r.relative_score for r in shuffled.collect()]
    assert values == sorted(values, reverse=True)


def test_broadcast_join_in_plan(spark, comment_files):
    df = sources.read_comments(spark, comment_files)
    plan = comments.relative_score(df, broadcast=True)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_json_array_output_parses_back(spark, comment_files, tmp_out):
    out = os.path.join(tmp_out, "avg")
    jobs.subreddit_average(spark, comment_files, out, fmt="json")
    rows = [json.loads(x) for x in _read_text_output(out)]
    assert ["news", 1.0] in rows


def test_comment_load_quarantines_unusable_records(spark, comment_files, tmp_out):
    target, quarantine, malformed = (os.path.join(tmp_out, name) for name in ("ok", "bad", "malformed"))
    jobs.load_comments(spark, comment_files, target, quarantine, malformed)
    good, bad = spark.read.parquet(target), spark.read.parquet(quarantine)
    assert good.count() == sum(len(v) for v in SCORES.values()) and bad.count() == 2
    assert good.columns == bad.columns and len(good.columns) == 21
    assert _read_text_output(malformed) == ['{"subreddit": "news", "score": 1']


def test_text_and_json_outputs(spark, comment_files, tmp_out):
    rounded = os.path.join(tmp_out, "rounded")
    jobs.subreddit_average_rounded(spark, comment_files, rounded)
    lines = _read_text_output(rounded)
    assert "low\t-0.062" in lines and lines == sorted(lines)
    scores = os.path.join(tmp_out, "scores")
    jobs.relative_score(spark, comment_files, scores, broadcast=True)
    values = [json.loads(x)[0] for x in _read_text_output(scores)]
    assert values == sorted(values, reverse=True) and len(values) == 8


def test_latest_version_prefers_later_crawl_then_higher_score(spark):
    cols = ", ".join(f"{c} {'long' if c in ('controversiality', 'downs', 'gilded', 'retrieved_on', 'score', 'ups') else 'boolean' if c in ('score_hidden', 'archived') else 'string'}" for c in comments.COMMENT_COLUMNS)
    base = {c: None for c in comments.COMMENT_COLUMNS}
    rows = [dict(base, id="a", retrieved_on=1, score=9, body="old"),
            dict(base, id="a", retrieved_on=2, score=None, body="new-null"),
            dict(base, id="a", retrieved_on=2, score=3, body="new"),
            dict(base, id="b", retrieved_on=5, score=1, body="x"),
            dict(base, id="b", retrieved_on=5, score=1, body="y")]
    df = spark.createDataFrame([tuple(r[c] for c in comments.COMMENT_COLUMNS) for r in rows], cols)
    got = {r.id: r.body for r in comments.latest_versions(df).collect()}
    assert got == {"a": "new", "b": "y"}


# ---------------------------------------------------------------- page views

DUMP = ["en Main_Page 900 1", "en Special:Search 800 1", "en.b Book 700 1", "en Apple 50 1",
        "en Zebra 50 1", 'en "Quoted 7 1', "EN Upper 1000 1", "en Dash - 1", "en Short", "en  Spaced  49"]


def test_pageview_jobs(spark, tmp_out):
    src = os.path.join(tmp_out, "dumps")
    _write(os.path.join(src, "pagecounts-20240101-120000.gz"), DUMP, gz=True)
    _write(os.path.join(src, "pagecounts-20240101-130000.gz"), ["de Apfel 60 1"], gz=True)
    parsed = pageviews.parse_pagecounts(sources.read_dump_lines(spark, src))
    assert parsed.filter(F.col("title") == '"Quoted').first().views == 7
    spaced = parsed.filter(F.col("title") == "Spaced").first()
    assert spaced.views == 49 and spaced.size is None
    assert parsed.filter(F.col("title") == "Dash").first().views is None
    assert parsed.filter(F.col("title") == "Short").count() == 0
    pages = pageviews.filter_pages(parsed)
    assert [tuple(r) for r in pageviews.hourly_peak_views(pages).collect()] == [("20240101-12", 50)]
    assert [tuple(r) for r in pageviews.hourly_top_page(pages).collect()] == [("20240101-12", "Zebra", 50)]
    ties = [tuple(r) for r in pageviews.hourly_top_page_ties(pages).collect()]
    assert ties == [("20240101-12", "Apple", 50), ("20240101-12", "Zebra", 50)]
    legacy_pages = pageviews.filter_pages(
        pageviews.parse_pagecounts(sources.read_dump_lines(spark, src),
                                   hour=pageviews.legacy_hour_from_file_name(F.col("file_name"))),
        exclude_titles=("Main Page",))
    legacy = [tuple(r) for r in pageviews.hourly_top_page_ties(legacy_pages).collect()]
    assert legacy == [("pagecounts-20240101-12", "Main_Page", 900)]
    prefixed = sources.read_pageview_files(spark, src, keep_prefix=True)
    assert {r.hour for r in prefixed.collect()} == {"pagecounts-20240101-12", "pagecounts-20240101-13"}
    assert sources.read_pageview_files(spark, src).count() == parsed.count()
    out = os.path.join(tmp_out, "top")
    jobs.hourly_top_page(spark, src, out)
    assert _read_text_output(out) == ["20240101-12 (50, Zebra)"]
    peak = os.path.join(tmp_out, "peak")
    jobs.hourly_peak_views(spark, src, peak)
    assert _read_text_output(peak) == ["20240101-12\t50"]
    ties = os.path.join(tmp_out, "ties")
    jobs.hourly_top_page_ties(spark, src, ties)
    assert [json.loads(x)["title"] for x in _read_text_output(ties)] == ["Apple", "Zebra"]


def test_pagecount_load_replaces_reloaded_hours(spark, tmp_out):
    from batchwork.sinks.pagecounts import load_pagecounts, read_pagecounts, read_quarantine
    lines = spark.createDataFrame(
        [("pagecounts-20240101-120000.gz", x) for x in DUMP] + [("pagecounts-20240101-130000.gz", "de Apfel 60 1")],
        "file_name string, line string")
    target, quarantine = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "quarantine")
    load_pagecounts(lines, target, quarantine)
    first = sorted(tuple(r) for r in read_pagecounts(spark, target).collect())
    assert len(first) == len(DUMP)
    assert [r.line for r in read_quarantine(spark, quarantine).collect()] == ["en Short"]
    load_pagecounts(lines, target, quarantine)
    assert sorted(tuple(r) for r in read_pagecounts(spark, target).collect()) == first
    changed = spark.createDataFrame([("pagecounts-20240101-130000.gz", "de Birne 5 1")], "file_name string, line string")
    load_pagecounts(changed, target, quarantine)
    hour13 = read_pagecounts(spark, target).filter(F.col("hour") == "20240101-13").collect()
    assert [r.title for r in hour13] == ["Birne"]
    assert read_pagecounts(spark, target).count() == len(first)
    # Only hours with rows are written, and no rows without data.
    assert os.path.isdir(os.path.join(quarantine, "hour=20240101-12")) and len(
        [name for name in os.listdir(quarantine) if name.startswith("hour=")]) == 1
    assert spark.read.parquet(target).filter("title is null").isEmpty()
    # A load without rows for an hour still replaces what an earlier one wrote.
    emptied = spark.createDataFrame([("pagecounts-20240101-120000.gz", "en Short")], "file_name string, line string")
    load_pagecounts(emptied, target, quarantine)
    assert [r.title for r in read_pagecounts(spark, target).collect()] == ["Birne"]


def test_hour_first_lines(spark, tmp_out):
    src = _write(os.path.join(tmp_out, "hourly", "part.txt"),
                 ["20240101-12 en Apple 50 1", "20240101-12\ten  Zebra 50 1", "20240101-12 en Main_Page 900 1",
                  "20240101-13 en Short", "20240101-13 de Apfel 60 1"])
    parsed = pageviews.parse_hourly_lines(sources.read_dump_lines(spark, src))
    assert parsed.count() == 4
    out = os.path.join(tmp_out, "out")
    jobs.hourly_top_page(spark, src, out, hour_in_line=True)
    assert _read_text_output(out) == ["20240101-12 (50, Zebra)"]


# ---------------------------------------------------------------- weather

OBS = ["CA1,20240101,TMAX,55,,,C,", "CA1,20240101,TMIN,-45,,,C,", "US1,20240101,TMAX,200,,,C,0700",
       "US1,20240101,TMIN,100,,,C,0700", "CA2,20240101,TMAX,999,,I,C,", "CA2,20240101,TMIN,0,,,C,",
       "CA1,20240102,TMAX,-12,,,C,", "CA1,20240102,PRCP,30,,,C,"]


def test_weather_jobs(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "obs", "a.csv"), OBS)
    obs = sources.read_observations(spark, path)
    assert sorted(tuple(r) for r in weather.weather_etl(obs).collect()) == [
        ("CA1", "20240101", 5.5), ("CA1", "20240102", -1.2)]
    widest = [tuple(r) for r in weather.widest_temp_range(obs).collect()]
    assert widest == [("20240101", "CA1", 10.0), ("20240101", "US1", 10.0)]
    out = os.path.join(tmp_out, "widest")
    jobs.widest_temp_range(spark, path, out, sql=True)
    assert sorted(_read_text_output(out)) == ["20240101,CA1,10.0", "20240101,US1,10.0"]


def test_weather_extract_is_gzip_json_and_overwrites(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "obs", "a.csv"), OBS)
    out = os.path.join(tmp_out, "etl")
    jobs.weather_etl(spark, path, out)
    jobs.weather_etl(spark, path, out)
    assert all(p.endswith(".json.gz") for p in glob.glob(os.path.join(out, "part-*")))
    rows = sorted((r["station"], r["date"], r["tmax"]) for r in map(json.loads, _read_text_output(out)))
    assert rows == [("CA1", "20240101", 5.5), ("CA1", "20240102", -1.2)]


def test_day_with_only_null_range_gives_no_widest_row(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "obs", "a.csv"), OBS + ["US9,20240103,TMAX,,,,,", "US9,20240103,TMIN,10,,,,"])
    obs = sources.read_observations(spark, path)
    ranges = weather.daily_temp_range(obs).filter(F.col("date") == "20240103").collect()
    assert [r.range for r in ranges] == [None]
    assert weather.widest_temp_range(obs).filter(F.col("date") == "20240103").count() == 0


def test_widest_pairs_repeat_by_tied_extremes(spark, tmp_out):
    rows = (["S1,20240101,TMAX,50,,,,"] * 2 + ["S1,20240101,TMAX,40,,,,"] + ["S1,20240101,TMIN,10,,,,"] * 3
            + ["S1,20240101,TMIN,20,,,,", "S2,20240101,TMAX,30,,,,", "S2,20240101,TMIN,-10,,,,"])
    path = _write(os.path.join(tmp_out, "obs", "a.csv"), rows)
    obs = sources.read_observations(spark, path)
    got = [tuple(r) for r in weather.widest_temp_range(obs).collect()]
    assert got == [("20240101", "S1", 4.0)] * 6 + [("20240101", "S2", 4.0)]
    pairs = weather.daily_temp_range(obs)
    assert pairs.count() == 3 * 4 + 1


def test_repeated_reading_multiplies_pairs(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "obs", "a.csv"), OBS + [OBS[1]])
    ranges = weather.daily_temp_range(sources.read_observations(spark, path))
    assert ranges.filter((F.col("station") == "CA1") & (F.col("date") == "20240101")).count() == 2


# ---------------------------------------------------------------- access logs

# Made-up log lines; the last five are deliberately malformed (bytes '-', an ident, no protocol,
# a lower-case method, a trailing blank), and 31 February is an impossible date.
LOG = [
    'a.example - - [01/Jan/2024:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'b.example - - [01/Jan/2024:00:00:02 -0400] "GET /x HTTP/1.0" 200 150',
    'b.example - - [01/Jan/2024:00:00:02 -0400] "GET /x HTTP/1.0" 200 150',
    'c.example - - [10/Mar/2024:02:30:00 +0100] "POST /y HTTP/1.1" 500 120',
    'c.example - - [01/Jan/2024:00:00:04 -0400] "GET /y HTTP/1.0" 304 0',
    'c.example - - [31/Feb/2024:00:00:05 -0400] "GET /y HTTP/1.0" 200 80',
    'd.example - - [01/Jan/2024:00:00:06 -0400] "GET /z HTTP/1.0" 404 -',
    'd.example - user [01/Jan/2024:00:00:07 -0400] "GET /z HTTP/1.0" 200 5',
    'd.example - - [01/Jan/2024:00:00:08 -0400] "GET /z" 200 5',
    'd.example - - [01/Jan/2024:00:00:09 -0400] "get /z HTTP/1.0" 200 5',
    'd.example - - [01/Jan/2024:00:00:10 -0400] "GET /z HTTP/1.0" 200 5 ',
]


@pytest.fixture()
def log_lines(spark):
    return spark.createDataFrame([("access.log", x) for x in LOG], "file_name string, line string")


def test_log_parsing_and_quarantine(spark, log_lines):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        parsed = logs.parse_access_logs(log_lines)
        rows = parsed.collect()
        assert len(rows) == 6
        dst = [r for r in rows if r.bytes == 120][0]
        assert str(dst.datetime) == "2024-03-10 02:30:00"
        assert [r.datetime for r in rows if r.bytes == 80] == [None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert logs.rejected_lines(log_lines).count() == len(LOG) - 6


def test_host_traffic_and_correlation(spark, log_lines):
    traffic = logs.host_traffic(logs.parse_access_logs(log_lines))
    assert sorted(tuple(r) for r in traffic.collect()) == [
        ("a.example", 1, 100), ("b.example", 2, 300), ("c.example", 3, 200)]
    r = logs.log_correlation(traffic).first()
    assert abs(r.r - 0.5) < 1e-12 and abs(r.r2 - 0.25) < 1e-12


def test_correlation_is_null_when_undefined(spark):
    one = spark.createDataFrame([("h", 3, 10)], "host string, requests long, bytes long")
    const = spark.createDataFrame([("h", 3, 10), ("g", 3, 20)], "host string, requests long, bytes long")
    empty = one.limit(0)
    for df in (one, const, empty):
        rows = logs.log_correlation(df).collect()
        assert len(rows) == 1 and rows[0].r is None and rows[0].r2 is None


def test_random_ids_distinct_for_identical_lines(spark, log_lines, tmp_out):
    rows = logs.parse_access_logs(log_lines)
    target = os.path.join(tmp_out, "table")
    from batchwork.sinks.keyed import write_keyed
    write_keyed(rows, target, random_id="id")
    table = spark.read.parquet(target)
    ids = [r.id for r in table.collect()]
    assert len(ids) == len(set(ids)) == 6
    assert all(len(i) == 36 and i[14] == "4" for i in ids)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        write_keyed(rows, target, random_id="id")
    one = keyed.lookup_host(table, "b.example")
    assert one.count() == 2
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "host_bucket" in plan


def test_content_ids_repeat_across_runs(spark, tmp_out):
    src = _write(os.path.join(tmp_out, "logs", "access.log"), LOG)
    first, second = os.path.join(tmp_out, "t1"), os.path.join(tmp_out, "t2")
    jobs.load_access_logs(spark, src, first, id_mode="content")
    jobs.load_access_logs(spark, src, second, id_mode="content")
    a = sorted(tuple(r) for r in spark.read.parquet(first).select("id", "host", "bytes").collect())
    b = sorted(tuple(r) for r in spark.read.parquet(second).select("id", "host", "bytes").collect())
    assert a == b and len({r[0] for r in a}) == 6


def test_occurrence_numbers(spark):
    df = spark.createDataFrame([("f", "x")] * 3 + [("f", "y"), ("g", "x")], "file_name string, line string")
    got = sorted(tuple(r) for r in keyed.occurrences(df).collect())
    assert got == [("f", "x", 1), ("f", "x", 2), ("f", "x", 3), ("f", "y", 1), ("g", "x", 1)]


# ---------------------------------------------------------------- keyed upsert

def test_upsert_replaces_adds_and_is_idempotent(spark):
    table = spark.createDataFrame([("1", "a", 10), ("2", "a", 20)], "id string, host string, bytes int")
    batch = spark.createDataFrame([("2", "a", 25, 1), ("2", "a", 99, 0), ("2", "b", 5, 1)],
                                  "id string, host string, bytes int, written_at int")
    merged = keyed.upsert(table, batch, order=("written_at", "bytes"))
    assert sorted(tuple(r) for r in merged.collect()) == [("1", "a", 10), ("2", "a", 25), ("2", "b", 5)]
    again = keyed.upsert(merged, batch, order=("written_at", "bytes"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


# ---------------------------------------------------------------- graph

SMALL_GRAPH = ["1: 3 5", "2: 4", "3: 2 5", "4: 3", "5:", "6: 1 5 "]


def _edges(spark, lines):
    return graph.parse_adjacency(spark.createDataFrame([(x,) for x in lines], "line string"))


@pytest.mark.parametrize("start,end,expect", [
    ("1", "4", ["1", "3", "2", "4"]), ("6", "4", ["6", "1", "3", "2", "4"]), ("1", "1", ["1"]),
    ("2", "5", ["2", "4", "3", "5"]), ("1", "6", []),
])
def test_shortest_path_small_graph(spark, start, end, expect):
    path = graph.shortest_path(_edges(spark, SMALL_GRAPH), start, end)
    rows = path.collect()
    assert [r.node for r in rows] == expect
    assert [r.step for r in rows] == list(range(len(expect)))


def test_edge_buckets_do_not_change_the_search(spark):
    hub = [f"1: {' '.join(str(i) for i in range(2, 40))}", "2: 40", "39: 41", "40: 41", "41: 1"]
    edges = _edges(spark, hub)
    plain = sorted(tuple(r) for r in graph.bfs(edges, "1").collect())
    assert plain == sorted(tuple(r) for r in graph.bfs(edges, "1", buckets=1).collect())
    adjacency = graph.prepare_edges(edges)
    assert adjacency.filter(F.col("src") == "1").select("bucket").distinct().count() > 1


def test_shortest_path_prefers_fewest_hops(spark):
    path = graph.shortest_path(_edges(spark, ["9: 1 5", "1: 5", "5: 7"]), "9", "7")
    assert [r.node for r in path.collect()] == ["9", "5", "7"]


def test_hop_limit(spark):
    chain = [f"{i}: {i + 1}" for i in range(1, 8)]
    assert len(graph.shortest_path(_edges(spark, chain), "1", "7").collect()) == 7
    assert graph.shortest_path(_edges(spark, chain), "1", "8").count() == 0


def test_parse_adjacency_keeps_repeats_and_loops(spark):
    edges = _edges(spark, ["7:", "7: ", "3: 3 3 4", "3: 3 3 4"])
    assert sorted(tuple(r) for r in edges.collect()) == sorted([("3", "3"), ("3", "3"), ("3", "4")] * 2)


def test_path_file(spark, tmp_out):
    src = _write(os.path.join(tmp_out, "links", "links.txt"), SMALL_GRAPH)
    out = os.path.join(tmp_out, "out")
    jobs.shortest_path(spark, src, out, "6", "4")
    files = glob.glob(os.path.join(out, "path", "part-*"))
    assert len(files) == 1
    assert _read_text_output(os.path.join(out, "path")) == ["6", "1", "3", "2", "4"]
