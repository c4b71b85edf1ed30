"""Overlaps of groups, visits of hosts and daily tables on rows made up for the borders of their rules."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from batchwork.operators import logs, pageviews, sessions, weather
from batchwork.operators.communities import shared_members
from batchwork.operators.text import tokenize, word_count
from batchwork.sinks.pagecounts import read_daily_views, write_daily_views


@pytest.mark.parametrize("block", [3, 500])
def test_members_of_many_groups_count_fully(spark, block):
    draw = random.Random(4)
    groups = [f"g{i}" for i in range(23)] + ["G1", "é", " g1"]
    rows = {(group, f"m{i}") for i in range(40) for group in draw.sample(groups, draw.randint(1, 4))}
    rows |= {(group, name) for group in groups for name in ("everywhere", "too")} | {(None, "m1"), ("g1", None)}
    table = spark.createDataFrame([*rows, *rows], "group string, member string")
    members = {}
    for group, member in rows:
        if group is not None and member is not None:
            members.setdefault(group, set()).add(member)
    expected = {(a, b, len(members[a] & members[b])) for a, b in combinations(sorted(members), 2)}
    assert {tuple(row) for row in shared_members(table, block).collect()} == {row for row in expected if row[2]}


def plain_visits(requests):
    visits = {}
    for host, at, path, size in sorted(row for row in requests if row[1]):
        mine = visits.setdefault(host, [])
        if not mine or at - mine[-1][-1][0] > timedelta(minutes=30):
            mine.append([])
        mine[-1].append((at, path, size))
    return visits


def test_visits_end_after_more_than_half_an_hour(spark):
    draw = random.Random(9)
    start, requests = datetime(2029, 12, 31, 20, 0, 0), []
    for host in ("a", "b", "c"):
        at = start
        for _ in range(150):
            at += timedelta(minutes=draw.choice([0, 1, 14, 29, 30, 30, 31, 200]), seconds=draw.choice([0, 0, 0, 1]))
            requests.append((host, at, f"/{draw.randrange(4)}", draw.randrange(100)))
    requests += requests[:20] + [("a", None, "/x", 5)]
    table = spark.createDataFrame(requests, "host string, datetime timestamp_ntz, path string, bytes long").repartition(4)
    visits = plain_visits(requests)
    assert {tuple(row) for row in sessions.host_sessions(table).collect()} == {
        (host, visit[0][0], visit[-1][0], len(visit), sum(size for *_, size in visit))
        for host, mine in visits.items() for visit in mine}
    steps = [(before[1], after[1], host) for host, mine in visits.items() for visit in mine for before, after in zip(visit, visit[1:])]
    found = {(row.from_path, row.to_path): (row.steps, row.hosts, row.share) for row in sessions.next_pages(table).collect()}
    assert found == {(a, b): (n := sum(step[:2] == (a, b) for step in steps), len({h for x, y, h in steps if (x, y) == (a, b)}),
                              n / sum(step[0] == a for step in steps)) for a, b, _ in steps}


def test_steps_with_unknown_hosts_and_paths_and_repeated_requests(spark):
    start = datetime(2029, 12, 31, 23, 29, 59)
    rows = [("a", 0, "/x"), ("a", 0, "/x"), ("a", 1, "/y"), ("a", 2, None), ("a", 3, "/x"), ("a", 1803, "/z"), ("a", 3604, "/x"),
            (None, 0, "/x"), (None, 1, "/y"), ("b", 0, None), ("b", 1, "/x"), ("b", 1700, None)]
    table = spark.createDataFrame([(host, start + timedelta(seconds=at), path) for host, at, path in rows],
                                  "host string, datetime timestamp_ntz, path string")
    assert {tuple(row) for row in sessions.next_pages(table).collect()} == {
        ("/x", "/x", 1, 1, 0.2), ("/x", "/y", 2, 2, 0.4), ("/x", "/z", 1, 1, 0.2), ("/x", None, 1, 1, 0.2), ("/y", None, 1, 1, 1.0)}
    assert not sessions.next_pages(table.limit(0)).collect()


def test_steps_read_the_log_once(spark, sf_tiny):
    from batchwork.plans.logs import next_pages
    steps = next_pages(spark, sf_tiny)
    steps.collect()
    ran = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("Scan parquet") == 1 and "ReusedExchange" in ran


def test_a_hot_host_is_combined_before_the_shuffle(spark, sf_tiny):
    from batchwork.plans.logs import host_sessions, path_errors
    for query in (host_sessions, path_errors):
        plan = query(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("partial_") > plan.rindex("Exchange hashpartitioning")


def test_failed_requests_without_a_byte_count(spark):
    made = '{} - - [31/Jun/2029:00:00:01 -0400] "GET {} HTTP/1.0" {} {}'
    lines = [("a", "/x", 404, "-"), ("a", "/x", 404, "-"), ("b", "/x", 500, 12), ("c", "/x", 200, 1), ("c", "/y", 399, 1),
             ("d", "/x?q", 599, "-"), ("d", "/x", 600, "-"), ("d", "/z", 40400000000000, "-"), ("d", "/z", 404, "x")]
    table = spark.createDataFrame([(made.format(*line),) for line in lines], "line string")
    assert {tuple(row) for row in logs.path_errors(table).collect()} == {("/x", 5, 2, 1, 2), ("/x?q", 1, 0, 1, 1)}


def test_the_day_before_across_months_and_years(spark, tmp_path):
    rows = [("20281231-23", 3), ("20290101-00", 4), ("20290101-00", 1), ("20290101-05", 2), ("20290103-00", 9),
            ("20290228-01", 5), ("20290230-01", 7), ("20290301-01", 6), (None, 8), ("20290301-02", None)]
    pages = spark.createDataFrame([(hour, "en", "A", views) for hour, views in rows],
                                  "hour string, language string, title string, views long")
    target = str(tmp_path / "daily")
    for _ in range(2):  # writing the same days again replaces them
        write_daily_views(pageviews.daily_views(pages), target)
    assert {tuple(row)[0:1] + tuple(row)[3:] for row in read_daily_views(spark, target).collect()} == {
        ("20281231", 3, 1, None), ("20290101", 7, 2, 3), ("20290103", 9, 1, None), ("20290228", 5, 1, None),
        ("20290230", 7, 1, None), ("20290301", 6, 1, 5)}
    assert (tmp_path / "daily" / "date=20290101").is_dir() and read_daily_views(spark, target).count() == 6


def test_dry_spells_cross_years_and_end_without_a_reading(spark):
    rain = {"20281230": 0, "20281231": 9, "20290101": 5, "20290102": 10, "20290103": 0, "20290105": 0, "20290230": 0}
    rows = [("s", date, "PRCP", value, None) for date, value in rain.items()] * 2
    rows += [("s", "20290104", "PRCP", -9999, None), ("s", "20290104", "PRCP", 0, "X"), ("s", "20290103", "PRCP", 19, None)]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value int, qflag string")
    assert {tuple(row) for row in weather.dry_spells(obs).collect()} == {
        ("s", "20281230", "20290101", 3), ("s", "20290103", "20290103", 1), ("s", "20290105", "20290105", 1)}


def test_words_are_lower_cased_as_a_whole(spark):
    lines = spark.createDataFrame([("f", 1, "ΟΔΟΣ.ΟΔΟΣΑ οδος İ")], "file_name string, line_no long, value string")
    assert {tuple(row) for row in word_count(lines).collect()} == {("οδος", 2), ("οδοσα", 1), ("i̇", 1)}
    assert [row.word for row in tokenize(lines).orderBy("pos").collect()] == ["οδοσ", "οδοσα", "οδος", "i"]
    assert {row.word for row in word_count(lines, whitespace="ascii").collect()} == {"οδοσ", "οδοσα", "οδος", "i"}
