"""Trailing active members, returning visitors, rising pages, keywords, word pairs and latest versions on small tables.

All input rows are made up for the borders of the rules.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

from batchwork.operators import activity, pageviews, phrases
from batchwork.operators.comments import _with_ties, latest_versions


def test_members_of_trailing_days_count_once(spark):
    draw, start = random.Random(3), date(2028, 2, 20)
    rows = [(group, f"m{draw.randrange(9)}", start + timedelta(days=draw.randrange(80))) for group in "abc" for _ in range(40)]
    rows += [*rows[:30], ("a", None, start), (None, "m1", start), ("a", "m1", None), ("once", "m1", start)]
    found = {tuple(row) for row in activity.active_members(spark.createDataFrame(rows, "group string, member string, date date")).collect()}
    expected = set()
    for group in ("a", "b", "c", "once"):
        seen = {(day, member) for g, member, day in rows if g == group and member and day}
        day, last = min(seen)[0], max(seen)[0]
        while day <= last:
            expected.add((group, day, *(len({m for at, m in seen if 0 <= (day - at).days < n}) for n in (1, 7, 28))))
            day += timedelta(days=1)
    assert found == expected


def test_dates_of_epoch_seconds(spark):
    texts = ["0", "86399", "86400", "-1", "1e5", "", " 5", "5\n", "٣", None, "9" * 30]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row[0] for row in table.select(activity.utc_date(table.text)).collect()] == [
        date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2)] + [None] * 8


def test_weeks_without_visitors_are_reported(spark):
    rows = [("a", datetime(2029, 12, 31)), ("a", datetime(2030, 1, 6, 23, 59)), ("b", datetime(2029, 12, 30, 23, 59)),
            ("b", datetime(2030, 1, 21)), ("b", datetime(2030, 1, 21)), ("c", None)]
    table = spark.createDataFrame(rows, "host string, datetime timestamp_ntz")
    monday = date(2029, 12, 24)
    weeks = [monday + timedelta(weeks=i) for i in range(5)]
    assert {tuple(row) for row in activity.visitor_retention(table).collect()} == {
        (monday, week, 1, active, float(active)) for week, active in zip(weeks, (1, 0, 0, 0, 1))} | {
        (weeks[1], week, 1, active, float(active)) for week, active in zip(weeks[1:], (1, 0, 0, 0))}


def test_rising_pages_need_a_whole_week_before(spark):
    first = date(2029, 12, 28)
    views = {"steady": [5] * 12, "new": [0] * 7 + [4, 0, 9, 0, 0], "also": [0] * 7 + [4, 0, 9, 0, 0], "falls": list(range(12, 0, -1))}
    rows = [(f"{first + timedelta(days=i):%Y%m%d}-0{hour}", title, n - n // 2 if hour else n // 2)
            for title, days in views.items() for i, n in enumerate(days) if n and i != 10 for hour in (0, 1)]
    rows += [(None, "new", 99), ("20300231-00", "new", 99)]
    found = pageviews.trending_pages(spark.createDataFrame(rows, "hour string, title string, views long"), top=1).collect()
    assert {(row.date, row["rank"], row.title, row.views) for row in found} == {
        ("20300104", 1, "new", 4), ("20300104", 1, "also", 4), ("20300106", 1, "new", 9), ("20300106", 1, "also", 9)}
    assert all(math.isclose(row.usual_views, 4 / 7 * (row.views == 9)) and math.isclose(
        row.growth, row.views - row.usual_views) for row in found)


def test_keywords_and_pairs_match_plain_counts(spark):
    draw = random.Random(8)
    lines = [(draw.choice("xyz"), draw.choice(["", "- "]) + draw.choice([" ", "--"]).join(
        draw.choices(["A", "a", "ΟΔΟΣ", "b", "c", "d", "e"], k=draw.randrange(7)))) for _ in range(60)]
    lines += [("empty", "?"), ("x", None), ("x", "only")]
    texts = spark.createDataFrame(lines, "subreddit string, body string")
    split = [(group, [word.lower() for word in (text or "").replace("-", " ").replace("?", " ").split()]) for group, text in lines]

    counts = Counter((group, word) for group, words in split for word in words)
    within = Counter(word for _, word in counts)
    groups = len({group for group, _ in counts})
    scores = {}
    for (group, word), count in counts.items():
        if within[word] < groups:
            scores.setdefault(group, []).append((-round(count * math.log(groups / within[word]), 6), word, count))
    expected = {(group, i + 1, word, count) for group, mine in scores.items() for i, (_, word, count) in enumerate(sorted(mine)[:2])}
    assert {tuple(row)[:4] for row in phrases.keywords(texts, "subreddit", "body", n=2).collect()} == expected

    pairs = Counter(pair for _, words in split for pair in zip(words, words[1:]))
    firsts, seconds = (Counter() for _ in range(2))
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    found = {(row.first_word, row.second_word): (row["count"], row.lift) for row in phrases.word_pairs(texts, "body").collect()}
    assert found.keys() == pairs.keys()
    for (a, b), (count, lift) in found.items():
        assert count == pairs[a, b] and math.isclose(lift, count * pairs.total() / (firsts[a] * seconds[b]))
    assert phrases.word_pairs(texts.limit(0), "body").count() == phrases.keywords(texts.limit(0), "subreddit", "body").count() == 0


def test_latest_versions_with_few_columns_choose_as_whole_records_do(spark):
    draw = random.Random(8)
    rows = [(draw.choice([None, "a", "b", "c", "d", "e"]), draw.choice([None, 1, 2]), draw.choice([None, 1, 2]), draw.choice([None, "x", "y"]),
             draw.choice([None, "", "x", "y"]), draw.choice([None, "p", "q"]), draw.choice([None, True, False])) for _ in range(120)]
    # One body whatever the author is, and a body that only the author decides.
    rows += [("same", 5, 5, author, "text", "p", True) for author in ("x", "y")]
    rows += [("other", 5, 5, author, f"text by {author}", "p", True) for author in ("x", "y")]
    table = spark.createDataFrame([*rows, *rows[:40]], "id string, retrieved_on long, score long, author string, body string, "
                                  "subreddit string, archived boolean").repartition(5)
    columns = ["id", "retrieved_on", "score", "subreddit", "body"]
    found = latest_versions(table, keep=("subreddit", "body"))
    assert found.columns == columns
    whole = [tuple(row) for row in latest_versions(table).select(columns).collect()]
    assert len(whole) == 8 and ("other", 5, 5, "p", "text by y") in whole
    assert Counter(map(tuple, found.collect())) == Counter(whole)
    sent = _with_ties(table.filter("score = 5"), "id", ("retrieved_on", "score"), ("subreddit", "body"), ["author", "archived"])
    assert {row.id: row._rest is not None for row in sent.collect()} == {"same": False, "other": True}
    assert not latest_versions(table.limit(0), keep=("subreddit", "body")).collect()
