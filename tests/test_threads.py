"""Reply trees of made-up comments against plain Python: deep chains, loops, missing parents and versions."""

from __future__ import annotations

import random

from batchwork.operators import threads
from batchwork.operators.threads import comment_threads, reply_trees


def plain_trees(parents):
    """Follows every comment's parents one by one."""
    rows = {}
    below = {i: 0 for i in parents}
    for i in parents:
        path, at = [], i
        while parents[at] in parents and at not in path:
            path.append(at)
            at = parents[at]
        if at in path:
            rows[i] = (None, None)
        else:
            rows[i] = (at, len(path))
            for above in [*path[1:], *([at] if path else [])]:
                below[above] += 1
    replies = {i: sum(parent == i for parent in parents.values()) for i in parents}
    return {(i, root, depth, replies[i], None if root is None else below[i]) for i, (root, depth) in rows.items()}


def check(spark, parents):
    table = spark.createDataFrame(list(parents.items()), "id string, parent string").repartition(3)
    assert {tuple(row) for row in reply_trees(table).collect()} == plain_trees(parents)


def test_random_trees_with_loops_and_missing_parents(spark):
    draw = random.Random(1)
    parents = {f"c{i}": draw.choice([None, f"c{draw.randrange(max(i, 1))}", f"c{draw.randrange(max(i, 1))}", "gone"])
               for i in range(200)}
    parents |= {"a": "b", "b": "c", "c": "a", "below": "a", "lower": "below", "self": "self", "under": "self"}
    check(spark, parents)


def test_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    rounds = []
    write = threads.materialize
    monkeypatch.setattr(threads, "materialize", lambda df: rounds.append(df.columns) or write(df))
    check(spark, {f"c{i}": f"c{i - 1}" for i in range(130)})
    assert sum("more" in columns for columns in rounds) == 8


def test_no_comments_and_only_roots(spark):
    assert reply_trees(spark.createDataFrame([], "id string, parent string")).collect() == []
    check(spark, {"a": None, "b": "gone"})


def test_the_latest_version_names_the_parent(spark):
    columns = "id string, parent_id string, retrieved_on long, score long"
    rows = [("a", "t3_x", 1, 1), ("b", "t1_a", 5, 1), ("b", "t1_c", 4, 9), ("c", "t1_a ", 1, 1), ("d", None, 3, 1),
            ("d", "t1_a", 2, 1), ("e", "t1_b", 1, 1), ("e", "t1_b", 2, 7)]
    found = {row.id: (row.root_id, row.depth, row.replies) for row in comment_threads(spark.createDataFrame(rows, columns)).collect()}
    assert found == {"a": ("a", 0, 1), "b": ("a", 1, 1), "c": ("c", 0, 0), "d": ("d", 0, 0), "e": ("a", 2, 0)}
