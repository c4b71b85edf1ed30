"""Groups of nodes that reach each other, against plain search from every node."""

from __future__ import annotations

import random

import pytest

from batchwork.operators import strong_components as ops
from batchwork.operators.strong_components import strong_components


def reached(start, targets):
    seen, open_nodes = {start}, [start]
    while open_nodes:
        for node in targets.get(open_nodes.pop(), ()):
            if node not in seen:
                seen.add(node)
                open_nodes.append(node)
    return seen


def expected(nodes, links):
    targets = {}
    for src, dst in links:
        targets.setdefault(src, set()).add(dst)
    reach = {node: reached(node, targets) for node in {*nodes, *(end for link in links for end in link)}}
    groups = {node: [other for other in reach[node] if node in reach[other]] for node in reach}
    return sorted((node, min(group), len(group)) for node, group in groups.items())


def found(spark, nodes, links):
    result = strong_components(spark.createDataFrame([(node,) for node in nodes], "node string"),
                               spark.createDataFrame(links, "src string, dst string"))
    return sorted(map(tuple, result.collect()))


def ring(name, size):
    return [(f"{name}{i}", f"{name}{(i + 1) % size}") for i in range(size)]


def dense(name, size):
    """Every node links to the next three, so that none has a single source or target."""
    return [(f"{name}{i}", f"{name}{(i + step) % size}") for i in range(size) for step in (1, 2, 3)]


SHAPES = {
    "nothing": [],
    "chain": [(f"n{i}", f"n{i + 1}") for i in range(40)],
    "two rings joined one way": ring("a", 9) + ring("b", 2) + [("a3", "b0"), ("a4", "b1"), ("a3", "b0"), ("b0", "b0")],
    "dense groups in a row": dense("a", 7) + dense("b", 8) + dense("c", 9) + [
        (f"{one}{i}", f"{two}{i}") for one, two in ("ab", "bc", "ac") for i in range(7)],
    "hub both ways": [(f"n{i}", "hub") for i in range(60)] + [("hub", f"n{i}") for i in range(30)],
}


@pytest.mark.parametrize("name", SHAPES)
def test_shapes(spark, name):
    links = SHAPES[name]
    assert found(spark, ["alone", "n1"], links) == expected(["alone", "n1"], links)


@pytest.mark.parametrize("seed, links_per_node", [(1, 1.0), (2, 1.4), (3, 2.5)])
def test_random_graphs_in_both_directions(spark, seed, links_per_node):
    draw = random.Random(seed)
    links = [(str(draw.randrange(120)), str(draw.randrange(120))) for _ in range(int(120 * links_per_node))]
    wanted = expected([], links)
    assert found(spark, [], links) == wanted
    assert found(spark, [], [(dst, src) for src, dst in links]) == wanted


def test_labels_that_settle_too_slowly_are_given_up(spark, monkeypatch):
    monkeypatch.setattr(ops, "TRIAL_ROUNDS", 1)
    monkeypatch.setattr(ops, "SLOW_TURN", 1.0)
    tries = []
    label = ops._label
    monkeypatch.setattr(ops, "_label", lambda *args: tries.append(label(*args)) or tries[-1])
    links = dense("a", 12) + ring("b", 5) + [("a0", "b0")]
    assert found(spark, [], links) == expected([], links)
    assert tries[0] is None and tries[-1] is not None


def test_rounds_grow_slowly_with_the_length_of_a_ring(spark, monkeypatch):
    rounds = []
    bypass = ops._bypass
    monkeypatch.setattr(ops, "_bypass", lambda links, turn: rounds.append(turn) or bypass(links, turn))
    assert {row[1:] for row in found(spark, [], ring("n", 600))} == {("n0", 600)}
    assert len(rounds) <= 50


def test_no_table_that_grows_with_the_graph_is_sent_everywhere(spark, monkeypatch):
    plans = []

    def seen(df):
        # What comes before the links that are kept in memory is planned anew every round.
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return df

    kept = ops._kept
    monkeypatch.setattr(ops, "_kept", lambda df: kept(seen(df)))
    nodes = spark.createDataFrame([("alone",)], "node string")
    links = dense("a", 12) + ring("b", 5) + [("a0", "b0")]
    seen(strong_components(nodes, spark.createDataFrame(links, "src string, dst string")))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_links_of_one_node_in_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(ops, "BUCKET_LINKS", 2)
    links = dense("a", 12) + [("a0", f"b{i}") for i in range(8)] + dense("b", 8) + [("b1", "c0")] + dense("c", 7)
    assert found(spark, [], links) == expected([], links)
