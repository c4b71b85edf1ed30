"""Page ranks against the solved equations, within the promised relative error of every node."""

from __future__ import annotations

import numpy as np
import pytest

from batchwork.operators import page_rank as ranks
from batchwork.operators.page_rank import page_rank
from batchwork.plans import graph


def solved(nodes, links):
    """The ranks as the solution of one linear equation per node."""
    place = {node: i for i, node in enumerate(sorted(nodes))}
    step = np.zeros((len(place), len(place)))
    for src, dst in links:
        step[place[dst], place[src]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(place))
    rank = np.linalg.solve(np.eye(len(place)) - 0.85 * step, np.full(len(place), 0.15 / len(place)))
    return {node: rank[i] for node, i in place.items()}


def check(rows, nodes, links):
    links = {(a, b) for a, b in links if a != b}
    expected = solved(nodes, links)
    assert {row.node for row in rows} == set(expected) and len(rows) == len(expected)
    for row in rows:
        assert abs(row["rank"] / expected[row.node] - 1) <= 0.001, row
        assert row.links_in == sum(dst == row.node for _, dst in links)


SHAPES = {
    "star": [(f"n{i}", "hub") for i in range(40)] + [("hub", f"n{i}") for i in range(40)],
    "chain": [(f"n{i:02}", f"n{i + 1:02}") for i in range(30)],
    "ring and a way in": [(f"n{i}", f"n{(i + 1) % 9}") for i in range(9)] + [("in", "n0"), ("in", "in"), ("in", "n0")],
    "to one end": [(f"n{i}", "end") for i in range(50)],
}


@pytest.mark.parametrize("name, bucket", [("star", 3), ("chain", 3), ("ring and a way in", 10**6), ("to one end", 10**6)])
def test_shapes(spark, monkeypatch, name, bucket):
    monkeypatch.setattr(ranks, "BUCKET_LINKS", bucket)
    links = SHAPES[name]
    alone = spark.createDataFrame([("alone",), ("n0",)], "node string")
    rows = page_rank(alone, spark.createDataFrame(links, "src string, dst string")).collect()
    check(rows, {"alone", "n0", *(node for link in links for node in link)}, links)


def test_no_nodes(spark):
    nodes, links = spark.createDataFrame([], "node string"), spark.createDataFrame([], "src string, dst string")
    assert page_rank(nodes, links).collect() == []


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_link_table(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = [line.split() for (line,) in spark.read.parquet(f"{folder}/link_lines.parquet").collect()]
    links = [(first[:-1], target) for first, *targets in filter(None, lines) for target in targets]
    nodes = {line[0][:-1] for line in lines if line} | {target for _, target in links}
    check(graph.page_rank(spark, folder).collect(), nodes, links)
